"""Preparation of text corpora for training language models: duplicates, contamination,
languages, licences, chat rendering, mixing and scoring."""

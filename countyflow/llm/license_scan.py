"""Licence notices found through a positional index of their rarest words.

The index lists, for every notice template, its words of highest inverse document frequency
and their positions. Where a file has such words at the same relative positions as a
template, the template is laid over the file there: it counts when enough of its words stand
in place and its key phrase is complete. Of key phrases that begin at the same word, the
longest counts, so "CC BY-NC" isn't read as "CC BY".
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyflow.llm.word_codes import WordCoder, Words

CONDITIONS = {
    "nc": ("noncommercial", "non commercial"),
    "sa": ("sharealike", "share alike"),
    "nd": ("noderivatives", "no derivatives", "noderivs", "no derivs"),
}


def creative_commons() -> Iterator[tuple[str, str, str]]:
    """Notices of the attribution licences, in short and in full, of any version."""
    for kind in ((), ("sa",), ("nc",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        names = [" ".join(("cc by", *kind)), *(" ".join(("creative commons attribution", *x)) for x in product(*(CONDITIONS[k] for k in kind)))]
        for name in names:
            for start in ("licensed under", "licensed under a"):
                yield "-".join(("cc-by", *kind)), f"{start} {name}", name


# Label, wording of the notice, phrase that must be complete.
NOTICES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "licensed under the gnu general public license version", "general public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation", "general public license"),
    *creative_commons(),
    ("cc0", "licensed under cc0", "cc0"),
    ("cc0", "released under cc0", "cc0"),
    ("cc0", "licensed under the cc0", "cc0"),
    ("cc0", "released under the cc0", "cc0"),
    ("cc0", "has waived all copyright and related or neighboring rights to", "waived all copyright and related"),
    ("isc", "licensed under the isc license", "isc license"),
    ("isc", "released under the isc license", "isc license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("unlicense", "released under the unlicense", "the unlicense"),
    ("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    ("epl", "licensed under the eclipse public license", "eclipse public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("proprietary", "all rights reserved", "all rights reserved"),
)
# Stands in many notices that do grant rights, so it counts only where nothing else is found.
NO_GRANT = "proprietary"
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
NOT_WORDS = bytes(c for c in range(128) if not chr(c).isalnum())


def coded(coder: WordCoder, text: str) -> np.ndarray:
    return next(coder.words(pa.array([text]))).codes


def places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Positions in this step where all words of ``phrase`` stand consecutively in one text."""
    at = np.flatnonzero(words.codes == phrase[0])
    ends = words.at[np.searchsorted(words.at, at, "right")]
    at = at[at + len(phrase) <= ends]
    for i in range(1, len(phrase)):
        at = at[words.codes[at + i] == phrase[i]]
    return at


def notice_word_files(docs: DataFrame, notices=NOTICES, text_column: str = "text") -> tuple[dict[int, int], int]:
    """In how many of all files each word of the notices occurs, and the number of files."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(NOT_WORDS)
        known = np.unique(np.concatenate([coded(coder, text) for _, text, _ in notices]))
        found, files = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for words in coder.words(batch["text"]):
                word = np.minimum(np.searchsorted(known, words.codes), len(known) - 1)
                hit = known[word] == words.codes
                pairs = np.unique(words.rows[hit] * len(known) + word[hit])
                found += np.bincount(pairs % len(known), minlength=len(known))
            files += batch.num_rows
        codes = np.append(known, np.uint64(0)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(np.append(found, files))], ["word", "files"])

    counts = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word long, files long")
    got = {r.word: r.files for r in counts.groupBy("word").agg(F.sum("files").alias("files")).collect()}
    return got, got.pop(0, 0)


def scan_licenses(
    docs: DataFrame,
    notices=NOTICES,
    phrases=PHRASES,
    id_column: str = "doc_id",
    text_column: str = "text",
    rare_words: int = 3,
    in_place: float = 0.8,
) -> DataFrame:
    """Licences named in each whole text.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased. Returns
    doc_id, n_words, n_base (places where a phrase stands), first_word and last_word (smallest
    and largest start of these, in words from 0, else null), base_labels (of the phrases),
    labels (with those of the notices), score: 1 where a phrase stands, else the largest share
    of a notice's words in place, 0 without labels. Labels are distinct, sorted and joined by
    commas, empty if there are none. Null reads as empty. Every row gives one row; other
    columns are ignored.
    """
    found, files = notice_word_files(docs, notices, text_column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(NOT_WORDS)
        base = [(label, coded(coder, text)) for label, text in phrases]
        index = []
        for label, text, key in notices:
            wording, must = coded(coder, text), coded(coder, key)
            idf = np.array([np.log((1 + files) / (1 + found.get(int(w), 0))) for w in wording.astype(np.int64)])
            rare = np.argsort(-idf, kind="stable")[:rare_words]
            index.append((label, wording, places(Words(0, wording, np.array([0, len(wording)])), must)[0], len(must), rare))
        for batch in batches:
            parts = []
            for words in coder.words(batch["text"]):
                n = len(words.at) - 1
                labels: list[set[str]] = [set() for _ in range(n)]
                named: list[set[str]] = [set() for _ in range(n)]
                score, n_base = np.zeros(n), np.zeros(n, np.int64)
                first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
                row_of = lambda at, w=words: np.searchsorted(w.at, at, "right") - 1
                for label, phrase in base:
                    at = places(words, phrase)
                    row = row_of(at)
                    np.add.at(n_base, row, 1)
                    np.minimum.at(first, row, at - words.at[row])
                    np.maximum.at(last, row, at - words.at[row])
                    for r in np.unique(row):
                        named[r].add(label)
                score[n_base > 0] = 1.0
                posting: dict[int, np.ndarray] = {}
                longest: dict[tuple[int, int], tuple[int, float, set[str]]] = {}
                for label, wording, key_at, key_length, rare in index:
                    for code in {int(c) for c in wording} - posting.keys():
                        posting[code] = np.flatnonzero(words.codes == np.uint64(code))
                    if not all(len(posting[int(c)]) for c in wording[key_at : key_at + key_length]):
                        continue
                    posted = [posting[int(wording[i])] for i in rare]
                    rows = np.concatenate([row_of(x) for x in posted])
                    starts = np.concatenate([x - i for x, i in zip(posted, rare, strict=True)])
                    (pairs, votes) = np.unique(np.stack([rows, starts]), axis=1, return_counts=True)
                    for row, start in pairs[:, votes >= min(2, len(rare))].T:
                        here = np.arange(start, start + len(wording))
                        inside = (here >= words.at[row]) & (here < words.at[row + 1])
                        same = np.zeros(len(wording), bool)
                        same[inside] = words.codes[here[inside]] == wording[inside]
                        if same[key_at : key_at + key_length].all() and same.mean() >= in_place:
                            key = (row, start + key_at)
                            length, share, found_here = longest.get(key, (0, 0.0, set()))
                            if key_length > length:
                                longest[key] = (key_length, same.mean(), {label})
                            elif key_length == length:
                                longest[key] = (length, max(share, same.mean()), found_here | {label})
                for (row, _), (_, share, found_here) in longest.items():
                    labels[row] |= found_here
                    score[row] = max(score[row], share)
                for own, stated in zip(labels, named, strict=True):
                    if len(own | stated) > 1:
                        own.discard(NO_GRANT)
                none = n_base == 0
                parts.append(
                    pa.RecordBatch.from_arrays(
                        [
                            batch["doc_id"].slice(words.first_row, n),
                            pa.array(words.counts.astype(np.int64)),
                            pa.array(n_base),
                            pa.array(first, mask=none),
                            pa.array(last.astype(np.int64), mask=none),
                            pa.array([",".join(sorted(x)) for x in named], pa.string()),
                            pa.array([",".join(sorted(x | y)) for x, y in zip(named, labels, strict=True)], pa.string()),
                            pa.array(score),
                        ],
                        ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                    )
                )
            yield from parts

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        scan,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )

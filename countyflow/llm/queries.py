"""Jobs over the corpus tables ``documents``, ``benchmark`` and ``conversations`` of a folder."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyflow.llm.decontaminate import benchmark_leaks
from countyflow.llm.exact_copies import exact_copies
from countyflow.llm.hash_tree import digest, folded_root, path_digest, row_proofs
from countyflow.llm.language_codes import fit_language_codes, identify_languages
from countyflow.llm.license_scan import scan_licenses
from countyflow.llm.line_runs import drop_repeated_lines
from countyflow.llm.merge_tokens import merge_tokens
from countyflow.llm.middle_fill import fill_in_middle, original_text
from countyflow.llm.near_duplicates import join_near_duplicates
from countyflow.llm.perspectives import rotate_perspectives
from countyflow.llm.recurrent_scores import recurrent_scores
from countyflow.llm.repeated_passages import repeated_passages
from countyflow.llm.source_mix import mix_sources
from countyflow.tables import read_table


def fold(count: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def passages_across_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents repeat passages of 50 words or more."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the view of each speaker."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents scored by a recurrent model that nine of ten folds train."""
    docs = read_table(spark, data_dir, "documents")
    scores = recurrent_scores(docs, docs.where(fold(10) != 0))
    return scores.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return join_near_duplicates(read_table(spark, data_dir, "documents"))


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of documents, learned from three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, fit_language_codes(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "runner_up", "ambiguous")


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of equal documents stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of documents, as digests of the token numbers and of the text they decode to.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, unless given.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = merge_tokens(read_table(spark, data_dir, "documents"), model_path)
    return rows.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "agrees",
    )


def documents_with_moved_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents rearranged for learning to fill in the middle, as digests of the new texts
    and of the texts rebuilt from them."""
    rows = fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs that documents belong to the corpus, tried on changed texts.

    A third of the documents, by a checksum of their ids, are checked with A-Z in lower case:
    their proofs must fail if that changes the text.
    """
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    leaf = lambda text: digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    rows = row_proofs(read_table(spark, data_dir, "documents"), leaf(F.col("text")), "lang", checked=leaf(changed))
    folded = rows.withColumn("folded_root", folded_root(F.col("checked"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )

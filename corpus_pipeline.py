"""Prepares a corpus for training: every stage takes the documents that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyflow.llm.decontaminate import benchmark_leaks
from countyflow.llm.language_codes import UNKNOWN, fit_language_codes, identify_languages
from countyflow.llm.line_runs import drop_repeated_lines
from countyflow.llm.near_duplicates import join_near_duplicates
from countyflow.llm.source_mix import mix_sources
from countyflow.llm.staging import staged
from countyflow.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` isn't among ``rejected``."""
    return docs.join(staged(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language; texts without any letters go. Where no document has a ``lang`` to
    learn from, every text with letters stays."""
    model = fit_language_codes(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return without(docs, identify_languages(docs, model).where(F.col("lang_pred") == UNKNOWN))


def keep_new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have; those left empty go."""
    cut = drop_repeated_lines(docs)
    return cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of least id of each group of near-duplicates."""
    return without(docs, join_near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")))


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, benchmark_leaks(docs, read_table(spark, data_dir, "benchmark")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the mix of sources takes, with the number of words taken. Repeated rows of
    a document become one, with the words of all."""
    taken = mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(F.sum("taken").alias("taken"), F.min("first_shard").alias("first_shard"))
    return docs.dropDuplicates(["doc_id"]).join(taken, "doc_id").select(*docs.columns, "taken", "first_shard")


STAGES = [
    ("language", keep_known_languages),
    ("lines", keep_new_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", keep_clear_of_benchmark),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages, each written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""Finding the columns that enrichment needs on population pages whose headers have changed."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..functions.codes import strip_footnotes
from ..operators.assignment import best_pairs
from ..sources import html_tables
from ..tables import read_table
from . import landing
from .past_tables import page_versions

# Columns that hold names; all others hold numbers.
NAME_COLUMNS = ("region", "territorial_unit")
LEAST_LIKENESS = 0.5


def header_words(header: Column) -> Column:
    """The different words of a header, without case, digits and footnote marks."""
    return F.array_distinct(F.regexp_extract_all(F.lower(strip_footnotes(header)), F.lit(r"(\p{L}+)"), 1))


def expected_columns(spark: SparkSession, headers: dict[str, dict[str, str]]) -> DataFrame:
    """source, number, expected and words: the columns that ``headers`` names for each source."""
    rows = [(source, i, name, header) for source, own in headers.items() for i, (header, name) in enumerate(own.items())]
    table = spark.createDataFrame(rows, "source string, number int, expected string, header string")
    return table.withColumn("words", header_words(F.col("header"))).drop("header")


def match_headers(
    fetch_log: DataFrame,
    state_headers: dict[str, str] = presets.STATE_POPULATION_HEADERS,
    peer_headers: dict[str, str] = presets.PEER_POPULATION_HEADERS,
) -> DataFrame:
    """For every population page and expected column, the page's column that is most like it.

    Headers are alike by the share of words that they have in common, and at least half must
    be; a column of numbers never stands for one of names, nor the other way round. Columns
    pair one to one so that the likeness adds up to the most. An expected column without a
    partner has NULL instead of a guess. Equal pages are parsed and matched once.
    """
    fetches, bodies = page_versions(landing._page_texts(fetch_log))
    source = fetch_log.select("fetch_id", "source").distinct()
    present = ~F.col("is_header") & ~F.col("text").isin("", "N/A")
    columns = html_tables.html_cells(bodies).groupBy("fetch_id", "col_idx", "column_name").agg(
        (2 * F.count_if(present & F.col("text").rlike(r"\d")) > F.count_if(present)).alias("numeric")
    )
    expected = expected_columns(fetch_log.sparkSession, {presets.SOURCE_STATE_POPULATION: state_headers, presets.SOURCE_PEER_POPULATION: peer_headers})
    pairs = (
        columns.withColumn("found", header_words(F.col("column_name")))
        .join(source, "fetch_id")
        .join(F.broadcast(expected), "source")
        .withColumn("shared", F.size(F.array_intersect("found", "words")))
        .withColumn("either", F.size(F.array_union("found", "words")))
        .withColumn("fits", (F.col("numeric") != F.col("expected").isin(*NAME_COLUMNS)) & (F.col("shared") >= LEAST_LIKENESS * F.col("either")))
    )

    @F.pandas_udf("array<int>")
    def partners(pages: pd.Series) -> pd.Series:
        def one(page) -> list[int | None]:
            likeness = [(p["number"], p["col_idx"], Fraction(p["shared"], p["either"])) for p in page if p["fits"]]
            return best_pairs(max(p["number"] for p in page) + 1, likeness)

        return pages.map(one)

    fields = ("number", "expected", "col_idx", "column_name", "shared", "either", "fits")
    pages = pairs.groupBy("fetch_id").agg(F.collect_list(F.struct(*fields)).alias("pairs"))
    chosen = pages.select("fetch_id", "pairs", F.posexplode(partners("pairs")).alias("number", "col_idx"))
    own = F.filter("pairs", lambda p: p.number == F.col("number"))
    pair = F.filter(own, lambda p: p.col_idx == F.col("col_idx"))
    matched = chosen.select(
        F.col("fetch_id").alias("version"), own[0].expected.alias("expected"), "col_idx", F.get(pair, F.lit(0)).alias("pair")
    )
    return fetches.distinct().join(matched, "version").join(source, "fetch_id").select(
        "fetch_id",
        "source",
        "fetched_at",
        "expected",
        "col_idx",
        F.col("pair.column_name").alias("column_name"),
        (F.col("pair.shared") / F.col("pair.either")).alias("likeness"),
    )


def matched_page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every landed population page has the columns that enrichment needs."""
    return match_headers(read_table(spark, data_dir, "fetch_log"))

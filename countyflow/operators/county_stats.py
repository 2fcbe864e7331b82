"""Cleaning and pooling of stored county records.

Stored documents are dirty: codes lose leading zeros or gain '.0', counts carry commas
or '*', and about 3% of documents are re-inserted copies under a new id. These helpers
give every report the same view: copies once, a five-digit code, digit-only counts and
pooled (code, year) units. All steps are built-in expressions and hash aggregations
with map-side partial aggregation, so a hot county is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import code5, digits_or_null

ID_COLUMNS = ("_id", "ingested_at")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Documents equal in every column but the id and the storing time, once."""
    return docs.drop(*[c for c in ID_COLUMNS if c in docs.columns]).dropDuplicates()


def with_measures(docs: DataFrame) -> DataFrame:
    """Adds code5, state_code, cases and pop to county documents."""
    return (
        docs.withColumn("code5", code5("fips_county"))
        .withColumn("state_code", F.substring("code5", 1, 2))
        .withColumn("cases", digits_or_null("asd_cases", trim=True))
        .withColumn("pop", digits_or_null("population", strip_commas=True))
    )


def pooled_units(docs: DataFrame) -> DataFrame:
    """One row per (code5, survey_year) with summed cases and population.

    Uses copies once and documents with a code and both counts; units whose population
    sums to 0 are left out. Columns: code5, survey_year, state_code, cases_total,
    pop_total, prevalence.
    """
    clean = with_measures(distinct_documents(docs)).where(
        F.col("code5").isNotNull() & F.col("cases").isNotNull() & F.col("pop").isNotNull()
    )
    units = clean.groupBy("code5", "survey_year").agg(
        F.sum("cases").cast("bigint").alias("cases_total"), F.sum("pop").cast("bigint").alias("pop_total")
    )
    return units.where(F.col("pop_total") > 0).select(
        "code5",
        "survey_year",
        F.substring("code5", 1, 2).alias("state_code"),
        "cases_total",
        "pop_total",
        (F.col("cases_total") / F.col("pop_total")).alias("prevalence"),
    )


def both_known_sum(value: str) -> F.Column:
    """Sum of ``value`` over rows with both cases and pop known, 0 when there are none."""
    both = F.col("cases").isNotNull() & F.col("pop").isNotNull()
    return F.coalesce(F.sum(F.when(both, F.col(value))), F.lit(0)).cast("bigint")


def four_digit_year(c: str = "survey_year") -> F.Column:
    """The survey year as int when it is exactly four ASCII digits, else NULL."""
    return F.when(F.col(c).rlike(r"^[0-9]{4}\z"), F.col(c).cast("int"))


def category_of(prev) -> F.Column:
    """Map category of an unrounded prevalence fraction."""
    p = F.col(prev) if isinstance(prev, str) else prev
    return F.when(p < 0.01, "<1%").when(p < 0.05, "1-5%").when(p.isNotNull(), ">5%")

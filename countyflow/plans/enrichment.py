"""Enrichment jobs over the stored collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import enrich, state_dimension
from ..tables import read_table


def stored_state_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state dimension built from the four stored reference collections."""
    return state_dimension(
        read_table(spark, data_dir, "fips_states"),
        read_table(spark, data_dir, "state_population"),
        read_table(spark, data_dir, "state_peers"),
        read_table(spark, data_dir, "peer_population"),
    )


def enrich_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored county record with its state name, state population, peer region and
    the peer's population; a miss gives NULL and repeated names multiply rows."""
    counties = read_table(spark, data_dir, "county_docs").drop("_id")
    return enrich(counties, stored_state_dimension(spark, data_dir))


def enrich_counties_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """As enrich_counties, after left-padding county codes shorter than five characters."""
    counties = read_table(spark, data_dir, "county_docs").drop("_id")
    return enrich(counties, stored_state_dimension(spark, data_dir), pad_to=5)


def unmatched_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows counted by the first lookup that failed for them."""
    rows = enrich_counties(spark, data_dir)
    reason = (
        F.when(F.col("fips_county").isNull(), "no_code")
        .when(F.col("state_name").isNull(), "no_state")
        .when(F.col("usa_state_pop").isNull(), "no_state_pop")
        .when(F.col("br_state").isNull(), "no_peer")
        .when(F.col("br_state_pop").isNull(), "no_peer_pop")
        .otherwise("complete")
    )
    return (
        rows.select(reason.alias("reason"), "fips_county")
        .groupBy("reason")
        .agg(F.count("*").alias("rows"), F.countDistinct("fips_county").alias("distinct_codes"))
    )


def final_state_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (state_name, br_state) of the enriched rows: counties, cases and prevalence
    beside the state's and the peer's population."""
    from ..functions.codes import digits_or_null

    rows = enrich_counties(spark, data_dir).select(
        "state_name",
        "br_state",
        "fips_county",
        digits_or_null("asd_cases", trim=True).alias("cases"),
        digits_or_null("population", strip_commas=True).alias("pop"),
        "usa_state_pop",
        "br_state_pop",
    )
    both = F.col("cases").isNotNull() & F.col("pop").isNotNull()
    agg = rows.groupBy("state_name", "br_state").agg(
        F.count("*").alias("rows"),
        F.countDistinct("fips_county").alias("counties"),
        F.coalesce(F.sum(F.when(both, F.col("cases"))), F.lit(0)).cast("bigint").alias("cases_total"),
        F.coalesce(F.sum(F.when(both, F.col("pop"))), F.lit(0)).cast("bigint").alias("pop_total"),
        F.max("usa_state_pop").alias("usa_state_pop"),
        F.max("br_state_pop").alias("br_state_pop"),
    )
    return agg.select(
        "state_name",
        "br_state",
        "rows",
        "counties",
        "cases_total",
        "pop_total",
        F.when(F.col("pop_total") != 0, F.col("cases_total") / F.col("pop_total")).alias("prevalence"),
        "usa_state_pop",
        "br_state_pop",
    )

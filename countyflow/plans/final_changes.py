"""Keeping the final enriched table current from what changed in its sources.

A change is a row with ``row_change``: how many more (or, negative, fewer) times it occurs.
Only rows that a change of a source reaches are computed and written.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import code_prefix
from ..operators.enrich import enrich, state_dimension
from ..session import shared_dir
from ..tables import bounded_broadcast, read_table
from . import landing, refresh

CHANGE = "row_change"


def summed(rows: DataFrame) -> DataFrame:
    """Each different row once, with its changes added up; those that cancel out go."""
    columns = [c for c in rows.columns if c != CHANGE]
    return rows.groupBy(*columns).agg(F.sum(CHANGE).cast("bigint").alias(CHANGE)).where(F.col(CHANGE) != 0)


def dimension_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes between two state dimensions. A code without rows counts as one row of NULLs,
    which is what the enrichment gives its records."""
    codes = before.select("fips_code").union(after.select("fips_code")).distinct()
    signed = lambda dim, change: codes.join(dim, "fips_code", "left").withColumn(CHANGE, F.lit(change))
    return summed(signed(before, -1).unionByName(signed(after, 1)))


def final_changes(counties: DataFrame, county_changes: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes of the final table when its sources change.

    ``counties`` are the records so far and ``county_changes`` the added (1) and removed (-1)
    ones, with ``row_change``; ``before`` and ``after`` are the state dimensions. Records so far
    meet only the changed part of the dimension, and changed records all of the new one.
    """
    fresh = enrich(county_changes, after)
    dim = bounded_broadcast(dimension_changes(before, after))
    reached = counties.withColumn("fips_state", code_prefix("fips_county")).join(dim, F.col("fips_state") == F.col("fips_code"))
    return summed(fresh.unionByName(reached.select(*fresh.columns))).select(*[c for c in fresh.columns if c != CHANGE], CHANGE)


def record_changes(changes: DataFrame, root: str, run: str) -> None:
    """Add changes to the final table under ``root``. A run that is repeated counts once, and
    one without changes writes nothing."""
    if not changes.isEmpty():
        changes.write.mode("overwrite").parquet(f"{root}/final_changes/run={run}")


def current_final(spark: SparkSession, root: str) -> DataFrame:
    """The final table that the recorded changes add up to."""
    rows = summed(spark.read.parquet(f"{root}/final_changes").drop("run"))
    return rows.withColumn(CHANGE, F.explode(F.array_repeat(F.lit(1), F.col(CHANGE).cast("int")))).drop(CHANGE)


def newest_or_stored(newest: Callable[[], DataFrame], stored: DataFrame, name: str) -> DataFrame:
    """The rows of a page's newest fetch, or the stored table when they can't be had."""
    try:
        rows = newest().checkpoint()
    except PySparkException as error:
        logging.getLogger(__name__).warning("%s stays as stored: %s", name, error)
        return stored
    return stored if rows.isEmpty() else rows


def refresh_final_changes(
    spark: SparkSession, data_dir: str, since: str = "2031-12-01 00:00:00", root: str | None = None
) -> DataFrame:
    """Rows that the final table gains and loses by all that came after ``since`` (UTC).

    New are the documents stored from then on, and the state codes and populations of the
    newest fetched pages in place of the stored tables. With ``root``, the changes are also
    added to the final table kept there.
    """
    shared_dir(spark)
    stored = {name: read_table(spark, data_dir, name) for name in ("fips_states", "state_population", "state_peers", "peer_population")}
    log = read_table(spark, data_dir, "fetch_log")
    newest = {
        "fips_states": lambda: refresh.fips_source_rows(spark, log),
        "state_population": lambda: landing.state_population_from_log(log),
        "peer_population": lambda: landing.peer_population_from_log(log),
    }
    current = stored | {name: newest_or_stored(rows, stored[name], name) for name, rows in newest.items()}
    docs = read_table(spark, data_dir, "county_docs").drop("_id")
    # compared as microseconds, so that the session's time zone doesn't matter
    start = F.unix_micros(F.to_timestamp(F.lit(f"{since}+00:00")))
    is_new = F.unix_micros("ingested_at") >= start
    changes = final_changes(
        docs.where(~is_new), docs.where(is_new).withColumn(CHANGE, F.lit(1)), state_dimension(*stored.values()), state_dimension(*current.values())
    )
    if root is not None:
        record_changes(changes, root, "".join(filter(str.isdigit, since)))
    return changes

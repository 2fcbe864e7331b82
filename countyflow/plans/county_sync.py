"""Keeping the stored county collection current from the county API landing:
a keyed merge of the newest records, an incremental ingest with a high-water mark, and the
differences of a copy kept elsewhere."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..operators.differences import differences
from ..session import new_run_dir
from ..sources import county_api
from ..sources.collections import committed_version, read_collection, read_collection_or, replace_collection
from ..tables import read_table
from ..streaming.sinks import keyed_table_exists, read_keyed_table, upsert_batch
from . import landing

FIELDS = list(presets.COUNTY_FIELDS)
MERGED = "county"
INCREMENTAL = "county_incremental"
MARK = "county_incremental_mark"


def _key(df: DataFrame) -> DataFrame:
    return df.withColumn("_kf", F.trim("fips_county")).withColumn("_ky", F.trim("survey_year"))


def merge_county_records(source: DataFrame, target: DataFrame) -> DataFrame:
    """Merge county records into a county collection by (code, survey year).

    ``source`` rows need fetch_id, item_no and fetched_at besides the fields. Per key
    (both parts trimmed, neither NULL) the record of the latest fetch wins (then the
    larger fetch id, then the later position). Target rows with that key are replaced;
    target rows with a NULL key part or no source row stay.
    """
    src = _key(source).where(F.col("_kf").isNotNull() & F.col("_ky").isNotNull())
    winners = src.groupBy("_kf", "_ky").agg(
        F.max_by(F.struct(*FIELDS, "geo", "fetched_at"), F.struct("fetched_at", "fetch_id", "item_no")).alias("_w")
    )
    from_source = winners.select(
        F.lit("source").alias("origin"),
        F.lit(None).cast("string").alias("_id"),
        *[F.col(f"_w.{f}").alias(f) for f in FIELDS],
        F.col("_w.geo").alias("geo"),
        F.col("_w.fetched_at").alias("ingested_at"),
    )
    tgt = _key(target)
    keys = winners.select("_kf", "_ky")
    kept = tgt.join(keys, ["_kf", "_ky"], "left_anti")
    from_target = kept.select(
        F.lit("target").alias("origin"), "_id", *FIELDS, "geo", "ingested_at"
    )
    return from_source.unionByName(from_target)


def county_collection_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the newest county API records into the stored county collection in place.

    The collection under ``root`` starts as the stored county documents; a rerun with
    the same source leaves it unchanged.
    """
    root = root or new_run_dir(spark, "collections")
    log = read_table(spark, data_dir, "fetch_log")
    texts = landing._texts(log, presets.SOURCE_COUNTY_API)
    source = county_api.explode_records(texts, keep=("fetch_id", "fetched_at"))
    target = read_collection_or(spark, root, MERGED, read_table(spark, data_dir, "county_docs"))
    if "origin" in target.columns:
        target = target.drop("origin")
    replace_collection(merge_county_records(source, target), root, MERGED)
    merged = read_collection(spark, root, MERGED)
    return merged.select("origin", "_id", *FIELDS, "geo")


# ---------------------------------------------------------------- incremental ingest


def _mark(spark: SparkSession, root: str):
    if committed_version(spark, root, MARK) is None:
        return None
    row = read_collection(spark, root, MARK).first()
    return None if row is None else (row["fetched_us"], row["fetch_id"])


def _after(mark) -> F.Column:
    """Fetches strictly after a (fetched_at in microseconds, fetch_id) mark."""
    us = F.unix_micros("fetched_at")
    return (us > F.lit(mark[0])) | ((us == F.lit(mark[0])) & (F.col("fetch_id") > F.lit(mark[1])))


def incremental_run(spark: SparkSession, fetch_log: DataFrame, root: str, max_fetches: int | None = None) -> int:
    """Process county API fetches landed after the stored mark; returns fetches read.

    Pages whose newer fetch parses as a JSON array have their rows replaced. The
    collection is updated before the mark advances, so a run stopped in between is
    simply redone: replacing a page by the same fetch twice gives the same rows. A run
    with no new fetches changes nothing.
    """
    county = fetch_log.where(F.col("source") == presets.SOURCE_COUNTY_API)
    mark = _mark(spark, root)
    if mark is not None:
        county = county.where(_after(mark))
    span = county.select(F.unix_micros("fetched_at").alias("us"), "fetch_id").distinct()
    if max_fetches is not None:
        span = span.orderBy("us", "fetch_id").limit(max_fetches)
    last = span.agg(F.max(F.struct("us", "fetch_id")).alias("m"), F.count("*").alias("n")).first()
    if last is None or last["n"] == 0:
        return 0
    hi = (last["m"]["us"], last["m"]["fetch_id"])
    batch = county.where(~_after(hi))
    pages = landing.newest_county_pages(batch)
    fresh = county_api.explode_records(pages, keep=("fetch_id", "url", "fetched_at"))
    # the collection is bucketed by URL: a run rewrites only the buckets of its pages
    upsert_batch(fresh, root, INCREMENTAL, ["url"], f"{hi[0]}-{hi[1]}", replace_keys=pages.select("url"))
    mark_df = spark.createDataFrame([hi], "fetched_us bigint, fetch_id bigint")
    replace_collection(mark_df, root, MARK)
    return int(last["n"])


def incremental_county_ingest(spark: SparkSession, data_dir: str, root: str | None = None, runs: int = 3) -> DataFrame:
    """Keep a county collection current with runs that each read only new fetches.

    The log is consumed in about ``runs`` runs until one finds nothing new; the result
    equals a full ingest of the newest parsable page fetches.
    """
    root = root or new_run_dir(spark, "incremental")
    log = read_table(spark, data_dir, "fetch_log")
    total = log.where(F.col("source") == presets.SOURCE_COUNTY_API).select("fetch_id").distinct().count()
    step = max(1, math.ceil(total / max(1, runs)))
    while incremental_run(spark, log, root, step) > 0:
        pass
    if not keyed_table_exists(spark, root, INCREMENTAL):
        empty = log.limit(0).select("fetch_id", F.lit(None).cast("string").alias("body_text"))
        return county_api.explode_records(empty)
    out = read_keyed_table(spark, root, INCREMENTAL)
    return out.select("fetch_id", "item_no", *FIELDS, "geo")


# ---------------------------------------------------------------- copies elsewhere


def collection_differences(spark: SparkSession, data_dir: str, copied_at: str = "2031-10-01 00:00:00") -> DataFrame:
    """Records in which a copy of the county collection, taken at ``copied_at`` (UTC), differs
    from the current one. A record is known by the URL of its page and its place there."""
    log = read_table(spark, data_dir, "fetch_log")
    # compared as microseconds, so that the session's time zone doesn't matter
    before = F.unix_micros("fetched_at") < F.unix_micros(F.to_timestamp(F.lit(f"{copied_at}+00:00")))
    records = lambda fetches: county_api.explode_records(landing.newest_county_pages(fetches), keep=("url",))
    return differences(records(log.where(before)), records(log), "url", "item_no")

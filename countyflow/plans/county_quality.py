"""Quality checks and versioned history of the stored county collection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.county_stats import with_measures
from ..operators.ordering import DAY_US
from ..session import new_run_dir
from ..sources.collections import read_collection, replace_collection
from ..tables import bounded_broadcast, read_table

CATEGORIES = ("<1%", "1-5%", ">5%")
TRACKED = ("county_name", "asd_cases", "population", "prevalence", "map_category")
COUNTY_YEAR = ["code5", "survey_year"]


def county_issues(docs: DataFrame, fips_states: DataFrame) -> DataFrame:
    """County documents with an ``issues`` array: the names of the rules they break."""
    codes = fips_states.select(F.col("fips_code").alias("_known")).distinct()
    m = with_measures(docs)
    m = m.join(bounded_broadcast(codes), m.state_code == F.col("_known"), "left")
    checks = [
        F.when(F.col("code5").isNull(), F.lit("bad_code")),
        F.when(F.col("code5").isNotNull() & F.col("_known").isNull(), F.lit("unknown_state")),
        F.when(F.col("cases").isNull(), F.lit("no_cases")),
        F.when(F.col("pop").isNull() | (F.col("pop") == 0), F.lit("no_pop")),
        F.when(F.col("cases") > F.col("pop"), F.lit("cases_above_pop")),
        F.when(~F.coalesce(F.trim("survey_year").rlike(r"^[0-9]{4}\z"), F.lit(False)), F.lit("no_year")),
        F.when(~F.coalesce(F.col("map_category").isin(*CATEGORIES), F.lit(False)), F.lit("bad_category")),
    ]
    issues = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return m.select(*docs.columns, issues.alias("issues"))


def validate_county_docs(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Check every stored county record; passing records go to a clean table and
    failing ones, with their issues, to a quarantine table. Returns the quarantined ids."""
    checked = county_issues(read_table(spark, data_dir, "county_docs"), read_table(spark, data_dir, "fips_states"))
    root = out_root or new_run_dir(spark, "validated")
    failing = F.size("issues") > 0
    replace_collection(checked.where(~failing).drop("issues"), root, "county_clean", allow_empty=True)
    replace_collection(checked.where(failing), root, "county_quarantine", allow_empty=True)
    return read_collection(spark, root, "county_quarantine").select("_id", "issues")


def history_versions(docs: DataFrame, block_us: int = DAY_US) -> DataFrame:
    """Versions of each (code5, survey_year) record with validity intervals.

    Documents are ordered by storing time, then id; one starts a new version when its
    tracked values differ (NULL equal to NULL) from the previous document's.

    A county-year can hold a large share of all documents, so no step orders a whole
    key in one task: documents are cut into blocks of ``block_us`` of storing time;
    each block's first document takes its predecessor from a small per-block table,
    version numbers are a per-block running count plus the counts of earlier blocks,
    and each version's end is found by joining version v with version v + 1.
    """
    return _versions(_tracked(docs), block_us)


def _tracked(docs: DataFrame) -> DataFrame:
    """Documents with a key: its tracked values, storing order, and 1 as its number of documents."""
    keyed = with_measures(docs).where(F.col("code5").isNotNull() & F.col("survey_year").isNotNull())
    return keyed.select(*COUNTY_YEAR, *TRACKED, "ingested_at", "_id", F.lit(1).cast("bigint").alias("docs"))


def _versions(tracked: DataFrame, block_us: int) -> DataFrame:
    key = COUNTY_YEAR
    m = tracked.withColumn("_b", F.floor(F.unix_micros("ingested_at") / F.lit(block_us)))
    order = F.struct("ingested_at", "_id")
    values = F.struct(*TRACKED)
    blocks = m.groupBy(*key, "_b").agg(F.max_by(values, order).alias("_last"))
    bw = Window.partitionBy(*key).orderBy("_b")
    carry = blocks.select(*key, "_b", F.lag("_last").over(bw).alias("_carry"))
    w = Window.partitionBy(*key, "_b").orderBy("ingested_at", "_id")
    prev = F.coalesce(F.lag(values).over(w), F.col("_carry"))
    first_overall = F.lag("_id").over(w).isNull() & F.col("_carry").isNull()
    flagged = m.join(carry, [*key, "_b"]).select(
        *key, *TRACKED, "ingested_at", "_id", "_b", "docs",
        F.when(first_overall | ~values.eqNullSafe(prev), 1).otherwise(0).alias("_start"),
    )
    local = flagged.withColumn(
        "_local", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    starts = flagged.groupBy(*key, "_b").agg(F.sum("_start").alias("_n"))
    before = starts.select(
        *key, "_b", F.coalesce(F.sum("_n").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base")
    )
    numbered = local.join(before, [*key, "_b"]).withColumn("version", (F.col("_base") + F.col("_local")).cast("int"))
    versions = numbered.groupBy(*key, "version").agg(
        F.min_by(values, order).alias("_v"),
        F.min("ingested_at").alias("valid_from"),
        F.sum("docs").alias("docs"),
    )
    nxt = versions.select(*key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    out = versions.join(nxt, [*key, "version"], "left")
    return out.select(
        *key,
        "version",
        *[F.col(f"_v.{c}").alias(c) for c in TRACKED],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "docs",
    )


def merge_history(history: DataFrame, new_docs: DataFrame, block_us: int = DAY_US) -> DataFrame:
    """Extend a history table with newly stored documents.

    Keys without new documents keep their rows untouched. For keys with new documents,
    the current version is replayed as one document, in front of the new ones, and
    that key's versions are recomputed from there on; closed versions stay as they are.
    New documents must be stored after the current version started.
    """
    key, fresh = COUNTY_YEAR, _tracked(new_docs)
    touched = fresh.select(*key).distinct()
    current = history.where("is_current").join(touched, key, "left_semi")
    kept = history.where(~F.col("is_current")).unionByName(history.where("is_current").join(touched, key, "left_anti"))
    replayed = current.select(*key, *TRACKED, F.col("valid_from").alias("ingested_at"), F.lit("").alias("_id"), "docs")
    earlier = current.select(*key, (F.col("version") - 1).alias("_earlier"))
    recomputed = _versions(replayed.unionByName(fresh), block_us).join(earlier, key, "left")
    version = F.col("version") + F.coalesce("_earlier", F.lit(0))
    return kept.unionByName(recomputed.withColumn("version", version).drop("_earlier"))


def changed_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions of the history ``after`` that ``before`` lacks ('added') or holds with other
    values ('updated')."""
    key = [*COUNTY_YEAR, "version"]
    values = F.struct(*[c for c in after.columns if c not in key])
    joined = after.join(before.select(*key, values.alias("_before")), key, "left")
    change = F.when(F.col("_before").isNull(), "added").otherwise("updated")
    return joined.where(~values.eqNullSafe(F.col("_before"))).select(*after.columns, change.alias("change"))


HISTORY = "county_history"
HISTORY_MARK = "county_history_mark"


def maintain_history(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Bring the history table under ``root`` up to date with ``docs``.

    The first run builds it from every document; later runs merge only documents stored
    after the recorded mark (storing time, then id). The table version is committed
    before the mark, so a run stopped in between is redone with the same result.
    """
    from ..sources.collections import committed_version

    us = F.unix_micros("ingested_at")
    if committed_version(spark, root, HISTORY) is None or committed_version(spark, root, HISTORY_MARK) is None:
        fresh, history = docs, history_versions(docs)
    else:
        mark = read_collection(spark, root, HISTORY_MARK).first()
        after = (us > F.lit(mark["us"])) | ((us == F.lit(mark["us"])) & (F.col("_id") > F.lit(mark["_id"])))
        fresh = docs.where(after)
        history = merge_history(read_collection(spark, root, HISTORY), fresh)
    top = fresh.select(F.max(F.struct(us.alias("us"), F.col("_id").alias("_id"))).alias("m")).first()["m"]
    if top is not None or committed_version(spark, root, HISTORY) is None:
        replace_collection(history, root, HISTORY, allow_empty=True)
    if top is not None:
        replace_collection(spark.createDataFrame([(top["us"], top["_id"])], "us bigint, _id string"), root, HISTORY_MARK)
    return read_collection(spark, root, HISTORY)


def county_history_merge(
    spark: SparkSession, data_dir: str, root: str | None = None, since: dt.datetime = dt.datetime(2031, 12, 1, tzinfo=dt.UTC)
) -> DataFrame:
    """Merge the documents stored from ``since`` on into the history of the earlier ones, and
    return only the versions that this added or updated. A repeated merge returns none."""
    root = root or new_run_dir(spark, "history")
    docs = read_table(spark, data_dir, "county_docs")
    before = maintain_history(spark, docs.where(F.col("ingested_at") < F.lit(since)), root)
    return changed_versions(before, maintain_history(spark, docs, root))


def county_history_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Versioned history of every county-year record, kept as a table under ``root``
    (a new folder by default) and merged with newly stored documents on each run."""
    root = root or new_run_dir(spark, "history")
    return maintain_history(spark, read_table(spark, data_dir, "county_docs"), root)


# 'lo-hi' or 'p (lo-hi)': optional point estimate, then the interval, decimals allowed
INTERVAL_PATTERN = r"^\s*(?:([0-9]+(?:\.[0-9]+)?)\s*\(\s*)?([0-9]+(?:\.[0-9]+)?)\s*-\s*([0-9]+(?:\.[0-9]+)?)\s*\)?\s*$"


def interval_checks(docs: DataFrame) -> DataFrame:
    """Each document's published prevalence interval parsed, with a status.

    status: 'no_interval' (missing or not in either form), 'no_prevalence' (prevalence is
    not a number), 'inverted' (low above high), 'point_mismatch' (the point in
    'p (lo-hi)' differs from the prevalence), 'outside' (prevalence not within the
    bounds), else 'ok'. Values are in percent, as published.
    """
    ci = F.col("prevalence_ci")
    parsed = F.coalesce(ci.rlike(INTERVAL_PATTERN), F.lit(False))

    def part(i):
        return F.when(parsed, F.regexp_extract(ci, INTERVAL_PATTERN, i)).try_cast("double")

    prev = F.when(F.trim("prevalence").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.trim("prevalence").try_cast("double"))
    m = with_measures(docs).select(
        "_id", "code5", "survey_year", prev.alias("prevalence"), part(1).alias("ci_point"),
        part(2).alias("ci_low"), part(3).alias("ci_high"), parsed.alias("_parsed"),
    )
    status = (
        F.when(~F.col("_parsed"), "no_interval")
        .when(F.col("prevalence").isNull(), "no_prevalence")
        .when(F.col("ci_low") > F.col("ci_high"), "inverted")
        .when(F.col("ci_point").isNotNull() & (F.col("ci_point") != F.col("prevalence")), "point_mismatch")
        .when((F.col("prevalence") < F.col("ci_low")) | (F.col("prevalence") > F.col("ci_high")), "outside")
        .otherwise("ok")
    )
    return m.withColumn("status", status).drop("_parsed")


def prevalence_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published confidence interval of every stored county record, checked."""
    return interval_checks(read_table(spark, data_dir, "county_docs"))

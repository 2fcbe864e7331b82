"""Named collections stored as versioned Parquet folders.

A collection ``<root>/<name>`` holds one folder per written version and one empty
marker file per committed version. A replacement writes a new version folder first and
commits it by creating its marker, so readers always see the previous complete version
until the new one is whole: never an emptied or half-written collection. An empty or
failed write is never committed. Version names sort by time, and readers take the
newest committed one.
"""

from __future__ import annotations

import time
import uuid
from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_PREFIX = "_commit_"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def collection_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def committed_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed version, or None when none exists."""
    fs, hpath = _fs(spark, collection_path(root, name))
    if not fs.exists(hpath):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    commits = sorted(n[len(COMMIT_PREFIX):] for n in names if n.startswith(COMMIT_PREFIX))
    if not commits:
        return None
    return f"{collection_path(root, name)}/{commits[-1]}"


def collection_versions(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Every committed version of a collection, replaced ones included: version (from 1, in
    order of commit), committed_at, rows, is_current. Reads the collection, changes nothing."""
    schema = "version int, folder string, committed_at timestamp, is_current boolean"
    fs, hpath = _fs(spark, collection_path(root, name))
    markers = [st for st in fs.listStatus(hpath) if st.getPath().getName().startswith(COMMIT_PREFIX)] if fs.exists(hpath) else []
    times = dict(sorted((st.getPath().getName()[len(COMMIT_PREFIX):], st.getModificationTime()) for st in markers))
    committed = accumulate(times.values(), max)  # a clock set back doesn't reorder commits
    listed = [
        (i, folder, datetime.fromtimestamp(ms / 1000, UTC), i == len(times))
        for i, (folder, ms) in enumerate(zip(times, committed, strict=True), 1)
    ]
    versions = spark.createDataFrame(listed, schema)
    if not listed:
        return versions.select("version", "committed_at", F.lit(0).cast("bigint").alias("rows"), "is_current")
    files = spark.read.format(fmt).option("recursiveFileLookup", True).load([f"{collection_path(root, name)}/{v}" for v in times])
    folder = F.regexp_extract("_metadata.file_path", r".*/(v[0-9]+-[0-9a-f]+)/", 1)
    counts = files.groupBy(folder.alias("folder")).agg(F.count("*").alias("rows"))
    return versions.join(counts, "folder", "left").select(
        "version", "committed_at", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "is_current"
    )


def read_collection(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Full scan of the current version of a collection."""
    version = committed_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"collection {name!r} has no committed version under {root}")
    return spark.read.format(fmt).options(**options).load(version)


def read_collection_or(spark: SparkSession, root: str, name: str, fallback: DataFrame) -> DataFrame:
    """The current collection, or ``fallback`` when it was never written."""
    if committed_version(spark, root, name) is None:
        return fallback
    return read_collection(spark, root, name)


def collection_rows(spark: SparkSession, root: str, name: str) -> int:
    """Rows in the current version, 0 when the collection was never written."""
    version = committed_version(spark, root, name)
    if version is None:
        return 0
    return spark.read.parquet(version).count()


def _next_version(spark: SparkSession, root: str, name: str) -> str:
    """A version name that sorts after every existing one: microseconds since the epoch,
    at least one more than the newest version present, plus a random suffix."""
    fs, hpath = _fs(spark, collection_path(root, name))
    newest = 0
    if fs.exists(hpath):
        for st in fs.listStatus(hpath):
            n = st.getPath().getName()
            if n.startswith(COMMIT_PREFIX):
                n = n[len(COMMIT_PREFIX):]
            if n.startswith("v") and "-" in n and n[1:n.index("-")].isdigit():
                newest = max(newest, int(n[1:n.index("-")]))
    stamp = max(time.time_ns() // 1000, newest + 1)
    return f"v{stamp:017d}-{uuid.uuid4().hex[:8]}"


def replace_collection(
    df: DataFrame,
    root: str,
    name: str,
    fmt: str = "parquet",
    allow_empty: bool = False,
    partition_by: list[str] | None = None,
) -> int:
    """Replace a collection's whole contents with ``df``; returns the rows now current.

    The new version is written and counted before it is committed. When it is empty
    (and ``allow_empty`` is false) or the write fails, the previous version stays
    current; a failed write raises after leaving the old version in place.
    """
    spark = df.sparkSession
    version = _next_version(spark, root, name)
    target = f"{collection_path(root, name)}/{version}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    rows = spark.read.format(fmt).load(target).count()
    if rows == 0 and not allow_empty:
        return collection_rows(spark, root, name)
    fs, marker = _fs(spark, f"{collection_path(root, name)}/{COMMIT_PREFIX}{version}")
    fs.create(marker, False).close()
    return rows

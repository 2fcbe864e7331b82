"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyflow.session import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat its work nor
    lose it with an executor."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(df: DataFrame, column: str, wanted: DataFrame, without: bool = False) -> DataFrame:
    """Rows of ``df`` that may have an id of the one-column table ``wanted``, and few others; or
    ``without`` them, all rows that this leaves out.

    Ids are hashed into a million buckets, so the list sent to every task stays within 32 MB
    whatever their number. Used ahead of a join, it keeps most other rows out of the shuffle.
    """
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 20)).cast("int")
    buckets = wanted.select(bucket(wanted.columns[0]).alias("_bucket")).distinct()
    return df.join(F.broadcast(buckets), bucket(column) == F.col("_bucket"), "left_anti" if without else "left_semi")


def join_counted(rows: DataFrame, counted: DataFrame, key: str, spread: list[str], most: int) -> DataFrame:
    """Join ``rows`` with ``counted``, which holds each key once with its number of rows ``n``.

    A key of more than ``most`` rows is split over several tasks by a hash of the columns
    ``spread``. Which keys are split is told by hash buckets, a million at most.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(1 << 20)).cast("int")
    hot = F.broadcast(
        counted.where(F.col("n") > most).groupBy(bucket.alias("_bucket")).agg(F.max(F.ceil(F.col("n") / most)).cast("int").alias("_parts"))
    )
    parts = F.coalesce("_parts", F.lit(1))
    split = lambda df, part: df.withColumn("_bucket", bucket).join(hot, "_bucket", "left").withColumn("_part", part).drop("_bucket", "_parts")
    left = split(rows, F.pmod(F.xxhash64(*spread), parts).cast("int"))
    right = split(counted, F.explode(F.sequence(F.lit(0), parts - 1)))
    return left.join(right, [key, "_part"]).drop("_part")

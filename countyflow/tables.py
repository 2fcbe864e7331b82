"""Reading the landed tables and stored collections by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import presets


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table or stored collection ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bounded_broadcast(df: DataFrame, max_rows: int = presets.BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast only after checking its size.

    The count runs over the (small) lookup itself. Above ``max_rows`` the table is
    returned unmarked and Spark falls back to a shuffled join.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

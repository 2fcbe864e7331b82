"""Equality filters with an order and an optional limit over a collection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def equality_filter(where: dict | Column | None) -> Column | None:
    """A filter from column-value pairs: each column must equal its value exactly.

    A None value matches only NULL. An empty dict or None matches every row.
    """
    if where is None or isinstance(where, Column):
        return where
    if not where:
        return None
    tests = [F.col(k).eqNullSafe(F.lit(v)) for k, v in where.items()]
    return reduce(lambda a, b: a & b, tests)


def _order(order_by) -> list[Column]:
    if order_by is None:
        return []
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return [F.col(c).asc() if isinstance(c, str) else c for c in order_by]


def find(
    df: DataFrame,
    where: dict | Column | None = None,
    order_by=None,
    limit: int = 0,
    position: str | None = None,
) -> DataFrame:
    """Matching rows in ``order_by`` order; the first ``limit`` rows, all when 0.

    With ``position`` set, a 1-based row number in that order is added in front. A
    limited result is cut with a top-k per partition before anything is gathered; an
    unlimited numbered result is numbered per range partition with offsets, so no step
    holds all rows in one task.
    """
    cond = equality_filter(where)
    if cond is not None:
        df = df.where(cond)
    order = _order(order_by)
    if limit and limit > 0:
        top = df.orderBy(*order).limit(limit) if order else df.limit(limit)
        if position is None:
            return top
        w = Window.orderBy(*order) if order else Window.orderBy(F.monotonically_increasing_id())
        return top.select(F.row_number().over(w).alias(position), *df.columns)
    if position is None:
        return df.orderBy(*order) if order else df
    return number_rows(df, order, position)


def number_rows(df: DataFrame, order: list[Column], position: str) -> DataFrame:
    """All rows in order with a 1-based position, without gathering them in one task.

    The sort range-partitions the rows; each range partition numbers its own rows, and a
    small table of per-partition counts gives each partition its offset.
    """
    if not order:
        order = [F.monotonically_increasing_id()]
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
    local = ordered.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select((F.col("_off") + F.col("_rn")).cast("int").alias(position), *df.columns).orderBy(position)


def find_one(df: DataFrame, where: dict | Column | None = None, order_by=None) -> DataFrame:
    """The first matching row in ``order_by`` order, or no row."""
    return find(df, where, order_by, limit=1)

"""As-of join: each row takes the newest of other rows that is not later than itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordering import DAY_US, time_block


def join_as_of(left: DataFrame, right: DataFrame, time: str, tie: str, value: str, block_us: int = DAY_US) -> DataFrame:
    """``left`` with ``value`` of the ``right`` row of greatest (``time``, ``tie``) whose ``time``
    is at most the left row's; NULL where there is none.

    Both sides are cut into blocks of time. Within a block a running maximum finds the newest
    right row, and one row for each block carries the newest of all earlier ones, so no task
    orders the whole history.
    """
    newest = F.struct(time, tie, F.col(value).alias("_value"))
    both = left.select(time, F.struct(*left.columns).alias("_left"), F.lit(None).cast(right.select(newest).schema[0].dataType).alias("_newest"))
    both = both.unionByName(right.select(time, F.lit(None).cast(both.schema["_left"].dataType).alias("_left"), newest.alias("_newest")))
    both = both.withColumn("_block", time_block(time, block_us))
    inside = Window.partitionBy("_block").orderBy(time, F.col("_left").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    blocks = both.groupBy("_block").agg(F.max("_newest").alias("_last"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("_block", F.max("_last").over(earlier).alias("_carried"))
    found = both.withColumn("_newest", F.max("_newest").over(inside)).where(F.col("_left").isNotNull()).join(carried, "_block")
    return found.select("_left.*", F.coalesce("_newest", "_carried")["_value"].alias(value))

"""Ordered operations (previous row, running count) that do not put a whole key in one
task.

Rows of a key are cut into blocks of an ordering column (for example a day of
timestamps). Inside a block an ordinary window runs; across blocks, a small table with
one row per (key, block) carries the last row and the counts of earlier blocks. A key
with a large share of all rows is thus spread over many tasks, and the result equals a
window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def time_block(ts: str, block_us: int = DAY_US) -> Column:
    """Block number of a timestamp column: whole ``block_us`` periods since the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(block_us))


def with_previous(
    df: DataFrame, keys: list[str], order: list[str], cols: list[str], block: Column, prefix: str = "prev_"
) -> DataFrame:
    """Adds ``prefix + c`` for each of ``cols``: the value on the previous row of the same
    key in ``order`` (NULL on a key's first row), and ``_has_prev``."""
    vals = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    d = df.withColumn("_blk", block)
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    last = d.groupBy(*keys, "_blk").agg(F.max_by(vals, ordering).alias("_last"))
    carry = last.select(
        *keys, "_blk", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_blk")).alias("_carry")
    )
    joined = d.withColumn("_in", F.lag(vals).over(w)).join(carry, [*keys, "_blk"])
    prev = F.coalesce(F.col("_in"), F.col("_carry"))
    out = joined.withColumn("_prev", prev).withColumn("_has_prev", F.col("_prev").isNotNull())
    for c in cols:
        out = out.withColumn(prefix + c, F.col(f"_prev.{c}"))
    return out.drop("_in", "_carry", "_prev", "_blk")


def with_running_count(df: DataFrame, keys: list[str], order: list[str], flag: str, out: str, block: Column) -> DataFrame:
    """Adds ``out``: the number of rows of the key up to and including this one, in
    ``order``, whose ``flag`` is true."""
    d = df.withColumn("_blk", block).withColumn("_f", F.col(flag).cast("bigint"))
    w = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_block = d.groupBy(*keys, "_blk").agg(F.sum("_f").alias("_n"))
    bw = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    base = per_block.select(*keys, "_blk", F.coalesce(F.sum("_n").over(bw), F.lit(0)).alias("_base"))
    res = d.withColumn("_local", F.sum("_f").over(w)).join(base, [*keys, "_blk"])
    return res.withColumn(out, (F.col("_base") + F.col("_local")).cast("bigint")).drop("_blk", "_f", "_local", "_base")

"""Mixing sources to target weights.

Each source's words are laid end to end in a seeded order of its documents and cut into
blocks of equal length. Sainte-Lague apportionment gives every source a whole number of
blocks for each shard of the mix, and the blocks are taken in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyflow.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"

# Stretches of keys in which a source's documents are laid out; each is ordered by one task.
STRETCHES = 1 << 14


def word_count(text: str | Column) -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share``
    times all sizes; a source stops at ``most`` times its size, and what it can't take goes
    to the others by weight.
    """
    order = F.col("source").asc_nulls_last()
    ordered = staged(totals.orderBy(order).withColumn("part", F.spark_partition_id()), "source-totals")
    before = ordered.groupBy("part").count().select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    weighed = staged(ordered.join(before, "part").select("source", "source_size", weight.alias("weight")), "source-weights")
    cap = F.col("source_size") * most
    rate, capped = 0.0, -1
    while True:  # each pass fills at least one more source, or ends
        full = cap <= F.col("weight") * rate
        now = weighed.agg(
            F.sum(full.cast("long")).alias("capped"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(full, cap).otherwise(0.0)).alias("taken"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if not now.open or now.capped == capped:
            break
        rate, capped = (share * now.size - now.taken) / now.open, now.capped
    return weighed.withColumn("target", F.least(cap, F.col("weight") * F.lit(rate)).cast("double"))


def shard_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Add ``upto`` to a table of ``source``, ``source_size`` and ``target``: for each shard, how
    many blocks the source holds in it and all shards before.

    After each shard, the blocks so far go to the sources of highest quotients, target / (2j + 1)
    for block j from 0; the first source wins a tie. So the blocks of a shard add up to its size.
    Blocks that a source holds for certain are not compared: with as many blocks fewer or more as
    there are sources, its rounded share is a lower or upper bound of what it wins.
    """
    whole = targets.agg(F.sum("target").alias("words"), F.count("*").alias("sources")).first()
    words = F.lit(whole.words or 1.0)
    blocks = F.round(words * (F.col("shard") + 1) / (shards * block_words))
    share = lambda all_blocks: F.round(F.col("target") * F.greatest(all_blocks, F.lit(0)) / words).cast("long")
    bounds = targets.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")).select(
        "*", blocks.alias("blocks"), share(blocks - whole.sources).alias("sure"), share(blocks + whole.sources).alias("most")
    )
    offers = bounds.select("*", F.explode(F.sequence("sure", "most")).alias("j"))
    shard = Window.partitionBy("shard")
    rank = F.row_number().over(shard.orderBy(F.desc(F.col("target") / (2 * F.col("j") + 1)), F.asc_nulls_last("source")))
    open_blocks = F.col("blocks") - F.sum(F.when(F.col("j") == F.col("sure"), F.col("sure"))).over(shard)
    source = ["source", "source_size", "target"]
    won = offers.select("*", (rank <= open_blocks).alias("wins")).groupBy(*source, "shard").agg((F.first("sure") + F.count_if("wins")).alias("upto"))
    return won.groupBy(*source).agg(F.array_sort(F.collect_list(F.struct("shard", "upto")))["upto"].alias("upto"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 8,
    shards: int = 64,
    seed: int = 1,
) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Returns doc_id, size (words of the text; null has none), source_size, target (of its
    source), taken (words in the mix, repeats counted), first_shard (null if nothing is taken).
    A source's words come within about a block of its target, and no document is taken more than
    ``most`` times, rounded up. Every row gives one row; rows that repeat an id count as
    documents of their own. Reruns agree. Other columns are ignored.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_column).cast("string"))
    sized = staged(
        docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(text_column).alias("size"), key.alias("key")),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most)

    # the place of a document in its source: words of earlier stretches of keys, then of earlier keys
    placed = sized.withColumn("stretch", F.pmod(F.shiftright("key", 32), F.lit(STRETCHES)))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source", "stretch").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("stretch").alias("in"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("source", "stretch").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.withColumn("end", F.sum("size").over(within))
    spread = ends.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("in")))
    first = F.col("start") + F.col("end") - F.col("size")

    # a source's blocks follow each other through its words, and from the end through the start again
    quota = F.least(F.element_at("upto", -1) * block_words, F.floor(F.col("source_size") * most)).cast("long")
    size = F.greatest("source_size", F.lit(1))
    plan = shard_quotas(targets, block_words, shards).select(
        F.col("source").alias("from"),
        "upto",
        "source_size",
        "target",
        F.floor(quota / size).alias("rounds"),
        F.pmod(quota, size).alias("rest"),
    )
    both = spread.join(plan, F.col("source").eqNullSafe(F.col("from")))
    once_more = F.greatest(F.least(F.col("first") + F.col("size"), F.col("rest")) - F.col("first"), F.lit(0))
    shard = F.size(F.filter("upto", lambda held: held <= F.floor(F.col("first") / block_words)))
    return (
        both.withColumn("first", first)
        .withColumn("taken", (F.col("rounds") * F.col("size") + once_more).cast("long"))
        .select("doc_id", "size", "source_size", "target", "taken", F.when(F.col("taken") > 0, shard).alias("first_shard"))
    )

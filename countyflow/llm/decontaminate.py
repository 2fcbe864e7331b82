"""Benchmark items found in documents by SimHash, with built-in functions only.

Windows as long as an item are laid wherever shared shingles line up with it. Their SimHash
is looked up in an index of the items of that length by blocks of bits: two prints within the
radius differ by three bits at most in some block, and the index holds each block with up to
three bits changed. The exact weighted similarity of the shingles decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyflow.llm.staging import staged, with_ids
from countyflow.tables import bounded_broadcast

SHINGLE = 5
# Of near copies with a similarity of 0.8 or more, 0.02 % are further apart.
RADIUS = 19
BITS_OFF = 3


def words_of(text: str) -> Column:
    """Lower-case words; null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def shingle_codes(words: str) -> Column:
    """A hash for the five words from each position on; none for fewer words."""
    w = F.col(words)
    code = lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(SHINGLE)])
    return F.when(F.size(w) >= SHINGLE, F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), code)).otherwise(F.array().cast("array<bigint>"))


def weighted_shingles(words: Column) -> Column:
    """Distinct shingles with their letters as weight: long words are rare ones."""
    part = lambda i: F.slice(words, i, SHINGLE)
    shingle = lambda i: F.struct(F.xxhash64(part(i)).alias("code"), F.length(F.array_join(part(i), "")).alias("weight"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE + 1), shingle))


def total(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda sum_, s: sum_ + s["weight"])


def simhash(shingles: Column) -> Column:
    """64 bits, each the sign of the weights of shingles that have it less those that don't."""

    def bit(i: Column) -> Column:
        has = lambda s: F.getbit(s["code"], i).cast("int") * 2 - 1
        return F.aggregate(shingles, F.lit(0), lambda sum_, s: sum_ + s["weight"] * has(s)) > 0

    one = F.lit(1).cast("long")
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda x, i: x.bitwiseOR(F.when(bit(i), F.call_function("shiftleft", one, i)).otherwise(F.lit(0).cast("long"))))


def signed(bits: int) -> int:
    """64 bits as a signed number."""
    return bits - (1 << 64) if bits >> 63 else bits


def bit_blocks(radius: int) -> list[list[int]]:
    """64 bits in so few blocks that prints within ``radius`` differ by ``BITS_OFF`` bits at most in one."""
    count = radius // (BITS_OFF + 1) + 1
    return [[1 << i for i in range(64 * b // count, 64 * (b + 1) // count)] for b in range(count)]


def changes(block: list[int]) -> list[int]:
    """Masks that change up to ``BITS_OFF`` bits of a block."""
    return [signed(sum(bits)) for n in range(BITS_OFF + 1) for bits in combinations(block, n)]


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    similarity: float = 0.8,
    radius: int = RADIUS,
) -> DataFrame:
    """Documents that hold an item of a benchmark, whole or nearly so.

    Returns doc_id, item_id, similarity, first_word, n_words: the best window for each pair of
    document and item, where the weights of shared five-word shingles are at least
    ``similarity`` of those of both together. Case and white space don't matter. Clean documents
    give no row. Texts and items that are null or have fewer than five words match nothing; rows
    that repeat an id are read as one document. Other columns are ignored.
    """
    own = items.select(F.col(item_column).alias("item_id"), words_of(item_text_column).alias("item_words"))
    own = own.where(F.size("item_words") >= SHINGLE).distinct()
    known = staged(
        own.withColumn("codes", shingle_codes("item_words"))
        .withColumn("length", F.size("item_words"))
        .withColumn("item_shingles", weighted_shingles(F.col("item_words")))
        .withColumn("item_print", simhash(F.col("item_shingles"))),
        "benchmark-items",
    )
    words = docs.select(F.col(id_column).alias("doc_id"), words_of(text_column).alias("words"))
    positions = known.select("length", F.posexplode("codes").alias("offset", "code")).distinct()
    hits = words.select("doc_id", F.posexplode(shingle_codes("words")).alias("at", "code")).join(bounded_broadcast(positions), "code")
    # up to a fifth of the shingles may differ, and an edit inside costs at least four
    shingles = F.col("length") - SHINGLE + 1
    enough = shingles * similarity / (shingles * (1 - similarity) / 4 + 1)
    starts = hits.groupBy("doc_id", (F.col("at") - F.col("offset")).alias("start"), "length").agg(F.count("*").alias("shared")).where(F.col("shared") >= F.floor(enough))
    places = staged(
        starts.groupBy("doc_id").agg(F.collect_set(F.struct(F.greatest("start", F.lit(0)).alias("start"), "length")).alias("places")),
        "benchmark-places",
    )
    laid = lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"), F.slice("words", p["start"] + 1, p["length"]).alias("window"))
    windows = (
        with_ids(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), "doc_id", places.select("doc_id"))
        .join(places, "doc_id")
        .select("doc_id", "places", words_of("text").alias("words"))
        .select("doc_id", F.inline(F.transform("places", laid)))
        .where(F.size("window") >= SHINGLE)
        .withColumn("shingles", weighted_shingles(F.col("window")))
        .withColumn("print", simhash(F.col("shingles")))
    )
    fingerprints = staged(windows.select("doc_id", "start", "length", F.size("window").alias("n_words"), "shingles", "print"), "benchmark-windows")

    blocks = bit_blocks(radius)
    masks = [F.lit(signed(sum(block))) for block in blocks]
    in_blocks = lambda x: F.array(*[F.col(x).bitwiseAND(mask) for mask in masks])
    index = (
        known.select("item_id", "item_print", "length", in_blocks("item_print").alias("own"), F.posexplode(F.array(*[F.lit(changes(b)) for b in blocks])).alias("block", "changes"))
        .select("item_id", "item_print", "length", "block", F.get("own", F.col("block")).alias("bits"), F.explode("changes").alias("change"))
        .withColumn("bits", F.col("bits").bitwiseXOR(F.col("change")))
        .drop("change")
    )
    differ = F.col("print").bitwiseXOR(F.col("item_print"))
    first_near = F.coalesce(*[F.when(F.bit_count(differ.bitwiseAND(mask)) <= BITS_OFF, F.lit(i)) for i, mask in enumerate(masks)])
    candidates = (
        fingerprints.select("doc_id", "start", "length", "print", F.posexplode(in_blocks("print")).alias("block", "bits"))
        .join(bounded_broadcast(index), ["length", "block", "bits"])
        .where((F.bit_count(differ) <= radius) & (F.col("block") == first_near))
        .select("doc_id", "start", "length", "item_id")
    )
    near = candidates.join(fingerprints.drop("print"), ["doc_id", "start", "length"]).join(known.select("item_id", "item_shingles"), "item_id")
    shared = total(F.array_intersect("shingles", "item_shingles"))
    alike = shared / (total(F.col("shingles")) + total(F.col("item_shingles")) - shared)
    found = near.select("doc_id", "item_id", alike.alias("similarity"), F.col("start").alias("first_word"), F.col("n_words")).where(F.col("similarity") >= similarity)
    best = F.max_by(F.struct("similarity", "first_word", "n_words"), F.struct("similarity", -F.col("first_word"), "n_words"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")

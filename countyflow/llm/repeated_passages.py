"""Passages that repeat across documents, by a sparse suffix array.

Only suffixes that begin at minimisers are kept: of every 31 neighbouring 20-word stretches,
the one with the least hash. A passage of 50 words holds such a place, with 15 more words of
the passage before or behind it. A window of 50 words can lie over these 35 words in 16 ways.
For each way, suffixes that share the 35 words are sorted by the other 15, so that those with
an equal window become neighbours. A suffix found in very many places isn't sorted in one
task: there, the 50-word windows around it are counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyflow.llm.staging import join_counted, staged, with_ids
from countyflow.llm.word_codes import WordCoder, Words, runs_of

STRETCH, NEAR = 20, 31
SIDE = 15
SHARED = STRETCH + SIDE
LEAST = 50
CROWD = 20_000
TASK_PLACES = 500_000
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def least_in_reach(values: np.ndarray, width: int, least=np.minimum) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size, now = 1, values
    while size * 2 <= width:
        now = least(now[:-size], now[size:])
        size *= 2
    n = len(values) - width + 1
    return least(now[:n], now[width - size : width - size + n])


def minimisers(words: Words) -> np.ndarray:
    """Places of kept suffixes: the least stretch of every ``NEAR`` in one text."""
    if len(words.codes) < LEAST:
        return np.zeros(0, np.int64)
    stretches = runs_of(words.codes, STRETCH) >> np.uint64(1)
    lows = least_in_reach(stretches, NEAR) + np.uint64(1)  # 0 is left for windows that leave their text
    left = np.repeat(words.at[1:], words.counts)[: len(lows)] - np.arange(len(lows))
    lows[left < LEAST] = 0
    edge = np.zeros(NEAR - 1, np.uint64)
    return np.flatnonzero(least_in_reach(np.concatenate([edge, lows, edge]), NEAR, np.maximum) == stretches + np.uint64(1))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", crowd: int = CROWD) -> DataFrame:
    """Passages of 50 words or more that stand in more than one place.

    Returns doc_id, first_word, last_word (from 0), n_words, other_id (a document with the
    passage, maybe the same) for every such place; overlapping ones are joined. Words are
    compared after lower-casing A-Z. Texts that are null or shorter than 50 words give no row,
    nor do clean ones. Rows that repeat an id count as documents of their own if their texts
    differ in place, and as one document if not. Other columns are ignored. Suffixes in more
    than ``crowd`` places are matched by counting windows, which finds the same words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder()
        for batch in batches:
            for words in coder.words(batch["text"]):
                at = minimisers(words)
                row = np.searchsorted(words.at, at, "right") - 1
                codes = runs_of(words.codes, SHARED)
                starts = []
                for shift in (0, -SIDE):
                    start = at + shift
                    fits = (start >= words.at[row]) & (start + SHARED <= words.at[row + 1])
                    starts.append(np.stack([row[fits], start[fits]]))
                row, start = np.unique(np.concatenate(starts, axis=1), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row + words.first_row)), pa.array((start - words.at[row]).astype(np.int32)), pa.array(codes[start].view(np.int64))],
                    ["id", "start", "code"],
                )

    suffixes = staged(texts.mapInArrow(keep, f"id {kind}, start int, code long"), "suffixes")
    repeated = staged(suffixes.groupBy("code").agg(F.count("*").alias("n")).where("n > 1"), "repeated-codes")
    places = join_counted(suffixes, repeated, "code", ["id", "start"], crowd)

    def texts_with(found: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Texts with the places found in them, and the places alone."""
        wanted = staged(found.groupBy("id").agg(F.collect_set("start").alias("places")), "repeated-suffixes")
        return with_ids(texts, "id", wanted.select("id")).join(wanted, "id").select("id", "text", "places"), wanted

    def places_in(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The text of each place, and the place among all words of the step."""
        own = batch["places"].slice(words.first_row, len(words.at) - 1)
        row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
        return row, own.flatten().to_numpy(zero_copy_only=False) + words.at[row]

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder()
        for batch in batches:
            for words in coder.words(batch["text"]):
                row, start = places_in(batch, words)
                codes = runs_of(words.codes, SHARED)
                small = (words.codes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
                small = np.concatenate([np.zeros(SIDE, np.uint32), small, np.zeros(SIDE, np.uint32)])
                step = np.arange(SIDE)
                before, behind = start[:, None] - 1 - step, start[:, None] + SHARED + step
                left = np.where(before >= words.at[row][:, None], small[before + SIDE], 0).astype(np.uint32)
                right = np.where(behind < words.at[row + 1][:, None], small[np.minimum(behind + SIDE, len(small) - 1)], 0).astype(np.uint32)
                binary = lambda x: pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * SIDE), len(x), [None, pa.py_buffer(np.ascontiguousarray(x))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(codes[start].view(np.int64)),
                        batch["id"].take(pa.array(row + words.first_row)),
                        pa.array((start - words.at[row]).astype(np.int32)),
                        binary(left),
                        binary(right),
                    ],
                    ["code", "id", "start", "left", "right"],
                )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder()
        for batch in batches:
            for words in coder.words(batch["text"]):
                row, start = places_in(batch, words)
                first = (start[:, None] - np.arange(LEAST - SHARED + 1)).ravel()
                row = np.repeat(row, LEAST - SHARED + 1)
                fits = (first >= words.at[row]) & (first + LEAST <= words.at[row + 1])
                row, first = np.unique(np.stack([row[fits], first[fits]]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array(row + words.first_row)),
                        pa.array((first - words.at[row]).astype(np.int32)),
                        pa.array(runs_of(words.codes, LEAST)[first].view(np.int64)),
                    ],
                    ["id", "first", "code"],
                )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        code, start = table["code"].to_numpy(), table["start"].to_numpy()
        ids = table["id"].combine_chunks()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        left, right = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32).reshape(-1, SIDE).T.astype(np.uint64) for c in ("left", "right"))
        n = len(code)
        none, behind = np.zeros(n, np.uint64), np.zeros((SIDE + 1, n), np.uint64)
        for i in range(SIDE):
            behind[i + 1] = behind[i] * MIX[0] + right[i]
        before = none
        least, most, other = np.full(n, SIDE + 1), np.full(n, -1), np.zeros(n, np.int64)
        for i in range(SIDE + 1):  # words of the window before the suffix
            before = before * MIX[0] + left[i - 1] if i else none
            fits = np.flatnonzero((left[i - 1] != 0 if i else True) & (right[SIDE - i - 1] != 0 if i < SIDE else np.ones(n, bool)))
            window = (code.view(np.uint64) * MIX[1] + before * MIX[2] + behind[SIDE - i])[fits]
            order = np.argsort(window, kind="stable")
            a, b = fits[order[:-1]], fits[order[1:]]
            same = window[order[:-1]] == window[order[1:]]
            a, b = a[same], b[same]
            for x, y in ((a, b), (b, a)):
                least[x], most[x], other[x] = np.minimum(least[x], i), i, y
        long = np.flatnonzero(most >= 0)
        return pa.table(
            {
                "id": ids.take(pa.array(long)),
                "first": pa.array((start - most)[long].astype(np.int32)),
                "last": pa.array((start - least + LEAST - 1)[long].astype(np.int32)),
                "other": ids.take(pa.array(other[long])),
            }
        )

    around, sorted_places = texts_with(places.where(F.col("n") <= crowd))
    n_places = sorted_places.agg(F.sum(F.size("places"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_places // TASK_PLACES)
    neighbours = (
        around.mapInArrow(look_around, f"code long, id {kind}, start int, left binary, right binary")
        .withColumn("task", F.pmod(F.xxhash64("code"), F.lit(tasks)))
        .groupBy("task")
        .applyInArrow(lambda table: compare(table.drop_columns(["task"])), f"id {kind}, first int, last int, other {kind}")
    )
    crowded, _ = texts_with(places.where(F.col("n") > crowd))
    counted = staged(crowded.mapInArrow(windows, f"id {kind}, first int, code long"), "crowded-windows")
    several = counted.groupBy("code").agg(F.count("*").alias("n"), F.min("id").alias("least"), F.max("id").alias("most")).where("n > 1")
    in_crowds = join_counted(counted, staged(several, "repeated-windows"), "code", ["id", "first"], crowd).select(
        "id", "first", (F.col("first") + LEAST - 1).alias("last"), F.when(F.col("least") == F.col("id"), F.col("most")).otherwise(F.col("least")).alias("other")
    )
    spans = neighbours.unionByName(in_crowds)
    in_text = Window.partitionBy("id").orderBy("first", "last")
    gap = F.col("first") > F.coalesce(F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(-1))
    joined = spans.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(in_text))
    return (
        joined.groupBy("id", "run")
        .agg(F.min("first").alias("first_word"), F.max("last").alias("last_word"), F.min("other").alias("other_id"))
        .select(F.col("id").alias("doc_id"), "first_word", "last_word", (F.col("last_word") - F.col("first_word") + 1).alias("n_words"), "other_id")
    )

"""Exact duplicates by an exchange of compressed fingerprints.

Partitions send their sorted fingerprints, Golomb coded, to the owner of each fingerprint
range. Owners answer with bitmaps of those that other partitions hold too. Only the texts
of such suspects are shuffled, and grouped by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countyflow.llm import golomb
from countyflow.llm.staging import staged, with_ids

BITS = 48
PACKET_ROWS = 1_000_000


def fingerprints(shas: np.ndarray) -> np.ndarray:
    """The first 48 bits of each row of SHA-256 bytes."""
    out = np.zeros(len(shas), np.uint64)
    for i in range(BITS // 8):
        out = out << np.uint64(8) | shas[:, i].astype(np.uint64)
    return out


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row, which document with the same text stays.

    Texts are equal when they are identical after each run of ASCII white space is replaced
    by one space; null counts as the empty text. Returns doc_id, keep_id (the smallest id of
    the group), group_size (its rows), kept, text_sha256. Every input row gives one row:
    repeated rows of the id that stays are all marked kept. A null id is never the smallest
    unless all ids of the group are null. Other columns are ignored; an empty table gives none.
    """
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    normal = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")
    id_type = docs.schema[id_column].dataType
    packet_type = T.StructType(
        [
            T.StructField("packet", T.LongType()),
            T.StructField("owner", T.IntegerType()),
            T.StructField("hashes", T.BinaryType()),
            T.StructField("ids", T.ArrayType(id_type)),
            T.StructField("shas", T.BinaryType()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, waiting, rows, sent = TaskContext.get().partitionId(), [], 0, 0

        def packets() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting).combine_chunks()
            shas = np.frombuffer(b"".join(table["sha"].to_pylist()), np.uint8).reshape(-1, 32)
            marks = fingerprints(shas)
            order = np.argsort(marks, kind="stable")
            owner = (marks[order] >> np.uint64(16)) * np.uint64(owners) >> np.uint64(BITS - 16)
            cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1), len(order)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                own = order[a:b]
                row = {
                    "packet": [task << 32 | sent],
                    "owner": [int(owner[a])],
                    "hashes": [golomb.encode(np.unique(marks[own]))],
                    "ids": [table["id"].take(pa.array(own)).to_pylist()],
                    "shas": [shas[own].tobytes()],
                }
                yield pa.RecordBatch.from_pydict(row, schema=arrow_type)

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                rows += batch.num_rows
            if rows >= PACKET_ROWS:
                yield from packets()
                waiting, rows, sent = [], 0, sent + 1
        if rows:
            yield from packets()

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_type = to_arrow_schema(packet_type)
    hashed = docs.select(F.col(id_column).alias("id"), F.unhex(F.sha2(normal, 256)).alias("sha"))
    packets = staged(hashed.mapInArrow(pack, packet_type), "copy-packets")

    def answer(table: pa.Table) -> pa.Table:
        sent = [golomb.decode(x) for x in table["hashes"].to_pylist()]
        values, counts = np.unique(np.concatenate(sent), return_counts=True)
        shared = values[counts > 1]
        bitmaps = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in sent]
        return pa.table({"packet": table["packet"], "owner": table["owner"], "bitmap": pa.array(bitmaps, pa.binary())})

    answers = (
        packets.select("packet", "owner", "hashes")
        .groupBy("owner")
        .applyInArrow(answer, "packet long, owner int, bitmap binary")
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, joined, bitmap in zip(batch["ids"], batch["shas"].to_pylist(), batch["bitmap"].to_pylist(), strict=True):
                shas = np.frombuffer(joined, np.uint8).reshape(-1, 32)
                _, place, counts = np.unique(fingerprints(shas), return_inverse=True, return_counts=True)
                shared = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(counts)).astype(bool)
                sha = pa.array([row.tobytes() for row in shas], pa.binary())
                yield pa.RecordBatch.from_arrays([ids.values, sha, pa.array((shared | (counts > 1))[place])], ["id", "sha", "suspect"])

    row_type = T.StructType([T.StructField("id", id_type), T.StructField("sha", T.BinaryType()), T.StructField("suspect", T.BooleanType())])
    told = packets.select("packet", "owner", "ids", "shas").join(answers, ["packet", "owner"])
    rows = staged(told.select("ids", "shas", "bitmap").mapInArrow(unpack, row_type), "copy-suspects")

    suspects = rows.where("suspect").select(F.col("id").alias("suspect_id")).distinct()
    texts = with_ids(docs.select(F.col(id_column).alias("id"), text.alias("text")), "id", suspects).join(
        suspects, F.col("id").eqNullSafe(F.col("suspect_id")), "left_semi"
    )
    groups = (
        texts.select("id", F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ").alias("normal"))
        .groupBy("normal")
        .agg(F.min("id").alias("keep"), F.count("*").alias("size"))
        .where("size > 1")
        .select(F.unhex(F.sha2("normal", 256)).alias("sha"), "keep", "size")
    )
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return rows.join(groups, "sha", "left").select(
        F.col("id").alias("doc_id"),
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )

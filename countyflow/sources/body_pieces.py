"""Response bodies stored as shared pieces.

Successive downloads of a page are nearly equal. A body is cut where its own bytes say so, so an
edit changes the pieces around it and no others, and each URL keeps a piece once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..streaming.sinks import folder_exists
from .payloads import accepted, one_copy

WINDOW = 32
DIVISOR = 251
STEP_BYTES = 1 << 22


def cut_body(body: bytes, window: int = WINDOW, divisor: int = DIVISOR) -> list[bytes]:
    """The pieces of a body, cut after each byte at which the last ``window`` bytes, read as one
    number with the first byte highest, are a multiple of ``divisor``."""
    ends = []
    if len(body) >= window:
        weights = [pow(256, place, divisor) for place in range(window)]
        rests = np.convolve(np.frombuffer(body, np.uint8).astype(np.int64), weights, "valid") % divisor
        ends = (np.flatnonzero(rests == 0) + window).tolist()
    starts = [0, *ends]
    return [body[a:b] for a, b in zip(starts, [*ends, len(body)]) if a < b]


def cut_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches whose last column, the bodies, is replaced by lists of their pieces. A few megabytes
    are cut and handed on at a time, so memory doesn't follow the size of a batch."""
    for batch in batches:
        lists, size = [], 0
        for row, body in enumerate(batch.columns[-1], 1):
            lists.append(cut_body(body.as_py()))
            size += sum(map(len, lists[-1]))
            if size >= STEP_BYTES or row == len(batch):
                others = [column.slice(row - len(lists), len(lists)) for column in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*others, pa.array(lists, pa.list_(pa.binary()))], [*batch.schema.names[:-1], "pieces"])
                lists, size = [], 0


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = f"{root}/{name}"
    return spark.read.parquet(path) if folder_exists(spark, path) else None


def store_bodies(fetch_log: DataFrame, root: str) -> None:
    """Add the accepted bodies of ``fetch_log`` to the pieces kept under ``root``.

    ``pieces`` holds url, digest and piece; ``bodies`` holds for each fetch its url, length, digest
    and the digests of its pieces in order. Fetches and pieces that are there already aren't
    stored again, so a stopped run can be repeated.
    """
    spark = fetch_log.sparkSession
    known, kept = _stored(spark, root, "bodies"), _stored(spark, root, "pieces")
    new = accepted(fetch_log).select("fetch_id", "url", "body")
    if known is not None:
        new = new.join(known.select("fetch_id"), "fetch_id", "left_anti")
    measured = one_copy(new).select("fetch_id", "url", F.octet_length("body").cast("long").alias("bytes"), F.sha2("body", 256).alias("digest"), "body")
    cut = measured.mapInArrow(cut_bodies, T.StructType([*measured.schema.fields[:-1], T.StructField("pieces", T.ArrayType(T.BinaryType()))]))
    pieces = cut.select("url", F.explode("pieces").alias("piece")).select("url", F.sha2("piece", 256).alias("digest"), "piece")
    if kept is not None:
        pieces = pieces.join(kept.select("url", "digest"), ["url", "digest"], "left_anti")
    pieces.dropDuplicates(["url", "digest"]).write.mode("append").parquet(f"{root}/pieces")
    digests = F.transform("pieces", lambda p: F.sha2(p, 256))
    cut.withColumn("pieces", digests).write.mode("append").parquet(f"{root}/bodies")


def rebuilt_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Every stored body put together from its pieces: fetch_id, url, body."""
    bodies = spark.read.parquet(f"{root}/bodies")
    places = bodies.select("fetch_id", "url", F.posexplode("pieces").alias("place", "digest"))
    found = places.join(spark.read.parquet(f"{root}/pieces"), ["url", "digest"])
    whole = found.groupBy("fetch_id").agg(F.expr("listagg(piece) WITHIN GROUP (ORDER BY place)").alias("body"))
    return bodies.select("fetch_id", "url").join(whole, "fetch_id", "left").withColumn("body", F.coalesce("body", F.lit(b"")))


def space_saved(spark: SparkSession, root: str) -> DataFrame:
    """For each URL, its bodies' number and length, and the pieces that they have and store."""
    per_url = spark.read.parquet(f"{root}/bodies").groupBy("url").agg(
        F.count("*").alias("fetches"), F.sum("bytes").alias("raw_bytes"), F.sum(F.size("pieces")).cast("long").alias("pieces")
    )
    stored = spark.read.parquet(f"{root}/pieces").groupBy("url").agg(
        F.count("*").alias("stored_pieces"), F.sum(F.octet_length("piece")).cast("long").alias("stored_bytes")
    )
    return per_url.join(stored, "url", "left").fillna(0, ["stored_pieces", "stored_bytes"])

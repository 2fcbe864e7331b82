"""Folders of downloaded response bodies, read as a table or as a stream.

A download is two files of one name: ``<name>.json`` holds fetch_id, source, url, status,
fetched_at, content_type and body_bytes, and ``<name>.body`` the bytes as they came. A download
without a body has null body_bytes and no second file; an empty body needs none either, since
Spark skips empty files. Either file may come first; each appears whole, as Spark's file streams
expect (write it under a name that starts with ``_``, then rename it). Folders may be nested.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..streaming.sinks import append_parquet, await_caught_up

HEADERS = "fetch_id bigint, source string, url string, status int, fetched_at string, content_type string, body_bytes bigint"
HALVES = "header string, body binary"
FILE = "path string, modificationTime timestamp, length long, content binary"
FILES_A_BATCH = 10_000
LOOK_UPS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LOOK_UP_TASKS = 64


def _files(reader, folder: str) -> DataFrame:
    """Each file with the name that it shares with its other half."""
    files = reader.format("binaryFile").schema(FILE).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{json,body}").load(folder)
    return files.select(F.regexp_replace("path", r"\.[a-z]+\z", "").alias("name"), F.endswith("path", F.lit(".json")).alias("is_header"), "content")


def _fetch(header: Column, body: Column) -> list[Column]:
    """The columns of a landed fetch."""
    return [
        *[header[c].alias(c) for c in ("fetch_id", "source", "url", "status")],
        header["fetched_at"].cast("timestamp").alias("fetched_at"),
        header["content_type"].alias("content_type"),
        F.when(header["body_bytes"] == 0, F.lit(b"")).otherwise(body).alias("body"),
    ]


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """The complete downloads of a folder, with the columns of the fetch log."""
    files = _files(spark.read, folder)
    headers = files.where("is_header").select("name", F.from_json(F.col("content").cast("string"), HEADERS).alias("header"))
    bodies = files.where("NOT is_header").select("name", F.col("content").alias("body"))
    # an inner join, so that Spark may send the small headers to the bodies
    whole = bodies.join(headers.where("header.body_bytes > 0"), "name").select(*_fetch(F.col("header"), F.col("body")))
    bare = headers.where("coalesce(header.body_bytes, 0) = 0").select(*_fetch(F.col("header"), F.lit(None).cast("binary")))
    return whole.unionByName(bare)


def _make_joined_halves():
    def joined_halves(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        import json

        header, body = state.get if state.exists else (None, None)
        for batch in batches:
            for is_header, content in zip(batch["is_header"], batch["content"]):
                header, body = (bytes(content).decode("utf-8"), body) if is_header else (header, bytes(content))
        if header is None or (body is None and json.loads(header).get("body_bytes")):
            state.update((header, body))
            return
        if state.exists:
            state.remove()
        yield pd.DataFrame({"header": [header], "body": [body]})

    return joined_halves


def stream_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """The downloads of a folder as a stream, each once both of its files are there.

    The state holds only files whose other half is still missing.
    """
    files = _files(spark.readStream.option("maxFilesPerTrigger", FILES_A_BATCH), folder)
    pairs = files.groupBy("name").applyInPandasWithState(_make_joined_halves(), HALVES, HALVES, "append", GroupStateTimeout.NoTimeout)
    parsed = pairs.select(F.from_json("header", HEADERS).alias("header"), "body")
    return parsed.select(*_fetch(F.col("header"), F.col("body")))


def land_payload_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Append the downloads that came since the last run to the table ``<root>/fetches``, and
    return the table."""
    stream = stream_payload_files(spark, folder)
    # Spark looks up the files of each batch again, every one in a task of its own unless told otherwise
    usual = spark.conf.get(LOOK_UPS)
    spark.conf.set(LOOK_UPS, LOOK_UP_TASKS)
    try:
        await_caught_up(append_parquet(stream, f"{root}/fetches", f"{root}/_checkpoint"))
    finally:
        spark.conf.set(LOOK_UPS, usual)
    return spark.read.schema(stream.schema).parquet(f"{root}/fetches")

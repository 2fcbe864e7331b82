"""Alerts for stretches of message offsets that stay without usable measures.

The state is a small table of spans: runs of neighbouring offsets at which messages were all
accepted, or all rejected. It grows with the gaps between them, not with the messages. Every
micro-batch reads the spans of the one before and writes its own, so a batch that is repeated
after a stop gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.messages import landed_message_stream, parsed
from .sinks import await_caught_up, folder_exists

# Offsets that one task orders.
OFFSET_BLOCK = 1_000_000
LOG = ["topic", "partition"]
GAP = [*LOG, "first_offset", "last_offset"]
ALERT_SCHEMA = "topic string, partition int, first_offset bigint, last_offset bigint, noticed_at timestamp, absent bigint"


def joined_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Spans that touch or overlap as one, within each kind and ``keys``.

    ``low_at`` is the time of the message at offset ``low``, ``newest`` the latest time of all.
    """
    kind = Window.partitionBy(*LOG, "accepted", *keys).orderBy("low", "high")
    before = F.max("high").over(kind.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("_starts", F.coalesce(F.col("low") > before + 1, F.lit(True)).cast("int"))
    return starts.withColumn("_span", F.sum("_starts").over(kind)).groupBy(*LOG, "accepted", *keys, "_span").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.min_by("low_at", "low").alias("low_at"), F.max("newest").alias("newest")
    ).drop("_span")


def message_spans(messages: DataFrame) -> DataFrame:
    """The spans of a batch of messages, first found within blocks of offsets."""
    accepted = parsed(messages).select(*LOG, "offset", "timestamp", F.col("reason").isNull().alias("accepted"))
    single = accepted.select(
        *LOG, "accepted", F.col("offset").alias("low"), F.col("offset").alias("high"), F.col("timestamp").alias("low_at"), F.col("timestamp").alias("newest")
    )
    return joined_spans(single.withColumn("_block", F.floor(F.col("low") / OFFSET_BLOCK)), "_block").drop("_block")


def open_alerts(spans: DataFrame, patience: str = "1 hour") -> DataFrame:
    """Gaps between accepted spans that were noticed more than ``patience`` before the newest
    message of their partition; ``absent`` counts their offsets without any message."""
    log = Window.partitionBy(*LOG)
    order = log.orderBy("low")
    # a rejected span lies in the gap behind the accepted span before it
    numbered = spans.withColumn("_gap", F.count_if("accepted").over(order))
    gaps = numbered.groupBy(*LOG, "_gap").agg(
        F.max(F.when(F.col("accepted"), F.struct("low", "high", "low_at", "newest"))).alias("span"),
        F.coalesce(F.sum(F.when(~F.col("accepted"), F.col("high") - F.col("low") + 1)), F.lit(0)).alias("rejected"),
    ).where("_gap > 0")
    by_gap = log.orderBy("_gap")
    following = F.lead("span").over(by_gap)
    found = gaps.select(
        *LOG,
        (F.col("span.high") + 1).alias("first_offset"),
        (following["low"] - 1).alias("last_offset"),
        F.greatest(F.max("span.newest").over(by_gap), following["low_at"]).alias("noticed_at"),
        "rejected",
        F.max("span.newest").over(log).alias("_newest"),
    )
    late = F.col("_newest") > F.col("noticed_at") + F.expr(f"interval {patience}")
    return found.where(F.col("last_offset").isNotNull() & late).select(*GAP, "noticed_at", (F.col("last_offset") - F.col("first_offset") + 1 - F.col("rejected")).alias("absent"))


def alert_batch(batch: DataFrame, batch_id: int, out_root: str, patience: str) -> None:
    """Update the spans with a batch; write which gaps are open now, and which opened or closed."""
    spark = batch.sparkSession
    path = lambda table, number: f"{out_root}/{table}/batch={number}"
    spans = message_spans(batch)
    before = spark.createDataFrame([], ALERT_SCHEMA)
    if folder_exists(spark, path("spans", batch_id - 1)):
        spans = spans.unionByName(spark.read.parquet(path("spans", batch_id - 1)))
        before = spark.read.schema(ALERT_SCHEMA).parquet(path("open", batch_id - 1))
    joined_spans(spans).write.mode("overwrite").parquet(path("spans", batch_id))
    open_alerts(spark.read.parquet(path("spans", batch_id)), patience).write.mode("overwrite").parquet(path("open", batch_id))
    now = spark.read.schema(ALERT_SCHEMA).parquet(path("open", batch_id))
    opened = now.join(before, GAP, "left_anti").withColumn("event", F.lit("opened"))
    closed = before.join(now, GAP, "left_anti").withColumn("event", F.lit("closed"))
    opened.unionByName(closed).write.mode("overwrite").parquet(path("alerts", batch_id))


def alert_on_gaps(stream: DataFrame, out_root: str, patience: str = "1 hour", once: bool = True) -> None:
    """Write to ``<out_root>/alerts`` each gap once when it opens and once when it closes, and
    to ``<out_root>/open`` the gaps open after each batch."""
    writer = stream.writeStream.option("checkpointLocation", f"{out_root}/_chk/gaps").foreachBatch(
        lambda df, batch_id: alert_batch(df, batch_id, out_root, patience)
    )
    await_caught_up((writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")).start())


def read_open_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """The gaps that are open after the last batch."""
    if not folder_exists(spark, f"{out_root}/open"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    batches = spark.read.schema(f"{ALERT_SCHEMA}, batch bigint").parquet(f"{out_root}/open")
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_root}/open")
    names = [s.getPath().getName() for s in fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(fs_path)]
    last = max(int(name.removeprefix("batch=")) for name in names if name.startswith("batch="))
    return batches.where(F.col("batch") == last).drop("batch")


def message_gap_alerts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stretches of offsets without accepted messages for over an hour, at the end of the log."""
    out_root = out_root or new_run_dir(spark, "message-gaps")
    alert_on_gaps(landed_message_stream(spark, data_dir), out_root)
    return read_open_alerts(spark, out_root)

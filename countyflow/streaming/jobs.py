"""Streaming jobs over the county message log.

Every job reads the log as a stream, drops landed copies of a message (equal topic,
partition and offset), however late either arrives, and runs until it has caught up
(``availableNow``). Aggregates and enrichment read the rows that landed. Checkpoints live in the shared folder, so a
restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import utc_date
from ..operators.enrich import latest_lookup, state_dimension
from ..operators.ordering import DAY_US, with_previous
from ..plans.county_reports import compare_survey_and_stream
from ..session import new_run_dir
from ..sources.messages import MESSAGE_KEY, accepted_messages, landed_message_stream, read_messages, rejected_messages
from ..tables import bounded_broadcast, read_table
from .sinks import append_parquet, await_caught_up, folder_exists, read_keyed_table, upsert_stream


# Offsets that one task orders when looking for gaps.
OFFSET_BLOCK = 1_000_000

SEEN_SCHEMA = "topic string, partition int, offset bigint, us bigint, digest string"


def new_messages(batch: DataFrame, batch_id: int, out_root: str) -> DataFrame:
    """The batch's messages that no earlier batch had, each once.

    ``<out_root>/_offsets`` keeps one bit for each message of every batch, by stretches of 32,768
    offsets of a partition; a batch reads the stretches that its own offsets lie in.
    """
    spark, path, stretch = batch.sparkSession, f"{out_root}/_offsets", ["topic", "partition", "stretch"]
    own = batch.dropDuplicates(MESSAGE_KEY).withColumn("stretch", F.bitmap_bucket_number("offset"))
    place = F.bitmap_bit_position("offset")
    if batch_id and folder_exists(spark, path):
        ends = own.agg(F.min("stretch").alias("low"), F.max("stretch").alias("high")).first()
        earlier = spark.read.parquet(path).where((F.col("batch") < batch_id) & F.col("stretch").between(F.lit(ends.low), F.lit(ends.high)))
        bits = earlier.groupBy(*stretch).agg(F.bitmap_or_agg("bits").alias("bits"))
        byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
        landed = F.getbit(byte, (place % 8).cast("int")) == 1
        own = own.join(bits, stretch, "left").where(~F.coalesce(landed, F.lit(False))).select(*batch.columns, "stretch")
    own.groupBy(*stretch).agg(F.bitmap_construct_agg(place).alias("bits")).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return own.drop("stretch")


# ---------------------------------------------------------------- landing


def _land_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Write one micro-batch's accepted rows and rejects, each replacing its batch folder,
    so a replayed batch leaves exactly one copy of its rows."""
    rows = new_messages(batch, batch_id, out_root).persist()
    try:
        accepted_messages(rows).write.mode("overwrite").parquet(f"{out_root}/county_measures/batch={batch_id}")
        rejected_messages(rows).write.mode("overwrite").parquet(f"{out_root}/county_rejects/batch={batch_id}")
    finally:
        rows.unpersist()


def land_messages(stream: DataFrame, out_root: str, once: bool = True) -> None:
    """Append accepted messages as typed rows to ``<out_root>/county_measures`` and the
    rest, with a reason, to ``<out_root>/county_rejects``.

    One query reads the log and removes copies once; each micro-batch writes both
    tables under its batch id, and the checkpoint records which batches are done.
    """
    writer = (
        stream.writeStream.option("checkpointLocation", f"{out_root}/_chk/landing")
        .foreachBatch(lambda df, bid: _land_batch(df, bid, out_root))
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    await_caught_up(writer.start())


def read_landed(spark: SparkSession, out_root: str, table: str = "county_measures") -> DataFrame:
    """A landed table (``county_measures`` or ``county_rejects``) without its batch column."""
    return spark.read.parquet(f"{out_root}/{table}").drop("batch")


def landed_since(stream: DataFrame, out_root: str) -> DataFrame:
    """Land ``stream`` under ``out_root``, then give the landed measures as a stream.

    Landed rows are free of copies, so jobs that read them keep no message keys in their state,
    and several jobs can share one landing. Landing is over before the rows are read: a batch
    that a failure makes it write again is seen once.
    """
    land_messages(stream, out_root)
    spark = stream.sparkSession
    schema = read_landed(spark, out_root).schema
    return spark.readStream.schema(schema).parquet(f"{out_root}/county_measures").select(*schema.names)


def ingest_stream(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Land the message log as typed rows; returns the landed measures table."""
    out_root = out_root or new_run_dir(spark, "stream-landing")
    land_messages(landed_message_stream(spark, data_dir), out_root)
    return read_landed(spark, out_root)


def audit_landing(log: DataFrame, out_root: str) -> DataFrame:
    """Per partition and day of ``log``: its messages, and how many of them the landed tables
    under ``out_root`` hold.

    Returns topic, partition, day, messages, copies (log rows beyond each message's first),
    accepted, rejected, lost (in neither table) and skipped (offsets missing from the log
    before the day's messages).
    """
    spark = log.sparkSession
    day, absent = utc_date("timestamp").alias("day"), F.lit(None).cast("date").alias("day")
    places = log.select(*MESSAGE_KEY, day, F.lit("log").alias("place"))
    for table in ("county_measures", "county_rejects"):
        places = places.unionByName(read_landed(spark, out_root, table).select(*MESSAGE_KEY, absent, F.lit(table).alias("place")))
    found = places.groupBy(*MESSAGE_KEY).agg(
        F.min("day").alias("day"),
        F.count_if(F.col("place") == "log").alias("seen"),
        F.bool_or(F.col("place") == "county_measures").alias("accepted"),
        F.bool_or(F.col("place") == "county_rejects").alias("rejected"),
    ).where("seen > 0")
    found = with_previous(found, ["topic", "partition"], ["offset"], ["offset"], F.floor(F.col("offset") / OFFSET_BLOCK))
    return found.groupBy("topic", "partition", "day").agg(
        F.count("*").alias("messages"),
        F.sum(F.col("seen") - 1).alias("copies"),
        F.count_if("accepted").alias("accepted"),
        F.count_if("rejected").alias("rejected"),
        F.count_if(~F.col("accepted") & ~F.col("rejected")).alias("lost"),
        F.sum(F.coalesce(F.col("offset") - F.col("prev_offset") - 1, F.lit(0))).alias("skipped"),
    )


def stream_landing_audit(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Land the message log, then compare it with the landed tables to show that no message was lost."""
    out_root = out_root or new_run_dir(spark, "stream-landing")
    ingest_stream(spark, data_dir, out_root)
    return audit_landing(read_messages(spark, data_dir), out_root)


# ---------------------------------------------------------------- keyed results


def _run_upsert(stream: DataFrame, out_root: str, name: str, keys: list[str]) -> None:
    await_caught_up(upsert_stream(stream, out_root, name, keys, f"{out_root}/_chk/{name}"))


def latest_per_county(stream: DataFrame, out_root: str) -> None:
    """Upsert the newest measures of every county code into ``<out_root>/latest``.

    The aggregation state keeps, per code, the message with the greatest (timestamp,
    partition, offset), so a late message never replaces a newer one.
    """
    acc = landed_since(stream, out_root).where(F.col("fips_county").isNotNull())
    fields = ["county_name", "cases_asd", "pop", "prevalence_asd", "prevalence_asd_ci", "map_category"]
    agg = acc.groupBy("fips_county").agg(
        F.max_by(F.struct(*fields, "timestamp", "partition", "offset"), F.struct("timestamp", "partition", "offset")).alias(
            "_m"
        ),
        F.count("*").alias("messages"),
    )
    rows = agg.select("fips_county", *[F.col(f"_m.{c}").alias(c) for c in fields + ["timestamp", "partition", "offset"]], "messages")
    _run_upsert(rows, out_root, "latest", ["fips_county"])


def stream_latest_per_county(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or new_run_dir(spark, "stream-latest")
    latest_per_county(landed_message_stream(spark, data_dir), out_root)
    return read_keyed_table(spark, out_root, "latest")


def survey_stream_comparison(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stored survey prevalence of each county beside its newest streamed measures."""
    latest = stream_latest_per_county(spark, data_dir, out_root)
    return compare_survey_and_stream(read_table(spark, data_dir, "county_docs"), latest)


def daily_category_counts(stream: DataFrame, out_root: str) -> None:
    """Upsert daily counts per map category (by event time) into ``<out_root>/daily``."""
    acc = landed_since(stream, out_root)
    agg = acc.groupBy(F.window("timestamp", "1 day").alias("w"), "map_category").agg(
        F.count("*").alias("messages"),
        F.coalesce(F.sum("cases_asd"), F.lit(0)).cast("bigint").alias("cases_total"),
        F.coalesce(F.sum("pop"), F.lit(0)).cast("bigint").alias("pop_total"),
    )
    rows = agg.select(utc_date(F.col("w.start")).alias("day"), "map_category", "messages", "cases_total", "pop_total")
    _run_upsert(rows, out_root, "daily", ["day", "map_category"])


def stream_daily_category_counts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or new_run_dir(spark, "stream-daily")
    daily_category_counts(landed_message_stream(spark, data_dir), out_root)
    return read_keyed_table(spark, out_root, "daily")


def county_name_totals(stream: DataFrame, out_root: str) -> None:
    """Upsert running totals per (county code, county name) into ``<out_root>/totals``.

    Keying the state by name as well lets the final per-code count of distinct names
    be read from the table, with no unbounded set of names held for any code; partial
    aggregation combines a hot code's messages before they are shuffled.
    """
    acc = landed_since(stream, out_root)
    agg = acc.groupBy("fips_county", "county_name").agg(
        F.count("*").alias("messages"),
        F.coalesce(F.sum("cases_asd"), F.lit(0)).cast("bigint").alias("cases_total"),
        F.coalesce(F.sum("pop"), F.lit(0)).cast("bigint").alias("pop_total"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    _run_upsert(agg, out_root, "totals", ["fips_county", "county_name"])


def stream_county_totals(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or new_run_dir(spark, "stream-totals")
    county_name_totals(landed_message_stream(spark, data_dir), out_root)
    per_name = read_keyed_table(spark, out_root, "totals")
    return per_name.groupBy("fips_county").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("cases_total").cast("bigint").alias("cases_total"),
        F.sum("pop_total").cast("bigint").alias("pop_total"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("county_name").alias("names"),
    )


def _code_names(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = latest_lookup(
        read_table(spark, data_dir, "fips_states").select("fips_code", "state_name", "line_no"),
        "fips_code",
        "state_name",
        "line_no",
    )
    return codes.select("fips_code", F.upper("state_name").alias("state_name"))


def state_daily_prevalence(stream: DataFrame, codes: DataFrame, out_root: str) -> None:
    """Upsert daily per-state totals (state looked up from the code) into ``<out_root>/state_daily``."""
    acc = landed_since(stream, out_root)
    acc = acc.withColumn("_fips_state", F.substring(F.col("fips_county").cast("string"), 1, 2))
    joined = acc.join(bounded_broadcast(codes), acc._fips_state == F.col("fips_code"), "left")
    both = F.col("cases_asd").isNotNull() & F.col("pop").isNotNull()
    agg = joined.groupBy(F.window("timestamp", "1 day").alias("w"), "state_name").agg(
        F.count("*").alias("messages"),
        F.coalesce(F.sum(F.when(both, F.col("cases_asd"))), F.lit(0)).cast("bigint").alias("cases_total"),
        F.coalesce(F.sum(F.when(both, F.col("pop"))), F.lit(0)).cast("bigint").alias("pop_total"),
    )
    rows = agg.select(utc_date(F.col("w.start")).alias("day"), "state_name", "messages", "cases_total", "pop_total")
    _run_upsert(rows, out_root, "state_daily", ["day", "state_name"])


def stream_state_daily_prevalence(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or new_run_dir(spark, "stream-state-daily")
    state_daily_prevalence(landed_message_stream(spark, data_dir), _code_names(spark, data_dir), out_root)
    t = read_keyed_table(spark, out_root, "state_daily")
    return t.withColumn("prevalence", F.when(F.col("pop_total") != 0, F.col("cases_total") / F.col("pop_total")))


# ---------------------------------------------------------------- enrichment


def enrich_messages(measures: DataFrame, dim: DataFrame) -> DataFrame:
    """Landed measures joined with the state dimension by the first two digits of the code."""
    acc = measures.withColumn("fips_state", F.substring(F.col("fips_county").cast("string"), 1, 2))
    joined = acc.join(bounded_broadcast(dim), acc.fips_state == F.col("fips_code"), "left")
    return joined.select(
        "topic", "partition", "offset", "fips_county", "cases_asd", "pop", "fips_state",
        "state_name", "usa_state_pop", "br_state", "br_state_pop",
    )


def stream_enriched_messages(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or new_run_dir(spark, "stream-enriched")
    dim = state_dimension(
        read_table(spark, data_dir, "fips_states"),
        read_table(spark, data_dir, "state_population"),
        read_table(spark, data_dir, "state_peers"),
        read_table(spark, data_dir, "peer_population"),
    )
    measures = landed_since(landed_message_stream(spark, data_dir), out_root)
    q = append_parquet(enrich_messages(measures, dim), f"{out_root}/enriched", f"{out_root}/_chk/enriched")
    await_caught_up(q)
    return spark.read.parquet(f"{out_root}/enriched")


# ---------------------------------------------------------------- retries


def retries(rows: DataFrame, window_us: int) -> DataFrame:
    """The keys of messages that repeat one of smaller offset, up to ``window_us`` earlier, in
    the same topic and partition.

    ``rows`` have the message key, ``us`` (time in microseconds) and ``digest`` (of the value).
    Time is cut into chunks as long as the window, so what a message may repeat lies before it
    in its own chunk, or at the end of the one before. The least offset of both parts comes
    from running minima, whose work doesn't grow with the number of equal values.
    """
    chunk = F.floor(F.col("us") / window_us)
    own = rows.select("*", chunk.alias("chunk"), F.col("offset").alias("here"), F.lit(None).cast("bigint").alias("before"))
    # a message of the chunk before, moved by the window, is in reach of all that come no later
    moved = rows.select(*MESSAGE_KEY, (F.col("us") + window_us).alias("us"), "digest", (chunk + 1).alias("chunk"), F.lit(None).cast("bigint").alias("here"), F.col("offset").alias("before"))
    equal = Window.partitionBy("topic", "partition", "digest", "chunk")
    reach = (Window.unboundedPreceding, Window.currentRow)
    least = F.least(
        F.min("here").over(equal.orderBy("us").rangeBetween(*reach)), F.min("before").over(equal.orderBy(F.desc("us")).rangeBetween(*reach))
    )
    return own.unionByName(moved).withColumn("least", least).where(F.col("here") > F.col("least")).select(*MESSAGE_KEY)


def dedup_retries_batch(batch: DataFrame, batch_id: int, out_root: str, window_us: int) -> None:
    """Write the batch's new messages, and which messages it shows to be retries.

    A small row for each message with a value, its digest and time, stays in ``_seen`` by day.
    A batch reads those of its own days, so it finds a retry however old the original is, and
    also a retry that landed before its original. All is written by batch id, so a repeated
    batch leaves the same tables.
    """
    spark = batch.sparkSession
    rows = new_messages(batch.select(*MESSAGE_KEY, "timestamp", "value"), batch_id, out_root)
    rows.write.mode("overwrite").parquet(f"{out_root}/messages/batch={batch_id}")
    landed = spark.read.parquet(f"{out_root}/messages/batch={batch_id}").where(F.col("value").isNotNull())
    day = lambda us: F.floor(us / DAY_US).cast("int")
    own = landed.select(*MESSAGE_KEY, F.unix_micros("timestamp").alias("us"), F.sha2("value", 256).alias("digest"))
    # one file for a day, or several for a large one
    own.withColumn("day", day(F.col("us"))).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{out_root}/_seen/batch={batch_id}")
    near = own.select(F.explode(F.array(day(F.col("us") - window_us), day(F.col("us") + window_us))).alias("day")).distinct()
    days = [r.day for r in near.collect()]
    known = own
    if batch_id and days:
        seen = spark.read.schema(f"{SEEN_SCHEMA}, batch bigint, day int").parquet(f"{out_root}/_seen")
        earlier = seen.where((F.col("batch") < batch_id) & F.col("day").isin(days)).select(*own.columns)
        known = own.unionByName(earlier.join(own.select("digest").distinct(), "digest", "left_semi").select(*own.columns))
    retries(known, window_us).write.mode("overwrite").parquet(f"{out_root}/retries/batch={batch_id}")


def dedup_messages(stream: DataFrame, out_root: str, window_minutes: int = 10) -> None:
    """Land a message stream under ``out_root``, with its copies removed and its retries marked."""
    window_us = window_minutes * 60 * 1_000_000
    writer = stream.writeStream.option("checkpointLocation", f"{out_root}/_chk/dedup")
    await_caught_up(writer.foreachBatch(lambda df, bid: dedup_retries_batch(df, bid, out_root, window_us)).trigger(availableNow=True).start())


def read_without_retries(spark: SparkSession, out_root: str) -> DataFrame:
    """The landed messages that are no retries."""
    marked = spark.read.parquet(f"{out_root}/retries").select(*MESSAGE_KEY).distinct()
    messages = spark.read.parquet(f"{out_root}/messages")
    return messages.join(marked, MESSAGE_KEY, "left_anti").select(*MESSAGE_KEY, "timestamp", "value")


def stream_dedup_messages(spark: SparkSession, data_dir: str, out_root: str | None = None, window_minutes: int = 10) -> DataFrame:
    """Land the message log with landed copies and producer retries removed."""
    out_root = out_root or new_run_dir(spark, "stream-dedup")
    dedup_messages(landed_message_stream(spark, data_dir), out_root, window_minutes)
    return read_without_retries(spark, out_root)

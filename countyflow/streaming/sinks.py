"""Sinks for streaming queries: append-only Parquet tables and keyed upsert tables.

A keyed table is a Parquet table partitioned by a hash bucket of its key. Each
micro-batch rewrites only the buckets holding its keys: their previous rows minus the
batch's keys, plus the batch's rows. Streaming aggregations in update mode emit complete
new values for the keys they touch, so replaying a batch after a failure writes the
same contents again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def await_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def append_parquet(stream: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files; the file sink commits each batch exactly once."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start(path)


BUCKET = "_bucket"
# Marks a row without data, which each rewritten bucket holds, so that one that a merge empties
# is replaced as well.
FILLER = "_filler"


def keyed_table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_keyed_table(spark, root: str, name: str) -> DataFrame:
    """The current rows of a keyed table, without its bucket column."""
    return spark.read.parquet(keyed_table_path(root, name)).where(~F.col(FILLER)).drop(BUCKET, FILLER)


def folder_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def keyed_table_exists(spark, root: str, name: str) -> bool:
    return folder_exists(spark, keyed_table_path(root, name))


def upsert_batch(
    batch: DataFrame,
    root: str,
    name: str,
    keys: list[str],
    batch_id: int | str = 0,
    buckets: int = 16,
    replace_keys: DataFrame | None = None,
) -> None:
    """Merge one micro-batch into the keyed table ``<root>/<name>`` (NULL keys match NULL).

    The table is partitioned by a hash bucket of the key. Only the buckets the batch
    touches are read, merged (the batch's rows replace rows with the same key), staged
    under the batch id and then swapped in by a dynamic partition overwrite; the other
    buckets are left alone, so a batch costs what it touches, not the table's size.
    """
    spark = batch.sparkSession
    path = keyed_table_path(root, name)
    staged_path = f"{root.rstrip('/')}/_staging/{name}/batch={batch_id}"
    def bucket() -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")

    rows = batch.withColumn(BUCKET, bucket())
    gone = rows.select(*keys)
    if replace_keys is not None:
        gone = gone.unionByName(replace_keys.select(*keys))
    touched = [r[0] for r in gone.select(bucket().alias(BUCKET)).distinct().collect()]
    if not touched:
        return
    if not keyed_table_exists(spark, root, name):
        merged = rows
    else:
        current = spark.read.parquet(path).where(F.col(BUCKET).isin(touched) & ~F.col(FILLER)).drop(FILLER)
        cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(gone[k]) for k in keys])
        merged = current.join(gone, cond, "left_anti").unionByName(rows)
    fillers = spark.createDataFrame([(b, True) for b in touched], f"{BUCKET} int, {FILLER} boolean")
    merged = merged.withColumn(FILLER, F.lit(False)).unionByName(fillers, allowMissingColumns=True)
    merged.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path))


def upsert_stream(
    stream: DataFrame, root: str, name: str, keys: list[str], checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Run an update-mode stream whose batches are merged into a keyed table."""
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: upsert_batch(df, root, name, keys, epoch))
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()

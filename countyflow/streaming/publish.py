"""Publishing county records as JSON messages to a topic or to files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.messages import encode_json


def publish(records: DataFrame, target: str | None, fmt: str = "kafka", **options) -> None:
    """Send each record as one unkeyed UTF-8 JSON message, in field order.

    With ``fmt='kafka'`` the options name the brokers and topic; with ``fmt='parquet'``
    or ``'text'`` the messages land in files under ``target``. A streaming input is
    written with a checkpointed stream (pass ``checkpointLocation``).
    """
    msgs = encode_json(records)
    if fmt == "text":
        msgs = msgs.selectExpr("CAST(value AS STRING) AS value")
    if records.isStreaming:
        writer = msgs.writeStream.format(fmt).options(**options)
        q = writer.trigger(availableNow=True).start(target) if target else writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return
    writer = msgs.write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("errorifexists").save(target)

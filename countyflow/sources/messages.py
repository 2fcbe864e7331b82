"""County measure messages: decoding JSON values into typed rows or rejects.

Values are parsed once into VARIANT, which keeps each JSON value's type, so a quoted
code ('"04013"'), a number and a null are told apart with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_text import with_json

MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary"
)
MESSAGE_KEY = ["topic", "partition", "offset"]
INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _get(v: Column, key: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit(f"$.{key}"), F.lit("variant"))


def _type(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def int_field(v: Column, key: str) -> Column:
    """A JSON integer, or a string of ASCII digits, as bigint; anything else NULL."""
    x = _get(v, key)
    t = _type(x)
    as_text = F.call_function("try_variant_get", x, F.lit("$"), F.lit("string"))
    return (
        F.when(t.isin(*INT_TYPES), F.call_function("try_variant_get", x, F.lit("$"), F.lit("bigint")))
        .when((t == "STRING") & as_text.rlike(r"^[0-9]+\z"), as_text.try_cast("bigint"))
    )


def number_field(v: Column, key: str) -> Column:
    """A JSON number as double; anything else NULL."""
    x = _get(v, key)
    t = _type(x)
    numeric = t.isin(*INT_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.call_function("try_variant_get", x, F.lit("$"), F.lit("double")))


def string_field(v: Column, key: str) -> Column:
    """A JSON string as is; anything else NULL."""
    x = _get(v, key)
    return F.when(_type(x) == "STRING", F.call_function("try_variant_get", x, F.lit("$"), F.lit("string")))


def parsed(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``_v`` (the value as VARIANT, NULL when it does not parse) and ``reason``
    (NULL for a JSON object, else why the message is rejected)."""
    raw = F.col(value_col)
    out = with_json(df, F.call_function("make_valid_utf8", raw.cast("string")), "_v")
    reason = (
        F.when(raw.isNull(), "null_value")
        .when(F.octet_length(raw) == 0, "empty")
        .when(F.col("_v").isNull(), "malformed")
        .when(~_type(F.col("_v")).startswith("OBJECT"), "not_object")
    )
    return out.withColumn("reason", reason)


def decoded_fields(v: Column) -> list[Column]:
    return [
        int_field(v, "fips_county").alias("fips_county"),
        string_field(v, "county_name").alias("county_name"),
        int_field(v, "cases_asd").alias("cases_asd"),
        int_field(v, "pop").alias("pop"),
        number_field(v, "prevalence_asd").alias("prevalence_asd"),
        string_field(v, "prevalence_asd_ci").alias("prevalence_asd_ci"),
        string_field(v, "map_category").alias("map_category"),
    ]


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Typed rows of the messages whose value is a JSON object (copies not removed)."""
    p = parsed(messages).where(F.col("reason").isNull())
    return p.select("topic", "partition", "offset", "timestamp", *decoded_fields(F.col("_v")))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not decode to a JSON object, with the reason and the raw bytes."""
    p = parsed(messages).where(F.col("reason").isNotNull())
    return p.select("topic", "partition", "offset", "timestamp", "reason", F.col("value").alias("raw"))


def encode_json(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Each row as one UTF-8 JSON object in field order, NULL fields written as null."""
    return df.select(
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).cast("binary").alias(value_col)
    )


def read_messages(spark: SparkSession, path: str, name: str = "county_messages") -> DataFrame:
    """The landed message log as a batch table."""
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def subscribe_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", schema: str = MESSAGE_SCHEMA, **options
) -> DataFrame:
    """The message log as an unbounded stream.

    With ``fmt='kafka'`` the options are passed to the Kafka source, which delivers
    the same columns. For landed Parquet logs, ``source`` is the folder and a
    ``pathGlobFilter`` option may pick the log's files within it.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(schema)
        return reader.load(source)
    return reader.load()


def landed_message_stream(spark: SparkSession, data_dir: str, name: str = "county_messages") -> DataFrame:
    """The landed ``<name>.parquet`` log of ``data_dir`` read as a stream.

    A log landed as a folder of files is streamed from that folder; a single file is
    streamed from its parent folder with a file-name filter.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return subscribe_stream(spark, path, "parquet")
    return subscribe_stream(spark, data_dir.rstrip("/"), "parquet", pathGlobFilter=f"{name}.parquet")

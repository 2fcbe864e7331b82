"""County documents exported as JSON lines, read back into one typed table.

Documents differ in their keys: NULL fields are left out when written. A declared
schema reads every line in one distributed pass, with absent keys as NULL; without one,
Spark infers the union of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COUNTY_DOC_SCHEMA = (
    "_id string, survey_year string, state_abbr string, county_name string, fips_county string, "
    "asd_cases string, population string, prevalence string, prevalence_ci string, map_category string, "
    "geo struct<latitude:double,longitude:double>, ingested_at timestamp"
)

# ISO-8601 with microseconds and a zone offset ('Z' or '+hh:mm').
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def documents_to_table(
    spark: SparkSession, path: str, schema: str | None = COUNTY_DOC_SCHEMA, timestamp_format: str = ISO_TIMESTAMP
) -> DataFrame:
    """Read JSON-lines documents under ``path`` into one table."""
    reader = spark.read.option("timestampFormat", timestamp_format).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_documents(df: DataFrame, path: str, timestamp_format: str = ISO_TIMESTAMP) -> None:
    """Write a table as JSON lines, one UTF-8 object per row, NULL fields left out."""
    df.write.option("timestampFormat", timestamp_format).option("ignoreNullFields", "true").json(path)

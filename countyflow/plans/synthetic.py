"""Synthetic county records derived from the stored collection's document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.synthetic import synthetic_counties as generate
from ..tables import read_table


def synthetic_counties(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One repeatable synthetic county record per stored county document id, so the
    generated volume follows the collection's size."""
    ids = read_table(spark, data_dir, "county_docs").select(F.col("_id").alias("id"))
    return generate(ids, "id", seed)

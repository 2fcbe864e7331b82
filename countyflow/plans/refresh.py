"""Ingestion into stored collections and the rebuild of the final enriched collection.

Collections are replaced whole through staged, committed versions: a job that yields
no rows, or whose write fails, leaves the previous version current, and readers never
see an emptied or partly written collection. Reruns on the same input give the same
contents, because every stored id and time is derived from the input.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..operators.enrich import enrich, state_dimension
from ..session import new_run_dir
from ..sources import county_api
from ..sources.collections import collection_rows, read_collection, read_collection_or, replace_collection
from ..tables import read_table
from . import landing

COUNTY = "county"
FIPS = "fips"
STATE_POPULATION = "state_population"
PEER_POPULATION = "peer_population"
FINAL = "final"


def _doc_id(*parts) -> F.Column:
    """A 24-hex document id derived from two non-negative integers."""
    a, b = parts
    return F.concat(F.lpad(F.hex(a), 12, "0"), F.lpad(F.hex(b), 12, "0")).cast("string")


def county_collection_rows(records_with_time: DataFrame) -> DataFrame:
    """County records as stored documents: a derived id, the fields and the fetch time."""
    return records_with_time.select(
        F.lower(_doc_id(F.col("fetch_id"), F.col("item_no"))).alias("_id"),
        *presets.COUNTY_FIELDS,
        "geo",
        F.col("fetched_at").alias("ingested_at"),
    )


def county_source_rows(fetch_log: DataFrame) -> DataFrame:
    pages = landing.newest_county_pages(fetch_log)
    records = county_api.explode_records(pages, keep=("fetch_id", "fetched_at"))
    return county_collection_rows(records)


def fips_source_rows(spark: SparkSession, fetch_log: DataFrame) -> DataFrame:
    from ..sources import fips_listing

    texts = landing._texts(fetch_log, presets.SOURCE_FIPS_LISTING)
    rows = fips_listing.split_code_name(fips_listing.text_section(landing.newest_fetch(texts)))
    return rows.select(
        F.lower(_doc_id(F.col("fetch_id"), F.col("line_no").cast("bigint"))).alias("_id"),
        "line_no",
        "fips_code",
        "state_name",
    )


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.select(F.lower(_doc_id(F.lit(0).cast("bigint"), F.col("row_no").cast("bigint"))).alias("_id"), "*")


def ingest_sources_into(
    spark: SparkSession,
    fetch_log: DataFrame,
    root: str,
    state_headers: dict[str, str] = presets.STATE_POPULATION_HEADERS,
    peer_headers: dict[str, str] = presets.PEER_POPULATION_HEADERS,
) -> DataFrame:
    """Load the four landed sources into their collections under ``root``.

    Each target is replaced whole, only by a non-empty result; a source that fails or
    yields nothing keeps its previous collection and does not stop the others. The
    header maps name the population table columns to keep.
    Returns (collection, rows) with the rows each target holds afterwards.
    """
    jobs = {
        COUNTY: lambda: county_source_rows(fetch_log),
        FIPS: lambda: fips_source_rows(spark, fetch_log),
        STATE_POPULATION: lambda: _with_row_id(landing.state_population_from_log(fetch_log, state_headers)),
        PEER_POPULATION: lambda: _with_row_id(landing.peer_population_from_log(fetch_log, peer_headers)),
    }
    def run(name: str) -> tuple[str, int]:
        try:
            return name, int(replace_collection(jobs[name](), root, name))
        except Exception as error:  # a failed source keeps its old collection
            logging.getLogger(__name__).warning("collection %s stays as it was: %s", name, error)
            return name, int(collection_rows(spark, root, name))

    # the four sources are independent; submitting them together lets the small page
    # jobs run beside the county job instead of after it
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        results = list(pool.map(run, list(jobs)))
    return spark.createDataFrame(results, "collection string, rows bigint")


def ingest_sources(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the landed sources of ``data_dir`` into collections under ``root``."""
    root = root or new_run_dir(spark, "collections")
    return ingest_sources_into(spark, read_table(spark, data_dir, "fetch_log"), root)


def rebuild_final(
    spark: SparkSession,
    counties: DataFrame,
    fips: DataFrame,
    usa: DataFrame,
    peers: DataFrame,
    brasil: DataFrame,
    root: str,
) -> DataFrame:
    """Enrich the stored counties (document ids dropped) and replace the final collection.

    Returns the final collection as it stands after the run: the new rows, or the
    previous version when the result was empty or the write failed.
    """
    rows = enrich(counties.drop("_id"), state_dimension(fips, usa, peers, brasil))
    replace_collection(rows, root, FINAL)
    return read_collection(spark, root, FINAL)


def refresh_final(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the final enriched collection from the five stored collections."""
    root = root or new_run_dir(spark, "collections")
    def t(name):
        return read_table(spark, data_dir, name)

    return rebuild_final(
        spark, t("county_docs"), t("fips_states"), t("state_population"), t("state_peers"), t("peer_population"), root
    )


def refresh_all(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the landed sources, then rebuild the final collection from the result.

    A collection whose source yields nothing stays as stored in ``data_dir``. The
    enrichment starts only after every ingestion has finished.
    """
    root = root or new_run_dir(spark, "collections")
    ingest_sources_into(spark, read_table(spark, data_dir, "fetch_log"), root)

    def t(name):
        return read_table(spark, data_dir, name)

    counties = read_collection_or(spark, root, COUNTY, t("county_docs"))
    fips = read_collection_or(spark, root, FIPS, t("fips_states"))
    usa = read_collection_or(spark, root, STATE_POPULATION, t("state_population"))
    brasil = read_collection_or(spark, root, PEER_POPULATION, t("peer_population"))
    return rebuild_final(spark, counties, fips, usa, t("state_peers"), brasil, root)

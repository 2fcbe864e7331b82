"""The final enriched table as it was at any time, from the pages that stood then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..functions.codes import code_prefix, upper_key
from ..operators.as_of import join_as_of
from ..operators.enrich import rename_columns
from ..session import shared_dir
from ..sources import county_api, fips_listing, html_tables
from ..tables import bounded_broadcast, read_table
from . import landing


def one_copy_of_few(df: DataFrame, key: str = "fetch_id") -> DataFrame:
    """``df`` with one row for each key, for the case that few keys have several: only their
    rows are shuffled."""
    copied = bounded_broadcast(df.groupBy(key).count().where("count > 1").select(key))
    return df.join(copied, key, "left_anti").unionByName(df.join(copied, key, "left_semi").dropDuplicates([key]))


def page_versions(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fetches with the version of the page that they got, and each version's text once.

    A version is named by the least fetch_id with the same text, so a page that stays the same
    for years is parsed once.
    """
    hashed = texts.select("fetch_id", "fetched_at", F.sha2("body_text", 256).alias("_digest"))
    firsts = hashed.groupBy("_digest").agg(F.min("fetch_id").alias("version"))
    bodies = texts.join(bounded_broadcast(firsts.select(F.col("version").alias("fetch_id"))), "fetch_id", "left_semi")
    return hashed.join(firsts, "_digest").select("fetch_id", "fetched_at", "version"), landing.one_copy(bodies)


def code_versions(bodies: DataFrame) -> DataFrame:
    """State names by code of every version of the code listing."""
    lines = fips_listing.split_code_name(fips_listing.text_section(bodies))
    names = lines.groupBy("fetch_id", "fips_code").agg(F.max_by("state_name", "line_no").alias("state_name"))
    return names.select(F.col("fetch_id").alias("version"), "fips_code", upper_key("state_name").alias("state_name"))


def population_versions(bodies: DataFrame, headers: tuple[str, ...], names: dict[str, str], flat: bool) -> DataFrame:
    """Body rows of every version of a population page that has all ``headers``, with the
    columns that ``names`` renames. ``flat`` joins the header rows; else the top one counts."""
    cells = html_tables.html_cells(bodies)
    if not flat:
        top = F.min_by("text", "row_idx")
        titles = cells.where("is_header").groupBy("fetch_id", "col_idx").agg(top.alias("header"), F.min("row_idx").alias("_row"))
        first = titles.groupBy("fetch_id").agg(F.min("_row").alias("_row"))
        cells = cells.drop("header").join(titles.join(first, ["fetch_id", "_row"]).drop("_row"), ["fetch_id", "col_idx"])
    cells = cells.where(F.col("header").isin(*headers)).checkpoint()
    whole = cells.where("is_header").groupBy("fetch_id").agg(F.count_distinct("header").alias("n")).where(F.col("n") == len(headers))
    rows = html_tables.pivot_columns(cells.join(whole, "fetch_id", "left_semi"), {h: h for h in headers})
    renamed = rename_columns(rows, {old: new for old, new in names.items() if old in headers})
    return renamed.select(F.col("fetch_id").alias("version"), *[new for old, new in names.items() if old in headers])


def as_of_fetch(
    fetch_log: DataFrame,
    state_peers: DataFrame,
    state_headers: tuple[str, ...] = tuple(presets.STATE_POPULATION_HEADERS),
    peer_headers: tuple[str, ...] = tuple(presets.PEER_POPULATION_HEADERS),
    names: dict[str, str] = presets.ENRICHMENT_HEADERS,
) -> DataFrame:
    """County records of every fetch, enriched with the codes and populations known by then.

    From each reference source, a record takes the newest page not later than its own fetch
    that yields rows; pages without an expected header don't. Later fetches never change the
    rows of earlier ones, so the final table of any past day can be rebuilt.
    """
    shared_dir(fetch_log.sparkSession)
    pages = landing._page_texts(fetch_log)
    of_source = lambda source: pages.where(F.col("source") == source)
    listings, listing_bodies = page_versions(landing._texts(fetch_log, presets.SOURCE_FIPS_LISTING))
    states, state_bodies = page_versions(of_source(presets.SOURCE_STATE_POPULATION))
    regions, region_bodies = page_versions(of_source(presets.SOURCE_PEER_POPULATION))
    codes = code_versions(listing_bodies).checkpoint()
    usa = population_versions(state_bodies, state_headers, names, flat=True).checkpoint()
    brasil = population_versions(region_bodies, peer_headers, names, flat=False).checkpoint()

    county = landing._texts(fetch_log, presets.SOURCE_COUNTY_API)
    fetches = county.select("fetch_id", "fetched_at").distinct()
    versions = {"codes": (listings, codes), "usa": (states, usa), "brasil": (regions, brasil)}
    for name, (fetched, rows) in versions.items():
        usable = fetched.join(rows.select("version").distinct(), "version", "left_semi").withColumnRenamed("version", name)
        fetches = join_as_of(fetches, usable, "fetched_at", "fetch_id", name)
    known = F.concat_ws(" ", *[F.coalesce(F.col(name).cast("string"), F.lit("-")) for name in versions])
    fetches = fetches.withColumn("known", known).checkpoint()

    peers = state_peers.select(upper_key("us_state").alias("state_name"), upper_key("peer_state").alias("br_state"))
    named = lambda rows, name, key, value: rows.select(F.col("version").alias(name), upper_key(key).alias(key), value.alias(f"_{name}"))
    dimension = (
        fetches.select("known", *versions).distinct()
        .join(codes.withColumnRenamed("version", "codes"), "codes")
        .join(named(usa, "usa", "state_name", landing.to_count("usa_state_pop")), ["usa", "state_name"], "left")
        .join(peers, "state_name", "left")
        .join(named(brasil, "brasil", "br_state", F.col("br_state_pop")), ["brasil", "br_state"], "left")
        .select("known", F.col("fips_code").alias("fips_state"), "state_name", F.col("_usa").alias("usa_state_pop"), "br_state", F.col("_brasil").alias("br_state_pop"))
    )
    records = county_api.explode_records(one_copy_of_few(county), keep=("fetch_id", "fetched_at"))
    records = records.withColumn("fips_state", code_prefix("fips_county"))
    dated = records.join(bounded_broadcast(fetches.select("fetch_id", "known")), "fetch_id")
    return dated.join(bounded_broadcast(dimension), ["known", "fips_state"], "left").select(
        "fetch_id", "item_no", "fetched_at", "br_state", "state_name", *presets.COUNTY_FIELDS, "geo", "fips_state", "usa_state_pop", "br_state_pop"
    )


def enrich_as_of_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched county record with the reference data published when it was fetched."""
    return as_of_fetch(read_table(spark, data_dir, "fetch_log"), read_table(spark, data_dir, "state_peers"))

"""Jobs over the fetch log: accepted payloads, county API records, the code listing
and the HTML population pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import presets
from ..functions.codes import strip_footnotes, utc_date
from ..sources import body_pieces, county_api, fips_listing, html_tables
from ..sources.payloads import accepted, decoded_text, latest_fetch_ids, one_copy, scan_payloads, utf8_text
from ..session import new_run_dir, shared_dir
from ..sources.collections import read_collection_or, replace_collection
from ..operators.ordering import time_block, with_previous, with_running_count
from ..tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_log")


def _texts(fetch_log: DataFrame, source: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted bodies of the county API or the code listing, which are UTF-8 whatever they declare."""
    return accepted(fetch_log, source).select("fetch_id", "url", "fetched_at", *extra, utf8_text().alias("body_text"))


# ---------------------------------------------------------------- payloads


def scan_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted payload (status 200, a body) decoded to text, copies kept."""
    return scan_payloads(_log(spark, data_dir))


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fetch outcomes per source: successes, HTTP errors, timeouts, bytes, URLs."""
    log = _log(spark, data_dir)
    ok = (F.col("status") == 200) & F.col("body").isNotNull()
    narrow = log.select(
        "fetch_id",
        "source",
        utc_date("fetched_at").alias("day"),
        "url",
        "status",
        ok.alias("ok"),
        F.when(ok, F.octet_length("body")).alias("bytes"),
    )
    per_fetch = one_copy(narrow)
    return per_fetch.groupBy("source", "day").agg(
        F.count("*").alias("fetches"),
        F.count(F.when(F.col("ok"), 1)).alias("ok"),
        F.count(F.when(F.col("status").isNotNull() & (F.col("status") != 200), 1)).alias("http_errors"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("timeouts"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("ok_bytes"),
        F.countDistinct("url").alias("urls"),
    )


def unchanged_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks each accepted fetch whose body equals the previous accepted fetch of its URL.

    Bodies are compared by SHA-256 digest and length, computed where the bodies are
    read, so only 40 bytes per fetch reach the shuffle.
    """
    narrow = accepted(_log(spark, data_dir)).select(
        "fetch_id",
        "url",
        "fetched_at",
        F.octet_length("body").cast("bigint").alias("bytes"),
        F.sha2("body", 256).alias("_digest"),
    )
    per_fetch = one_copy(narrow)
    order = ["fetched_at", "fetch_id"]
    block = time_block("fetched_at")
    prev = with_previous(per_fetch, ["url"], order, ["_digest"], block)
    flagged = prev.withColumn("changed", ~F.col("_has_prev") | (F.col("prev__digest") != F.col("_digest")))
    counted = with_running_count(flagged, ["url"], order, "changed", "version", block)
    return counted.select("fetch_id", "url", "fetched_at", "bytes", "changed", "version")


# ---------------------------------------------------------------- county API


def county_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per JSON record of every accepted county API payload, of every fetch."""
    texts = _texts(_log(spark, data_dir), presets.SOURCE_COUNTY_API)
    return county_api.explode_records(texts)


def newest_county_pages(fetch_log: DataFrame) -> DataFrame:
    """Per page URL, the newest accepted fetch whose body parses as a JSON array.

    The choice is made on (url, fetched_at, fetch_id) alone; only the chosen bodies are
    read again, and a fetch landed twice is kept once.
    """
    texts = _texts(fetch_log, presets.SOURCE_COUNTY_API)
    arrays = county_api.with_array(texts.select("url", "fetched_at", "fetch_id", "body_text"))
    parsable = arrays.where(F.col("_arr").isNotNull()).select("url", "fetched_at", "fetch_id")
    winners = latest_fetch_ids(parsable).select("fetch_id")
    return one_copy(texts.join(winners, "fetch_id", "left_semi"))


def replaced(rows: DataFrame, root: str | None, name: str) -> DataFrame:
    """Replace collection ``name`` under ``root`` (a new folder by default) with ``rows``
    when they are not empty, and return what the collection holds afterwards."""
    spark = rows.sparkSession
    root = root or new_run_dir(spark, "collections")
    replace_collection(rows, root, name)
    return read_collection_or(spark, root, name, rows)


def ingest_county_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The newest parsable JSON array of every county API page, one row per record,
    stored as the county record collection (replaced only by a non-empty result)."""
    pages = newest_county_pages(_log(spark, data_dir))
    return replaced(county_api.explode_records(pages), root, "county_records")


def county_page_coverage(spark: SparkSession, data_dir: str, page_size: int = 500) -> DataFrame:
    """Per page offset from 0 to the greatest seen: fetches, good fetches and the record
    count of the newest good fetch."""
    log = _log(spark, data_dir).where(F.col("source") == presets.SOURCE_COUNTY_API)
    good = F.when((F.col("status") == 200) & F.col("body").isNotNull(), utf8_text())
    pages = county_api.with_array(log.select("fetch_id", "fetched_at", "url", good.alias("body_text")))
    per_fetch = one_copy(
        pages.select(
            "fetch_id",
            "fetched_at",
            F.regexp_extract("url", r"\$offset=([0-9]+)", 1).try_cast("bigint").alias("page_offset"),
            F.col("_arr").isNotNull().alias("ok"),
            F.when(F.col("_arr").isNotNull(), F.size("_arr")).alias("n"),
        )
    ).where(F.col("page_offset").isNotNull())
    per_offset = per_fetch.groupBy("page_offset").agg(
        F.count("*").alias("fetches"),
        F.count(F.when(F.col("ok"), 1)).alias("ok_fetches"),
        F.max_by("n", F.when(F.col("ok"), F.struct("fetched_at", "fetch_id"))).cast("bigint").alias("records"),
    )
    # every thousandth step first, so that no task builds the steps up to a mistaken huge offset alone
    far = F.lit(1000 * page_size).cast("bigint")
    blocks = per_fetch.agg(F.max("page_offset").alias("last")).select("last", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last"), far)).alias("block"))
    steps = F.sequence("block", F.least(F.col("block") + far - page_size, "last"), F.lit(page_size).cast("bigint"))
    grid = blocks.repartition("block").select(F.explode(steps).alias("page_offset"))
    out = grid.join(per_offset, "page_offset", "left")
    return out.select(
        "page_offset",
        F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
        F.coalesce("ok_fetches", F.lit(0)).cast("bigint").alias("ok_fetches"),
        "records",
        (F.coalesce("ok_fetches", F.lit(0)) > 0).alias("covered"),
    )


def json_type(v) -> F.Column:
    """JSON type name of a VARIANT value."""
    t = F.call_function("schema_of_variant", v)
    return (
        F.when(t == "STRING", "string")
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "number")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise(F.lower(t))
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and JSON types of the records of every accepted county API payload.

    A fetch landed twice contributes identical counts per copy, so counts per fetch are
    divided by its number of copies instead of shuffling the bodies to drop copies.
    """
    texts = _texts(_log(spark, data_dir), presets.SOURCE_COUNTY_API)
    items = county_api.with_array(texts.select("fetch_id", "body_text")).select("fetch_id", F.explode("_arr").alias("_v")).where(county_api.is_object(F.col("_v")))
    kv = items.select(
        "fetch_id",
        F.explode(F.call_function("try_variant_get", F.col("_v"), F.lit("$"), F.lit("map<string,variant>"))).alias(
            "key_name", "_val"
        ),
    )
    per_fetch = kv.groupBy("fetch_id", "key_name", json_type(F.col("_val")).alias("json_type")).agg(
        F.count("*").alias("_n")
    )
    copies = texts.groupBy("fetch_id").agg(F.count("*").alias("_copies"))
    joined = per_fetch.join(copies, "fetch_id")
    return joined.groupBy("key_name", "json_type").agg(
        F.sum(F.col("_n") / F.col("_copies")).cast("bigint").alias("records"),
        F.count("*").alias("pages"),
    )


# ---------------------------------------------------------------- code listing


def fips_text_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state section lines of every accepted code listing."""
    texts = _texts(_log(spark, data_dir), presets.SOURCE_FIPS_LISTING)
    return fips_listing.text_section(texts)


def fips_code_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and name of every state section line of every accepted code listing."""
    return fips_listing.split_code_name(fips_text_section(spark, data_dir))


def newest_fetch(texts: DataFrame) -> DataFrame:
    """The accepted fetch with the latest (fetched_at, fetch_id), one copy."""
    newest = texts.select("fetch_id", "fetched_at").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")
    )
    return one_copy(texts.join(newest, "fetch_id", "left_semi"))


def ingest_fips_codes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Code and name rows of the state section of the newest code listing, stored as the
    state-code collection (replaced only by a non-empty result)."""
    texts = _texts(_log(spark, data_dir), presets.SOURCE_FIPS_LISTING)
    rows = fips_listing.split_code_name(fips_listing.text_section(newest_fetch(texts)))
    return replaced(rows, root, "fips_codes")


def fips_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes added, removed or renamed between successive accepted code listings."""
    texts = one_copy(_texts(_log(spark, data_dir), presets.SOURCE_FIPS_LISTING))
    listings = texts.select("fetch_id", "fetched_at", F.lit(0).alias("_all"))
    listings = with_previous(listings, ["_all"], ["fetched_at", "fetch_id"], ["fetch_id"], time_block("fetched_at"))
    listings = listings.select("fetch_id", "fetched_at", F.col("prev_fetch_id").alias("prev_id"))
    pairs = fips_listing.split_code_name(fips_listing.text_section(texts))
    pairs = pairs.groupBy("fetch_id", "fips_code").agg(F.max_by("state_name", "line_no").alias("name"))
    succ = listings.where(F.col("prev_id").isNotNull())
    new = pairs.join(succ.select("fetch_id"), "fetch_id", "left_semi").select(
        "fetch_id", "fips_code", F.col("name").alias("new_name")
    )
    old = pairs.join(succ.select(F.col("prev_id").alias("fetch_id"), F.col("fetch_id").alias("_succ")), "fetch_id").select(
        F.col("_succ").alias("fetch_id"), "fips_code", F.col("name").alias("old_name")
    )
    both = new.join(old, ["fetch_id", "fips_code"], "full_outer")
    change = (
        F.when(F.col("old_name").isNull(), "added")
        .when(F.col("new_name").isNull(), "removed")
        .when(F.col("old_name") != F.col("new_name"), "renamed")
    )
    diff = both.withColumn("change", change).where(F.col("change").isNotNull())
    return diff.join(listings.select("fetch_id", "fetched_at"), "fetch_id").select(
        "fetch_id", "fetched_at", "fips_code", "old_name", "new_name", "change"
    )


# ---------------------------------------------------------------- HTML pages

POPULATION_SOURCES = (presets.SOURCE_STATE_POPULATION, presets.SOURCE_PEER_POPULATION)


def _page_texts(fetch_log: DataFrame, sources=POPULATION_SOURCES) -> DataFrame:
    text, _ = decoded_text()
    return (
        accepted(fetch_log)
        .where(F.col("source").isin(*sources))
        .select("fetch_id", "source", "url", "fetched_at", text.alias("body_text"))
    )


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the first wikitable of every accepted population page, copies kept."""
    cells = html_tables.html_cells(_page_texts(_log(spark, data_dir)))
    return cells.select("fetch_id", "row_idx", "col_idx", "is_header", "text")


def _newest_table_page(fetch_log: DataFrame, source: str) -> DataFrame:
    """Cells of the newest accepted page of a source that holds a wikitable.

    Pages are parsed from the newest backwards, more of them at each step, until one has
    a table; as a rule the first does, whatever the length of the history.
    """
    shared_dir(fetch_log.sparkSession)
    pages = _page_texts(fetch_log, (source,))
    dated = one_copy(pages.select("fetch_id", "fetched_at"))
    total, tried = dated.count(), 1
    while True:
        newest = dated.orderBy(F.desc("fetched_at"), F.desc("fetch_id")).limit(tried)
        # the cells feed headers, body rows and checks; parse once and keep them in the
        # shared checkpoint folder rather than re-running the parser in every branch
        cells = html_tables.html_cells(one_copy(pages.join(newest.select("fetch_id"), "fetch_id", "left_semi"))).checkpoint(eager=True)
        if tried >= total or not cells.isEmpty():
            break
        tried *= 16
    found = newest.join(cells.select("fetch_id").distinct(), "fetch_id")
    return cells.join(found.agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")), "fetch_id", "left_semi")


def require_headers(rows: DataFrame, headers: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """``rows``, failing the job when a page lacks an expected header.

    The failure is a union branch whose filter raises, inside the job, an error listing
    the headers the page has; it runs whether or not the page has body rows, and nothing
    is collected to the driver.
    """
    found = headers.groupBy("fetch_id").agg(F.array_sort(F.collect_set("header")).alias("_found"))
    expected = F.array(*[F.lit(h) for h in mapping])
    missing = F.array_except(expected, F.col("_found"))
    message = F.concat(
        F.lit("expected headers "), F.to_json(missing), F.lit(" not found; available headers: "), F.to_json(F.col("_found"))
    )
    # the raise sits in the filter, so column pruning downstream cannot drop it
    failing = found.where(F.when(F.size(missing) > 0, F.raise_error(message)).otherwise(F.lit(False))).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields]
    )
    return rows.unionByName(failing)


def to_count(c) -> F.Column:
    """A population cell as bigint after removing commas; empty, 'N/A', '—' give NULL."""
    s = F.regexp_replace(F.col(c) if isinstance(c, str) else c, ",", "")
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))


def ingest_state_population(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The first wikitable of the newest state population page, headers flattened and
    numbers typed, stored as the state-population collection (replaced only by a
    non-empty result)."""
    return replaced(state_population_from_log(_log(spark, data_dir)), root, "state_population_rows")


def state_population_from_log(
    fetch_log: DataFrame,
    headers: dict[str, str] = presets.STATE_POPULATION_HEADERS,
    count_columns: tuple[str, ...] = ("pop_2030", "pop_2020"),
) -> DataFrame:
    """State population rows of the newest state population page in ``fetch_log``.

    ``headers`` maps flattened header texts to column names; ``count_columns`` are typed
    as integers (commas removed, anything else NULL) and the rest stay text.
    """
    cells = _newest_table_page(fetch_log, presets.SOURCE_STATE_POPULATION)
    rows = require_headers(html_tables.pivot_columns(cells, headers), cells.where("is_header"), headers)
    return rows.select(
        "row_no", *[(to_count(c) if c in count_columns else F.col(c)).alias(c) for c in headers.values()]
    )


def ingest_peer_population(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The first wikitable of the newest peer population page, all columns as text,
    stored as the peer-population collection (replaced only by a non-empty result)."""
    return replaced(peer_population_from_log(_log(spark, data_dir)), root, "peer_population_rows")


def peer_population_from_log(fetch_log: DataFrame, headers: dict[str, str] = presets.PEER_POPULATION_HEADERS) -> DataFrame:
    """Peer population rows of the newest peer population page in ``fetch_log``; the
    header is the top header row, not flattened, and every column stays text."""
    cells = _newest_table_page(fetch_log, presets.SOURCE_PEER_POPULATION)
    top = cells.where("is_header").groupBy("fetch_id").agg(F.min("row_idx").alias("_top"))
    heads = (
        cells.where("is_header")
        .join(top, "fetch_id")
        .where(F.col("row_idx") == F.col("_top"))
        .select("fetch_id", "col_idx", F.col("text").alias("header"))
    )
    titled = cells.drop("header").join(heads, ["fetch_id", "col_idx"])
    rows = require_headers(html_tables.pivot_columns(titled, headers), heads, headers)
    return rows.select("row_no", *headers.values())


def state_population_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """State populations from every accepted snapshot of the state population page.

    Columns are found by each page's own flattened header texts, so
    pages with moved columns are still read right and nothing is collected.
    """
    pages = one_copy(_page_texts(_log(spark, data_dir), (presets.SOURCE_STATE_POPULATION,)))
    cells = html_tables.html_cells(pages)
    wanted = {k: v for k, v in presets.STATE_POPULATION_HEADERS.items() if v in ("region", "pop_2030")}
    rows = html_tables.pivot_columns(cells, wanted)
    out = rows.join(pages.select("fetch_id", "fetched_at"), "fetch_id")
    return out.select("fetch_id", "fetched_at", "row_no", "region", to_count("pop_2030").alias("pop_2030"))


def population_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each state's published population changes from one snapshot to the next."""
    hist = state_population_history(spark, data_dir)
    named = hist.withColumn("name", F.upper(F.trim(strip_footnotes("region")))).where(
        F.col("name").isNotNull() & (F.col("name") != "") & (F.col("name") != "TOTAL")
    )
    first = named.groupBy("name", "fetch_id").agg(
        F.min_by(F.struct("fetched_at", "pop_2030"), "row_no").alias("_r")
    ).select("name", "fetch_id", "_r.fetched_at", F.col("_r.pop_2030").alias("pop"))
    out = with_previous(first, ["name"], ["fetched_at", "fetch_id"], ["pop"], time_block("fetched_at"))
    out = out.where("_has_prev")
    change = F.col("pop") - F.col("prev_pop")
    return out.select(
        "name",
        "fetch_id",
        "fetched_at",
        "prev_pop",
        "pop",
        change.alias("change"),
        F.when(F.col("prev_pop") != 0, change / F.col("prev_pop")).alias("rel_change"),
    )


NA_TEXTS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
            "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def typed_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted population page's first wikitable as typed long-format cells.

    Per page and column: missing texts are recognised, thousands commas removed, and
    the column is typed 'integer' when every present value is an integer, 'float'
    when every one is a number, else 'string'. Columns are named by their flattened
    headers.
    """
    return typed_from_log(_log(spark, data_dir))


def typed_from_log(fetch_log: DataFrame) -> DataFrame:
    """Typed long-format cells of every accepted population page in ``fetch_log``."""
    pages = one_copy(_page_texts(fetch_log))
    cells = html_tables.html_cells(pages)
    body = cells.where(~F.col("is_header"))
    value = F.regexp_replace("text", ",", "")
    missing = F.col("text").isin(*NA_TEXTS)
    is_int = value.rlike(r"^[+-]?[0-9]+\z")
    is_num = value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    typed = body.select(
        "fetch_id", "row_no", "col_idx", "column_name", "text", missing.alias("missing"), value.alias("value"),
        is_int.alias("is_int"), is_num.alias("is_num"),
    )
    column = Window.partitionBy("fetch_id", "col_idx")
    typed = typed.select(
        "*",
        F.bool_and(F.col("missing") | F.col("is_int")).over(column).alias("_all_int"),
        F.bool_and(F.col("missing") | F.col("is_num")).over(column).alias("_all_num"),
        F.bool_and("missing").over(column).alias("_all_missing"),
    )
    kind = (
        F.when(F.col("_all_missing"), "empty")
        .when(F.col("_all_int"), "integer")
        .when(F.col("_all_num"), "float")
        .otherwise("string")
    )
    out = typed.join(pages.select("fetch_id", "source"), "fetch_id")
    return out.select(
        "fetch_id",
        "source",
        "row_no",
        "col_idx",
        "column_name",
        kind.alias("kind"),
        "text",
        F.when((kind == "integer") & ~F.col("missing"), F.col("value").try_cast("bigint")).alias("int_value"),
        F.when(kind.isin("integer", "float") & ~F.col("missing"), F.col("value").try_cast("double")).alias(
            "float_value"
        ),
        F.when(~F.col("missing"), F.col("value")).alias("string_value"),
    )


def population_page_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of every accepted population page, with the name that enrichment gives them
    and how many of their cells are missing or numeric, to notice a changed header."""
    return page_columns_from_log(_log(spark, data_dir))


def page_columns_from_log(fetch_log: DataFrame, names: dict[str, str] = presets.ENRICHMENT_HEADERS) -> DataFrame:
    """One row per column of every accepted population page in ``fetch_log``; ``names`` maps
    column names to those that enrichment uses."""
    pages = one_copy(_page_texts(fetch_log))
    body = ~F.col("is_header")
    present = body & ~F.col("text").isin("", "N/A")
    number = body & F.regexp_replace("text", ",", "").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
    columns = html_tables.html_cells(pages).groupBy("fetch_id", "col_idx", "column_name", "body_rows").agg(
        F.count_if(present).alias("present"), F.count_if(number).alias("numeric")
    )
    renamed = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return columns.join(pages.select("fetch_id", "source", "fetched_at"), "fetch_id").select(
        "fetch_id",
        "source",
        "fetched_at",
        "col_idx",
        "column_name",
        F.try_element_at(renamed, F.col("column_name")).alias("renamed_to"),
        F.col("body_rows").cast("bigint").alias("body_rows"),
        (F.col("body_rows") - F.col("present")).alias("missing"),
        "numeric",
    )


def payload_chunk_savings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the accepted bodies of each URL as shared pieces, below ``root`` or in a new folder,
    and report the space saved. Fails if a body can't be rebuilt from its pieces."""
    root, log = root or new_run_dir(spark, "body-pieces"), accepted(_log(spark, data_dir))
    body_pieces.store_bodies(log, root)
    rebuilt = body_pieces.rebuilt_bodies(spark, root).select("fetch_id", F.col("body").alias("_rebuilt"))
    lost = log.select("fetch_id", "body").join(rebuilt, "fetch_id", "left").where(~F.col("body").eqNullSafe(F.col("_rebuilt")))
    if not lost.isEmpty():
        raise ValueError(f"bodies under {root} differ from those fetched")
    return body_pieces.space_saved(spark, root)

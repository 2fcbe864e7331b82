"""What changed from one landed population page to the next, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..functions.codes import strip_footnotes
from ..operators.edit_script import paired
from ..operators.ordering import time_block, with_previous
from ..session import shared_dir
from ..sources import html_tables
from ..tables import read_table
from . import landing


def population_page_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that editors inserted, deleted or changed from each state population page to the next."""
    return page_edits(read_table(spark, data_dir, "fetch_log"))


def page_edits(fetch_log: DataFrame) -> DataFrame:
    """One row per edit between successive accepted state population pages in ``fetch_log``.

    Rows pair by name and in order, as many as possible. A pair whose populations or share
    differ is 'changed', other rows of the earlier page are 'deleted' and those of the later one
    'inserted'; a row that moves is deleted and inserted.
    """
    shared_dir(fetch_log.sparkSession)
    pages = landing.one_copy(landing._page_texts(fetch_log, (presets.SOURCE_STATE_POPULATION,)))
    cells = html_tables.html_cells(pages).checkpoint()
    wanted = {header: name for header, name in presets.STATE_POPULATION_HEADERS.items() if name != "rank"}
    name = F.coalesce(F.upper(F.trim(strip_footnotes("region"))), F.lit(""))
    values = F.struct(landing.to_count("pop_2030").alias("pop_2030"), landing.to_count("pop_2020").alias("pop_2020"), "resident_share")
    rows = html_tables.pivot_columns(cells, wanted).select("fetch_id", F.struct("row_no", name.alias("name"), values.alias("values")).alias("row"))
    tables = rows.groupBy("fetch_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    dated = pages.select("fetch_id", "fetched_at").join(cells.select("fetch_id").distinct(), "fetch_id")
    # a page may have a table without body rows
    listed = dated.join(tables, "fetch_id", "left").select("fetch_id", F.coalesce("rows", F.array().cast(tables.schema["rows"].dataType)).alias("rows"))
    order = with_previous(dated, [], ["fetched_at", "fetch_id"], ["fetch_id"], time_block("fetched_at")).where("_has_prev")
    earlier = listed.select(F.col("fetch_id").alias("prev_fetch_id"), F.col("rows").alias("old_rows"))
    both = order.select("fetch_id", "prev_fetch_id").join(listed, "fetch_id").join(earlier, "prev_fetch_id")
    steps = both.select("fetch_id", "old_rows", "rows", F.explode(paired(F.col("old_rows.name"), F.col("rows.name"))).alias("step"))
    found = steps.select("fetch_id", F.get("old_rows", F.col("step.old")).alias("old"), F.get("rows", F.col("step.new")).alias("new"))
    edit = F.when(F.col("new").isNull(), "deleted").when(F.col("old").isNull(), "inserted").when(~F.col("old.values").eqNullSafe(F.col("new.values")), "changed")
    return found.select(
        "fetch_id",
        F.col("old.row_no").alias("old_row_no"),
        F.col("new.row_no").alias("row_no"),
        edit.alias("edit"),
        F.coalesce("new.name", "old.name").alias("name"),
    ).where(F.col("edit").isNotNull())

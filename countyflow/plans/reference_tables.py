"""Reports over the small stored reference collections: state codes, state and peer
populations and the peer map."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import collapse_spaces, compared_name, nfc
from ..operators.near_names import join_near
from ..tables import read_table
from .county_reports import repair_county_codes, with_usable_code


def fips_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes listed with more than one name, and names listed under more than one code.

    Names compare upper-cased, trimmed, with white space runs collapsed.
    """
    fips = read_table(spark, data_dir, "fips_states").select(
        "fips_code", "line_no", F.upper(collapse_spaces("state_name")).alias("name")
    )
    codes = fips.groupBy("fips_code").agg(
        F.count("*").alias("entries"),
        F.countDistinct("name").alias("others"),
        F.max_by("name", "line_no").alias("current"),
    ).where(F.col("others") >= 2)
    names = fips.groupBy("name").agg(
        F.count("*").alias("entries"),
        F.countDistinct("fips_code").alias("others"),
        F.max_by("fips_code", "line_no").alias("current"),
    ).where(F.col("others") >= 2)
    return codes.select(F.lit("code").alias("kind"), F.col("fips_code").alias("value"), "entries", "others", "current").unionByName(
        names.select(F.lit("name").alias("kind"), F.col("name").alias("value"), "entries", "others", "current")
    )


def state_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which compared state names occur in the code collection, the population table and
    the peer map."""
    fips = read_table(spark, data_dir, "fips_states")
    current = fips.groupBy("fips_code").agg(F.max_by("state_name", "line_no").alias("n"))
    sources = [
        current.select(compared_name("n").alias("name"), F.lit("codes").alias("src")),
        read_table(spark, data_dir, "state_population").select(compared_name("region").alias("name"), F.lit("pop").alias("src")),
        read_table(spark, data_dir, "state_peers").select(compared_name("us_state").alias("name"), F.lit("peers").alias("src")),
    ]
    allnames = sources[0].unionByName(sources[1]).unionByName(sources[2]).where(F.col("name").isNotNull())
    return allnames.groupBy("name").agg(
        F.bool_or(F.col("src") == "codes").alias("in_codes"),
        F.bool_or(F.col("src") == "pop").alias("in_population"),
        F.bool_or(F.col("src") == "peers").alias("in_peers"),
    )


def _peer_pop(c) -> F.Column:
    """A peer population text with plain and no-break spaces removed, as bigint if digits."""
    s = F.regexp_replace(F.col(c), "[  ]", "")
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))


def peer_population_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mapped state's population beside its peer region's, and their ratio."""
    peers = read_table(spark, data_dir, "state_peers")
    usa = read_table(spark, data_dir, "state_population").select(
        F.upper("region").alias("_uk"), F.col("pop_2030").alias("us_pop")
    )
    br = read_table(spark, data_dir, "peer_population").select(
        F.upper("territorial_unit").alias("_bk"), F.col("pop_2030").alias("peer_pop_text")
    )
    j = peers.join(usa, peers.us_state == usa._uk, "left").join(br, peers.peer_state == br._bk, "left")
    j = j.withColumn("peer_pop", _peer_pop("peer_pop_text"))
    ratio = F.when(F.col("peer_pop") != 0, F.col("us_pop") / F.col("peer_pop"))
    return j.select("us_state", "peer_state", "us_pop", "peer_pop_text", "peer_pop", ratio.alias("ratio"))


def peer_pair_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state paired with the peer region of closest population.

    States and peers are merged into one list ordered by population; each state's
    nearest peer is the last peer at or below it or the first at or above it, found
    with running windows, so no state is compared with every peer. Peers of equal
    population are first reduced to the one with the smallest name, then id.
    """
    states = read_table(spark, data_dir, "state_population").where(
        F.col("pop_2030").isNotNull() & (F.col("region") != "Total")
    ).select(F.col("region").alias("us_state"), F.col("pop_2030").alias("us_pop"), "_id")
    peers = read_table(spark, data_dir, "peer_population").select(
        "_id", F.col("territorial_unit").alias("peer_state"), _peer_pop("pop_2030").alias("peer_pop")
    ).where(F.col("peer_pop").isNotNull())
    best_at = peers.groupBy("peer_pop").agg(F.min(F.struct("peer_state", "_id")).alias("_p"))
    points = best_at.select(
        F.col("peer_pop").alias("_v"), F.lit(0).alias("_kind"), F.col("_p.peer_state").alias("_name"),
        F.col("_p._id").alias("_pid"),
        F.lit(None).cast("string").alias("us_state"), F.lit(None).cast("bigint").alias("us_pop"),
        F.lit(None).cast("string").alias("_sid"),
    ).unionByName(
        states.select(
            F.col("us_pop").alias("_v"), F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_name"),
            F.lit(None).cast("string").alias("_pid"),
            "us_state", "us_pop", F.col("_id").alias("_sid"),
        )
    )
    peer_point = F.when(
        F.col("_kind") == 0, F.struct(F.col("_v").alias("pop"), F.col("_name").alias("name"), F.col("_pid").alias("id"))
    )
    order = Window.orderBy("_v", "_kind")
    below = F.last(peer_point, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first(peer_point, ignorenulls=True).over(
        Window.orderBy("_v", F.desc("_kind")).rowsBetween(0, Window.unboundedFollowing)
    )
    cand = points.select("_kind", "us_state", "us_pop", "_sid", below.alias("_b"), above.alias("_a")).where(
        F.col("_kind") == 1
    )
    db = F.col("us_pop") - F.col("_b.pop")
    da = F.col("_a.pop") - F.col("us_pop")
    pick_below = F.col("_a").isNull() | (
        F.col("_b").isNotNull() & ((db < da) | ((db == da) & (F.struct("_b.name", "_b.id") <= F.struct("_a.name", "_a.id"))))
    )
    chosen = F.when(pick_below, F.col("_b")).otherwise(F.col("_a"))
    out = cand.select("us_state", "us_pop", chosen.alias("_c")).where(F.col("_c").isNotNull())
    return out.select(
        "us_state", "us_pop", F.col("_c.name").alias("peer_state"), F.col("_c.pop").alias("peer_pop"),
        F.abs(F.col("us_pop") - F.col("_c.pop")).alias("diff"),
    )


def near_miss_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names without an exact partner, with the names that are at most two typing errors away.

    ``population``: current state names among the population table's regions; ``peer``: peer
    regions of the peer map among those with a population; ``county``: county names of records
    whose code can't be repaired, among names of the same state that have a code.
    """
    t = lambda name: read_table(spark, data_dir, name)
    codes = t("fips_states").groupBy("fips_code").agg(F.max_by("state_name", "line_no").alias("name"))
    lookups = {
        "population": (codes, t("state_population").select(F.col("region").alias("target"))),
        "peer": (t("state_peers").select(F.col("peer_state").alias("name")), t("peer_population").select(F.col("territorial_unit").alias("target"))),
    }
    names, targets = [], []
    for lookup, (own, others) in lookups.items():
        missed = own.join(others, F.upper("name") == F.upper("target"), "left_anti")
        names.append(missed.select(F.lit(lookup).alias("lookup"), F.lit(None).cast("string").alias("state"), "name"))
        targets.append(others.select(F.lit(lookup).alias("lookup"), F.lit(None).cast("string").alias("state"), "target"))
    docs = with_usable_code(spark, data_dir, "_id", "county_name", "state_abbr").withColumn("state", F.nullif(F.upper(F.trim("state_abbr")), F.lit("")))
    lost = repair_county_codes(spark, data_dir).where("candidates = 0").select("_id")
    county = lambda rows, column: rows.where("state is not null").select(F.lit("county").alias("lookup"), "state", F.col("county_name").alias(column)).distinct()
    names.append(county(docs.where("_state is null").join(lost, "_id", "left_semi"), "name"))
    targets.append(county(docs.where("_state is not null"), "target"))
    clean = lambda tables, column: reduce(DataFrame.unionByName, tables).withColumn(column, nfc(compared_name(column))).where(F.col(column).isNotNull())
    return join_near(clean(names, "name"), clean(targets, "target"), ["lookup", "state"])

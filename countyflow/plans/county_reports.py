"""Reports over the stored county collection."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import code5, norm_name
from ..operators.county_stats import (
    both_known_sum,
    category_of,
    distinct_documents,
    four_digit_year,
    pooled_units,
    with_measures,
)
from ..operators.enrich import latest_lookup
from ..tables import bounded_broadcast, read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_docs")


def state_year_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled prevalence per state and survey year, copies counted once."""
    docs = with_measures(distinct_documents(_docs(spark, data_dir))).where(F.col("code5").isNotNull())
    agg = docs.groupBy("state_code", "survey_year").agg(
        F.count("*").alias("docs"),
        F.countDistinct("code5").alias("counties"),
        both_known_sum("cases").alias("cases_total"),
        both_known_sum("pop").alias("pop_total"),
    )
    names = latest_lookup(
        read_table(spark, data_dir, "fips_states").select("fips_code", "state_name", "line_no"),
        "fips_code",
        "state_name",
        "line_no",
    ).select(F.col("fips_code").alias("_code"), F.upper("state_name").alias("state_name"))
    joined = agg.join(bounded_broadcast(names), agg.state_code == F.col("_code"), "left")
    return joined.select(
        "state_code",
        "survey_year",
        "state_name",
        "docs",
        "counties",
        "cases_total",
        "pop_total",
        F.when(F.col("pop_total") != 0, F.col("cases_total") / F.col("pop_total")).alias("prevalence"),
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records per state by published map category."""
    docs = with_measures(distinct_documents(_docs(spark, data_dir))).where(F.col("code5").isNotNull())
    cat = F.trim("map_category")

    def n(label):
        return F.count(F.when(cat == label, 1)).cast("bigint")

    agg = docs.groupBy("state_code").agg(
        n("<1%").alias("below_1"),
        n("1-5%").alias("from_1_to_5"),
        n(">5%").alias("above_5"),
        F.count("*").alias("total"),
    )
    return agg.select(
        "state_code",
        "below_1",
        "from_1_to_5",
        "above_5",
        (F.col("total") - F.col("below_1") - F.col("from_1_to_5") - F.col("above_5")).alias("unknown"),
        "total",
    )


def top_counties_by_prevalence(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k counties with the highest pooled prevalence per state and survey year.

    The rank filter lets Spark cut each group to k rows before the shuffle.
    """
    units = pooled_units(_docs(spark, data_dir))
    w = Window.partitionBy("state_code", "survey_year").orderBy(F.desc("prevalence"), F.asc("code5"))
    ranked = units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("state_code", "survey_year", "rank", "code5", "cases_total", "pop_total", "prevalence")


def county_prevalence_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county's place within its state and survey year by pooled prevalence."""
    units = pooled_units(_docs(spark, data_dir))
    g = Window.partitionBy("state_code", "survey_year")
    below = F.rank().over(g.orderBy(F.asc("prevalence"))) - 1
    n = F.count("*").over(g)
    out = units.select(
        "code5",
        "survey_year",
        "state_code",
        "cases_total",
        "pop_total",
        "prevalence",
        n.alias("n"),
        F.rank().over(g.orderBy(F.desc("prevalence"))).alias("rank_desc"),
        below.alias("_below"),
    )
    return out.select(
        "code5",
        "survey_year",
        "state_code",
        "cases_total",
        "pop_total",
        "prevalence",
        "n",
        "rank_desc",
        F.when(F.col("n") > 1, F.col("_below") / (F.col("n") - 1)).otherwise(F.lit(0.0)).alias("percentile"),
    )


def prevalence_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Counties more than ``threshold`` population standard deviations from their
    state's mean prevalence in the same survey year (groups of at least three)."""
    units = pooled_units(_docs(spark, data_dir))
    stats = units.groupBy("state_code", "survey_year").agg(
        F.count("*").alias("_n"), F.avg("prevalence").alias("mean"), F.stddev_pop("prevalence").alias("sd")
    ).where((F.col("_n") >= 3) & (F.col("sd") > 0))
    joined = units.join(stats, ["state_code", "survey_year"])
    z = (F.col("prevalence") - F.col("mean")) / F.col("sd")
    return joined.select("code5", "survey_year", "state_code", "prevalence", "mean", "sd", z.alias("z")).where(
        F.abs(F.col("z")) > threshold
    )


def geo_grid_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled prevalence per one-degree map cell and survey year."""
    docs = with_measures(distinct_documents(_docs(spark, data_dir))).where(
        F.col("cases").isNotNull()
        & F.col("pop").isNotNull()
        & F.col("geo.latitude").isNotNull()
        & F.col("geo.longitude").isNotNull()
    )
    cells = docs.select(
        F.floor("geo.latitude").cast("int").alias("cell_lat"),
        F.floor("geo.longitude").cast("int").alias("cell_lon"),
        "survey_year",
        "cases",
        "pop",
    )
    agg = cells.groupBy("cell_lat", "cell_lon", "survey_year").agg(
        F.count("*").alias("docs"),
        F.sum("cases").cast("bigint").alias("cases_total"),
        F.sum("pop").cast("bigint").alias("pop_total"),
    )
    return agg.withColumn(
        "prevalence", F.when(F.col("pop_total") != 0, F.col("cases_total") / F.col("pop_total"))
    )


def state_prevalence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of each state's pooled prevalence across survey years."""
    rows = state_year_prevalence(spark, data_dir).select(
        "state_code", four_digit_year().alias("year"), "prevalence"
    ).where(F.col("year").isNotNull() & F.col("prevalence").isNotNull())
    agg = rows.groupBy("state_code").agg(
        F.count("*").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.covar_pop("year", "prevalence") / F.var_pop("year")).alias("slope"),
        F.min_by("prevalence", "year").alias("first_prev"),
        F.max_by("prevalence", "year").alias("last_prev"),
    )
    return agg.where(F.col("years") >= 2)


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How counties move between prevalence categories from one survey year to the next."""
    units = pooled_units(_docs(spark, data_dir)).select(
        "code5", four_digit_year().alias("year"), category_of("prevalence").alias("category")
    ).where(F.col("year").isNotNull())
    w = Window.partitionBy("code5").orderBy("year")
    pairs = units.select(
        F.col("year").alias("from_year"),
        F.lead("year").over(w).alias("to_year"),
        F.col("category").alias("from_category"),
        F.lead("category").over(w).alias("to_category"),
    ).where(F.col("to_year").isNotNull())
    return pairs.groupBy("from_year", "to_year", "from_category", "to_category").agg(
        F.count("*").alias("counties")
    )


def county_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county code: spellings of its name and the most common normalised one.

    Rows are first combined per (code, stored name), so the normaliser runs once per
    distinct spelling and a hot county is reduced before it is shuffled.
    """
    docs = with_measures(_docs(spark, data_dir)).where(F.col("code5").isNotNull() & F.col("county_name").isNotNull())
    spellings = docs.groupBy("code5", "county_name").agg(F.count("*").alias("n"))
    spellings = spellings.withColumn("norm", norm_name("county_name")).where(F.col("norm") != "")
    per_norm = spellings.groupBy("code5", "norm").agg(F.sum("n").alias("n"))
    top = per_norm.groupBy("code5").agg(
        F.min_by(F.col("norm"), F.struct(-F.col("n"), F.col("norm"))).alias("top_name"),
        F.max("n").alias("top_rows"),
        F.count("*").alias("norm_names"),
    )
    per_code = spellings.groupBy("code5").agg(F.sum("n").cast("bigint").alias("docs"), F.count("*").alias("raw_names"))
    out = per_code.join(top, "code5")
    return out.select(
        "code5", "docs", "raw_names", "norm_names", "top_name", (F.col("top_rows") / F.col("docs")).alias("top_share")
    )


def state_abbr_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """States whose county records disagree on the state abbreviation."""
    docs = with_measures(_docs(spark, data_dir)).where(F.col("code5").isNotNull() & F.col("state_abbr").isNotNull())
    per_abbr = docs.groupBy("state_code", F.upper(F.trim("state_abbr")).alias("abbr")).agg(F.count("*").alias("n"))
    agg = per_abbr.groupBy("state_code").agg(
        F.count("*").alias("abbrs"),
        F.min_by(F.col("abbr"), F.struct(-F.col("n"), F.col("abbr"))).alias("top_abbr"),
        F.max("n").alias("top_rows"),
        F.sum("n").alias("_rows"),
    )
    return agg.where(F.col("abbrs") >= 2).select(
        "state_code", "abbrs", "top_abbr", "top_rows", (F.col("_rows") - F.col("top_rows")).alias("other_rows")
    )


def with_usable_code(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Stored documents with ``columns``, ``code5`` and ``_state``: its state part if the state
    code collection has it, else NULL."""
    known = read_table(spark, data_dir, "fips_states").select(F.col("fips_code").alias("_state")).distinct()
    docs = _docs(spark, data_dir).select(*columns, code5("fips_county").alias("code5"))
    return docs.join(bounded_broadcast(known), F.substring("code5", 1, 2) == F.col("_state"), "left")


def repair_county_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes for documents whose own one is missing or of no known state.

    Documents of the same county name and state that have a usable code offer it; where
    they agree on one, it is the repaired code. Names are compared per distinct spelling, so
    a hot county is reduced before it is shuffled.
    """
    docs = with_usable_code(spark, data_dir, "_id", "fips_county", "county_name", "state_abbr")
    place = [
        F.nullif(norm_name("county_name"), F.lit("")).alias("_name"),
        F.nullif(F.upper(F.trim("state_abbr")), F.lit("")).alias("_abbr"),
    ]
    spellings = docs.where(F.col("_state").isNotNull()).select("county_name", "state_abbr", "code5").distinct()
    offers = spellings.select(*place, "code5").groupBy("_name", "_abbr").agg(
        F.countDistinct("code5").alias("_codes"), F.min("code5").alias("_code")
    )
    broken = docs.where(F.col("_state").isNull()).select("_id", "fips_county", *place)
    return broken.join(bounded_broadcast(offers), ["_name", "_abbr"], "left").select(
        "_id",
        "fips_county",
        F.coalesce("_codes", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("_codes") == 1, F.col("_code")).alias("repaired_code"),
    )


def compare_survey_and_stream(docs: DataFrame, latest: DataFrame) -> DataFrame:
    """Each county's prevalence in its latest survey year beside that of its newest message.

    ``latest`` has one row per ``fips_county`` with ``timestamp``, ``cases_asd`` and ``pop``.
    A county that only one side has keeps NULLs for the other.
    """
    surveys = pooled_units(docs).where(four_digit_year().isNotNull()).groupBy("code5").agg(
        F.max("survey_year").alias("survey_year"), F.max_by("prevalence", "survey_year").alias("survey_prevalence")
    )
    streamed = latest.where(F.col("fips_county").between(0, 99_999)).select(
        F.lpad(F.col("fips_county").cast("string"), 5, "0").alias("code5"),
        F.col("timestamp").alias("streamed_at"),
        F.when(F.col("pop") != 0, F.col("cases_asd") / F.col("pop")).alias("stream_prevalence"),
    )
    return surveys.join(streamed, "code5", "full_outer").select(
        "code5",
        "survey_year",
        "survey_prevalence",
        "streamed_at",
        "stream_prevalence",
        (F.col("stream_prevalence") - F.col("survey_prevalence")).alias("difference"),
    )


def duplicate_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of re-inserted copies and the copy to keep (earliest stored, then smallest id)."""
    docs = _docs(spark, data_dir)
    content = [c for c in docs.columns if c not in ("_id", "ingested_at")]
    groups = docs.groupBy(*content).agg(
        F.min_by("_id", F.struct("ingested_at", "_id")).alias("keep_id"),
        F.count("*").alias("copies"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "keep_id", "copies", "first_at", "last_at", "fips_county", "survey_year"
    )


def read_county_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full scan of the stored county collection without the document id."""
    return _docs(spark, data_dir).drop("_id")


def approx_prevalence_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record prevalence per state.

    ``percentile_approx`` keeps a mergeable quantile summary per state, so the rank
    error is at most n / accuracy and the state is combined map-side.
    """
    docs = with_measures(distinct_documents(_docs(spark, data_dir))).where(
        F.col("code5").isNotNull() & F.col("cases").isNotNull() & F.col("pop").isNotNull() & (F.col("pop") > 0)
    )
    value = F.col("cases") / F.col("pop")
    agg = docs.groupBy("state_code").agg(
        F.count("*").alias("n"), F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return agg.select(
        "state_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def sampled_county_audit(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 7) -> DataFrame:
    """A repeatable stratified sample: min(k, n) documents per state.

    Each document gets a seeded hash of its id as its random draw; the k smallest per
    state are kept. The rank filter is cut per partition before the shuffle, so a large
    state never travels whole.
    """
    docs = with_measures(_docs(spark, data_dir)).where(F.col("code5").isNotNull())
    draw = F.xxhash64(F.lit(seed), F.col("_id"))
    w = Window.partitionBy("state_code").orderBy(draw, F.col("_id"))
    ranked = docs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return ranked.select(
        "_id",
        "state_code",
        "survey_year",
        "county_name",
        "fips_county",
        "asd_cases",
        "population",
        "prevalence",
        "map_category",
        "ingested_at",
    )


def find_counties(
    spark: SparkSession,
    data_dir: str,
    where: dict | None = None,
    order_by=("ingested_at", "_id"),
    limit: int = 100,
) -> DataFrame:
    """Stored county documents matching an equality filter, numbered in order.

    Defaults: map category '>5%', ordered by storing time then id, first 100 rows.
    """
    from ..operators.find import find

    if where is None:
        where = {"map_category": ">5%"}
    return find(_docs(spark, data_dir), where, list(order_by), limit, position="pos")


def find_one_county(
    spark: SparkSession, data_dir: str, where: dict | None = None, order_by=("ingested_at", "_id")
) -> DataFrame:
    """The first stored document matching an equality filter (default: code '27053')."""
    from ..operators.find import find_one

    if where is None:
        where = {"fips_county": "27053"}
    return find_one(_docs(spark, data_dir), where, list(order_by))


def state_hidden_case_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest total cases of each state and survey year, with suppressed counts
    bounded by the prevalence published beside them."""
    return hidden_case_bounds(_docs(spark, data_dir))


def hidden_case_bounds(docs: DataFrame) -> DataFrame:
    """Bounds of the cases of each (state_code, survey_year) over documents with a code and a
    population.

    A missing count is a whole number whose percentage of the population rounds to the published
    one, both ends included. Where there is no such number, or no percentage, the document counts
    as unbounded and adds nothing to the totals. Decimals keep the bounds exact.
    """
    usable = with_measures(distinct_documents(docs)).where(F.col("code5").isNotNull() & (F.col("pop") > 0))
    percent = F.trim("prevalence")
    share = F.when(percent.rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.concat(percent, F.lit("E-2")).try_cast("decimal(18,17)"))
    half_step = F.lit(Decimal("0.0005"))
    people = F.col("pop").cast("decimal(19,0)")
    of_people = lambda part: people * part.try_cast("decimal(18,17)")
    bounded = usable.withColumn("_share", share).select(
        "state_code",
        "survey_year",
        "cases",
        "pop",
        F.col("_share").isNotNull().alias("_readable"),
        F.greatest(F.ceil(of_people(F.col("_share") - half_step)).cast("bigint"), F.lit(0)).alias("_low"),
        F.least(F.floor(of_people(F.least(F.col("_share") + half_step, F.lit(Decimal(1))))).cast("bigint"), F.col("pop")).alias("_high"),
    )
    known = F.col("cases").isNotNull()
    fits = ~known & F.col("_readable") & (F.col("_low") <= F.col("_high"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return bounded.groupBy("state_code", "survey_year").agg(
        F.count_if(known).alias("known"),
        F.count_if(fits).alias("bounded"),
        F.count_if(~known & ~fits).alias("unbounded"),
        total(F.when(known | fits, F.col("pop"))).alias("pop_total"),
        total(F.when(known, F.col("cases")).when(fits, F.col("_low"))).alias("cases_low"),
        total(F.when(known, F.col("cases")).when(fits, F.col("_high"))).alias("cases_high"),
    )

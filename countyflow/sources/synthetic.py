"""Repeatable synthetic county records with prevalence measures.

Every draw is a function of (seed, field, row id) through MD5, not of the partitioning,
so the same ids give the same records on any cluster layout, and DuckDB or any other
engine can recompute them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import prevalence, prevalence_category, prevalence_label

# Word lists for invented county names: a stem, a suffix and an optional kind.
NAME_STEMS = ("Ash", "Birch", "Cedar", "Clay", "Elder", "Fern", "Glen", "Haw", "Ivy", "Juniper", "Lark", "Maple",
              "North", "Oak", "Pine", "Quail", "Raven", "Stone", "Thistle", "Willow")
NAME_SUFFIXES = ("brook", "bury", "field", "ford", "gate", "haven", "hurst", "mere", "ridge", "stead", "ton", "vale",
                 "wick", "wood")
NAME_KINDS = ("", " County", " Parish", " Borough")


def uniform_draw(seed: int, field: str, row_id: Column) -> Column:
    """A uniform integer in [0, 2^32) from MD5 of 'seed:field:id'."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def _pick(words: tuple[str, ...], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (draw % len(words) + 1).cast("int"))


def synthetic_counties(ids: DataFrame, id_col: str = "id", seed: int = 42) -> DataFrame:
    """One synthetic county record per row id.

    Code in [1000, 9999], an invented name, population in [1000, 1000000], cases in
    [0, population], and the prevalence, its label and its map category.
    """
    rid = F.col(id_col)
    pop = (F.lit(1000) + uniform_draw(seed, "pop", rid) % 999001).cast("bigint")
    rows = ids.select(
        rid.alias("id"),
        (F.lit(1000) + uniform_draw(seed, "code", rid) % 9000).cast("bigint").alias("fips_county"),
        F.concat(
            _pick(NAME_STEMS, uniform_draw(seed, "stem", rid)),
            _pick(NAME_SUFFIXES, uniform_draw(seed, "suffix", rid)),
            _pick(NAME_KINDS, uniform_draw(seed, "kind", rid)),
        ).alias("county_name"),
        pop.alias("pop"),
        uniform_draw(seed, "cases", rid).alias("_u"),
    )
    rows = rows.withColumn("cases_asd", (F.col("_u") % (F.col("pop") + 1)).cast("bigint")).drop("_u")
    rows = rows.withColumn("prevalence_asd", prevalence("cases_asd", "pop"))
    return rows.select(
        "id", "fips_county", "county_name", "cases_asd", "pop", "prevalence_asd",
        prevalence_label("prevalence_asd").alias("prevalence_asd_ci"),
        prevalence_category("prevalence_asd").alias("map_category"),
    )

"""Enrichment of county rows with state names, populations and peer regions.

The four reference tables are small and fixed in size. They are joined with each other
first into one state dimension keyed by the two-digit state code, and that dimension is
joined once, broadcast after a size check, to the county rows. The county table is thus
never shuffled, whatever its size or skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..functions.codes import code_as_string, code_prefix, upper_key
from ..tables import bounded_broadcast


def latest_lookup(dim: DataFrame, key: str, value: str, order_by: str | None = None) -> DataFrame:
    """One row per key: the value of the row with the greatest ``order_by``.

    Without an order column the greatest value is taken, so the result stays
    deterministic.
    """
    if order_by is None:
        return dim.groupBy(key).agg(F.max(value).alias(value))
    return dim.groupBy(key).agg(F.max_by(value, order_by).alias(value))


def map_values(c, mapping: dict[str, str] = presets.PEER_MAP) -> Column:
    """Look a value up in a fixed literal map; anything not in it gives NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c if isinstance(c, Column) else F.col(c))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, failing at once with the available names when one is missing."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise KeyError(f"columns {missing} not found; available: {df.columns}")
    return df.withColumnsRenamed(mapping)


def state_dimension(
    fips_states: DataFrame,
    state_population: DataFrame,
    state_peers: DataFrame,
    peer_population: DataFrame,
) -> DataFrame:
    """fips_code -> state_name, usa_state_pop, br_state, br_state_pop.

    A code takes the name on its latest listing line. Names match exactly after
    upper-casing; repeated names give repeated rows, as the joins would on the county
    table, and a miss leaves NULL.
    """
    codes = latest_lookup(fips_states.select("fips_code", "state_name", "line_no"), "fips_code", "state_name", "line_no")
    codes = codes.select("fips_code", upper_key("state_name").alias("state_name"))
    usa = state_population.select(upper_key("region").alias("_usa_key"), F.col("pop_2030").alias("usa_state_pop"))
    peers = state_peers.select(F.col("us_state").alias("_peer_key"), upper_key("peer_state").alias("br_state"))
    brasil = peer_population.select(
        upper_key("territorial_unit").alias("_br_key"), F.col("pop_2030").cast("string").alias("br_state_pop")
    )
    dim = (
        codes.join(usa, codes.state_name == usa._usa_key, "left")
        .join(peers, F.col("state_name") == peers._peer_key, "left")
        .join(brasil, F.col("br_state") == brasil._br_key, "left")
    )
    return dim.select("fips_code", "state_name", "usa_state_pop", "br_state", "br_state_pop")


def enrich(
    counties: DataFrame,
    dim: DataFrame,
    code_col: str = "fips_county",
    pad_to: int | None = None,
    broadcast_dim: bool = True,
) -> DataFrame:
    """County rows with br_state and state_name in front and the state facts at the end.

    ``fips_state`` is the first two characters of the code as stored (after optional
    zero padding of short codes); a numeric code column becomes text. The other columns of ``counties`` pass through unchanged.
    """
    if dict(counties.dtypes)[code_col] != "string" or pad_to is not None:
        counties = counties.withColumn(code_col, code_as_string(code_col, pad_to))
    passthrough = [c for c in counties.columns]
    left = counties.withColumn("fips_state", code_prefix(code_col))
    right = dim.withColumnRenamed("fips_code", "_state_code")
    right = bounded_broadcast(right) if broadcast_dim else right
    joined = left.join(right, F.col("fips_state") == F.col("_state_code"), "left")
    return joined.select(
        "br_state",
        "state_name",
        *[F.col(c) for c in passthrough if c not in ("fips_state",)],
        "fips_state",
        "usa_state_pop",
        "br_state_pop",
    )

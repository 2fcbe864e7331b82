"""Exact k nearest neighbours on the sphere without comparing every pair.

Points are placed on the unit sphere in 3-D and bucketed into cubic cells. Each query
point looks at the 27 cells around its own; when its k-th candidate lies within one
cell width, no point outside that block can be closer, so the answer is exact. Points
left unresolved go to the next round with cells twice as wide, until cells span the
whole sphere. Each round is one equi-join on the cell key plus a top-k window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km by the haversine formula (degrees in)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _unit_vectors(points: DataFrame) -> DataFrame:
    la, lo = F.radians("lat"), F.radians("lon")
    return points.select(
        "id", "lat", "lon",
        (F.cos(la) * F.cos(lo)).alias("_x"), (F.cos(la) * F.sin(lo)).alias("_y"), F.sin(la).alias("_z"),
    )


def _cells(df: DataFrame, size: float) -> DataFrame:
    return df.withColumn("_cx", F.floor(F.col("_x") / size)).withColumn("_cy", F.floor(F.col("_y") / size)).withColumn(
        "_cz", F.floor(F.col("_z") / size)
    )


def start_cell_size(points: DataFrame, per_cell: float = 8.0) -> float:
    """A first cell width giving about ``per_cell`` points per cell over the points' extent."""
    b = points.agg(
        F.count("*").alias("n"), F.min("lat").alias("a"), F.max("lat").alias("b"),
        F.min("lon").alias("c"), F.max("lon").alias("d"),
    ).first()
    if not b["n"]:
        return 2.0
    band = abs(math.sin(math.radians(b["b"])) - math.sin(math.radians(b["a"])))
    area = max(band * math.radians(max(b["d"] - b["c"], 1e-6)), 1e-9)
    return min(2.0, max(1e-6, math.sqrt(per_cell * area / b["n"])))


def nearest_neighbours(points: DataFrame, k: int = 3) -> DataFrame:
    """For every point (id, lat, lon) its k nearest other points by great-circle distance.

    Returns id, rank (1..k), neighbor, distance_km; ties go to the smaller neighbour id.
    Fewer rows come out for a point when fewer other points exist.
    """
    shared_dir(points.sparkSession)
    base = _unit_vectors(points).persist()
    size = start_cell_size(points)
    pending = base.select("id", "lat", "lon", "_x", "_y", "_z")
    done, pendings = [], []
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    while True:
        final = size >= 2.0
        data = _cells(base, size).select(
            F.col("id").alias("neighbor"), F.col("lat").alias("_nlat"), F.col("lon").alias("_nlon"), "_cx", "_cy", "_cz"
        )
        q = _cells(pending, size)
        block = F.flatten(
            F.transform(
                offsets,
                lambda a: F.flatten(
                    F.transform(
                        offsets,
                        lambda b: F.transform(
                            offsets,
                            lambda c: F.struct(
                                (F.col("_cx") + a).alias("_cx"), (F.col("_cy") + b).alias("_cy"), (F.col("_cz") + c).alias("_cz")
                            ),
                        ),
                    )
                ),
            )
        )
        q = q.select("id", "lat", "lon", F.inline(block))
        pairs = q.join(data, ["_cx", "_cy", "_cz"]).where(F.col("id") != F.col("neighbor"))
        pairs = pairs.select("id", "neighbor", haversine_km("lat", "lon", "_nlat", "_nlon").alias("distance_km"))
        w = Window.partitionBy("id").orderBy("distance_km", "neighbor")
        top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        chord_limit_km = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, size / 2))
        status = top.groupBy("id").agg(F.count("*").alias("_found"), F.max("distance_km").alias("_kth"))
        resolved = status.where(
            F.lit(final) | ((F.col("_found") >= k) & (F.col("_kth") <= F.lit(chord_limit_km)))
        ).select("id")
        round_top = top.join(resolved, "id", "left_semi").select("id", F.col("rank").cast("int"), "neighbor", "distance_km")
        done.append(round_top.persist())
        if final:
            break
        next_pending = pending.join(resolved, "id", "left_anti").persist()
        pendings.append(next_pending)
        if next_pending.limit(1).count() == 0:
            break
        pending = next_pending
        size = min(2.0, size * 2)
    out = done[0]
    for extra in done[1:]:
        out = out.unionByName(extra)
    # keep the (small) result in the shared checkpoint folder and release the caches
    result = out.checkpoint(eager=True)
    for df in done + pendings:
        df.unpersist()
    base.unpersist()
    return result

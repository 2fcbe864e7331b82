"""Circles of neighbouring places whose cases exceed what their population leads one to expect
(a spatial scan statistic)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .geo import EARTH_RADIUS_KM

CIRCLE = "counties long, score double"
CHOSEN = "rank int, id string, counties long, radius_km double, cases long, expected double, score double"


def nearest_first(lat: np.ndarray, lon: np.ndarray, centre: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of all places by distance from one of them, itself first, then the given order;
    and these distances. Latitude and longitude are in radians."""
    part = np.sin((lat - lat[centre]) / 2) ** 2 + np.cos(lat) * np.cos(lat[centre]) * np.sin((lon - lon[centre]) / 2) ** 2
    part[centre] = -1
    order = np.argsort(part, kind="stable")
    return order, 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(part[order], 0, 1)))


def excess_scores(cases: np.ndarray, people: np.ndarray, all_cases: int, all_people: int) -> np.ndarray:
    """Log-likelihood ratio of each circle against one rate for everyone; 0 without an excess.

    The excess is taken from whole numbers, so circles at the common rate score exactly 0.
    """
    kind = np.int64 if all_cases * all_people < 2**63 else object
    more = ((cases.astype(kind) * all_people - people.astype(kind) * all_cases) / all_people).astype(float)
    high, rest = more > 0, (all_cases - cases).astype(float)
    inside = -cases * np.log1p(-np.divide(more, cases, out=np.zeros(len(more)), where=high))
    outside = -rest * np.log1p(np.divide(more, rest, out=np.zeros(len(more)), where=high & (rest > 0)))
    return np.where(high, np.maximum(inside + outside, 0), 0)


def best_circles(places: pd.DataFrame) -> pd.DataFrame:
    """The best circle around each wanted place: how many places it holds, and its score."""
    places = places.sort_values("id", ignore_index=True)
    cases, people = places["cases"].to_numpy(), places["people"].to_numpy()
    lat, lon = np.radians(places["lat"].to_numpy()), np.radians(places["lon"].to_numpy())
    all_cases, all_people, found = int(cases.sum()), int(people.sum()), []
    for centre in np.flatnonzero(places["wanted"]):
        order, _ = nearest_first(lat, lon, centre)
        n = people[order].cumsum()
        n = n[: np.searchsorted(n, all_people // 2, "right")]
        scores = excess_scores(cases[order[: len(n)]].cumsum(), n, all_cases, all_people)
        best = int(scores.argmax()) if len(n) else 0
        found.append((best + 1, scores[best] if len(n) else 0.0))
    own = places[places["wanted"]].drop(columns=["wanted", "block"])
    return own.assign(counties=[x[0] for x in found], score=[float(x[1]) for x in found])


def separate_circles(places: pd.DataFrame) -> pd.DataFrame:
    """Circles by falling score, without those that share a place with one before."""
    places = places.sort_values("id", ignore_index=True)
    cases, people = places["cases"].to_numpy(), places["people"].to_numpy()
    lat, lon = np.radians(places["lat"].to_numpy()), np.radians(places["lon"].to_numpy())
    scores, sizes = places["score"].to_numpy(), places["counties"].to_numpy()
    taken, out = np.zeros(len(places), bool), []
    for i in np.argsort(-scores, kind="stable"):
        size, score = int(sizes[i]), float(scores[i])
        if score <= 0:
            break
        if taken[i]:
            continue
        order, away = nearest_first(lat, lon, i)
        inside = order[:size]
        if not taken[inside].any():
            taken[inside] = True
            expected = int(cases.sum()) * int(people[inside].sum()) / int(people.sum())
            out.append((len(out) + 1, places["id"][i], size, away[size - 1], cases[inside].sum(), expected, score))
    return pd.DataFrame(out, columns=[c.split()[0] for c in CHOSEN.split(", ")])


def hot_spots(places: DataFrame, group: str, blocks: int = 16) -> DataFrame:
    """Separate circles with more cases than expected, for each value of ``group``.

    ``places`` has the columns group, id, lat, lon, cases and people (above 0), each id once in a
    group. A circle is a place with its nearest others, and holds at most half of the group's
    people. Returns group, rank (from 1, by falling score), id (of the centre), counties,
    radius_km, cases, expected, score. A group is a country's places in one year, some
    thousand rows; its circles are searched in ``blocks`` tasks, each with all the group's rows.
    """
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    columns = [F.col(group).alias("of"), "id", "lat", "lon", "cases", "people"]
    copies = places.select(*columns, own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    spread = copies.withColumn("wanted", F.col("own") == F.col("block")).drop("own")
    kind = places.schema[group].dataType.simpleString()
    plain = lambda rows: rows.astype({"of": object, "id": object})  # Arrow-backed columns without rows can't be returned
    # few bytes but real work: a set number of partitions keeps Spark from merging them into one task
    tasks = max(blocks, places.sparkSession.sparkContext.defaultParallelism)
    found = spread.repartition(tasks, "of", "block").groupBy("of", "block").applyInPandas(lambda rows: plain(best_circles(rows)), f"of {kind}, id string, lat double, lon double, cases long, people long, {CIRCLE}")

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        chosen = separate_circles(rows)
        chosen.insert(0, "of", [key[0]] * len(chosen))
        return plain(chosen)

    return found.repartition(tasks, "of").groupBy("of").applyInPandas(choose, f"of {kind}, {CHOSEN}").withColumnRenamed("of", group)

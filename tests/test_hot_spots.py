"""Hot spots against a plain scan of every circle."""

import math

import pytest
from countyflow.operators.hot_spots import hot_spots


def distance(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def scan(places):
    """places: id -> (lat, lon, cases, people); circles as (id, counties, cases, score), best first."""
    all_cases, all_people = sum(p[2] for p in places.values()), sum(p[3] for p in places.values())
    part = lambda a, b: a * math.log(a / b) if a else 0.0
    best = []
    for centre, at in places.items():
        others = sorted((o for o in places if o != centre), key=lambda o: (distance(at, places[o]), o))
        top, circle = (0.0, 0), [centre]
        for other in [None, *others]:
            circle = circle + [other] if other else circle
            c, n = sum(places[p][2] for p in circle), sum(places[p][3] for p in circle)
            if 2 * n > all_people:
                break
            if c * all_people > all_cases * n:
                expected = all_cases * n / all_people
                top = max(top, (part(c, expected) + part(all_cases - c, all_cases - expected), -len(circle)))
        if top[0] > 0:
            best.append((-top[0], centre, ([centre] + others)[: -top[1]]))
    taken, out = set(), []
    for score, centre, circle in sorted(best):
        if not taken & set(circle):
            taken |= set(circle)
            out.append((centre, len(circle), sum(places[p][2] for p in circle), -score))
    return out


def test_hot_spots_at_the_edges(spark):
    """Places made up for the test: one rate everywhere, no cases, one place alone, a null group,
    shared locations, all cases in one place, and counts too large for 64-bit products."""
    rows = [
        *[("even", str(i), float(i), 0.0, 3 * n, 10 * n) for i, n in enumerate((1, 2, 3, 7))],
        *[("none", str(i), 0.0, float(i), 0, 10) for i in range(3)],
        ("alone", "0", 1.0, 1.0, 5, 10),
        *[(None, i, 5.0, 5.0, c, 100) for i, c in (("a", 0), ("b", 9), ("c", 0), ("d", 0))],
        *[("large", str(i), float(i), 0.0, c * 10**10, 10**12) for i, c in enumerate((9, 8, 1, 1, 1))],
    ]
    found = hot_spots(spark.createDataFrame(rows, "year string, id string, lat double, lon double, cases long, people long"), "year").collect()
    got = {(r.year, r.id): (r.rank, r.counties, r.radius_km > 0, r.cases, r.expected) for r in found}
    assert got == {(None, "b"): (1, 1, False, 9, 2.25), ("large", "0"): (1, 2, True, 17 * 10**10, 8 * 10**10)}

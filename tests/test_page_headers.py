import datetime as dt
import itertools
import random
from fractions import Fraction

from countyflow import presets
from countyflow.operators.assignment import best_pairs
from countyflow.plans.landing import population_page_columns
from countyflow.plans.page_headers import match_headers, matched_page_headers


def pairs_by_trying_all(wanted, likeness):
    value = {(w, o): v for w, o, v in likeness}
    offers = sorted({o for _, o, _ in likeness})
    best = None
    for choice in itertools.product([*offers, None], repeat=wanted):
        taken = [o for o in choice if o is not None]
        if len(set(taken)) == len(taken) and all((w, o) in value for w, o in enumerate(choice) if o is not None):
            key = (-sum(value[w, o] for w, o in enumerate(choice) if o is not None), [99 if o is None else o for o in choice])
            best = min(best or (key, choice), (key, choice), key=lambda found: found[0])
    return list(best[1])


def test_best_pairs():
    rng = random.Random(5)
    for _ in range(300):
        likeness = [(w, o, Fraction(rng.randint(1, 3), 4)) for w in range(3) for o in range(5) if rng.random() < 0.5]
        assert best_pairs(3, likeness) == pairs_by_trying_all(3, likeness)


def page(i, source, heads, row):
    cells = lambda tag, texts: "".join(f"<{tag}>{t}</{tag}>" for t in texts)
    html = f'<table class="wikitable"><tr>{cells("th", heads)}</tr><tr>{cells("td", row)}</tr></table>'
    return (i, source, "u", 200, dt.datetime(2031, 1, i), "text/html; charset=utf-8", bytearray(html.encode()))


def test_changed_headers(spark):
    """Pages made up with moved, reworded and missing columns."""
    schema = "fetch_id long, source string, url string, status int, fetched_at timestamp, content_type string, body binary"
    heads = ["POPULAÇÃO (estimativa 2044)[9]", "Percentual", "Unidade  territorial[2]", "Posição", "Nota"]
    log = spark.createDataFrame(
        [
            page(1, presets.SOURCE_PEER_POPULATION, heads, ["3 200", "5,1", "Acre", "1", "x"]),
            page(2, presets.SOURCE_PEER_POPULATION, ["Unidade territorial", "Habitantes", "Unidade territorial"], ["77", "8", "Acre"]),
            page(3, presets.SOURCE_STATE_POPULATION, ["Resident estimate July 1, 2041", "Region or district"], ["1,000", "Halden"]),
        ],
        schema,
    )
    log = log.union(log.where("fetch_id = 1"))
    got = {(r.fetch_id, r.expected): (r.col_idx, r.column_name, r.likeness) for r in match_headers(log).collect()}
    assert match_headers(log).count() == len(got) == 12
    assert [got[1, e] for e in presets.PEER_POPULATION_HEADERS.values()] == [
        (3, "Posição", 1.0), (2, "Unidade territorial[2]", 1.0), (0, "POPULAÇÃO (estimativa 2044)[9]", 1.0), (1, "Percentual", 1.0)
    ]
    assert [got[2, e][0] for e in presets.PEER_POPULATION_HEADERS.values()] == [None, 2, None, None]
    assert [got[3, e][0] for e in presets.STATE_POPULATION_HEADERS.values()] == [1, 0, None, None]
    assert got[3, "pop_2030"][2] == 0.75  # three of the four words


def test_headers_of_landed_pages(spark, data_dir):
    """Where a page has the exact header, that column is found."""
    named = {header: name for own in (presets.STATE_POPULATION_HEADERS, presets.PEER_POPULATION_HEADERS) for header, name in own.items()}
    exact = {(r.fetch_id, named[r.column_name]): r.col_idx for r in population_page_columns(spark, data_dir).collect() if r.column_name in named}
    rows = matched_page_headers(spark, data_dir).collect()
    got = {(r.fetch_id, r.expected): r.col_idx for r in rows}
    assert len(got) == len(rows) == 4 * len({r.fetch_id for r in rows})
    assert exact and exact == {key: got[key] for key in exact}

import datetime as dt
import itertools
import random

from countyflow import presets
from countyflow.operators.edit_script import common_pairs
from countyflow.plans.page_edits import page_edits, population_page_diff
from countyflow.plans.landing import state_population_history


def pairs_by_trying_all(old, new):
    equal = [(i, j) for i, a in enumerate(old) for j, b in enumerate(new) if a == b]
    for n in range(min(len(old), len(new)), -1, -1):
        for chosen in itertools.combinations(equal, n):
            if all(p[0] < q[0] and p[1] < q[1] for p, q in itertools.pairwise(chosen)):
                return list(chosen)


def test_pairs_are_most_and_first():
    rng = random.Random(3)
    for _ in range(400):
        old, new = (rng.choices("abc", k=rng.randrange(6)) for _ in range(2))
        assert common_pairs(old, new) == pairs_by_trying_all(old, new)


def page(i, rows, more=""):
    heads = list(presets.STATE_POPULATION_HEADERS)
    cells = lambda tag, texts: "<tr>" + "".join(f"<{tag}>{t}</{tag}>" for t in texts) + "</tr>"
    html = f'<table class="wikitable">{cells("th", heads)}{"".join(cells("td", r) for r in rows)}</table>{more}'
    return (i, presets.SOURCE_STATE_POPULATION, "u", 200, dt.datetime(2031, 1, i), "text/html", bytearray(html.encode()))


def test_edits(spark):
    """Pages made up for the test: a changed count, swapped neighbours, an empty table."""
    row = lambda name, pop: [{"region": name, "pop_2030": pop, "pop_2020": "N/A"}.get(c, "1") for c in presets.STATE_POPULATION_HEADERS.values()]
    schema = "fetch_id long, source string, url string, status int, fetched_at timestamp, content_type string, body binary"
    log = spark.createDataFrame(
        [
            page(1, [row("A", "1,000"), row("B", "2"), row("C", "3")]),
            page(2, [row("a[2]", "1000"), row("C", "4"), row("B", "2")]),
            page(3, []),
            page(4, [row("", "1")]),
        ],
        schema,
    )
    got = {tuple(r) for r in page_edits(log.union(log)).collect()}
    assert got == {
        (2, 2, None, "deleted", "C"), (2, None, 1, "inserted", "C"),
        (3, 0, None, "deleted", "A"), (3, 1, None, "deleted", "C"), (3, 2, None, "deleted", "B"),
        (4, None, 0, "inserted", ""),
    }


def test_edits_lead_from_page_to_page(spark, data_dir):
    pages = {}
    for r in state_population_history(spark, data_dir).collect():
        pages.setdefault((r.fetched_at, r.fetch_id), {})[r.row_no] = r
    edits = {}
    for r in population_page_diff(spark, data_dir).collect():
        edits.setdefault(r.fetch_id, []).append(r)
    ordered = sorted(pages)
    assert set(edits) <= {fetch_id for _, fetch_id in ordered[1:]}
    for earlier, later in itertools.pairwise(ordered):
        own = edits.get(later[1], [])
        gone, come = ({getattr(r, c) for r in own if r.edit == e} for c, e in (("old_row_no", "deleted"), ("row_no", "inserted")))
        old = [n for n in sorted(pages[earlier]) if n not in gone]
        new = [n for n in sorted(pages[later]) if n not in come]
        changed = {(r.old_row_no, r.row_no) for r in own if r.edit == "changed"}
        assert len(old) == len(new) and changed <= set(zip(old, new))
        assert all(pages[earlier][i].pop_2030 == pages[later][j].pop_2030 for i, j in set(zip(old, new)) - changed)

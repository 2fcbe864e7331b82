import datetime as dt
import random
import re
import unicodedata

from countyflow import presets
from countyflow.operators.near_names import join_near
from countyflow.plans.county_reports import repair_county_codes
from countyflow.plans.reference_tables import near_miss_names
from countyflow.sources.html_tables import table_cells
from countyflow.sources.payloads import scan_payloads, unknown_charsets
from countyflow.tables import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_near_pairs_match_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.choice((0, 1, 2, 3, 5, 8, 12))))
    names, targets = ([(rng.choice(("x", None)), word()) for _ in range(250)] for _ in range(2))
    targets.append(("x", "long " * 60))
    names.append(("x", "long " * 59 + "lng !"))
    got = join_near(spark.createDataFrame(names, "g string, name string"), spark.createDataFrame(targets, "g string, target string"), ["g"]).collect()
    want = {(g, a, b, edits(a, b)) for g, a in names for h, b in targets if g == h and abs(len(a) - len(b)) < 3 and edits(a, b) < 3}
    assert len(got) == len(want) > 300 and {tuple(r) for r in got} == want


def clean(text):
    text = re.sub(r"\[\w+\]", "", text or "")
    return unicodedata.normalize("NFC", " ".join(text.split()).upper())


def test_near_miss_names(spark, data_dir):
    t = lambda name: read_table(spark, data_dir, name).collect()
    current = {}
    for r in sorted(t("fips_states"), key=lambda r: r.line_no):
        current[r.fips_code] = r.state_name
    pairs = set()

    def add(lookup, state, names, targets):
        for a in {clean(n) for n in names} - {""}:
            for b in {clean(n) for n in targets} - {""}:
                if abs(len(a) - len(b)) < 3 and edits(a, b) < 3:
                    pairs.add((lookup, state, a, b, edits(a, b)))

    missed = lambda names, targets: [n for n in names if n.upper() not in {(x or "").upper() for x in targets}]
    regions, units = [r.region for r in t("state_population")], [r.territorial_unit for r in t("peer_population")]
    add("population", None, missed(current.values(), regions), regions)
    add("peer", None, missed([r.peer_state for r in t("state_peers")], units), units)
    broken = {r._id: r.candidates for r in repair_county_codes(spark, data_dir).collect()}
    states = {}
    for r in t("county_docs"):
        own = states.setdefault((r.state_abbr or "").strip(" ").upper(), (set(), set()))
        if broken.get(r._id, 0) == 0:
            own[r._id not in broken].add(r.county_name)
    for state, (names, targets) in states.items():
        if state:
            add("county", state, names, targets)
    got = near_miss_names(spark, data_dir).collect()
    assert len(got) == len(pairs) > 0 and {tuple(r) for r in got} == pairs


def test_declared_charsets(spark):
    cases = [
        ("utf-16", "é中", "é中".encode("utf-16"), False),
        ("Shift_JIS", "カナ", "カナ".encode("shift_jis"), False),
        ("gb2312", "中�", "中".encode("gb2312") + b"\xff", True),
        ("no-such", "é", "é".encode(), False),
        ("hex", "ab", b"ab", False),
        ("latin-1", "é", b"\xe9", False),
        (None, "é�", "é".encode() + b"\xff", True),
    ]
    rows = [
        (i, "s", "u", 200, dt.datetime(2031, 1, 1), f"text/html; charset={name}" if name else None, bytearray(body))
        for i, (name, _, body, _) in enumerate(cases)
    ]
    log = spark.createDataFrame(rows, "fetch_id long, source string, url string, status int, fetched_at timestamp, content_type string, body binary")
    assert {r.fetch_id: (r.body_text, r.bad_bytes) for r in scan_payloads(log).collect()} == {i: (c[1], c[3]) for i, c in enumerate(cases)}
    assert {(r.charset, r.fetches) for r in unknown_charsets(log).collect()} == {("no-such", 1), ("hex", 1)}


def test_cells_that_span_too_much():
    cell = '<tr><td rowspan="9999999" colspan="9999999">a</td></tr>'
    cells = table_cells(f'<table class="{presets.TABLE_CLASS}">{cell}<tr></tr></table>')
    assert len(cells) == 2 * 1000 and {c[0] for c in cells} == {0, 1}

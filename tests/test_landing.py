"""Landing jobs checked against plain-Python versions of the same rules."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from countyflow.plans import county_sync, landing, refresh
from countyflow.sources.html_tables import table_cells

START = "state-level    place"
END = "county-level      place"


def _log_rows(data_dir):
    return pq.read_table(os.path.join(data_dir, "fetch_log.parquet")).to_pylist()


def _decode(row):
    ct = row["content_type"] or ""
    m = re.search(r'(?i)charset\s*=\s*"?([^;"\s]+)', ct)
    cs = m.group(1).lower() if m else "utf-8"
    if cs in ("iso-8859-1", "latin-1", "latin1"):
        return row["body"].decode("latin-1")
    return row["body"].decode("utf-8", "replace")


def _accepted(rows, source=None):
    return [r for r in rows if r["status"] == 200 and r["body"] is not None and (source is None or r["source"] == source)]


def test_scan_payloads_decodes_like_python(spark, data_dir):
    got = Counter((r.fetch_id, r.body_text, r.bad_bytes) for r in landing.scan_payloads_job(spark, data_dir).collect())
    rows = _accepted(_log_rows(data_dir))
    want = Counter()
    for r in rows:
        text = _decode(r)
        bad = "�" in text and "�" not in r["body"].decode("utf-8", "ignore")
        want[(r["fetch_id"], text, bad)] += 1
    assert got == want


def _py_records(rows):
    out = []
    for r in rows:
        try:
            arr = json.loads(r["body"].decode("utf-8", "replace"))
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for i, o in enumerate(arr):
            if not isinstance(o, dict):
                continue
            fields = []
            for k in ("survey_year", "state_abbr", "county_name", "fips_county", "asd_cases", "population",
                      "prevalence", "prevalence_ci", "map_category"):
                v = o.get(k)
                fields.append(None if v is None else v if isinstance(v, str) else json.dumps(v))
            g = o.get("geo")
            if g is None:
                geo = None
            else:
                def num(x):
                    try:
                        return float(x) if x is not None else None
                    except (TypeError, ValueError):
                        return None
                geo = (num(g.get("latitude")), num(g.get("longitude"))) if isinstance(g, dict) else (None, None)
            out.append((r["fetch_id"], i, *fields, geo))
    return Counter(out)


def _spark_records(df):
    return Counter(tuple(r[:-1]) + ((tuple(r[-1]) if r[-1] is not None else None),) for r in df.collect())


def test_county_json_records_match_python(spark, data_dir):
    want = _py_records(_accepted(_log_rows(data_dir), "county_api"))
    assert _spark_records(landing.county_json_records(spark, data_dir)) == want


def test_ingest_county_records_uses_newest_parsable_page(spark, data_dir):
    rows = _accepted(_log_rows(data_dir), "county_api")
    best = {}
    for r in rows:
        try:
            ok = isinstance(json.loads(r["body"].decode("utf-8", "replace")), list)
        except ValueError:
            ok = False
        if ok and (r["url"] not in best or (r["fetched_at"], r["fetch_id"]) > (best[r["url"]]["fetched_at"], best[r["url"]]["fetch_id"])):
            best[r["url"]] = r
    want = _py_records(best.values())
    assert _spark_records(landing.ingest_county_records(spark, data_dir)) == want


def _listing_log(spark, tmp_path, listings):
    """A fetch log that holds the given code listings, one a day."""
    rows = [(i, "fips_listing", "http://codes.example/list", 200, dt.datetime(2031, 1, i), "text/plain", body.encode()) for i, body in listings]
    schema = "fetch_id long, source string, url string, status int, fetched_at timestamp, content_type string, body binary"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "fetch_log.parquet"))
    return str(tmp_path)


LISTINGS = [
    (1, f"codes\n{START}\n 01   ALDEN\n 02\tNORTH  BAY\n------\n{END}\n 01001 Somewhere\n"),
    (2, f"{START}\n 01   ALDEN\n 02 NORTH COVE\n 04 CORVA\n{END}\n"),
    (3, f"{START}\n 02 NORTH COVE\n 04 CORVA\n{END}\n"),
]


def test_fips_lines_and_codes_of_small_listings(spark, tmp_path):
    folder = _listing_log(spark, tmp_path, LISTINGS)
    lines = sorted(tuple(r) for r in landing.fips_text_section(spark, folder).collect() if r.fetch_id == 1)
    assert lines == [(1, 3, " 01   ALDEN"), (1, 4, " 02\tNORTH  BAY"), (1, 5, "------")]
    codes = sorted(tuple(r) for r in landing.fips_code_names(spark, folder).collect())
    assert codes == [
        (1, 3, "01", "ALDEN"),
        (1, 4, "02", "NORTH BAY"),
        (2, 2, "01", "ALDEN"),
        (2, 3, "02", "NORTH COVE"),
        (2, 4, "04", "CORVA"),
        (3, 2, "02", "NORTH COVE"),
        (3, 3, "04", "CORVA"),
    ]


def test_ingest_fips_codes_takes_the_newest_listing(spark, tmp_path):
    got = landing.ingest_fips_codes(spark, _listing_log(spark, tmp_path, LISTINGS)).collect()
    assert sorted((r.fips_code, r.state_name) for r in got) == [("02", "NORTH COVE"), ("04", "CORVA")]


def test_text_section_marker_rules(spark):
    from countyflow.sources.fips_listing import split_code_name, text_section

    texts = [
        (1, f"x\n{START}\n 01  A\tB\n{START}\n 02 C\n{END}\n 03 D"),
        (2, f"{END}\n{START}\n 01 A"),
        (3, " 01 A\n 02 B"),
        (4, f"{START}\r\n 01 A\r 02 B\r\n"),
        (5, f"{START}\n lonely\n\n 05 E"),
    ]
    df = spark.createDataFrame(texts, "fetch_id long, body_text string")
    got = sorted(tuple(r) for r in split_code_name(text_section(df)).collect())
    assert got == [(1, 3, "01", "A B"), (1, 5, "02", "C"), (4, 2, "01", "A"), (4, 3, "02", "B"), (5, 4, "05", "E")]


def test_html_cells_match_parser_on_every_page(spark, data_dir):
    rows = [r for r in _accepted(_log_rows(data_dir)) if r["source"] in ("state_population_page", "peer_population_page")]
    want = Counter()
    for r in rows:
        for cell in table_cells(_decode(r)):
            want[(r["fetch_id"], *cell)] += 1
    got = Counter(tuple(r) for r in landing.html_table_cells(spark, data_dir).collect())
    assert got == want


def test_html_spans_headers_and_first_table():
    html = (
        '<table class="infobox"><tr><td>decoy</td></tr></table>'
        '<table class="sortable wikitable"><tr><th rowspan="2">Name</th><th colspan="2">Pop<sup>[8]</sup></th></tr>'
        "<tr><th>2023</th><th>Earlier</th></tr><tr><th><a href='#'>A&nbsp;b</a></th><td>7,400</td></tr>"
        '</table><table class="wikitable"><tr><td>second</td></tr></table>'
    )
    cells = table_cells(html)
    assert (0, 1, True, "Pop[8]") in cells and (1, 0, True, "Name") in cells
    assert (2, 0, False, "A b") in cells and (2, 1, False, "7,400") in cells
    assert all(c[3] != "second" for c in cells)
    assert table_cells("<table><tr><td>x</td></tr></table>") == []


def test_incremental_ingest_equals_full_ingest(spark, data_dir, tmp_path):
    full = _spark_records(landing.ingest_county_records(spark, data_dir))
    root = str(tmp_path / "inc")
    log = spark.read.parquet(os.path.join(data_dir, "fetch_log.parquet"))
    county_sync.incremental_run(spark, log, root, 5)
    # a run stopped after its collection write but before the mark is simply redone
    mark_before = county_sync._mark(spark, root)
    county_sync.incremental_run(spark, log, root, 7)
    from countyflow.sources.collections import replace_collection

    replace_collection(spark.createDataFrame([mark_before], "fetched_us bigint, fetch_id bigint"), root, county_sync.MARK)
    while county_sync.incremental_run(spark, log, root, 6) > 0:
        pass
    assert county_sync.incremental_run(spark, log, root) == 0
    out = county_sync.read_keyed_table(spark, root, county_sync.INCREMENTAL).select(
        "fetch_id", "item_no", *county_sync.FIELDS, "geo"
    )
    assert _spark_records(out) == full


def test_ingest_sources_keeps_old_collection_on_empty_source(spark, tiny_dir, tmp_path):
    root = str(tmp_path / "col")
    first = dict(refresh.ingest_sources(spark, tiny_dir, root).collect())
    assert first["county"] > 0 and first["fips"] > 0
    log = spark.read.parquet(os.path.join(tiny_dir, "fetch_log.parquet"))
    only_errors = log.where("status <> 200")
    second = dict(refresh.ingest_sources_into(spark, only_errors, root).collect())
    assert second == first


def test_refresh_final_rerun_is_identical(spark, tiny_dir, tmp_path):
    root = str(tmp_path / "final")
    a = Counter(map(tuple, refresh.refresh_final(spark, tiny_dir, root).collect()))
    b = Counter(map(tuple, refresh.refresh_final(spark, tiny_dir, root).collect()))
    assert a == b and sum(a.values()) > 0


def test_county_upsert_rerun_changes_nothing(spark, tiny_dir, tmp_path):
    root = str(tmp_path / "upsert")
    a = Counter(map(tuple, county_sync.county_collection_upsert(spark, tiny_dir, root).collect()))
    b = Counter(map(tuple, county_sync.county_collection_upsert(spark, tiny_dir, root).collect()))
    assert a == b
    assert a[next(iter(a))] >= 1


@pytest.mark.parametrize("job", ["ingest_state_population", "ingest_peer_population", "population_snapshot_changes",
                                 "fips_listing_changes", "county_page_coverage", "payload_schema_profile",
                                 "fetch_health_daily", "unchanged_payloads", "typed_html_tables"])
def test_landing_jobs_run(spark, data_dir, job):
    df = getattr(landing, job)(spark, data_dir)
    df.collect()


def test_missing_header_fails_listing_available(spark, tmp_path):
    import datetime as dt

    # a made-up state page whose table lacks the expected population columns
    html = '<table class="wikitable"><tr><th>Region or district</th><th>Other</th></tr><tr><td>A</td><td>1</td></tr></table>'
    log = spark.createDataFrame(
        [(1, "state_population_page", "u", 200, dt.datetime(2031, 1, 1), "text/html", html.encode())],
        "fetch_id long, source string, url string, status int, fetched_at timestamp, content_type string, body binary",
    )
    with pytest.raises(Exception) as err:
        landing.state_population_from_log(log).collect()
    assert "available headers" in str(err.value) and "Other" in str(err.value)


def _py_history(data_dir):
    hist = []
    rows = {r["fetch_id"]: r for r in _accepted(_log_rows(data_dir), "state_population_page")}
    for fid, r in rows.items():
        cells = table_cells(_decode(r))
        heads = {}
        for ri, ci, h, t in cells:
            if h:
                heads.setdefault(ci, []).append((ri, t))
        names = {ci: " ".join(t for _, t in sorted(v)).strip() for ci, v in heads.items()}
        nh = len({ri for ri, _, h, _ in cells if h})
        col = {v: k for k, v in names.items()}
        body = {}
        for ri, ci, h, t in cells:
            if not h:
                body.setdefault(ri - nh, {})[ci] = t
        for rn, vals in body.items():
            region = vals.get(col.get("Region or district Region or district"))
            raw = (vals.get(col.get("Resident estimate[6][c] July 1, 2030 (est.)")) or "").replace(",", "")
            hist.append((fid, r["fetched_at"], rn, region, int(raw) if raw.isdigit() else None))
    return hist


def test_population_snapshot_changes_match_python(spark, data_dir):
    best = {}
    for fid, at, rn, region, pop in _py_history(data_dir):
        if region is None:
            continue
        name = re.sub(r"\[[^\W_]+\]", "", region).strip(" ").upper()
        if name in ("", "TOTAL"):
            continue
        if (name, fid) not in best or rn < best[(name, fid)][1]:
            best[(name, fid)] = (at, rn, pop)
    per_name = {}
    for (name, fid), (at, rn, pop) in best.items():
        per_name.setdefault(name, []).append((at, fid, pop))
    want = {}
    for name, snaps in per_name.items():
        snaps.sort()
        for (a0, f0, p0), (a1, f1, p1) in zip(snaps, snaps[1:]):
            want[(name, f1)] = (p0, p1, None if p0 is None or p1 is None else p1 - p0)
    got = {(r.name, r.fetch_id): (r.prev_pop, r.pop, r.change)
           for r in landing.population_snapshot_changes(spark, data_dir).collect()}
    assert got == want


def test_fips_listing_changes_of_small_listings(spark, tmp_path):
    got = landing.fips_listing_changes(spark, _listing_log(spark, tmp_path, LISTINGS)).collect()
    assert sorted((r.fetch_id, r.fips_code, r.old_name, r.new_name, r.change) for r in got) == [
        (2, "02", "NORTH BAY", "NORTH COVE", "renamed"),
        (2, "04", None, "CORVA", "added"),
        (3, "01", "ALDEN", None, "removed"),
    ]


def _json_array(text):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def _unique_by_fetch(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["fetch_id"], r)
    return list(seen.values())


def test_county_page_coverage_matches_python(spark, data_dir):
    rows = _unique_by_fetch([r for r in _log_rows(data_dir) if r["source"] == "county_api"])
    per = {}
    for r in rows:
        m = re.search(r"\$offset=([0-9]+)", r["url"])
        if not m:
            continue
        off = int(m.group(1))
        arr = _json_array(_decode(r)) if r["status"] == 200 and r["body"] is not None else None
        p = per.setdefault(off, [0, 0, None])
        p[0] += 1
        if arr is not None:
            p[1] += 1
            if p[2] is None or (r["fetched_at"], r["fetch_id"]) > p[2][0]:
                p[2] = ((r["fetched_at"], r["fetch_id"]), len(arr))
    top = max(per)
    want = {o: (per.get(o, [0, 0, None])[0], per.get(o, [0, 0, None])[1],
                per[o][2][1] if o in per and per[o][2] else None) for o in range(0, top + 1, 500)}
    got = {r.page_offset: (r.fetches, r.ok_fetches, r.records) for r in landing.county_page_coverage(spark, data_dir).collect()}
    assert got == want


def test_payload_schema_profile_matches_python(spark, data_dir):
    recs, pages = Counter(), {}
    for r in _unique_by_fetch(_accepted(_log_rows(data_dir), "county_api")):
        arr = _json_array(_decode(r))
        if arr is None:
            continue
        for o in arr:
            if not isinstance(o, dict):
                continue
            for k, v in o.items():
                t = ("null" if v is None else "boolean" if isinstance(v, bool) else "integer" if isinstance(v, int)
                     else "number" if isinstance(v, float) else "string" if isinstance(v, str)
                     else "object" if isinstance(v, dict) else "array")
                recs[(k, t)] += 1
                pages.setdefault((k, t), set()).add(r["fetch_id"])
    got = {(r.key_name, r.json_type): (r.records, r.pages) for r in landing.payload_schema_profile(spark, data_dir).collect()}
    assert got == {k: (n, len(pages[k])) for k, n in recs.items()}


def test_population_ingests_match_python(spark, data_dir):
    rows = _log_rows(data_dir)

    def newest_table(source):
        cands = []
        for r in _unique_by_fetch(_accepted(rows, source)):
            cells = table_cells(_decode(r))
            if cells:
                cands.append(((r["fetched_at"], r["fetch_id"]), cells))
        return max(cands, key=lambda c: c[0])[1] if cands else []

    cells = newest_table("peer_population_page")
    top = min(ri for ri, _, h, _ in cells if h)
    head = {ci: t for ri, ci, h, t in cells if h and ri == top}
    nh = len({ri for ri, _, h, _ in cells if h})
    col = {t: ci for ci, t in head.items()}
    body = {}
    for ri, ci, h, t in cells:
        if not h:
            body.setdefault(ri - nh, {})[ci] = t
    names = ["Posição", "Unidade territorial", "População (Estimativa 2030)[5]", "Percentual"]
    want = {rn: tuple(v.get(col[n]) for n in names) for rn, v in body.items()}
    got = {r.row_no: (r.position, r.territorial_unit, r.pop_2030, r.percent)
           for r in landing.ingest_peer_population(spark, data_dir).collect()}
    assert got == want

    cells = newest_table("state_population_page")
    heads = {}
    for ri, ci, h, t in cells:
        if h:
            heads.setdefault(ci, []).append((ri, t))
    flat = {" ".join(t for _, t in sorted(v)).strip(): ci for ci, v in heads.items()}
    nh = len({ri for ri, _, h, _ in cells if h})
    body = {}
    for ri, ci, h, t in cells:
        if not h:
            body.setdefault(ri - nh, {})[ci] = t

    def count(t):
        t = (t or "").replace(",", "")
        return int(t) if t.isascii() and t.isdigit() else None

    want = {}
    for rn, v in body.items():
        want[rn] = (v.get(flat["Region or district Region or district"]),
                    count(v.get(flat["Resident estimate[6][c] July 1, 2030 (est.)"])),
                    count(v.get(flat["Resident estimate[6][c] April 1, 2020"])),
                    v.get(flat["Share of residents Share of residents"]))
    got = {r.row_no: (r.region, r.pop_2030, r.pop_2020, r.resident_share)
           for r in landing.ingest_state_population(spark, data_dir).collect()}
    assert got == want


def test_typed_tables_recognise_numbers_and_missing(spark):
    import datetime as dt

    # made-up page: one integer column, one with a dash, one float column
    html = ('<table class="wikitable"><tr><th>N</th><th>A</th><th>B</th><th>C</th></tr>'
            "<tr><td>x</td><td>1,234</td><td>5</td><td>1.5</td></tr>"
            "<tr><td>y</td><td>N/A</td><td>—</td><td>2</td></tr></table>")
    log = spark.createDataFrame(
        [(1, "state_population_page", "u", 200, dt.datetime(2031, 1, 1), "text/html", html.encode())],
        "fetch_id long, source string, url string, status int, fetched_at timestamp, content_type string, body binary",
    )
    import countyflow.plans.landing as L

    got = {(r.column_name, r.row_no): (r.kind, r.int_value, r.float_value, r.string_value)
           for r in L.typed_from_log(log).collect()}
    assert got[("A", 0)] == ("integer", 1234, 1234.0, "1234")
    assert got[("A", 1)] == ("integer", None, None, None)
    assert got[("B", 0)][0] == "string" and got[("B", 1)][3] == "—"
    assert got[("C", 0)] == ("float", None, 1.5, "1.5")


def test_county_upsert_matches_python_merge(spark, data_dir, tmp_path):
    import pyarrow.parquet as pq_

    log = _accepted(_log_rows(data_dir), "county_api")
    src = {}
    for r in log:
        for rec in _py_records([r]):
            fields = rec[2:11]
            kf, ky = fields[3], fields[0]
            if kf is None or ky is None:
                continue
            key = (kf.strip(" "), ky.strip(" "))
            rank = (r["fetched_at"], r["fetch_id"], rec[1])
            if key not in src or rank > src[key][0]:
                src[key] = (rank, fields, rec[11])
    want = Counter(("source", None, *f, g) for _, f, g in src.values())
    for d in pq_.read_table(os.path.join(data_dir, "county_docs.parquet")).to_pylist():
        kf, ky = d["fips_county"], d["survey_year"]
        key = None if kf is None or ky is None else (kf.strip(" "), ky.strip(" "))
        if key is None or key not in src:
            geo = None if d["geo"] is None else (d["geo"]["latitude"], d["geo"]["longitude"])
            want[("target", d["_id"], *[d[c] for c in ("survey_year", "state_abbr", "county_name", "fips_county",
                  "asd_cases", "population", "prevalence", "prevalence_ci", "map_category")], geo)] += 1
    got = Counter(tuple(r[:-1]) + ((tuple(r[-1]) if r[-1] is not None else None),)
                  for r in county_sync.county_collection_upsert(spark, data_dir, str(tmp_path / "u")).collect())
    assert got == want

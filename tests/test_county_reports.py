import pytest
from pyspark.sql import functions as F

from countyflow.plans import county_quality, county_reports
from countyflow.plans import county_reports_sql as sql
from countyflow.tables import read_table

from .helpers import assert_same_rows

CASES = [
    (county_reports.state_year_prevalence, sql.STATE_YEAR_PREVALENCE_SQL),
    (county_reports.category_distribution, sql.CATEGORY_DISTRIBUTION_SQL),
    (county_reports.top_counties_by_prevalence, sql.TOP_COUNTIES_BY_PREVALENCE_SQL),
    (county_reports.county_prevalence_percentile, sql.COUNTY_PREVALENCE_PERCENTILE_SQL),
    (county_reports.prevalence_outliers, sql.PREVALENCE_OUTLIERS_SQL),
    (county_reports.geo_grid_prevalence, sql.GEO_GRID_PREVALENCE_SQL),
    (county_reports.state_prevalence_trend, sql.STATE_PREVALENCE_TREND_SQL),
    (county_reports.category_transitions, sql.CATEGORY_TRANSITIONS_SQL),
    (county_reports.state_abbr_conflicts, sql.STATE_ABBR_CONFLICTS_SQL),
    (county_reports.duplicate_documents_report, sql.DUPLICATE_DOCUMENTS_REPORT_SQL),
    (county_reports.read_county_collection, sql.READ_COUNTY_COLLECTION_SQL),
    (county_reports.find_counties, sql.FIND_COUNTIES_SQL),
    (county_reports.find_one_county, sql.FIND_ONE_COUNTY_SQL),
    (county_reports.county_name_variants, sql.COUNTY_NAME_VARIANTS_SQL),
    (county_quality.validate_county_docs, sql.VALIDATE_COUNTY_DOCS_SQL),
    (county_quality.county_history_versions, sql.COUNTY_HISTORY_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, job, query):
    assert_same_rows(job(spark, data_dir), data_dir, query)


def test_history_versions_do_not_depend_on_block_size(spark, data_dir):
    import os

    docs = spark.read.parquet(os.path.join(data_dir, "county_docs.parquet"))
    whole = sorted(map(tuple, county_quality.history_versions(docs, block_us=10**15).collect()))
    for block in (3_600_000_000, 86_400_000_000 * 7):
        assert sorted(map(tuple, county_quality.history_versions(docs, block_us=block).collect())) == whole


def test_merge_history_equals_full_rebuild(spark, data_dir):
    import os

    docs = spark.read.parquet(os.path.join(data_dir, "county_docs.parquet"))
    median = docs.select(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    early = docs.where(F.unix_micros("ingested_at") <= median)
    late = docs.where(F.unix_micros("ingested_at") > median)
    merged = county_quality.merge_history(county_quality.history_versions(early), late)
    full = county_quality.history_versions(docs)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))


def test_find_without_limit_numbers_every_row_in_order(spark, data_dir):
    import os

    from countyflow.operators.find import find

    docs = spark.read.parquet(os.path.join(data_dir, "county_docs.parquet")).repartition(7)
    got = find(docs, {"map_category": "1-5%"}, ["ingested_at", "_id"], 0, position="pos").collect()
    want = sorted((r for r in docs.collect() if r.map_category == "1-5%"), key=lambda r: (r.ingested_at, r._id))
    assert [r.pos for r in got] == list(range(1, len(want) + 1))
    assert [r._id for r in got] == [r._id for r in want]
    assert find(docs, {"map_category": None}, ["_id"], 0).count() == sum(1 for r in docs.collect() if r.map_category is None)


def test_maintained_history_equals_full_rebuild(spark, data_dir, tmp_path):
    import os

    docs = spark.read.parquet(os.path.join(data_dir, "county_docs.parquet"))
    median = docs.select(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    root = str(tmp_path / "h")
    county_quality.maintain_history(spark, docs.where(F.unix_micros("ingested_at") <= median), root)
    merged = county_quality.maintain_history(spark, docs, root)
    again = county_quality.maintain_history(spark, docs, root)
    full = county_quality.history_versions(docs)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))


def _py_docs(data_dir):
    import os
    import re

    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(data_dir, "county_docs.parquet")).to_pylist()
    out = []
    for r in rows:
        f = r["fips_county"]
        code = None
        if f is not None:
            t = re.sub(r"\.0$", "", f.strip(" "))
            if re.fullmatch(r"[0-9]{1,5}", t):
                code = t.rjust(5, "0")
        c = (r["asd_cases"] or "").strip(" ")
        p = (r["population"] or "").replace(",", "")
        out.append((r, code, int(c) if r["asd_cases"] is not None and re.fullmatch(r"[0-9]+", c) else None,
                    int(p) if r["population"] is not None and re.fullmatch(r"[0-9]+", p) else None))
    return out


def test_sampled_audit_is_stratified_and_repeatable(spark, data_dir):
    from collections import Counter

    per_state = Counter(code[:2] for _, code, _, _ in _py_docs(data_dir) if code)
    a = county_reports.sampled_county_audit(spark, data_dir, k=3, seed=1).collect()
    b = county_reports.sampled_county_audit(spark, data_dir, k=3, seed=1).collect()
    c = county_reports.sampled_county_audit(spark, data_dir, k=3, seed=2).collect()
    got = Counter(r.state_code for r in a)
    assert got == Counter({s: min(3, n) for s, n in per_state.items()})
    assert len({r._id for r in a}) == len(a)
    assert sorted(r._id for r in a) == sorted(r._id for r in b)
    assert sorted(r._id for r in a) != sorted(r._id for r in c) or all(n <= 3 for n in per_state.values())


def test_approx_quantiles_are_within_rank_bound(spark, data_dir):
    seen, values = set(), {}
    for r, code, cases, pop in _py_docs(data_dir):
        key = tuple(v for k, v in r.items() if k not in ("_id", "ingested_at") and k != "geo") + (
            tuple(r["geo"].values()) if r["geo"] else None,)
        if key in seen:
            continue
        seen.add(key)
        if code and cases is not None and pop:
            values.setdefault(code[:2], []).append(cases / pop)
    for row in county_reports.approx_prevalence_quantiles(spark, data_dir).collect():
        vals = sorted(values[row.state_code])
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_prevalence_interval_check_matches_sql(spark, data_dir):
    assert_same_rows(county_quality.prevalence_interval_check(spark, data_dir), data_dir,
                     sql.PREVALENCE_INTERVAL_CHECK_SQL)


def test_interval_forms(spark):
    # made-up records covering each status
    rows = [("a", "1.2", "1.0-1.5"), ("b", "1.2", "1.2 (1.0-1.5)"), ("c", "1.2", "1.3 (1.0-1.5)"), ("d", "2.0", "1.0-1.5"),
            ("e", "1.2", "1.5-1.0"), ("f", None, "1.0-1.5"), ("g", "1.2", None), ("h", "1.2", "n/a")]
    df = spark.createDataFrame([(i, "01001", "2030", p, c) for i, p, c in rows],
                               "_id string, fips_county string, survey_year string, prevalence string, prevalence_ci string")
    df = df.selectExpr("*", "CAST(NULL AS STRING) AS asd_cases", "CAST(NULL AS STRING) AS population")
    got = {r._id: r.status for r in county_quality.interval_checks(df).collect()}
    assert got == {"a": "ok", "b": "ok", "c": "point_mismatch", "d": "outside", "e": "inverted",
                   "f": "no_prevalence", "g": "no_interval", "h": "no_interval"}


def test_codes_are_repaired_from_records_that_agree(spark, tmp_path):
    # county records made up for this test
    rows = [
        ("a", "01001", "Alden ", "AL"), ("b", "1001.0", "ALDEN", "al "), ("c", "01003", "North Bay", "AL"), ("d", "01005", "north  bay", "AL"),
        ("e", "nan", "alden", "AL"), ("f", None, "North Bay", "AL"), ("g", "99001", "Alden", "AL"), ("h", None, None, "AL"),
        ("i", None, "Alden", ""), ("j", None, "\u00c1lden", "AL"), ("k", None, "Alden", "NB"),
    ]
    spark.createDataFrame(rows, "_id string, fips_county string, county_name string, state_abbr string").write.parquet(str(tmp_path / "county_docs.parquet"))
    spark.createDataFrame([("01",), ("01",), (None,)], "fips_code string").write.parquet(str(tmp_path / "fips_states.parquet"))
    got = sorted(tuple(r) for r in county_reports.repair_county_codes(spark, str(tmp_path)).collect())
    assert got == [
        ("e", "nan", 1, "01001"), ("f", None, 2, None), ("g", "99001", 1, "01001"), ("h", None, 0, None),
        ("i", None, 0, None), ("j", None, 0, None), ("k", None, 0, None),
    ]


def test_survey_beside_stream(spark):
    import datetime as dt

    at = dt.datetime(2031, 5, 1)
    docs = [("4013", "2029", "10", "1,000"), ("4013", "2030", "20", "1000"), ("4013", "later", "1", "10"), ("01001", "2030", "1", "100")]
    docs = spark.createDataFrame([*docs, docs[1]], "fips_county string, survey_year string, asd_cases string, population string")
    latest = spark.createDataFrame([(4013, at, 30, 1000), (7, at, 5, 0), (-1, at, 1, 1), (100_000, at, 1, 1)], "fips_county long, timestamp timestamp, cases_asd long, pop long")
    got = {r.code5: tuple(r)[1:] for r in county_reports.compare_survey_and_stream(docs, latest).collect()}
    assert got == {
        "04013": ("2030", 0.02, at, 0.03, pytest.approx(0.01)),
        "01001": ("2030", 0.01, None, None, None),
        "00007": (None, None, at, None, None),
    }


def test_history_changes_bring_the_earlier_history_up_to_date(spark, data_dir, tmp_path):
    docs = read_table(spark, data_dir, "county_docs")
    since = docs.select(F.timestamp_micros(F.percentile_approx(F.unix_micros("ingested_at"), 0.7))).first()[0].astimezone()
    rows = lambda df: {(r.code5, r.survey_year, r.version): tuple(r) for r in df.collect()}
    before = rows(county_quality.history_versions(docs.where(F.col("ingested_at") < F.lit(since))))
    changes = rows(county_quality.county_history_merge(spark, data_dir, str(tmp_path), since))
    assert all(row[-1] == ("updated" if key in before else "added") and row[:-1] != before.get(key) for key, row in changes.items())
    assert before | {key: row[:-1] for key, row in changes.items()} == rows(county_quality.history_versions(docs))
    assert changes and not rows(county_quality.county_history_merge(spark, data_dir, str(tmp_path), since))

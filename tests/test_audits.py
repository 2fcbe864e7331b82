import datetime as dt

from countyflow.plans.landing import page_columns_from_log, typed_from_log
from countyflow.sources.collections import collection_versions, replace_collection
from countyflow.sources.html_tables import column_names
from countyflow.sources.messages import MESSAGE_SCHEMA, landed_message_stream, read_messages
from countyflow.sources.payloads import scan_payloads
from countyflow.streaming import jobs

DAY = dt.datetime(2031, 6, 1, tzinfo=dt.UTC)
LOG_SCHEMA = "fetch_id bigint, source string, url string, fetched_at timestamp, status int, content_type string, body binary"


def pages(spark, *bodies):
    rows = [(i, "state_population_page", "u", DAY, 200, "text/html; charset=utf-8", body.encode()) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_column_names():
    assert column_names([], [0, 1]) == {0: "0", 1: "1"}
    assert column_names([{0: "", 1: ""}, {0: "a", 1: "", 2: "a", 3: "a.1", 4: "a"}], [0, 1, 2, 3, 4, 5]) == {
        0: "a", 1: "Unnamed: 1", 2: "a.2", 3: "a.1", 4: "a.3", 5: "Unnamed: 5",
    }
    assert column_names([{0: "a", 1: "b"}, {0: "c", 1: ""}], [0, 1]) == {0: "a c", 1: "b Unnamed: 1_level_1"}


def test_page_columns(spark):
    head = "<tr><th></th><th></th></tr><tr><th>Unidade territorial</th><th></th><th>n</th></tr>"
    body = "<tr><td>ACRE</td><td>1,234.5</td></tr><tr></tr><tr><td>N/A</td><td>-7</td><td>x</td></tr>"
    log = pages(spark, f"<table class='wikitable'><thead>{head}</thead>{body}</table>", "<p>no table</p>")
    found = page_columns_from_log(log.unionAll(log)).orderBy("col_idx").collect()
    assert [tuple(r)[3:] for r in found] == [
        (0, "Unidade territorial", "br_state", 2, 1, 0),
        (1, "Unnamed: 1", None, 2, 0, 2),
        (2, "n", None, 2, 1, 0),
    ]
    assert sorted((r.row_no, r.column_name, r.kind) for r in typed_from_log(log).collect()) == [
        (0, "Unidade territorial", "string"), (0, "Unnamed: 1", "float"),
        (2, "Unidade territorial", "string"), (2, "Unnamed: 1", "float"), (2, "n", "string"),
    ]


def test_collection_versions(spark, tmp_path):
    root = str(tmp_path)
    assert collection_versions(spark, root, "c").count() == 0
    replace_collection(spark.range(3), root, "c")
    replace_collection(spark.range(0), root, "c")
    replace_collection(spark.range(5).selectExpr("id % 2 as part", "id as other"), root, "c", partition_by=["part"])
    replace_collection(spark.range(0), root, "c", allow_empty=True)
    found = collection_versions(spark, root, "c").orderBy("version").collect()
    assert [(r.version, r.rows, r.is_current) for r in found] == [(1, 3, False), (2, 5, False), (3, 0, True)]
    assert found[0].committed_at <= found[1].committed_at <= found[2].committed_at


def test_landing_audit(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    message = lambda offset, value, day=0: ("t", 0, offset, DAY + dt.timedelta(days=day), 0, None, value)
    landed = [message(3, b"{}"), message(4, b"{bad"), message(4, b"{bad"), message(9, b"{}", -90)]
    write = lambda rows: spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(f"{log}/county_messages.parquet")
    write(landed)
    jobs.land_messages(landed_message_stream(spark, log), out)
    write([message(12, b"{}")])  # arrives after the landing ran
    found = sorted(tuple(r)[2:] for r in jobs.audit_landing(read_messages(spark, log), out).collect())
    assert found == [(dt.date(2031, 3, 3), 1, 0, 1, 0, 0, 4), (dt.date(2031, 6, 1), 3, 1, 1, 1, 1, 2)]


def test_payload_charsets(spark):
    bodies = [("windows-1252", b"\x80 \x93caf\xe9\x94"), ("cp1252", b"a\x81"), ("latin-1", b"caf\xe9"), ("utf-8", b"caf\xe9"), ("utf-8", "caf\u00e9".encode())]
    rows = [(i, "s", "u", DAY, 200, f"text/html; charset={charset}", body) for i, (charset, body) in enumerate(bodies)]
    found = scan_payloads(spark.createDataFrame(rows, LOG_SCHEMA)).orderBy("fetch_id").collect()
    assert [(r.body_text, r.bad_bytes) for r in found] == [
        ("\u20ac \u201ccaf\u00e9\u201d", False), ("a\ufffd", True), ("caf\u00e9", False), ("caf\ufffd", True), ("caf\u00e9", False),
    ]

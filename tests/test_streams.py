import datetime as dt
import os
import subprocess
import sys

import pytest

from countyflow.operators.enrich import enrich
from countyflow.sources.messages import MESSAGE_SCHEMA, landed_message_stream
from countyflow.streaming import jobs
from countyflow.streaming.sinks import read_keyed_table, upsert_batch

START = dt.datetime(2031, 6, 1)


def message(offset, value, minutes=0.0, partition=0):
    return ("t", partition, offset, START + dt.timedelta(minutes=minutes), 0, None, value)


def arrive(spark, folder, rows):
    """Add messages to the landed log ``folder``, as one more file."""
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/county_messages.parquet")


def offsets(df):
    return sorted((r.partition, r.offset) for r in df.collect())


def test_late_messages_and_copies_of_earlier_runs(spark, tmp_path):
    log, out, months = str(tmp_path / "log"), str(tmp_path / "out"), -60 * 24 * 60
    good, bad = b'{"fips_county": 4013}', b"{bad"
    arrive(spark, log, [message(1, good), message(2, bad)])
    jobs.land_messages(landed_message_stream(spark, log), out)
    arrive(spark, log, [message(1, good), message(3, good, months), message(4, bad, months), message(4, bad, months)])
    jobs.land_messages(landed_message_stream(spark, log), out)
    assert offsets(jobs.read_landed(spark, out)) == [(0, 1), (0, 3)]
    assert offsets(jobs.read_landed(spark, out, "county_rejects")) == [(0, 2), (0, 4)]


def test_retries_and_copies_across_batches(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    arrive(spark, log, [message(1, b"a"), message(9, b"z", minutes=600, partition=1), message(5, b"old", minutes=-90)])
    jobs.stream_dedup_messages(spark, log, out)
    arrive(spark, log, [message(2, b"a", minutes=1), message(5, b"old", minutes=-90), message(6, b"a", minutes=30)])
    assert offsets(jobs.stream_dedup_messages(spark, log, out)) == [(0, 1), (0, 5), (0, 6), (1, 9)]


def test_retries_however_late(spark, tmp_path):
    log, out, months, years = str(tmp_path / "log"), str(tmp_path / "out"), -60 * 24 * 60, 60 * 24 * 365 * 60
    portions = [
        [message(1, b"a"), message(3, b"m", months), message(4, b"f", years), message(20, b"l", 30)],
        [message(5, b"a", 1), message(6, b"m", months + 10), message(7, b"m", months + 10.1)],
        [message(8, b"a", 11), message(9, b"a", 22), message(10, b"l", 21), message(11, None), message(12, None)],
    ]
    for portion in portions:
        arrive(spark, log, portion)
        jobs.stream_dedup_messages(spark, log, out)
    kept = [(0, i) for i in (1, 3, 4, 9, 10, 11, 12)]
    assert offsets(jobs.stream_dedup_messages(spark, log, out)) == kept
    assert offsets(jobs.stream_dedup_messages(spark, log, str(tmp_path / "at once"))) == kept


def test_emptied_bucket_and_unreadable_table(spark, tmp_path):
    root = str(tmp_path)
    rows = lambda *x: spark.createDataFrame(x, "k long, v string")
    upsert_batch(rows((1, "a"), (2, "b")), root, "t", ["k"], 0, buckets=64)
    upsert_batch(rows((3, "c")), root, "t", ["k"], 1, buckets=64, replace_keys=rows((1, "")))
    assert sorted(map(tuple, read_keyed_table(spark, root, "t").select("k", "v").collect())) == [(2, "b"), (3, "c")]
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|schema|read"):
        upsert_batch(rows((1, "a")), root, "broken", ["k"])


def test_enrichment_of_numeric_codes_and_extra_columns(spark):
    counties = spark.createDataFrame([(27053, "kept")], "fips_county int, fips_code string")
    dim = spark.createDataFrame([("27", "MERA", 5, "SUL", "6")], "fips_code string, state_name string, usa_state_pop long, br_state string, br_state_pop string")
    (row,) = enrich(counties, dim).collect()
    assert (row.fips_county, row.fips_code, row.state_name, row.fips_state) == ("27053", "kept", "MERA", "27")


def test_python_tasks_run_where_workers_lack_the_package(tiny_dir, tmp_path):
    code = f"""
import sys
sys.path.insert(0, {os.getcwd()!r})
from countyflow.plans import landing
from countyflow.session import build_session
spark = build_session("local[2]", 2)
assert landing.html_table_cells(spark, {tiny_dir!r}).count() > 0
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, check=True, timeout=300)


def test_messages_of_earlier_batches_are_known_by_offset(spark, tmp_path):
    """Batches made up for the test: offsets at the ends of stored stretches, copies within and
    across batches, a second partition, and a batch that runs twice."""
    offsets = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 65537, 10**12]
    batches = [
        [(0, o) for o in offsets[::2] * 2],
        [(0, o) for o in offsets] + [(1, 0), (1, 32768)],
        [(0, o) for o in (0, 2, 32768, 10**12, 10**12 + 1)] + [(1, 0), (1, 1)],
    ]
    seen = set()
    for number in (0, 1, 1, 2):
        rows = [("t", p, o, b"x") for p, o in batches[number]]
        batch = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
        got = sorted((r.partition, r.offset) for r in jobs.new_messages(batch, number, str(tmp_path)).collect())
        before = {m for b in batches[:number] for m in b}
        assert got == sorted(set(batches[number]) - before)
        seen.update(got)
    assert seen == {m for b in batches for m in b}

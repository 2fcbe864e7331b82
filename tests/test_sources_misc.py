"""Round trips and repeatability of the JSON document reader, the synthetic generator
and JSON publishing."""

import os
from collections import Counter

import duckdb

from countyflow.sources.documents import documents_to_table, write_documents
from countyflow.sources.messages import accepted_messages, encode_json
from countyflow.sources.synthetic import synthetic_counties
from countyflow.streaming.publish import publish


def test_documents_round_trip_exactly(spark, data_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(data_dir, "county_docs.parquet"))
    out = str(tmp_path / "docs")
    write_documents(docs, out)
    back = documents_to_table(spark, out)
    assert back.columns == docs.columns
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, docs.collect()))


def test_synthetic_records_ignore_partitioning(spark):
    a = synthetic_counties(spark.range(0, 2000, numPartitions=1))
    b = synthetic_counties(spark.range(0, 2000, numPartitions=7).repartition(5))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_synthetic_records_follow_their_rules(spark):
    rows = synthetic_counties(spark.range(0, 5000)).collect()
    assert all(1000 <= r.fips_county <= 9999 and 1000 <= r.pop <= 1000000 and 0 <= r.cases_asd <= r.pop for r in rows)
    assert {r.map_category for r in rows} <= {"<1%", "1-5%", ">5%"}
    con = duckdb.connect()
    want = con.sql(
        "SELECT i, 1000 + ('0x' || substring(md5('42:code:' || i), 1, 8))::BIGINT % 9000 AS code FROM range(5000) t(i)"
    ).fetchall()
    assert {r.id: r.fips_county for r in rows} == dict(want)


def test_published_messages_decode_to_the_records(spark, tmp_path):
    recs = synthetic_counties(spark.range(0, 300)).drop("id")
    out = str(tmp_path / "msgs")
    publish(recs, out, fmt="parquet")
    msgs = spark.read.parquet(out).selectExpr(
        "'t' AS topic", "0 AS partition", "monotonically_increasing_id() AS offset",
        "current_timestamp() AS timestamp", "value",
    )
    back = accepted_messages(msgs).drop("topic", "partition", "offset", "timestamp")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, recs.collect()))
    assert encode_json(recs).count() == 300

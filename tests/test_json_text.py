import pytest
from pyspark.sql import functions as F

from countyflow.functions.json_text import text_field, with_json
from countyflow.plans.landing import county_json_records, county_page_coverage
from countyflow.sources.messages import accepted_messages

# Texts made up for the test: repeated keys, numbers in all forms, and broken JSON.
CASES = [
    (r'{"a":1.50,"b":1e3,"a":2.50,"c":{"x":1.0, "y":[1 ,2]}}', ("2.50", "1e3", '{"x":1.0,"y":[1,2]}')),
    (r'{"a":"q\"5,6\\", "b":7E-2, "c":null}', ('q"5,6\\', "7E-2", None)),
    (r'{"a":-0.10,"b":true,"c":"1, 2"}', ("-0.10", "true", "1, 2")),
    ('{"a":1} junk', None),
    ('{"a":01}', None),
    ('{"a":1.2.3}', None),
    ('{"a":1', None),
    (None, None),
]


def test_numbers_and_repeated_keys(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "i int, text string")
    fields = [text_field(F.col("_v"), f"$.{key}") for key in "abc"]
    for i, parsed, *values in with_json(df, F.col("text"), numbers_as_written=True).select("i", F.col("_v").isNotNull(), *fields).collect():
        assert (tuple(values) if parsed else None) == CASES[i][1]


def fetch(i, body, url="http://x/?$offset=0"):
    return (i, "county_api", url, 200, None, "application/json", bytearray(body.encode()))


@pytest.fixture
def county_log(spark, tmp_path):
    bodies = ['[{"fips_county":5001,"population":1.50,"county_name":"A","county_name":"B"},7,{"fips_county":"05001","geo":{"latitude":"1.5","longitude":2}}]', "[1,2"]
    rows = [fetch(i, body) for i, body in enumerate(bodies)] + [fetch(9, "[]", f"http://x/?$offset={10**9}")]
    schema = "fetch_id long, source string, url string, status int, fetched_at timestamp, content_type string, body binary"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "fetch_log.parquet"))
    return str(tmp_path)


def test_county_records_keep_what_was_sent(spark, county_log):
    got = county_json_records(spark, county_log).collect()
    assert [(r.item_no, r.fips_county, r.population, r.county_name) for r in got] == [(0, "5001", "1.50", "B"), (2, "05001", None, None)]
    assert (got[0].geo, tuple(got[1].geo)) == (None, (1.5, 2.0))


def test_page_coverage_with_a_far_offset(spark, county_log):
    pages = county_page_coverage(spark, county_log)
    assert pages.count() == 2_000_001
    assert [(r.page_offset, r.records) for r in pages.where("fetches > 0").orderBy("page_offset").collect()] == [(0, 3), (10**9, 0)]


def test_messages_with_repeated_keys(spark):
    value = bytearray(b'{"fips_county":"04013","pop":1,"pop":2,"prevalence_asd":1e-2}')
    df = spark.createDataFrame([("t", 0, 1, None, value)], "topic string, partition int, offset long, timestamp timestamp, value binary")
    row = accepted_messages(df).first()
    assert (row.fips_county, row["pop"], row.prevalence_asd) == (4013, 2, 0.01)

from collections import Counter

import pytest
from pyspark.sql import functions as F

from countyflow.operators.enrich import enrich, state_dimension
from countyflow.plans import landing, refresh
from countyflow.plans.enrichment import stored_state_dimension
from countyflow.plans.final_changes import CHANGE, current_final, final_changes, record_changes, refresh_final_changes
from countyflow.tables import read_table


def counted(rows):
    return Counter(map(str, rows.collect()))


def signed(changes):
    out = Counter()
    for row in changes.collect():
        values = row.asDict()
        change = values.pop(CHANGE)
        out[str(list(values.values()))] += change
    return out


def values(rows):
    return Counter(str(list(row.asDict().values())) for row in rows.collect())


def test_changes_lead_to_a_full_rebuild(spark, data_dir):
    docs, log = read_table(spark, data_dir, "county_docs").drop("_id"), read_table(spark, data_dir, "fetch_log")
    after = values(enrich(docs, state_dimension(refresh.fips_source_rows(spark, log), landing.state_population_from_log(log), read_table(spark, data_dir, "state_peers"), landing.peer_population_from_log(log))))
    before = values(enrich(docs.where("ingested_at < '2031-12-01'"), stored_state_dimension(spark, data_dir)))
    after.subtract(before)
    changes = refresh_final_changes(spark, data_dir)
    assert signed(changes) == Counter({row: n for row, n in after.items() if n})
    assert changes.select(*changes.columns[:-1]).distinct().count() == changes.count()


@pytest.fixture
def dimensions(spark):
    schema = "fips_code string, state_name string, usa_state_pop long, br_state string, br_state_pop string"
    old = [("01", "A", 5, "X", "9"), ("02", "B", 6, None, None), ("02", "B", 7, None, None), ("03", "C", 1, None, None)]
    new = [("01", "A", 5, "X", "9"), ("02", "B", 6, None, None), ("03", "C", 2, None, None), ("04", "D", 3, None, None)]
    return spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)


def test_portions_in_any_order(spark, dimensions, tmp_path):
    old, new = dimensions
    codes = ["01001", "01001", "02001", "03001", "04001", "05001", None]
    docs = spark.createDataFrame([(c, i // 2) for i, c in enumerate(codes)], "fips_county string, n int").withColumn(CHANGE, F.lit(1))
    gone = docs.where("fips_county = '01001'").limit(1).withColumn(CHANGE, F.lit(-1))
    left = docs.drop(CHANGE).exceptAll(gone.drop(CHANGE))
    none, rows = docs.limit(0), docs.drop(CHANGE)
    portions = {
        "first": [(none.drop(CHANGE), docs, old, old), (rows, none, old, new), (rows, gone, new, new)],
        "other": [(none.drop(CHANGE), docs, old, old), (rows, gone, old, old), (left, none, old, new)],
    }
    for name, steps in portions.items():
        for i, step in enumerate(steps):
            record_changes(final_changes(*step), str(tmp_path / name), str(i))
        assert counted(current_final(spark, str(tmp_path / name))) == counted(enrich(left, new))
    assert final_changes(rows, none, new, new).isEmpty()
    record_changes(final_changes(rows, none, new, new), str(tmp_path / "first"), "idle")
    assert not (tmp_path / "first" / "final_changes" / "run=idle").exists()

import pytest

from countyflow.plans import reference_tables as rt
from countyflow.plans import reference_tables_sql as sql

from .helpers import assert_same_rows

CASES = [
    (rt.fips_code_conflicts, sql.FIPS_CODE_CONFLICTS_SQL),
    (rt.state_name_coverage, sql.STATE_NAME_COVERAGE_SQL),
    (rt.peer_population_comparison, sql.PEER_POPULATION_COMPARISON_SQL),
    (rt.peer_pair_by_population, sql.PEER_PAIR_BY_POPULATION_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_reference_report_matches_sql(spark, data_dir, job, query):
    assert_same_rows(job(spark, data_dir), data_dir, query)


def test_peer_pairing_ties_and_equal_populations(spark, tmp_path):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    d = str(tmp_path)
    # made-up regions for the test
    pq.write_table(pa.table({"_id": ["a", "b", "c", "d"], "region": ["X", "Y", "Total", "Z"],
                             "pop_2030": [100, 150, 999, None]}), os.path.join(d, "state_population.parquet"))
    pq.write_table(pa.table({"_id": ["p1", "p2", "p3", "p4"], "territorial_unit": ["Bb", "Aa", "Cc", "Dd"],
                             "pop_2030": ["90", "110", "1 50", "n/a"]}), os.path.join(d, "peer_population.parquet"))
    got = sorted(tuple(r) for r in rt.peer_pair_by_population(spark, d).collect())
    assert got == [("X", 100, "Aa", 110, 10), ("Y", 150, "Cc", 150, 0)]

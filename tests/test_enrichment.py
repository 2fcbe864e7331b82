from countyflow.plans import enrichment
from countyflow.plans import enrichment_sql as sql

from .helpers import assert_same_rows


def test_enrich_counties_matches_sql(spark, data_dir):
    df = enrichment.enrich_counties(spark, data_dir)
    assert_same_rows(df, data_dir, sql.ENRICH_COUNTIES_SQL)


def test_enrich_counties_padded_matches_sql(spark, data_dir):
    df = enrichment.enrich_counties_padded(spark, data_dir)
    assert_same_rows(df, data_dir, sql.ENRICH_COUNTIES_PADDED_SQL)


def test_unmatched_counties_matches_sql(spark, data_dir):
    assert_same_rows(enrichment.unmatched_counties(spark, data_dir), data_dir, sql.UNMATCHED_COUNTIES_SQL)


def test_final_state_dashboard_matches_sql(spark, data_dir):
    assert_same_rows(enrichment.final_state_dashboard(spark, data_dir), data_dir, sql.FINAL_STATE_DASHBOARD_SQL)


def test_enrichment_plan_broadcasts_dimension_and_keeps_counties_unshuffled(spark, tiny_dir):
    df = enrichment.enrich_counties(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan

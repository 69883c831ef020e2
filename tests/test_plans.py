"""Plan shape: no Python in the hot path, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from starmart.plans import model, quality, records, reports, warehouse

QUERIES = [warehouse.fact_accidents, warehouse.dim_conditions, records.current_accidents,
           records.accident_version_changes, quality.reported_vs_actual_counts, quality.unknown_districts,
           reports.severity_by_driver_type, reports.district_league_table, reports.rolling_28_day_by_force,
           model.severity_classifier]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_cartesian_product(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_dimensions_read_only_their_columns(spark, small_dir):
    plan = plan_of(warehouse.dim_roads(spark, small_dir))
    assert "ReadSchema: struct<First_Road_Class:int,First_Road_Number:int,Road_Type:int>" in plan


def test_model_reaches_required_quality(spark):
    import os

    scored = model.severity_classifier(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    assert model.roc_auc(scored) >= 0.60

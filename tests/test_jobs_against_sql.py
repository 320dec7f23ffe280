"""Compare every job that can be expressed in SQL with its DuckDB reference query."""

import pytest

from rosterflow import expected_sql
from rosterflow.catalog import JOBS
from rosterflow.session import session_settings
from tests.compare import assert_matches_sql
from tests.plans import UNSCALABLE_OPERATORS, physical_plan, record_plans

EXACT_JOBS = [name for name in JOBS if expected_sql.has_statement(name)]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_on_sample_data(spark, sample_data, name):
    assert_matches_sql(JOBS[name](spark, sample_data), sample_data, name)


@pytest.mark.parametrize("name", JOBS)
def test_on_edge_case_data_with_auto_broadcast_disabled(
    spark, awkward_data, monkeypatch, name
):
    plans = record_plans(spark, monkeypatch)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = JOBS[name](spark, awkward_data)
        plans.append(physical_plan(result_df))
        if name in EXACT_JOBS:
            assert_matches_sql(result_df, awkward_data, name)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(spark, empty_data, name):
    result_df = JOBS[name](spark, empty_data)
    if name in EXACT_JOBS:
        assert_matches_sql(result_df, empty_data, name)
    else:
        expected_row_counts = {
            "approx_distinct_users": 1,
            "live_stream_health": 1,
            "message_volume_forecast": 168,
        }
        assert len(result_df.collect()) == expected_row_counts.get(name, 0)

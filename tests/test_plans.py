"""Physical plans: broadcast station joins, pushed filters, no Python in table jobs."""

from __future__ import annotations

import pytest

from ridewise.jobs import explore, scores, training


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [explore.ride_counts_by_member_weekday, explore.attach_both_stations, training.prepare_training_table],
    ids=lambda j: j.__name__,
)
def test_station_joins_are_broadcast(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [explore.ride_counts_by_member_weekday, explore.member_type_profile, explore.duration_histogram,
     explore.distance_duration_density, training.prepare_training_table, scores.holdout_rmse],
    ids=lambda j: j.__name__,
)
def test_table_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


def test_clean_filters_reach_the_scan(spark, sf001):
    plan = explore.clean_rides(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(duration), GreaterThanOrEqual(duration,180)" in plan


def test_dedup_is_a_hash_aggregate_on_needed_columns(spark, sf001):
    df = explore.ride_counts_by_member(spark, sf001)
    plan = _plan(df)
    assert "SortAggregate" not in plan
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "end_station," not in scan and "bike_number" not in scan


def test_positions_use_no_row_number_window_over_rides(spark, sf001):
    # Positions come from range partitions; the only window runs over per-partition totals.
    for job in (explore.cap_rows_per_file, scores.residual_lag_pairs, training.exact_holdout):
        plan = _plan(job(spark, sf001))
        assert "row_number" not in plan and "rank(" not in plan

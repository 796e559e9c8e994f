"""Training-table and stored-score jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest


def test_model_without_counted_scores_still_reported(spark):
    from ridewise.plans.scores import rmse_original_units_per_model, rmse_per_model

    # Made-up scores: model "b" only scores a ride that does not exist or has a NaN prediction.
    scores_df = spark.createDataFrame(
        [("a", 1, 6.0), ("b", 99, 5.0), ("b", 1, float("nan"))], "model string, ride_id bigint, prediction double"
    )
    rides_df = spark.createDataFrame([(1, 600, None, "Member")], "ride_id bigint, duration_s bigint, start_ts timestamp_ntz, member_type string")
    got = {r.model: r for r in rmse_per_model(scores_df, rides_df).collect()}
    assert got["b"].n == 0 and got["b"].rmse is None and got["a"].n == 1
    sec = {r.model: r for r in rmse_original_units_per_model(scores_df, rides_df).collect()}
    assert sec["b"].rmse_seconds is None and sec["a"].rmse_seconds is not None

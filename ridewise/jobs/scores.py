"""Jobs over stored model scores: errors, residual diagnostics and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.jobs.explore import rides

# Ride facts a score needs.
FACTS = ["ride_id", "duration_s", "start_ts", "member_type"]
from ridewise.plans import scores as sc
from ridewise.sources.tables import read_table


def _counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.counted_scores(read_table(spark, tables_dir, "trip_scores"), rides(spark, tables_dir, FACTS))


def holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted scores and RMSE on the log label per stored model."""
    return sc.rmse_per_model(read_table(spark, tables_dir, "trip_scores"), rides(spark, tables_dir, FACTS))


def rmse_original_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model RMSE back in seconds and minutes."""
    return sc.rmse_original_units_per_model(read_table(spark, tables_dir, "trip_scores"), rides(spark, tables_dir, FACTS))


def rmse_by_member_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and mean residual per model and member type of the scored ride."""
    return sc.rmse_with_bias(_counted(spark, tables_dir), "model", "member_type")


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residuals of each model in 10 equal-width bins."""
    return sc.residual_histogram(_counted(spark, tables_dir), 10)


def residual_lag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each residual with its predecessor in start-time order."""
    return sc.residual_lag_pairs(sc.residual_positions(_counted(spark, tables_dir)))


def residual_run_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residuals by start-time position with the least-squares trend."""
    return sc.residual_run_sequence(sc.residual_positions(_counted(spark, tables_dir)))


def residual_normal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal probability plot of each model's residuals with a fitted line."""
    return sc.residual_normal_quantiles(_counted(spark, tables_dir))


def score_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: scores counted, and scores failing for a missing ride, duration or a NaN."""
    return sc.score_coverage(read_table(spark, tables_dir, "trip_scores"), rides(spark, tables_dir, FACTS))

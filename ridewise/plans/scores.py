"""Diagnostics of stored model predictions against actual durations.

Scores are joined to rides on ``ride_id`` (a shuffle join of two large
tables that reuses the de-duplication's partitioning), then reduced per
model.  Positional diagnostics use ``running_position``, a distributed
rank, so a model with most of the scores never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.functions.normal import normal_quantile
from ridewise.functions.numeric import inverse_label, log_label, round_half_even
from ridewise.operators.ordering import running_position
from ridewise.plans.summaries import histogram
from ridewise.session import bounded_broadcast


def score_status(scores: DataFrame, rides: DataFrame) -> DataFrame:
    """Every score with its ride's facts and a ``status``.

    ``status`` is ``no_ride`` (ride id absent), ``no_duration`` (duration null
    or at most -1), ``nan`` (NaN prediction) or ``counted``.
    """
    facts = rides.select(
        "ride_id", "duration_s", "start_ts", "member_type", F.lit(True).alias("_exists")
    )
    joined = scores.join(facts, "ride_id", "left")
    status = (
        F.when(F.col("_exists").isNull(), "no_ride")
        .when(F.col("duration_s").isNull() | (F.col("duration_s") <= -1), "no_duration")
        .when(F.isnan("prediction"), "nan")
        .otherwise("counted")
    )
    return joined.withColumn("status", status).drop("_exists")


def counted_scores(scores: DataFrame, rides: DataFrame) -> DataFrame:
    """Scores that count, with ``label`` and ``residual = label - prediction``."""
    facts = rides.select("ride_id", "duration_s", "start_ts", "member_type")
    joined = scores.join(facts, "ride_id", "inner").filter(
        (F.col("duration_s") > -1) & ~F.isnan("prediction")
    )
    label = log_label(F.col("duration_s"))
    return joined.withColumn("label", label).withColumn("residual", F.col("label") - F.col("prediction"))


def score_coverage(scores: DataFrame, rides: DataFrame) -> DataFrame:
    """Per model: all scores, and how many count or fail for each reason."""
    s = score_status(scores, rides)
    return s.groupBy("model").agg(
        F.count("*").alias("n_scores"),
        F.count_if(F.col("status") == "no_ride").alias("n_no_ride"),
        F.count_if(F.col("status") == "no_duration").alias("n_no_duration"),
        F.count_if(F.col("status") == "nan").alias("n_nan"),
        F.count_if(F.col("status") == "counted").alias("n_counted"),
    )


def rmse_per_model(scores: DataFrame, rides: DataFrame) -> DataFrame:
    """Counted scores and RMSE per model; every model appears, RMSE null when none count."""
    s = score_status(scores, rides)
    counted = F.col("status") == "counted"
    r = log_label(F.col("duration_s")) - F.col("prediction")
    return s.groupBy("model").agg(
        F.count_if(counted).alias("n"), F.sqrt(F.avg(F.when(counted, r * r))).alias("rmse")
    )


def rmse_original_units_per_model(scores: DataFrame, rides: DataFrame) -> DataFrame:
    """RMSE in seconds and minutes per model; every model appears (null when none count)."""
    s = score_status(scores, rides)
    err = F.col("duration_s").cast("double") - inverse_label(F.col("prediction"))
    secs = F.sqrt(F.avg(F.when(F.col("status") == "counted", err * err)))
    return s.groupBy("model").agg(secs.alias("rmse_seconds")).withColumn(
        "rmse_minutes", round_half_even(F.col("rmse_seconds") / 60.0)
    )


def rmse_with_bias(counted: DataFrame, *group: str) -> DataFrame:
    """Counted scores, RMSE and mean residual per group."""
    sq = F.col("residual") * F.col("residual")
    return counted.groupBy(*group).agg(
        F.count("*").alias("n"), F.sqrt(F.avg(sq)).alias("rmse"), F.avg("residual").alias("mean_residual")
    )


def residual_histogram(counted: DataFrame, n_bins: int = 10) -> DataFrame:
    """Equal-width residual histogram per model, empty bins included."""
    return histogram(counted.select("model", "residual"), "residual", n_bins, ["model"])


def residual_positions(counted: DataFrame) -> DataFrame:
    """0-based position of each counted score per model in start-time order.

    Order: start time ascending with nulls last, then ride id.
    """
    base = counted.select("model", "ride_id", "start_ts", "residual")
    return running_position(base, ["start_ts", "ride_id"], ["model"], out="pos")


def residual_lag_pairs(positions: DataFrame) -> DataFrame:
    """Each residual with its predecessor (an equi-join on ``pos - 1``)."""
    prev = positions.select(
        "model", (F.col("pos") + 1).alias("pos"), F.col("residual").alias("previous_residual")
    )
    return positions.select("model", "pos", "residual").join(prev, ["model", "pos"], "inner")


def _trend(df: DataFrame, x: str) -> DataFrame:
    """Least-squares slope and intercept of ``residual`` on ``x`` per model."""
    n = F.count("*")
    return df.groupBy("model").agg(
        F.when(n >= 2, F.regr_slope("residual", x)).alias("slope"),
        F.when(n >= 2, F.regr_intercept("residual", x)).alias("intercept"),
    )


def residual_run_sequence(positions: DataFrame) -> DataFrame:
    """Positions and residuals with each model's least-squares trend."""
    pts = positions.select("model", "pos", "residual")
    trend = _trend(pts.withColumn("pos", F.col("pos").cast("double")), "pos")
    return pts.join(bounded_broadcast(trend), "model")


def residual_normal_quantiles(counted: DataFrame) -> DataFrame:
    """Sorted residuals against normal quantiles at Filliben's positions."""
    base = counted.select("model", "ride_id", "residual")
    ranked = running_position(base, ["residual", "ride_id"], ["model"], out="_before")
    sizes = ranked.groupBy("model").agg(F.count("*").alias("_n"))
    i = F.col("_before") + 1
    n = F.col("_n").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    m = (
        F.when(i == F.col("_n"), last)
        .when(i == 1, F.lit(1.0) - last)
        .otherwise((i - F.lit(0.3175)) / (n + F.lit(0.365)))
    )
    pts = ranked.join(bounded_broadcast(sizes), "model").select(
        "model", i.alias("i"), "residual", normal_quantile(m).alias("normal_quantile")
    )
    return pts.join(bounded_broadcast(_trend(pts, "normal_quantile")), "model")



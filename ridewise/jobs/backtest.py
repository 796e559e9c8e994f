"""Test the duration model as it would be used: learn from past years, predict the next."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.jobs.explore import CLEAN_COLS, rides, stations
from ridewise.ml import features as fe
from ridewise.operators.filters import clean_rides_predicate
from ridewise.plans.prepare import prepare_training_table
from ridewise.session import checkpointed

BACKTEST_SCHEMA = "test_year int, n_train bigint, n_test bigint, rmse double, baseline_rmse double"


def backtest(data: DataFrame) -> list[tuple]:
    """Errors of a least-squares model per year, fitted on all rides of earlier years.

    ``data`` is a training table with ``year``.  The baseline predicts the
    mean label of the same earlier rides.
    """
    model = Pipeline(stages=[
        fe.member_indicators(), fe.job_assembler(),
        LinearRegression(featuresCol="features", labelCol="label", solver="normal"),
    ])
    years = sorted(row["year"] for row in data.select("year").distinct().collect())
    out = []
    for year in years[1:]:
        past, tested = data.filter(F.col("year") < year), data.filter(F.col("year") == year)
        n_train, mean = past.agg(F.count(F.lit(1)), F.avg("label")).first()
        scored = model.fit(past).transform(tested)

        def rmse(prediction):
            return F.sqrt(F.avg((F.col("label") - prediction) ** 2))

        out.append((year, n_train, *scored.agg(F.count(F.lit(1)), rmse(F.col("prediction")), rmse(F.lit(mean))).first()))
    return out


def backtest_duration_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duration model's error in each year when trained on the years before."""
    clean = rides(spark, tables_dir, CLEAN_COLS, clean_rides_predicate())
    table = prepare_training_table(clean, stations(spark, tables_dir), keep=["start_ts"])
    data = checkpointed(table.withColumn("year", F.year("start_ts")))
    return spark.createDataFrame(backtest(data), BACKTEST_SCHEMA)

"""The batch job over plain CSV folders: ``rides/`` and ``stations/`` below a data folder.

Run it on a cluster with ``spark-submit ridewise/jobs/batch.py NAME DATA_DIR SAVE_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.jobs.tuning import run_training_job
from ridewise.operators.joins import attach_start_station
from ridewise.operators.sampling import split_train_test
from ridewise.plans.prepare import prepare_training_table
from ridewise.session import checkpointed
from ridewise.sources import csv_folders

RIDE_FIELDS = [
    "duration_s", "start_ts", "end_ts", "start_station_id", "start_station_name", "end_station_id",
    "end_station_name", "bike_id", "member_type", "start_station_lat", "start_station_long",
]


def read_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride line below ``data_dir`` with its start coordinates, null for unknown stations."""
    rides = csv_folders.read_rides(spark, f"{data_dir}/rides")
    stations = csv_folders.read_stations(spark, f"{data_dir}/stations")
    return attach_start_station(rides, stations, "left").select(*RIDE_FIELDS)


def run_duration_batch(spark: SparkSession, name: str, data_dir: str, save_dir: str) -> DataFrame:
    """Train the duration model from CSV folders and save it as ``{save_dir}/{name}``.

    A rerun under the same name replaces the model.  Returns one row that
    describes the data, the errors on the holdout, and the saved model.
    """
    stations = csv_folders.read_stations(spark, f"{data_dir}/stations")
    lines = csv_folders.read_rides(spark, f"{data_dir}/rides")
    # Lines carry no key.  Their numbers are fixed by the checkpoint, so splits and folds stay as drawn.
    rides = checkpointed(lines.withColumn("ride_id", F.monotonically_increasing_id()))
    data = checkpointed(split_train_test(prepare_training_table(rides, stations), 0.7, 33))
    report, path, (_, family, reg_param, max_iter, _) = run_training_job(data, save_dir, name)
    mean = data.filter(F.col("split") == "train").agg(F.avg("label")).first()[0]
    error = F.col("label") - F.lit(mean)
    baseline = data.filter(F.col("split") == "test").agg(F.sqrt(F.avg(error * error))).first()[0]
    holdout = next(row[5] for row in report if row[4])
    return spark.createDataFrame(
        [(name, rides.count(), stations.count(), data.count(), holdout, baseline, family, reg_param, max_iter, path)],
        "name string, n_rides bigint, n_stations bigint, n_prepared bigint, holdout_rmse double, "
        "baseline_rmse double, family string, reg_param double, max_iter int, model_path string",
    )


def main() -> None:
    parser = argparse.ArgumentParser(description="Train the trip-duration model from CSV folders and save it.")
    parser.add_argument("name", help="name of the saved model")
    parser.add_argument("data_dir", help="folder that holds rides/ and stations/")
    parser.add_argument("save_dir", help="folder that the model is saved in")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(args.name).getOrCreate()
    run_duration_batch(spark, args.name, args.data_dir, args.save_dir).show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()

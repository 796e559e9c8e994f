"""Jobs that build the model's training table and split it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.jobs.explore import CLEAN_COLS, clean_ride_rows, rides, stations
from ridewise.operators import sampling
from ridewise.plans import prepare
from ridewise.session import fresh_work_dir

log = logging.getLogger(__name__)


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table (no monitoring side effects)."""
    return prepare.prepare_training_table(clean_ride_rows(spark, tables_dir), stations(spark, tables_dir))


def prepare_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table; rows left after each stage are logged for monitoring."""
    s = stations(spark, tables_dir)
    log.info("preparation stage counts: %s", prepare.preparation_counts(rides(spark, tables_dir, CLEAN_COLS), s))
    return prepare.prepare_training_table(clean_ride_rows(spark, tables_dir), s)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared ride's keyed train/test label, about 70/30."""
    return sampling.split_train_test(prepared(spark, tables_dir).select("ride_id"), 0.7, 33)


def exact_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one third of the prepared rides, drawn by keyed rank."""
    return sampling.exact_holdout(prepared(spark, tables_dir).select("ride_id"), 0.33, 33)


def training_complement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rides outside the exact holdout."""
    base = prepared(spark, tables_dir).select("ride_id")
    holdout = sampling.exact_holdout(base, 0.33, 33)
    return sampling.complement(base, holdout)


def quarantine_rejected_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rides that the training table leaves out, with all reasons, as a table of their own."""
    path = fresh_work_dir(spark, "rejected_rides")
    rejected = prepare.rejected_rides(rides(spark, tables_dir, [*CLEAN_COLS, "source_file"]), stations(spark, tables_dir))
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)

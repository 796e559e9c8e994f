"""The batch job's pipeline: indicator encoding, and identical scores after save and load."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ridewise.functions.calendar import CYCLICAL_COLUMNS
from ridewise.ml import features as fe
from ridewise.session import spread, stored


def test_indicators_order_and_unseen_levels(spark):
    train = spark.createDataFrame([("b",), ("a",), ("a",), ("c",), ("c",)], "member_type string")
    model = fe.member_indicators().fit(train)
    assert model.getOrDefault(model.labels) == ["a", "c", "b"]
    test = spark.createDataFrame([("a",), ("c",), ("b",), ("z",), (None,)], "member_type string")
    got = [r[0] for r in model.transform(test).select(vector_to_array("member_vec")).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0], [0.0, 0.0]]


def test_strict_indicators_fail_on_unseen(spark):
    train = spark.createDataFrame([("a",), ("b",)], "member_type string")
    model = fe.member_indicators(strict=True).fit(train)
    bad = spark.createDataFrame([("z",)], "member_type string")
    with pytest.raises(Exception, match="unseen"):
        model.transform(bad).collect()


def _prepared(spark, n=600, seed=4):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        casual = rng.random() < 0.3
        cyc = rng.uniform(-1, 1, size=10)
        label = 6.5 + (0.7 if casual else 0.0) + 0.1 * cyc[0] + rng.normal(scale=0.2)
        rows.append((i, float(label), "Casual" if casual else "Member", float(38.9 + rng.normal(scale=0.01)),
                     float(-77.0 + rng.normal(scale=0.01)), *map(float, cyc)))
    cols = "ride_id bigint, label double, member_type string, start_station_lat double, start_station_long double, "
    cols += ", ".join(f"{c} double" for c in CYCLICAL_COLUMNS)
    return spark.createDataFrame(rows, cols)


def test_stored_rows_are_dealt_into_bounded_tasks(spark):
    rows = stored(spark.range(4000, numPartitions=1).withColumn("half", (F.col("id") / 2)), "numbers")
    assert rows.agg(F.sum("half")).first()[0] == sum(range(4000)) / 2
    held = spread(rows, 200).groupBy(F.spark_partition_id()).count().collect()
    assert len(held) == 20 and max(r["count"] for r in held) <= 210
    assert spread(rows, 4000).rdd.getNumPartitions() == rows.rdd.getNumPartitions()

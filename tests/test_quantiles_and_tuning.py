"""Sketch quartiles within their rank bound, and cross-validation laws."""

from __future__ import annotations

import numpy as np
import pytest
from ridewise.operators.sampling import assign_folds
from ridewise.plans.summaries import approx_quartiles, exact_quartiles


def test_approx_quartiles_within_one_percent_rank(spark):
    rng = np.random.default_rng(12)
    hot = rng.lognormal(6.5, 0.6, 20000).round()  # one hour holds most rows
    rows = [(0, float(np.log1p(v))) for v in hot] + [(h, float(np.log1p(v))) for h in range(1, 5)
                                                     for v in rng.integers(100, 3000, 300)]
    df = spark.createDataFrame(rows, "hour int, y double").repartition(6)
    got = {r.hour: r for r in approx_quartiles(df, "y", ["hour"]).collect()}
    for h in range(5):
        ys = np.sort(np.array([y for g, y in rows if g == h]))
        n = len(ys)
        assert got[h].n == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = got[h][name]
            assert v in set(ys)
            assert (ys < v).sum() <= p * n + 0.01 * n and (ys <= v).sum() >= p * n - 0.01 * n


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 4.0), (1, 8.0), (2, 3.0)], "g int, y double")
    got = {r.g: r for r in exact_quartiles(df, "y", ["g"]).collect()}
    assert (got[1].q1, got[1].median, got[1].q3) == (1.75, 3.0, 5.0)
    assert (got[2].q1, got[2].median, got[2].q3) == (3.0, 3.0, 3.0)


def test_folds_are_disjoint_cover_and_balanced(spark):
    df = spark.range(7000).withColumnRenamed("id", "ride_id")
    a = assign_folds(df.repartition(4), 7, 7).groupBy("fold").count().collect()
    b = assign_folds(df.coalesce(1), 7, 7).select("ride_id", "fold")
    assert sum(r["count"] for r in a) == 7000 and len(a) == 7
    assert all(800 < r["count"] < 1200 for r in a)
    assert sorted(assign_folds(df, 7, 7).select("ride_id", "fold").collect()) == sorted(b.collect())

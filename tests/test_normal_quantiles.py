"""The inverse normal CDF expression and the normal probability plot."""

from __future__ import annotations

import math
import statistics

import numpy as np
from pyspark.sql import functions as F

from ridewise.functions.normal import normal_quantile
from ridewise.plans.scores import residual_normal_quantiles


def test_normal_quantile_matches_python(spark):
    ps = [1e-300, 1e-20, 1e-10, 1e-5, 0.001, 0.02425, 0.07, 0.3, 0.5, 0.575, 0.9, 0.975, 0.999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, g in zip(ps, got):
        assert math.isclose(g, statistics.NormalDist().inv_cdf(p), rel_tol=1e-12, abs_tol=1e-12), p


def test_normal_quantile_out_of_range_is_null(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,)], "p double")
    assert [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()] == [None, None, None]


def test_probability_plot_against_numpy(spark):
    rng = np.random.default_rng(5)
    rows = []
    for model, n in (("a", 37), ("b", 5), ("c", 1)):
        res = rng.normal(size=n).round(2)  # ties on purpose
        rows += [(model, int(i), float(r)) for i, r in enumerate(res)]
    df = spark.createDataFrame(rows, "model string, ride_id bigint, residual double").repartition(3)
    got = residual_normal_quantiles(df).orderBy("model", "i").collect()
    for model in ("a", "b", "c"):
        pts = sorted(((r, i) for m, i, r in rows if m == model))
        n = len(pts)
        last = 0.5 ** (1 / n)
        m = [(i - 0.3175) / (n + 0.365) for i in range(1, n + 1)]
        m[-1] = last
        m[0] = 1 - last if n > 1 else last
        q = [statistics.NormalDist().inv_cdf(x) for x in m]
        mine = [r for r in got if r["model"] == model]
        assert [r["i"] for r in mine] == list(range(1, n + 1))
        assert [r["residual"] for r in mine] == [p[0] for p in pts]
        for r, e in zip(mine, q):
            assert math.isclose(r["normal_quantile"], e, rel_tol=1e-12, abs_tol=1e-12)
        if n >= 2:
            slope, intercept = np.polyfit(q, [p[0] for p in pts], 1)
            assert math.isclose(mine[0]["slope"], slope, rel_tol=1e-9)
            assert math.isclose(mine[0]["intercept"], intercept, rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert mine[0]["slope"] is None

"""Model stages against closed forms and invariants on seeded synthetic data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from ridewise.ml.features import ZScore, frozen_dummies


@pytest.fixture(scope="module")
def linear(spark):
    rng = np.random.default_rng(42)
    n = 400
    x = rng.normal(size=(n, 3))
    y = 20 + 3 * x[:, 0] - 2 * x[:, 1] + 0.1 * x[:, 2] + rng.normal(scale=0.5, size=n)
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, x1 double, x2 double, x3 double, label double")
    df = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="scaled").transform(df).repartition(4)
    return df, x, y


def _lasso_objective(x, y, c, b, alpha):
    r = y - c - x @ b
    return (r @ r) / (2 * len(y)) + alpha * np.abs(b).sum()


def _lasso_cd(x, y, alpha, iters=5000):
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    n = len(y)
    b = np.zeros(x.shape[1])
    for _ in range(iters):
        for j in range(x.shape[1]):
            r = yc - xc @ b + xc[:, j] * b[j]
            rho = xc[:, j] @ r / n
            z = xc[:, j] @ xc[:, j] / n
            b[j] = np.sign(rho) * max(abs(rho) - alpha, 0.0) / z
    return ym - xm @ b, b


def test_frozen_dummies_ignore_unseen_levels(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",)], "c string")
    test = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "c string")
    from pyspark.ml.functions import vector_to_array

    model = frozen_dummies("c", "d").fit(train)
    got = [r[0] for r in model.transform(test).select(vector_to_array("d")).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]


def test_zscore_law_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "a double, b double")
    out = ZScore(inputCols=["a", "b"], outputCols=["za", "zb"]).fit(df).transform(df)
    row = out.agg(F.avg("za"), F.stddev_pop("za"), F.max(F.abs("zb"))).first()
    assert abs(row[0]) < 1e-12 and abs(row[1] - 1) < 1e-12 and row[2] == 0.0

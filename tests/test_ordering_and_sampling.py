"""Distributed positions, keyed sampling and splits against brute force."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from ridewise.operators import ordering, sampling
from ridewise.operators.ordering import first_n_per_group, running_position
from ridewise.operators.sampling import complement, exact_holdout, keyed_uniform, split_train_test


def _skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])  # two thirds in one group
        ts = None if i % 17 == 0 else rnd.randint(0, 50)
        rows.append((i, g, ts, rnd.randint(1, 4)))
    return rows, spark.createDataFrame(rows, "id bigint, g string, ts int, w int")


def test_positions_match_a_sort(spark):
    rows, df = _skewed(spark)
    got = {r.id: r.pos for r in running_position(df, ["ts", "id"], ["g"], out="pos").collect()}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2] is None, r[2] or 0, r[0]))
        assert [got[r[0]] for r in members] == list(range(len(members)))


def test_unweighted_positions_need_no_python(spark, monkeypatch):
    plans, checkpointed = [], ordering.checkpointed

    def noted(df):
        plans.append(df._jdf.queryExecution().toString())
        return checkpointed(df)

    monkeypatch.setattr(ordering, "checkpointed", noted)
    _, df = _skewed(spark)
    assert running_position(df, ["id"]).count() == 3000
    assert len(plans) == 1 and "InPandas" not in plans[0] and "Python" not in plans[0]


def test_weighted_running_count(spark):
    rows, df = _skewed(spark)
    got = {r.id: r.before for r in running_position(df, ["id"], ["g"], weight="w", out="before").collect()}
    for g in {r[1] for r in rows}:
        acc = 0
        for r in sorted((r for r in rows if r[1] == g), key=lambda r: r[0]):
            assert got[r[0]] == acc
            acc += r[3]


def test_positions_do_not_depend_on_partitioning(spark):
    _, df = _skewed(spark)
    a = running_position(df.repartition(7), ["ts", "id"], ["g"], out="pos", num_partitions=3)
    b = running_position(df.coalesce(1), ["ts", "id"], ["g"], out="pos", num_partitions=11)
    assert sorted(a.select("id", "pos").collect()) == sorted(b.select("id", "pos").collect())


def test_first_n_per_group(spark):
    rows, df = _skewed(spark)
    kept = first_n_per_group(df, ["g"], ["ts", "id"], 5).collect()
    for g in {r[1] for r in rows}:
        assert sum(1 for r in kept if r.g == g) == min(5, sum(1 for r in rows if r[1] == g))


def test_keyed_uniform_known_value(spark):
    u = spark.range(1).select(keyed_uniform(33, F.lit(7300000000003).cast("bigint"))).first()[0]
    expect = int(hashlib.md5(b"33:7300000000003").hexdigest()[:8], 16) / 2**32
    assert u == expect


def test_split_and_holdout_laws(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "ride_id")
    s1 = split_train_test(df.repartition(5)).collect()
    s2 = split_train_test(df.coalesce(1)).collect()
    assert sorted(s1) == sorted(s2)
    hold = exact_holdout(df, 0.33)
    assert hold.count() == round(0.33 * 1000)
    rest = complement(df, hold)
    assert rest.count() + hold.count() == 1000
    assert rest.join(hold, "ride_id").count() == 0


def test_holdout_takes_the_smallest_draws(spark, monkeypatch):
    rows = [(i * 7 % 1009, "x") for i in range(1009)] + [(5, "x")] * 300
    df = spark.createDataFrame(rows, "ride_id bigint, other string")

    def plain(draw, fraction):
        order = sorted(rows, key=lambda r: (draw(r[0]), r[0]))
        return sorted(r[0] for r in order[: round(fraction * len(rows))])

    def md5(i):
        return int(hashlib.md5(f"33:{i}".encode()).hexdigest()[:8], 16)

    for fraction in (0.0, 0.33, 0.5, 1.0):
        assert sorted(r.ride_id for r in exact_holdout(df, fraction).collect()) == plain(md5, fraction)
    # Many rows share a draw: the key decides among them.
    monkeypatch.setattr(sampling, "keyed_draw", lambda seed, key: (key % 4) * 100_000)
    assert sorted(r.ride_id for r in exact_holdout(df, 0.6).collect()) == plain(lambda i: i % 4, 0.6)
    assert exact_holdout(df.limit(0), 0.5).count() == 0

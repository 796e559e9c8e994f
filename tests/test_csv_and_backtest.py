"""CSV folders with mixed layouts, replacement of saved data, rejected rides and the yearly backtest."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ridewise.jobs import backtest, batch, training
from ridewise.ml import features as fe

RIDES_A = '''Duration,Start date,End date,Start station number,Start station,End station number,End station,Bike number,Member type
600,2014-05-01 08:00:00,2014-05-01 08:10:00,1,"5th St, ""A"" Ave",2,Mall ,W1,Member

x,2014/05/01 08:00,,9,,2,Mall,W2,
'''
# Another order, no bike column, and a column that no job knows.
RIDES_B = '''Member type,Extra,Start station number,End station number,Start date,End date,Duration
Casual,?,2,1,2015-01-02 03:04:05,2015-01-02 03:14:05,600
Casual,?,2,1,2015-01-02 03:04:05,2015-01-02 03:14:05,600
'''
STATIONS = '''LATITUDE,TERMINAL_NUMBER,LONGITUDE
38.5,1,-77.5
38.25,2,-77.25
'''


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    for name, text in {"rides/a.csv": RIDES_A, "rides/b.csv": RIDES_B, "rides/empty.csv": "", "stations/s.csv": STATIONS}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    rows = batch.read_csv_folders(spark, str(tmp_path)).orderBy("start_ts").collect()
    repeated = (600, dt.datetime(2015, 1, 2, 3, 4, 5), dt.datetime(2015, 1, 2, 3, 14, 5), 2, None, 1, None, None, "Casual", 38.25, -77.25)
    assert [tuple(r) for r in rows] == [
        (None, None, None, 9, None, 2, "Mall", "W2", None, None, None),
        (600, dt.datetime(2014, 5, 1, 8), dt.datetime(2014, 5, 1, 8, 10), 1, '5th St, "A" Ave', 2, "Mall ", "W1", "Member", 38.5, -77.5),
        repeated,
        repeated,
    ]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_rejected_and_prepared_rides_are_all_rides(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rejected = training.quarantine_rejected_rides(spark, tables).select("ride_id")
    parts = rejected.union(training.prepared(spark, tables).select("ride_id"))
    every = spark.read.parquet(f"{tables}/trips.parquet").select("ride_id").distinct()
    assert parts.exceptAll(every).count() == 0 and every.exceptAll(parts).count() == 0


def test_backtest_equals_least_squares_on_earlier_years(spark):
    rng = np.random.default_rng(5)
    n, years = 600, (2011, 2012, 2014)
    x = rng.normal(size=(n, len(fe.JOB_NUMERIC)))
    year = np.repeat(years, n // 3)
    # A type that first appears in the last year gets no indicator, like the rarest one.
    member = np.where((year == 2014) & (rng.random(n) < 0.2), "new", rng.choice(["a", "b", "c"], n, p=[0.5, 0.3, 0.2]))
    y = x @ rng.normal(size=x.shape[1]) + (member == "b") + rng.normal(size=n)
    rows = [(*map(float, v), str(m), float(t), int(k)) for v, m, t, k in zip(x, member, y, year)]
    schema = ", ".join(f"{c} double" for c in fe.JOB_NUMERIC) + ", member_type string, label double, year int"
    got = backtest.backtest(spark.createDataFrame(rows, schema))
    design = np.column_stack([np.ones(n), x, member == "a", member == "b"])
    assert [r[:3] for r in got] == [(2012, 200, 200), (2014, 400, 200)]
    for k, _, _, rmse, baseline in got:
        past, now = year < k, year == k
        fit = np.linalg.lstsq(design[past], y[past], rcond=None)[0]
        assert rmse == pytest.approx(np.sqrt(np.mean((y[now] - design[now] @ fit) ** 2)), rel=1e-8)
        assert baseline == pytest.approx(np.sqrt(np.mean((y[now] - y[past].mean()) ** 2)), rel=1e-9)

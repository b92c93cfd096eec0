"""Sessions, click credit, activity sketches, revenue levels and cross-validation. All rows are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.models.regression import leave_one_out_errors
from quarry.operators.activity import ActivityStore
from quarry.operators.intervals import DAY, sum_following
from quarry.plans import revenue, shop
from quarry.session import fresh_dir
from quarry.sources.tables import EVENT_SCHEMA
from quarry.streaming import events as stream
from tests.conftest import data_dir
from tests.mle import least_squares
from tests.test_streaming import _land, _t


def test_revenue_tells_unknown_places_from_subtotals(spark, tmp_path):
    made = {
        "lineitem": ([(1, 10.0, 0.1), (1, 5.0, None), (2, 20.0, 0.0), (9, 1.0, 0.0)], "l_orderkey long, l_extendedprice double, l_discount double"),
        "orders": ([(1, 1, dt.date(1999, 5, 1)), (2, None, None)], "o_orderkey long, o_custkey long, o_orderdate date"),
        "customer": ([(1, 1)], "c_custkey long, c_nationkey long"),
        "nation": ([(1, "N", 1)], "n_nationkey long, n_name string, n_regionkey long"),
        "region": ([(1, "R")], "r_regionkey long, r_name string"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {tuple(r) for r in revenue.by_region_report(spark, str(tmp_path)).collect()}
    known, unknown = (2, 1, 9.0), (2, 2, 21.0)
    assert found == {
        (3, "R", "N", 1999, *known), (2, "R", "N", None, *known), (1, "R", None, None, *known),
        (3, None, None, None, *unknown), (2, None, None, None, *unknown), (1, None, None, None, *unknown), (0, None, None, None, 4, 3, 30.0),
    }


def test_sums_follow_within_exact_bounds(spark):
    random.seed(4)
    # Times on few values, so that many coincide, lie exactly at a bound or on the edge of a day.
    times = [d * DAY + s for d in range(-4, 5) for s in (0, 1, DAY // 2, DAY - 1)]
    made = [(random.choice("ab"), random.choice(times), random.randint(1, 9) / 2) for _ in range(150)]
    asked = [(i, random.choice("abc"), random.choice(times)) for i in range(80)]
    found = sum_following(spark.createDataFrame(asked, "id long, key string, at long"), spark.createDataFrame(made, "key string, at long, value double"), 3)
    expected = {i: [v for k, t, v in made if k == key and at < t <= at + 3 * DAY] for i, key, at in asked}
    assert {r.id: (r.n_events, r.total) for r in found.collect()} == {i: (len(v), sum(v)) for i, v in expected.items()}


def _event(i, ts, kind="view", user=1):
    return (i, _t(ts) if ts else None, user, kind, None, None)


def test_late_events_join_sessions_across_a_restart(spark):
    work = fresh_dir(spark, "session-test")
    first = [_event(1, "2024-01-01 10:00:00"), _event(2, "2024-01-01 10:30:00", "purchase"), _event(3, "2024-01-01 11:20:00"), _event(4, None)]
    _land(spark, first + first[:1], EVENT_SCHEMA, f"{work}/in/chunk=0")
    stream.run_sessions(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    read = lambda: sorted((str(r.session_start)[11:], str(r.session_end)[11:], r.n_events, r.n_purchases) for r in stream.read_sessions(spark, f"{work}/out").collect())
    assert read() == [("10:00:00", "10:30:00", 2, 1), ("11:20:00", "11:20:00", 1, 0)]
    # A resend, an event that joins both sessions, and one a second too late for them.
    later = [first[1], _event(5, "2024-01-01 10:55:00"), _event(6, "2024-01-01 11:50:01", None)]
    _land(spark, later, EVENT_SCHEMA, f"{work}/in/chunk=1")
    stream.run_sessions(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    assert read() == [("10:00:00", "11:20:00", 4, 1), ("11:50:01", "11:50:01", 1, 0)]


def test_late_and_repeated_batches_join_their_day(spark):
    store = ActivityStore(spark, fresh_dir(spark, "activity"))
    for rows in ([("2024-01-01", 1), ("2024-01-04", 1)], [("2024-01-01", 1), ("2024-01-01", 2), (None, 3)]):
        store.add(spark.createDataFrame(rows, "day string, user long"), F.to_date("day"), "user")
    found = [(str(r.day), r.active_1d, r.active_3d) for r in store.active([1, 3]).orderBy("day").collect()]
    assert found == [("2024-01-01", 2, 2), ("2024-01-02", 0, 2), ("2024-01-03", 0, 2), ("2024-01-04", 1, 1)]


def test_left_out_rows_are_predicted_by_fits_without_them(spark):
    random = np.random.default_rng(3)
    x = random.normal([1000, 0.01, 5], [3, 0.002, 1], (25, 3))
    y = x @ [2, 300, 0.1] + random.normal(size=25)
    rows = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, y double").repartition(4)
    models = {"all": ["a", "b", "c"], "one": ["b"]}
    found = {r.model: (r.n_rows, r.cv_rmse) for r in leave_one_out_errors(rows, "y", models).collect()}
    for name, used in {"all": [0, 1, 2], "one": [1]}.items():
        errors = []
        for i in range(25):
            others = np.arange(25) != i
            w = least_squares(x[others][:, used] - x[:, used].mean(axis=0), y[others])
            errors.append(y[i] - w[0] - (x[i, used] - x[:, used].mean(axis=0)) @ w[1:])
        assert found[name][0] == 25 and np.isclose(found[name][1], np.sqrt(np.mean(np.square(errors))), rtol=1e-9)
    drivers = {r.left_out: r for r in shop.spend_drivers(spark, data_dir("odd")).collect()}
    assert set(drivers) == {"none", *shop.SPEND_FEATURES} and drivers["none"].error_ratio == 1

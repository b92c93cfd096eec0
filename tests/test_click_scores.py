"""Scoring visits with a saved click model, and exact ranking measures. All visits are made up for the tests."""

import random

import numpy as np
import pytest

from quarry.models.ranking import area_under_curve, classifier_quality
from quarry.plans import ads as jobs
from quarry.session import fresh_dir
from quarry.sources.tables import AD_VISIT_SCHEMA
from quarry.streaming import ads
from tests.mle import logistic_mle, sigmoid
from tests.test_streaming import _land, _t

SINCE = "2016-06-01 00:00:00"


def made_visits(ids, month):
    """Visits whose clicks depend on the time spent on site, with noise."""
    rows = []
    for i in ids:
        random.seed(i)
        minutes, age, income, usage = random.uniform(30, 90), random.randint(19, 60), random.uniform(2e4, 8e4), random.uniform(100, 270)
        clicked = int(minutes + random.uniform(-40, 40) < 60)
        ts = _t(f"2016-{month:02d}-{i % 28 + 1:02d} {i % 24:02d}:30:00")
        rows.append((i, minutes, age, income, usage, "topic", "city", i % 2, "country", ts, clicked))
    return rows


def features(rows):
    return np.array([[1.0, r[1], r[2], r[3], r[4], r[9].hour, r[7]] for r in rows])


def test_scores_survive_a_restart_and_resends(spark):
    work = fresh_dir(spark, "score-test")
    past, later = made_visits(range(200), 3), made_visits(range(200, 260), 6)
    later[5] = (*later[5][:4], None, *later[5][5:])
    # The last past visit lies just before the first scored moment; the first later one exactly on it.
    past[-1] = (*past[-1][:9], _t("2016-05-31 23:59:59"), past[-1][10])
    later[0] = (*later[0][:9], _t(SINCE), later[0][10])
    visits = spark.createDataFrame(past + past[:20] + later, AD_VISIT_SCHEMA)
    jobs.save_click_model(visits, SINCE, f"{work}/model")
    run = lambda: ads.run_click_scores(spark, f"{work}/in", f"{work}/out", f"{work}/ck", model_dir=f"{work}/model", since=SINCE)
    _land(spark, past + later[:30] + later[:5], AD_VISIT_SCHEMA, f"{work}/in/chunk=0")
    run()
    _land(spark, later[20:] + past[:3], AD_VISIT_SCHEMA, f"{work}/in/chunk=1")
    run()
    found = {r.visit_id: r for r in ads.read_click_scores(spark, f"{work}/out").collect()}
    assert ads.read_click_scores(spark, f"{work}/out").count() == len(found) == 60
    x = features(past)
    scale = np.abs(x).max(axis=0)
    weights = logistic_mle(x / scale, np.array([r[10] for r in past]))
    expected = sigmoid(features([r if r[4] else (*r[:4], 0.0, *r[5:]) for r in later]) / scale @ weights)
    for row, p in zip(later, expected):
        r = found[row[0]]
        if row[4] is None:
            assert r.probability is None and r.prediction is None
        else:
            assert abs(r.probability - p) < 1e-5 and r.prediction == float(r.probability > 0.5) and r.visit_ts == row[9]
    quality = jobs.click_model_quality(ads.read_click_scores(spark, f"{work}/out"), visits).first()
    assert quality.n_scored == 59 and quality.n_clicks == sum(r[10] for r in later if r[4]) and 0.5 < quality.auc <= 1


@pytest.mark.parametrize("n_values", [3, 10**6])
def test_area_under_curve_counts_every_pair(spark, n_values):
    random.seed(n_values)
    rows = [(random.randint(0, 1), random.randint(0, n_values) / n_values) for _ in range(400)]
    pairs = [(a > b) + (a == b) / 2 for x, a in rows if x for y, b in rows if not y]
    made = spark.createDataFrame([*rows, (1, None), (None, 0.5)], "label int, score double").repartition(7)
    found = area_under_curve(made, "label", "score").first()
    assert found.n_pairs == len(pairs) and abs(found.auc - sum(pairs) / len(pairs)) < 1e-12
    # The same order gives the same area.
    assert area_under_curve(made.selectExpr("label", "exp(3 * score) AS score"), "label", "score").first() == found


def test_measures_without_a_divisor_are_null(spark):
    made = spark.createDataFrame([(0, 0.1, 0.0), (0, 0.2, 0.0)], "label int, score double, prediction double")
    assert tuple(classifier_quality(made, "label", "score", "prediction").first()) == (2, 0, None, 1.0, None, None)
    assert tuple(classifier_quality(made.limit(0), "label", "score", "prediction").first()) == (0, 0, None, None, None, None)

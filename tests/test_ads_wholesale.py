import math

import numpy as np
import pytest

from quarry.plans import ads, wholesale
from tests.conftest import data_dir
from tests.mle import logistic_mle, sigmoid
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (ads.visit_hour, ads.VISIT_HOUR_SQL),
        (ads.click_rate_by_hour, ads.CLICK_RATE_BY_HOUR_SQL),
        (wholesale.channel_means, wholesale.CHANNEL_MEANS_SQL),
        (wholesale.fresh_prime_flag, wholesale.FRESH_PRIME_FLAG_SQL),
    ],
    ids=["visit_hour", "click_rate_by_hour", "channel_means", "fresh_prime_flag"],
)
def test_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), sql, d)


def _trial_division(n):
    if n is None:
        return None
    if n < 2:
        return False
    return all(n % d for d in range(2, math.isqrt(n) + 1))


def test_prime_flag_against_trial_division(spark):
    from pyspark.sql import functions as F

    from quarry.functions.expressions import is_prime

    values = [None, -7, -1, 0, 1, 2, 3, 4, 5, 9, 15, 25, 49, 97, 121, 7919, 7921, 104729, 2147483647, 999999000001]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = [r.p for r in df.select(is_prime(F.col("n")).alias("p")).collect()]
    assert got == [_trial_division(v) for v in values]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_click_classifier_is_the_likelihood_maximum(spark, scale):
    d = data_dir(scale)
    preds = {r.visit_id: r for r in ads.click_classifier(spark, d).collect()}
    _, rows = duckdb_rows(
        """SELECT DISTINCT visit_id, clicked_on_ad, daily_time_spent_on_site, age, area_income,
                  daily_internet_usage, hour(visit_ts), male FROM ad_visits
           WHERE clicked_on_ad IS NOT NULL AND daily_time_spent_on_site IS NOT NULL AND age IS NOT NULL
             AND area_income IS NOT NULL AND daily_internet_usage IS NOT NULL AND male IS NOT NULL""",
        d,
    )
    train = [r for r in rows if r[0] not in preds]
    test = [r for r in rows if r[0] in preds]
    assert len(test) + len(train) == len(rows)
    x = lambda rs: np.column_stack([np.ones(len(rs)), np.array([r[2:] for r in rs], float)])
    w = logistic_mle(x(train), np.array([r[1] for r in train], float))
    p = sigmoid(x(test) @ w)
    got = np.array([preds[r[0]].probability for r in test])
    assert np.max(np.abs(got - p)) < 1e-4
    cm = {(r.label, r.prediction): r.n for r in ads.click_confusion_matrix(spark, d).collect()}
    assert len(cm) == 4 and sum(cm.values()) == len(test)
    for (label, predicted), n in cm.items():
        assert n == sum(1 for r in test if r[1] == label and preds[r[0]].prediction == predicted)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kmeans_is_converged(spark, scale):
    d = data_dir(scale)
    seg = {r.account_id: r.cluster for r in wholesale.kmeans_segments(spark, d).collect()}
    centres = wholesale.kmeans_centers(spark, d).orderBy("cluster").collect()
    _, rows = duckdb_rows(
        "SELECT DISTINCT account_id, fresh, milk, grocery, frozen, detergents_paper, delicassen FROM wholesale_spend", d
    )
    assert len(seg) == len(rows) and len(centres) == 3
    x = np.array([r[1:] for r in rows], float)
    lab = np.array([seg[r[0]] for r in rows])
    c = np.array([[getattr(r, f) for f in wholesale.SPEND_COLUMNS] for r in centres])
    assert list(c[:, 0]) == sorted(c[:, 0])
    for j in range(3):
        assert np.allclose(x[lab == j].mean(axis=0), c[j], rtol=1e-9)
        assert centres[j].n_accounts == int((lab == j).sum()) > 0
        assert math.isclose(centres[j].within_ss, ((x[lab == j] - c[j]) ** 2).sum(), rel_tol=1e-9)
    dist = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    assert np.all(dist[np.arange(len(x)), lab] <= dist.min(axis=1) * (1 + 1e-12))

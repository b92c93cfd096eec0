import math

import numpy as np
import pytest

from quarry.plans import housing, points, shop, tumour
from tests.conftest import data_dir
from tests.mle import least_squares
from tests.oracle import assert_same_rows, duckdb_rows

HOUSING_COLS = ", ".join(housing.HOUSING_FEATURES)


def _housing(d):
    _, rows = duckdb_rows(
        f"SELECT listing_id, price, {HOUSING_COLS} FROM housing "
        f"WHERE price IS NOT NULL AND " + " AND ".join(f"{c} IS NOT NULL" for c in housing.HOUSING_FEATURES),
        d,
    )
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_housing_fit_matches_numpy(spark, scale):
    d = data_dir(scale)
    rows = _housing(d)
    x = np.array([r[2:] for r in rows], float)
    y = np.array([r[1] for r in rows], float)
    beta = least_squares(x, y)
    est = {r.term: r.estimate for r in housing.price_regression(spark, d).collect()}
    assert list(est) == housing.HOUSING_FEATURES + ["intercept"]
    assert math.isclose(est["intercept"], beta[0], rel_tol=1e-6)
    for i, name in enumerate(housing.HOUSING_FEATURES):
        assert math.isclose(est[name], beta[i + 1], rel_tol=1e-6, abs_tol=1e-9)
    res = housing.price_residuals(spark, d).collect()
    assert len(res) == len(rows)
    assert abs(sum(r.residual for r in res)) < 1e-6 * sum(abs(r.price) for r in res)
    assert all(math.isclose(r.prediction + r.residual, r.price, rel_tol=1e-12) for r in res)
    s = housing.regression_summary(spark, d).first()
    pred = np.column_stack([np.ones(len(x)), x]) @ beta
    sse = float(((y - pred) ** 2).sum())
    assert s.n_rows == len(rows)
    assert math.isclose(s.mse, sse / len(rows), rel_tol=1e-6)
    assert math.isclose(s.rmse, math.sqrt(sse / len(rows)), rel_tol=1e-6)
    assert math.isclose(s.r2, 1 - sse / float(((y - y.mean()) ** 2).sum()), rel_tol=1e-6)
    assert 0 <= s.r2 <= 1


def test_shop_fit_matches_numpy(spark):
    d = data_dir("sf0.01")
    cols = shop.SPEND_FEATURES
    _, rows = duckdb_rows(
        f"SELECT yearly_amount_spent, {', '.join(cols)} FROM shop_customers WHERE yearly_amount_spent IS NOT NULL AND "
        + " AND ".join(f"{c} IS NOT NULL" for c in cols),
        d,
    )
    x = np.array([r[1:] for r in rows], float)
    y = np.array([r[0] for r in rows], float)
    beta = least_squares(x, y)
    est = {r.term: r.estimate for r in shop.spend_regression(spark, d).collect()}
    assert math.isclose(est["intercept"], beta[0], rel_tol=1e-6)
    for i, name in enumerate(cols):
        assert math.isclose(est[name], beta[i + 1], rel_tol=1e-6)
    s = shop.spend_summary(spark, d).first()
    assert s.n_rows == len(rows) and 0 <= s.r2 <= 1


def test_housing_grid_search(spark):
    d = data_dir("sf0.1")
    rows = {r[0]: r for r in _housing(d)}
    preds = housing.grid_search_r2(spark, d).collect()
    assert abs(len(preds) / len(rows) - 0.3) < 0.02
    x = np.array([rows[p.listing_id][2:] for p in preds], float)
    yhat = np.array([p.prediction for p in preds])
    a = np.column_stack([np.ones(len(x)), x])
    coef = np.linalg.lstsq(a, yhat, rcond=None)[0]
    assert np.allclose(a @ coef, yhat, rtol=1e-9)
    y = np.array([p.price for p in preds])
    assert 1 - ((y - yhat) ** 2).sum() / ((y - y.mean()) ** 2).sum() >= 0.85
    report = housing.tuning_report(spark, d).collect()
    assert sorted(r.reg_param for r in report) == [0.1, 10000.0]
    best = [r for r in report if r.is_best]
    assert len(best) == 1 and best[0].val_r2 == max(r.val_r2 for r in report)
    again = housing.grid_search_r2(spark, d).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, preds))


def test_points_grid_search(spark):
    d = data_dir("sf0.1")
    report = points.tuning_report(spark, d).collect()
    assert len({(r.reg_param, r.fit_intercept, r.elastic_net_param) for r in report}) == 12
    best = [r for r in report if r.is_best]
    assert len(best) == 1 and best[0].val_rmse == min(r.val_rmse for r in report)
    assert all(r.val_rmse >= 0 for r in report)
    preds = points.grid_search_rmse(spark, d).collect()
    _, n = duckdb_rows("SELECT count(*) FROM labelled_points WHERE collection = 'regression'", d)
    assert abs(len(preds) / n[0][0] - 0.1) < 0.02
    # the winner, refitted on the whole training part, equals a direct fit with its setting
    from quarry.models.splits import keyed_split

    result, test = points.regression_search(spark, d)
    train, _ = keyed_split(points.collection_vectors(spark, d, "regression"), ["point_id"], 0.9, points.SPLIT_SEED)
    direct = points.linear_model(result.settings[result.best]).fit(train)
    assert np.allclose(direct.coefficients.toArray(), result.model.coefficients.toArray(), rtol=1e-6, atol=1e-9)
    assert math.isclose(direct.intercept, result.model.intercept, rel_tol=1e-6, abs_tol=1e-9)


def test_kmeans_two_is_converged(spark):
    d = data_dir("sf0.01")
    out = points.kmeans_two(spark, d).orderBy("cluster").collect()
    _, rows = duckdb_rows(
        "SELECT features.values FROM labelled_points WHERE collection = 'clusters'", d
    )
    x = np.array([r[0] for r in rows if r[0] is not None and len(r[0]) == 3], float)
    c = np.array([[r.c0, r.c1, r.c2] for r in out])
    assert len(out) == 2 and c[0, 0] <= c[1, 0]
    lab = ((x[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
    for j in range(2):
        assert out[j].n_points == int((lab == j).sum()) > 0
        assert np.allclose(x[lab == j].mean(axis=0), c[j], rtol=1e-9)
        assert math.isclose(out[j].within_ss, ((x[lab == j] - c[j]) ** 2).sum(), rel_tol=1e-9)


def _components(x, k):
    cov = np.cov(x, rowvar=False)
    w, v = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1][:k]
    v = v[:, order]
    for j in range(k):
        lead = int(np.argmax(np.abs(v[:, j])))
        if v[lead, j] < 0:
            v[:, j] = -v[:, j]
    return v


def test_digits_pca_matches_numpy(spark):
    d = data_dir("sf0.01")
    _, rows = duckdb_rows(
        "SELECT point_id, features FROM labelled_points WHERE collection = 'digits'", d
    )
    good = {}
    for pid, f in rows:
        idx, vals = f["indices"], f["values"]
        if len(idx) == len(vals) and all(b > a for a, b in zip(idx, idx[1:])) and all(0 <= i < f["size"] for i in idx):
            v = np.zeros(f["size"])
            v[idx] = vals
            good[pid] = v
    ids = sorted(good)
    x = np.array([good[i] for i in ids])
    v = _components(x, 3)
    want = x @ v
    got = {r.point_id: (r.pc1, r.pc2, r.pc3) for r in points.digits_pca(spark, d).collect()}
    assert sorted(got) == ids
    assert np.allclose(np.array([got[i] for i in ids]), want, rtol=1e-6, atol=1e-6 * np.abs(want).max())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_standard_scale_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_same_rows(tumour.standard_scale(spark, d), tumour.STANDARD_SCALE_SQL, d)


def test_scaled_pca_matches_numpy(spark):
    d = data_dir("sf0.01")
    _, rows = duckdb_rows(f"SELECT sample_id, {', '.join(tumour.MEASURE_COLUMNS)} FROM tumour_measures ORDER BY 1", d)
    x = np.array([r[1:] for r in rows], float)
    sd = x.std(axis=0, ddof=1)
    xs = np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0.0)
    want = xs @ _components(xs, 4)
    got = {r.sample_id: (r.pc1, r.pc2, r.pc3, r.pc4) for r in tumour.scaled_pca(spark, d).collect()}
    arr = np.array([got[r[0]] for r in rows])
    assert np.allclose(arr, want, rtol=1e-6, atol=1e-6 * np.abs(want).max())
    var = arr.var(axis=0, ddof=1)
    assert all(var[i] >= var[i + 1] for i in range(3))


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_libsvm_round_trip(spark, scale):
    d = data_dir(scale)
    out = points.libsvm_load(spark, d).collect()
    _, rows = duckdb_rows("SELECT collection, label, features FROM labelled_points", d)
    want = []
    for coll, label, f in rows:
        if f is None or f["indices"] is None or f["values"] is None or f["size"] is None:
            continue
        idx, vals = f["indices"], f["values"]
        if len(idx) != len(vals) or any(i is None or not 0 <= i < f["size"] for i in idx):
            continue
        if any(b <= a for a, b in zip(idx, idx[1:])) or any(v is None for v in vals):
            continue
        nz = [(i, v) for i, v in zip(idx, vals) if v != 0.0]
        want.append((coll, label, f["size"], tuple(i for i, _ in nz), tuple(v for _, v in nz)))
    got = [(r.collection, r.label, r.size, tuple(r.indices), tuple(r.values)) for r in out]
    assert sorted(got) == sorted(want)


def test_logistic_elastic_net_reports_every_term(spark):
    d = data_dir("sf0.01")
    rows = points.logistic_elastic_net(spark, d).collect()
    assert len(rows) == 693
    assert sum(1 for r in rows if r.term == "intercept") == 1
    assert any(r.estimate == 0.0 for r in rows if r.term != "intercept")


def test_logistic_elastic_net_classifies_and_shrinks(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.sql import functions as F

    d = data_dir("sf0.01")
    pts = points.collection_vectors(spark, d, "digits")
    coefs = {r.term: r.estimate for r in points.logistic_elastic_net(spark, d).collect()}
    w = np.array([coefs[f"f{i}"] for i in range(692)])
    weak = LogisticRegression(labelCol="label", featuresCol="vec", maxIter=10, regParam=0.01, elasticNetParam=0.8).fit(pts)
    assert np.abs(w).sum() < np.abs(weak.coefficients.toArray()).sum()
    rows = pts.select("label", "vec").collect()
    x = np.array([r.vec.toArray() for r in rows])
    y = np.array([r.label for r in rows])
    p = 1 / (1 + np.exp(-(x @ w + coefs["intercept"])))
    # a penalty this strong may leave only the intercept; it is never worse than the majority class
    assert np.mean((p > 0.5) == (y == 1)) >= max(np.mean(y), 1 - np.mean(y)) - 1e-12
    assert pts.where(F.col("label").isNull()).count() == 0


def test_safe_ratio_is_null_on_zero_or_null(spark):
    from pyspark.sql import functions as F

    from quarry.functions.expressions import safe_ratio

    df = spark.createDataFrame([(1.0, 0), (1.0, None), (None, 2), (3.0, 2)], "a double, b long")
    assert [r.r for r in df.select(safe_ratio(F.col("a"), F.col("b")).alias("r")).collect()] == [None, None, None, 1.5]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_libsvm_load_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_same_rows(points.libsvm_load(spark, d), points.LIBSVM_LOAD_SQL, d, rel=0.0)


def test_a_fit_that_stops_early_is_an_error(spark):
    from pyspark.ml.linalg import Vectors

    from quarry.models.tuning import fit_converged

    rows = spark.createDataFrame([(Vectors.dense(i, i * i % 7), 3.0 * i + i * i % 7) for i in range(50)], ["vec", "label"])
    setting = {"reg_param": 0.01, "fit_intercept": True, "elastic_net_param": 0.5}
    assert fit_converged(points.linear_model(setting), rows).numFeatures == 2
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_converged(points.linear_model(setting).setMaxIter(1), rows)

import pytest

from quarry.plans import sales
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows

ORACLE_CASES = [
    (sales.group_mean, sales.GROUP_MEAN_SQL, False),
    (sales.group_count, sales.GROUP_COUNT_SQL, False),
    (sales.group_max, sales.GROUP_MAX_SQL, False),
    (sales.group_min, sales.GROUP_MIN_SQL, False),
    (sales.group_sum, sales.GROUP_SUM_SQL, False),
    (sales.company_profile, sales.COMPANY_PROFILE_SQL, False),
    (sales.count_distinct, sales.COUNT_DISTINCT_SQL, False),
    (sales.sum_distinct, sales.SUM_DISTINCT_SQL, False),
    (sales.variance, sales.VARIANCE_SQL, False),
    (sales.stddev, sales.STDDEV_SQL, False),
    (sales.collect_set, sales.COLLECT_SET_SQL, False),
    (sales.sort_ascending, sales.SORT_ASCENDING_SQL, True),
    (sales.sort_descending, sales.SORT_DESCENDING_SQL, True),
    (sales.drop_missing_any, sales.DROP_MISSING_ANY_SQL, False),
    (sales.drop_missing_threshold, sales.DROP_MISSING_THRESHOLD_SQL, False),
    (sales.fill_numeric, sales.FILL_NUMERIC_SQL, False),
    (sales.fill_string, sales.FILL_STRING_SQL, False),
    (sales.fill_subset, sales.FILL_SUBSET_SQL, False),
    (sales.fill_mean, sales.FILL_MEAN_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, scale, job, sql, ordered):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), sql, d, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_three_errors(spark, scale):
    d = data_dir(scale)
    est = sales.approx_count_distinct(spark, d).first()["approx_distinct"]
    _, rows = duckdb_rows("SELECT count(DISTINCT sales) FROM rep_sales", d)
    exact = rows[0][0]
    assert abs(est - exact) <= 0.15 * exact


def test_missing_values_on_small_rows(spark):
    # made-up rows for the test, one for each pattern of missing name and amount
    df = spark.createDataFrame(
        [("a", "x", None), ("b", None, None), ("c", None, 500.0), ("d", "y", 301.0)],
        "id string, name string, sales double",
    )
    from quarry.operators import missing

    assert missing.drop_missing_any(df).count() == 1
    assert missing.drop_missing_threshold(df, 2).count() == 3
    filled = missing.fill_with_mean(df, "sales").orderBy("id").collect()
    assert [r.sales for r in filled] == [400.5, 400.5, 500.0, 301.0]
    nan_row = spark.createDataFrame([(float("nan"),), (2.0,), (4.0,)], "sales double")
    assert sorted(r.sales for r in missing.fill_with_mean(nan_row, "sales").collect()) == [2.0, 3.0, 4.0]
    none = spark.createDataFrame([(None,), (None,)], "sales double")
    assert [r.sales for r in missing.fill_with_mean(none, "sales").collect()] == [None, None]


def test_sorts_put_missing_amounts_where_asked(spark):
    d = data_dir("odd")
    asc = sales.sort_ascending(spark, d).select("sales").collect()
    first_present = next(i for i, r in enumerate(asc) if r.sales is not None)
    assert all(r.sales is None for r in asc[:first_present])
    assert all(r.sales is not None for r in asc[first_present:])
    desc = sales.sort_descending(spark, d).select("sales").collect()
    vals = [r.sales for r in desc if r.sales is not None]
    assert vals == sorted(vals, reverse=True)
    assert all(r.sales is None for r in desc[len(vals):])


def test_describe_agrees_with_typed_statistics(spark):
    d = data_dir("odd")
    text = {r.summary: r for r in sales.describe(spark, d).collect()}
    assert set(text) == {"count", "mean", "stddev", "min", "max"}
    _, rows = duckdb_rows(
        "SELECT count(sales), avg(sales), stddev_samp(sales), min(sales), max(sales), count(company) FROM rep_sales", d
    )
    n, mean, sd, lo, hi, n_company = rows[0]
    assert int(text["count"].sales) == n and int(text["count"].company) == n_company
    assert abs(float(text["mean"].sales) - mean) <= 1e-9 * abs(mean)
    assert abs(float(text["stddev"].sales) - sd) <= 1e-9 * sd
    assert float(text["min"].sales) == lo and float(text["max"].sales) == hi

import pytest
from pyspark.sql import functions as F

from quarry.plans import quotes
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (quotes.yearly_close_mean, quotes.YEARLY_CLOSE_MEAN_SQL, False),
    (quotes.yearly_close_min, quotes.YEARLY_CLOSE_MIN_SQL, False),
    (quotes.yearly_high_max, quotes.YEARLY_HIGH_MAX_SQL, True),
    (quotes.month_of_year_close_mean, quotes.MONTH_OF_YEAR_CLOSE_MEAN_SQL, True),
    (quotes.yearly_summary, quotes.YEARLY_SUMMARY_SQL, False),
    (quotes.close_mean, quotes.CLOSE_MEAN_SQL, False),
    (quotes.volume_min_max, quotes.VOLUME_MIN_MAX_SQL, False),
    (quotes.close_below_count, quotes.CLOSE_BELOW_COUNT_SQL, False),
    (quotes.high_above_percent, quotes.HIGH_ABOVE_PERCENT_SQL, False),
    (quotes.high_low_corr, quotes.HIGH_LOW_CORR_SQL, False),
    (quotes.high_volume_corr, quotes.HIGH_VOLUME_CORR_SQL, False),
    (quotes.peak_high_day, quotes.PEAK_HIGH_DAY_SQL, False),
    (quotes.high_volume_ratio, quotes.HIGH_VOLUME_RATIO_SQL, False),
    (quotes.volume_even_flag, quotes.VOLUME_EVEN_FLAG_SQL, False),
    (quotes.month_any_even_volume, quotes.MONTH_ANY_EVEN_VOLUME_SQL, False),
    (quotes.month_volume_balance, quotes.MONTH_VOLUME_BALANCE_SQL, False),
    (quotes.profile_describe, quotes.PROFILE_DESCRIBE_SQL, False),
    (quotes.filter_equal_high, quotes.FILTER_EQUAL_HIGH_SQL, False),
    (quotes.filter_close_above, quotes.FILTER_CLOSE_ABOVE_SQL, False),
    (quotes.filter_both_below, quotes.FILTER_BOTH_BELOW_SQL, False),
    (quotes.filter_or_not, quotes.FILTER_OR_NOT_SQL, False),
    (quotes.head_rows, quotes.HEAD_ROWS_SQL, True),
    (quotes.high_plus_low, quotes.HIGH_PLUS_LOW_SQL, False),
    (quotes.risk_report, quotes.RISK_REPORT_SQL, False),
    (quotes.point_in_time, quotes.POINT_IN_TIME_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, scale, job, sql, ordered):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), sql, d, ordered=ordered)


def test_schema_info(spark):
    rows = [tuple(r) for r in quotes.schema_info(spark, data_dir("sf0.001")).collect()]
    assert rows == [
        (1, "ticker", "string"),
        (2, "trade_date", "date"),
        (3, "open", "double"),
        (4, "high", "double"),
        (5, "low", "double"),
        (6, "close", "double"),
        (7, "volume", "bigint"),
        (8, "loaded_at", "timestamp_ntz"),
    ]


def test_current_bars_keep_latest_arrival(spark):
    # made-up bars for the test: a resend, a correction and a broken correction
    rows = [
        ("AAAA", "2016-01-04", 1.0, 2.0, 1.0, 1.5, 10, "2016-01-04 20:00:00"),
        ("AAAA", "2016-01-04", 1.0, 2.0, 1.0, 1.7, 10, "2016-01-05 20:00:00"),
        ("AAAA", "2016-01-04", 1.0, 2.0, 1.0, 1.7, 10, "2016-01-05 20:00:00"),
        # a broken later correction hides the earlier valid bar
        ("AAAA", "2016-01-05", 1.0, 2.0, 1.0, 1.5, 10, "2016-01-05 20:00:00"),
        ("AAAA", "2016-01-05", 1.0, 1.0, 2.0, 1.5, 10, "2016-01-06 20:00:00"),
    ]
    df = spark.createDataFrame(
        rows, "ticker string, d string, open double, high double, low double, close double, volume long, t string"
    ).select(
        "ticker", F.to_date("d").alias("trade_date"), "open", "high", "low", "close", "volume",
        F.to_timestamp_ntz(F.col("t")).alias("loaded_at"),
    )
    cur = quotes.current_bars(df)
    assert cur.count() == 2
    valid = quotes.valid_current_bars(df).collect()
    assert [(str(r.trade_date), r.close) for r in valid] == [("2016-01-04", 1.7)]


def test_summaries_from_one_pass_equal_the_single_jobs(spark):
    d = data_dir("odd")
    together = quotes.summaries(spark, d)
    assert set(together) == set(quotes.VALID_BAR_JOBS) | set(quotes.CURRENT_BAR_JOBS)
    for name, df in together.items():
        job = quotes.VALID_BAR_JOBS.get(name) or quotes.CURRENT_BAR_JOBS[name]
        alone = job(spark, d)
        assert df.columns == alone.columns
        assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, alone.collect()), key=str), name


def test_schema_info_matches_sql(spark):
    d = data_dir("sf0.01")
    assert_same_rows(quotes.schema_info(spark, d), quotes.SCHEMA_INFO_SQL, d, ordered=True)


def test_describe_text_agrees_with_the_typed_profile(spark):
    d = data_dir("odd")
    text = {r.summary: r for r in quotes.describe_text(spark, d).collect()}
    typed = {r.column_name: r for r in quotes.profile_describe(spark, d).collect()}
    assert set(text) == {"count", "mean", "stddev", "min", "max"}
    for c in ("open", "high", "low", "close", "volume"):
        assert int(text["count"][c]) == typed[c].n
        assert abs(float(text["mean"][c]) - typed[c].mean) <= 1e-9 * abs(typed[c].mean)
        assert abs(float(text["stddev"][c]) - typed[c].stddev) <= 1e-9 * typed[c].stddev
        assert float(text["min"][c]) == typed[c].min and float(text["max"][c]) == typed[c].max


def test_risk_report_edges(spark):
    # made-up bars: one with a single day, and two that always move alike, so the market return never varies
    days = ["2016-01-04", "2016-01-05", "2016-01-06"]
    rows = [("ONE", days[0], 5.0), *[(t, d, c) for t in ("AAA", "BBB") for d, c in zip(days, (8.0, 4.0, 2.0))]]
    bars = spark.createDataFrame(rows, "ticker string, trade_date string, close double").withColumn("trade_date", F.to_date("trade_date"))
    found = {r.ticker: tuple(r)[1:] for r in quotes.risk_report(spark, "", bars).collect()}
    assert found == {"ONE": (0, 0.0, None, 0.0, None), "AAA": (2, -0.75, 0.0, 0.75, None), "BBB": (2, -0.75, 0.0, 0.75, None)}


def test_known_price_ignores_later_arrivals(spark, tmp_path):
    # made-up bars: day 2 arrives a day late, day 1 is corrected after day 2, and day 3 has no valid price
    rows = [
        ("AAA", "2016-01-04", 1.0, "2016-01-04 23:59:59"), ("AAA", "2016-01-05", 2.0, "2016-01-06 00:00:00"),
        ("AAA", "2016-01-04", 1.5, "2016-01-07 09:00:00"), ("AAA", "2016-01-06", -1.0, "2016-01-06 20:00:00"),
        ("BBB", "2016-01-04", 9.0, "2016-01-05 10:00:00"),
    ]
    made = spark.createDataFrame(rows, "ticker string, trade_date string, close double, loaded_at string")
    made = made.withColumns({"trade_date": F.to_date("trade_date"), "loaded_at": F.to_timestamp_ntz("loaded_at")})
    made.write.parquet(f"{tmp_path}/daily_quotes.parquet")
    found = sorted(tuple(map(str, r)) for r in quotes.point_in_time(spark, str(tmp_path)).collect())
    assert found == [
        ("AAA", "2016-01-04", "2016-01-04", "1.0", "1.5"), ("AAA", "2016-01-05", "2016-01-04", "1.0", "2.0"),
        ("AAA", "2016-01-06", "2016-01-05", "2.0", "None"), ("BBB", "2016-01-04", "None", "None", "9.0"),
    ]

"""Streaming jobs on small made-up files that land in two waves, with a restart between."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.tables import AD_VISIT_SCHEMA, QUOTE_SCHEMA, RATING_SCHEMA
from quarry.streaming import ads, quotes, ratings
from quarry.streaming.sinks import STATE_STORE


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def _t(text):
    return dt.datetime.fromisoformat(text)


def test_quote_ingest_drops_resends_across_a_restart(spark):
    work = fresh_dir(spark, "stream-test")
    d1, d2 = dt.date(2016, 1, 4), dt.date(2016, 1, 5)
    # made-up bars: B is resent after the restart, and C is a late correction of day 1
    a = ("AAAA", d1, 1.0, 2.0, 1.0, 1.5, 100, _t("2016-01-04 21:00:00"))
    b = ("AAAA", d2, 1.0, 2.0, 1.0, 1.6, 200, _t("2016-01-05 21:00:00"))
    c = ("AAAA", d1, 1.0, 2.0, 1.0, 1.7, 100, _t("2016-01-06 21:00:00"))
    _land(spark, [a, b], QUOTE_SCHEMA, f"{work}/in/chunk=0")
    quotes.run_ingest(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    _land(spark, [b, c, c], QUOTE_SCHEMA, f"{work}/in/chunk=1")
    quotes.run_ingest(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    got = sorted(tuple(r) for r in quotes.read_ingested(spark, f"{work}/out").collect())
    assert got == sorted([a, b, c])
    # The keys seen so far are kept on disk, and the session's own setting is as before.
    assert "RocksDBStateStoreProvider" in spark.read.text(f"{work}/ck/offsets/0").agg(F.string_agg("value")).first()[0]
    assert spark.conf.get(STATE_STORE, None) is None


def test_daily_counts_take_late_rows_and_ignore_resends(spark):
    work = fresh_dir(spark, "stream-test")
    # made-up ratings: a resend after the restart, a late row for an earlier day, a row without a rating
    first = [
        (1, 10, 4.0, _t("2016-03-01 10:00:00")),
        (2, 10, 5.0, _t("2016-03-01 11:00:00")),
        (3, 10, None, _t("2016-03-01 12:00:00")),
        (1, 20, 2.0, _t("2016-03-02 09:00:00")),
    ]
    second = [
        (1, 10, 4.0, _t("2016-03-01 10:00:00")),
        (4, 10, 3.0, _t("2016-03-01 23:00:00")),
        (5, 20, 1.0, _t("2016-03-03 08:00:00")),
    ]
    _land(spark, first, RATING_SCHEMA, f"{work}/in/chunk=0")
    ratings.run_daily_counts(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    _land(spark, second, RATING_SCHEMA, f"{work}/in/chunk=1")
    ratings.run_daily_counts(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    got = {(r.movie_id, str(r.rating_date)): (r.n_ratings, r.sum_rating, r.avg_rating)
           for r in ratings.read_daily_counts(spark, f"{work}/out").collect()}
    assert got == {
        (10, "2016-03-01"): (3, 12.0, 4.0),
        (20, "2016-03-02"): (1, 2.0, 2.0),
        (20, "2016-03-03"): (1, 1.0, 1.0),
    }


def _visit(vid, ts, clicked):
    # made-up visit: only the id, time and click matter here
    return (vid, 60.0, 30, 50000.0, 150.0, "topic", "city", 1, "country", _t(ts), clicked)


def test_hourly_clicks_count_each_visit_once(spark):
    work = fresh_dir(spark, "stream-test")
    _land(spark, [_visit(1, "2016-02-01 10:05:00", 1), _visit(2, "2016-02-01 10:30:00", 0)],
          AD_VISIT_SCHEMA, f"{work}/in/chunk=0")
    ads.run_hourly_clicks(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    _land(spark, [_visit(1, "2016-02-01 10:05:00", 1), _visit(3, "2016-02-01 09:59:00", 1)],
          AD_VISIT_SCHEMA, f"{work}/in/chunk=1")
    ads.run_hourly_clicks(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    got = {str(r.window_start): (r.n_visits, r.n_clicks, r.click_rate)
           for r in ads.read_hourly_clicks(spark, f"{work}/out").collect()}
    assert got == {"2016-02-01 10:00:00": (2, 1, 0.5), "2016-02-01 09:00:00": (1, 1, 1.0)}


def test_watermarked_clicks_drop_rows_later_than_allowed(spark):
    work = fresh_dir(spark, "stream-test")
    _land(spark, [_visit(1, "2016-02-01 10:05:00", 1), _visit(2, "2016-02-01 13:00:00", 0)],
          AD_VISIT_SCHEMA, f"{work}/in/chunk=0")
    ads.run_watermarked_clicks(spark, f"{work}/in", f"{work}/out", f"{work}/ck", lateness="1 hour")
    # visit 3 belongs to an hour that closed when the watermark passed noon
    _land(spark, [_visit(3, "2016-02-01 10:30:00", 1), _visit(4, "2016-02-01 14:10:00", 1)],
          AD_VISIT_SCHEMA, f"{work}/in/chunk=1")
    ads.run_watermarked_clicks(spark, f"{work}/in", f"{work}/out", f"{work}/ck", lateness="1 hour")
    out = ads.read_watermarked_clicks(spark, f"{work}/out").where(F.col("n_visits") > 0).collect()
    got = {str(r.window_start): (r.n_visits, r.n_clicks) for r in out}
    assert got["2016-02-01 10:00:00"] == (1, 1)
    assert "2016-02-01 14:00:00" not in got


def test_bounded_state_options_agree_when_rows_are_within_the_allowance(spark):
    work = fresh_dir(spark, "stream-test")
    # made-up ratings, all within a day of each other, one resent after the restart
    first = [(1, 10, 4.0, _t("2016-03-01 10:00:00")), (2, 10, 2.0, _t("2016-03-01 11:00:00"))]
    second = [(1, 10, 4.0, _t("2016-03-01 10:00:00")), (3, 10, 3.0, _t("2016-03-01 09:00:00"))]
    _land(spark, first, RATING_SCHEMA, f"{work}/in/chunk=0")
    ratings.run_daily_counts(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_lateness="2 days")
    _land(spark, second, RATING_SCHEMA, f"{work}/in/chunk=1")
    ratings.run_daily_counts(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_lateness="2 days")
    got = [(r.movie_id, str(r.rating_date), r.n_ratings, r.sum_rating)
           for r in ratings.read_daily_counts(spark, f"{work}/out").collect()]
    assert got == [(10, "2016-03-01", 3, 9.0)]

    bar = ("AAAA", dt.date(2016, 1, 4), 1.0, 2.0, 1.0, 1.5, 100, _t("2016-01-04 21:00:00"))
    _land(spark, [bar], QUOTE_SCHEMA, f"{work}/q/chunk=0")
    quotes.run_ingest(spark, f"{work}/q", f"{work}/qo", f"{work}/qck", max_lateness="2 days")
    _land(spark, [bar], QUOTE_SCHEMA, f"{work}/q/chunk=1")
    quotes.run_ingest(spark, f"{work}/q", f"{work}/qo", f"{work}/qck", max_lateness="2 days")
    assert [tuple(r) for r in quotes.read_ingested(spark, f"{work}/qo").collect()] == [bar]


def test_update_log_writes_each_batch_once(spark):
    from quarry.streaming.sinks import UpdateLog

    log = UpdateLog(spark, fresh_dir(spark, "update-log"), ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    second = spark.createDataFrame([("a", 5)], "k string, n long")
    log.write(first, 0)
    log.write(second, 1)
    log.write(spark.createDataFrame([("a", 99)], "k string, n long"), 1)
    got = {tuple(r) for r in log.read(first.limit(0)).collect()}
    assert got == {("a", 5), ("b", 2)}


def test_update_log_fold_keeps_the_result(spark):
    from quarry.streaming.sinks import UpdateLog, update_sink

    log = UpdateLog(spark, fresh_dir(spark, "update-log"), ["k"])
    sink = update_sink(log, fold_every=2)
    batches = [[("a", 1), ("b", 2)], [("a", 5)], [("c", 7)], [("b", 0), ("c", 8)], [("a", 9)]]
    for i, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, "k string, n long"), i)
        sink(spark.createDataFrame(rows, "k string, n long"), i)
    empty = spark.createDataFrame([], "k string, n long")
    assert {tuple(r) for r in log.read(empty).collect()} == {("a", 9), ("b", 0), ("c", 8)}
    log.fold()
    log.fold()
    assert {tuple(r) for r in log.read(empty).collect()} == {("a", 9), ("b", 0), ("c", 8)}

"""Inputs that the stored tables do not hold; all rows here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.expressions import guarded_corr, is_prime
from quarry.models.clustering import fit_kmeans
from quarry.operators.batches import arrival_position, batches_by, batches_by_time
from quarry.plans import quotes
from quarry.session import fresh_dir
from quarry.sources.csv_io import read_csv_typed, write_csv
from quarry.streaming import ads
from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from tests.test_plans import plan_of


@pytest.mark.parametrize("rows", [[(1.0, 2.0)], [(1.0, 2.0), (1.0, 3.0)], [(1.0, None), (2.0, None)]])
def test_undefined_correlation_is_null(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double")
    assert df.agg(guarded_corr(F.col("a"), F.col("b"))).first()[0] is None


def test_csv_keeps_spaces_and_tells_empty_from_null(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(["  a ", "", " ", None, 'q"\n'])], "i int, t string")
    path = fresh_dir(spark, "csv")
    write_csv(df, path, header=True)
    back = read_csv_typed(spark, path, df.schema, multi_line=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_batches_by_arrival_are_disjoint_and_complete(spark):
    df = spark.range(1000).repartition(3).select("id")
    parts = [r.id for b in batches_by(df, arrival_position(), 4) for r in b.collect()]
    assert sorted(parts) == list(range(1000))


def test_batches_by_time_are_complete_and_filter_in_the_scan(spark):
    stored = quotes.load_quotes(spark, data_dir("sf0.001"))
    batches = batches_by_time(stored, "loaded_at", 4)
    assert sum(b.count() for b in batches) == stored.count()
    assert "GreaterThanOrEqual(loaded_at," in plan_of(batches[1]) and "LessThan(loaded_at," in plan_of(batches[1])


def test_large_numbers_are_tested_for_primality(spark):
    n = [10**12 + 39, (2**31 - 1) * (2**31 - 1), 25, 49, 97, 2**61 - 2]
    df = spark.createDataFrame([(x,) for x in n], "n long")
    assert [r[0] for r in df.select(is_prime(F.col("n"))).collect()] == [True, False, False, False, True, False]


def test_unfinished_kmeans_raises(spark):
    from pyspark.ml.feature import VectorAssembler

    df = VectorAssembler(inputCols=["id"], outputCol="v").transform(spark.range(50))
    with pytest.raises(RuntimeError, match="converge"):
        fit_kmeans(df, "v", 3, 1, max_iter=1)


@pytest.mark.parametrize("job,sql", [(quotes.filter_sql_text, quotes.FILTER_SQL_TEXT_SQL), (quotes.csv_inferred_load, quotes.CSV_INFERRED_LOAD_SQL)])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_text_filters_and_inferred_csv(spark, job, sql, scale):
    assert_same_rows(job(spark, data_dir(scale)), sql, data_dir(scale))


def _visits(spark, path, ids):
    rows = [(i, dt.datetime(2016, 1, 1, 5), 1) for i in ids]
    made = spark.createDataFrame(rows, "visit_id long, visit_ts timestamp_ntz, clicked_on_ad int")
    made.coalesce(1).write.mode("append").parquet(path)


def test_stream_recovers_when_it_died_between_write_and_commit(spark):
    root = fresh_dir(spark, "stream")
    where = f"{root}/in", f"{root}/table", f"{root}/checkpoint"
    _visits(spark, where[0], range(3))
    ads.run_hourly_clicks(spark, *where)
    # Without its last commit the checkpoint looks as if the query had died there.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{where[2]}/commits/0")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
    _visits(spark, where[0], range(2, 6))
    ads.run_hourly_clicks(spark, *where)
    assert [r.n_visits for r in ads.read_hourly_clicks(spark, where[1]).collect()] == [6]


def test_stream_refuses_a_table_of_another_checkpoint(spark):
    root = fresh_dir(spark, "stream")
    _visits(spark, f"{root}/in", range(3))
    ads.run_hourly_clicks(spark, f"{root}/in", f"{root}/table", f"{root}/one")
    with pytest.raises(Exception, match="another checkpoint"):
        ads.run_hourly_clicks(spark, f"{root}/in", f"{root}/table", f"{root}/two")

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quarry.plans import housing, quotes
from quarry.session import fresh_dir
from quarry.sources.csv_io import MalformedCsvError, read_csv_typed
from quarry.sources.tables import HOUSING_SCHEMA
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_files_ingest(spark, scale):
    d = data_dir(scale)
    out = quotes.files_ingest(spark, d)
    assert_same_rows(out, quotes.FILES_INGEST_SQL, d)
    again = quotes.files_ingest(spark, d)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrections_merge(spark, scale):
    d = data_dir(scale)
    assert_same_rows(quotes.corrections_merge(spark, d), quotes.CORRECTIONS_MERGE_SQL, d)


def test_csv_raw_roundtrip_laws(spark):
    d = data_dir("odd")
    back = quotes.csv_raw_roundtrip(spark, d)
    assert back.columns == [f"_c{i}" for i in range(8)]
    assert all(t == "string" for _, t in back.dtypes)
    typed = back.select(
        F.col("_c0").alias("ticker"), F.to_date("_c1").alias("trade_date"),
        *[F.col(f"_c{i}").cast("double").alias(n) for i, n in zip(range(2, 6), ["open", "high", "low", "close"])],
        F.col("_c6").cast("long").alias("volume"), F.to_timestamp_ntz(F.col("_c7")).alias("loaded_at"),
    )
    orig = spark.read.parquet(f"{d}/daily_quotes.parquet")
    assert sorted(map(tuple, typed.collect()), key=str) == sorted(map(tuple, orig.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_housing_csv_roundtrip(spark, scale):
    d = data_dir(scale)
    back = housing.csv_multiline_roundtrip(spark, d)
    assert_same_rows(back, housing.CSV_MULTILINE_ROUNDTRIP_SQL, d, rel=0.0)
    assert back.where(~F.col("address").contains("\n")).count() == 0


def test_csv_read_refuses_records_of_the_wrong_width(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    header = ",".join(HOUSING_SCHEMA.fieldNames())
    (path / "part.csv").write_text(header + '\n1,2,3,4,5,6,7,"a\nb"\n2,2,3,4,5,6,7,"c\nd",extra\n')
    with pytest.raises(MalformedCsvError):
        read_csv_typed(spark, str(path), HOUSING_SCHEMA, multi_line=True).collect()
    (path / "part.csv").write_text(header + '\n1,2,3,4,5,6,7,"a\nb"\n')
    assert read_csv_typed(spark, str(path), HOUSING_SCHEMA, multi_line=True).count() == 1


def test_read_csv_with_a_leading_row_number(spark, tmp_path):
    from quarry.sources.csv_io import read_csv

    path = tmp_path / "measures"
    path.mkdir()
    # made-up measurements: the header names two fields, every record carries a row number first
    (path / "part.csv").write_text("mean radius,mean texture\n0,17.99,10.38\n1,20.57,17.77\n2,19.69,21.25\n")
    df = read_csv(spark, str(path), leading_index="row_index")
    assert df.dtypes == [("row_index", "int"), ("mean radius", "double"), ("mean texture", "double")]
    assert [tuple(r) for r in df.orderBy("row_index").collect()] == [
        (0, 17.99, 10.38), (1, 20.57, 17.77), (2, 19.69, 21.25),
    ]
    with pytest.raises(MalformedCsvError):
        read_csv(spark, str(path)).collect()


def test_fresh_dirs_live_under_the_checkpoint_folder(spark):
    from quarry.session import checkpoint_root

    root = checkpoint_root(spark)
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_command_line_names_jobs_by_module(spark):
    from quarry.__main__ import resolve

    assert resolve("quotes.close_mean") is quotes.close_mean
    with pytest.raises(SystemExit):
        resolve("close_mean")
    with pytest.raises(SystemExit):
        resolve("quotes.no_such_job")


def test_multi_line_records_read_without_the_option_are_refused(spark):
    from quarry.sources.csv_io import write_csv
    from quarry.sources.tables import read_table

    path = f"{fresh_dir(spark, 'csv-test')}/listings"
    write_csv(read_table(spark, data_dir("sf0.001"), "housing", HOUSING_SCHEMA), path, header=True)
    assert read_csv_typed(spark, path, HOUSING_SCHEMA, multi_line=True).count() == 100
    with pytest.raises(MalformedCsvError):
        read_csv_typed(spark, path, HOUSING_SCHEMA, multi_line=False).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_csv_raw_roundtrip_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_same_rows(quotes.csv_raw_roundtrip(spark, d), quotes.CSV_RAW_ROUNDTRIP_SQL, d)


def test_read_csv_infers_types_and_keeps_multi_line_records(spark):
    from quarry.sources.csv_io import read_csv, write_csv
    from quarry.sources.tables import read_table

    path = f"{fresh_dir(spark, 'csv-test')}/listings"
    source = read_table(spark, data_dir("sf0.001"), "housing", HOUSING_SCHEMA)
    write_csv(source, path, header=True)
    back = read_csv(spark, path, multi_line=True)
    assert back.columns == HOUSING_SCHEMA.fieldNames()
    assert dict(back.dtypes)["price"] == "double" and dict(back.dtypes)["address"] == "string"
    assert back.count() == source.count()
    assert back.where(F.col("address").contains("\n")).count() == source.count()

"""Reading the project's Parquet tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the daily price bars, in table order.
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Declared schema of the housing table, in table order.
HOUSING_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("avg_area_income", T.DoubleType()),
        T.StructField("avg_area_house_age", T.DoubleType()),
        T.StructField("avg_area_number_of_rooms", T.DoubleType()),
        T.StructField("avg_area_number_of_bedrooms", T.DoubleType()),
        T.StructField("area_population", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("address", T.StringType()),
    ]
)

# Declared schema of movie ratings, in table order.
RATING_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampNTZType()),
    ]
)

# Declared schema of ad visits, in table order.
AD_VISIT_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("daily_time_spent_on_site", T.DoubleType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("area_income", T.DoubleType()),
        T.StructField("daily_internet_usage", T.DoubleType()),
        T.StructField("ad_topic_line", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("male", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("visit_ts", T.TimestampNTZType()),
        T.StructField("clicked_on_ad", T.IntegerType()),
    ]
)

# Declared schema of user events, in table order.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name``; with ``schema`` the file's own schema is not trusted."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))

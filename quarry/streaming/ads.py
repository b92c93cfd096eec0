"""Streaming hourly ad-click counts.

``hourly_clicks_stream`` is exact: each visit counts once however late or
often it arrives, and the changed hours of every micro-batch are logged
(see ``sinks.UpdateLog``).  ``watermarked_clicks_stream`` trades that for bounded
state: it allows rows to be late by a fixed amount, writes each hour once
the watermark has passed its end, and discards rows that arrive later.
``click_scores_stream`` scores each visit once with a saved click model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.classification import scored_where_complete
from quarry.plans.ads import CLICK_FEATURES, with_visit_hour
from quarry.sources.tables import AD_VISIT_SCHEMA
from quarry.streaming.sinks import UpdateLog, drop_repeats_within, file_limit, run_to_end, state_on_disk, update_sink

HOUR_KEY = ["window_start"]
RESULT_SCHEMA = "window_start TIMESTAMP_NTZ, n_visits BIGINT, n_clicks BIGINT, click_rate DOUBLE"


def _visits(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return (
        spark.readStream.schema(AD_VISIT_SCHEMA)
        .options(**file_limit(max_files_per_trigger))
        .parquet(source_dir)
        .select("visit_id", "visit_ts", "clicked_on_ad")
    )


def _hourly(visits: DataFrame) -> DataFrame:
    return (
        visits.groupBy(F.window("visit_ts", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_visits"),
            F.count_if(F.col("clicked_on_ad") == 1).alias("n_clicks"),
        )
        .select(
            F.col("w.start").alias("window_start"), "n_visits", "n_clicks",
            (F.col("n_clicks") / F.col("n_visits")).alias("click_rate"),
        )
    )


def hourly_clicks_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
):
    """Start the exact hourly query; every visit_id ever seen is remembered."""
    unique = _visits(spark, source_dir, max_files_per_trigger).dropDuplicates(["visit_id"])
    log = UpdateLog(spark, table_dir, HOUR_KEY)
    with state_on_disk(spark):
        return (
            _hourly(unique)
            .writeStream.outputMode("update")
            .foreachBatch(update_sink(log, checkpoint_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )


def run_hourly_clicks(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, **options) -> None:
    run_to_end(hourly_clicks_stream(spark, source_dir, table_dir, checkpoint_dir, **options))


def read_hourly_clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    return UpdateLog(spark, table_dir, HOUR_KEY).read(spark.createDataFrame([], RESULT_SCHEMA))


def watermarked_clicks_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
):
    """Start the bounded-state hourly query; each hour is appended once it is final.

    A visit is deduplicated only within the lateness allowance, and a row
    whose hour already closed is dropped.  Hours are whole hours of the
    session's time zone, which should be UTC or a whole-hour offset.
    """
    # Watermarks need a zoned timestamp: the stored wall-clock time is read
    # in the session's zone for event time, and the hour start is turned
    # back into wall-clock time on output.
    visits = _visits(spark, source_dir, max_files_per_trigger).withColumn(
        "visit_ts", F.col("visit_ts").cast("timestamp")
    )
    unique = visits.withWatermark("visit_ts", lateness).dropDuplicatesWithinWatermark(["visit_id"])
    hourly = _hourly(unique).withColumn("window_start", F.col("window_start").cast("timestamp_ntz"))
    return (
        hourly
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(table_dir)
    )


def run_watermarked_clicks(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, **options) -> None:
    run_to_end(watermarked_clicks_stream(spark, source_dir, table_dir, checkpoint_dir, **options))


def read_watermarked_clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(RESULT_SCHEMA).parquet(table_dir)


SCORE_SCHEMA = "visit_id BIGINT, visit_ts TIMESTAMP_NTZ, probability DOUBLE, prediction DOUBLE"


def click_scores_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    model_dir: str,
    since: str,
    max_files_per_trigger: int | None = None,
    max_lateness: str | None = None,
):
    """Start scoring arriving visits from the wall-clock time ``since`` on with the model saved in ``model_dir``.

    Each visit is appended once, with nulls where a feature is missing. Without ``max_lateness`` every
    visit_id is remembered; with it (e.g. '3 days') older ones are forgotten and rows arriving later dropped.
    """
    visits = (
        spark.readStream.schema(AD_VISIT_SCHEMA)
        .options(**file_limit(max_files_per_trigger))
        .parquet(source_dir)
        .where(F.col("visit_ts") >= F.lit(since).cast("timestamp_ntz"))
    )
    if max_lateness is None:
        unique = visits.dropDuplicates(["visit_id"])
    else:
        unique = drop_repeats_within(visits, ["visit_id"], "visit_ts", max_lateness)
    model = PipelineModel.load(model_dir)
    scores = scored_where_complete(model, with_visit_hour(unique), CLICK_FEATURES, ["visit_id", "visit_ts"])
    with state_on_disk(spark):
        return (
            scores.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start(table_dir)
        )


def run_click_scores(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, **options) -> None:
    run_to_end(click_scores_stream(spark, source_dir, table_dir, checkpoint_dir, **options))


def read_click_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(table_dir)

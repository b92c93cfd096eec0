"""Streaming user sessions that late events can extend or join.

A session ends when a user does nothing for more than ``GAP``. Events of one slot of that length
always belong to the same session, so the stream keeps only each slot's first and last event and its
counts. A late event changes its own slot and nothing else. Reading puts a user's slots in order and
cuts them where the time between is too long, so two sessions that an event connects are read as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import EVENT_SCHEMA
from quarry.streaming.sinks import UpdateLog, drop_repeats_within, file_limit, run_to_end, state_on_disk, update_sink

GAP = "30 minutes"
SLOT_KEY = ["user_id", "slot"]
SLOT_SCHEMA = "user_id BIGINT, slot TIMESTAMP_NTZ, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, n_events BIGINT, n_purchases BIGINT"


def sessions_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    max_lateness: str | None = None,
):
    """Start counting events by user and slot; rows equal in every column count once.

    Without ``max_lateness`` every event is remembered and no late row is dropped. With it (e.g. '3
    days') older events are forgotten and rows arriving later than that are dropped.
    """
    events = (
        spark.readStream.schema(EVENT_SCHEMA)
        .options(**file_limit(max_files_per_trigger))
        .parquet(source_dir)
        .select(*EVENT_SCHEMA.fieldNames())
        .where("ts IS NOT NULL AND user_id IS NOT NULL")
    )
    if max_lateness is None:
        unique = events.dropDuplicates()
    else:
        unique = drop_repeats_within(events, EVENT_SCHEMA.fieldNames(), "ts", max_lateness)
    slots = (
        unique.groupBy("user_id", F.window("ts", GAP).alias("w"))
        .agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n_events"),
            F.count_if(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("n_purchases"),
        )
        .select("user_id", F.col("w.start").alias("slot"), "first_ts", "last_ts", "n_events", "n_purchases")
    )
    with state_on_disk(spark):
        return (
            slots.writeStream.outputMode("update")
            .foreachBatch(update_sink(UpdateLog(spark, table_dir, SLOT_KEY), checkpoint_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )


def run_sessions(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, **options) -> None:
    run_to_end(sessions_stream(spark, source_dir, table_dir, checkpoint_dir, **options))


def read_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sessions of all events so far; a user's slots, 48 a day at most, are put in order in one task."""
    slots = UpdateLog(spark, table_dir, SLOT_KEY).read(spark.createDataFrame([], SLOT_SCHEMA))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    begins = F.col("first_ts") > F.lag("last_ts").over(in_order) + F.expr(f"INTERVAL {GAP}")
    numbered = slots.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
        F.sum("n_events").alias("n_events"), F.sum("n_purchases").alias("n_purchases"),
    ).drop("session")

"""Streaming ingest of arriving price bars into an append-only table.

Files of bars land in a folder; each run of the query picks up the files
it has not seen, drops exact resends (same ticker, trade_date and
loaded_at) against every row it has ever written, and appends the rest
to a Parquet table.  Progress and the set of seen keys live in the
checkpoint folder, and the file sink commits each batch once, so the job
can be stopped at any point and started again without losing or doubling
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import QUOTE_SCHEMA
from quarry.streaming.sinks import drop_repeats_within, file_limit, run_to_end, state_on_disk

BAR_KEY = ["ticker", "trade_date", "loaded_at"]


def ingest_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    max_lateness: str | None = None,
):
    """Start the ingest query; it processes the files present, then stops.

    Without ``max_lateness`` every key ever written is remembered, so a
    resend is caught however late it comes; the state grows with the
    table and is kept on disk.
    With ``max_lateness`` (e.g. '3 days') keys older than the watermark
    on loaded_at are forgotten and rows arriving later than that are
    dropped, which bounds the state.
    """
    bars = (
        spark.readStream.schema(QUOTE_SCHEMA)
        .options(**file_limit(max_files_per_trigger))
        .parquet(source_dir)
        .select(*QUOTE_SCHEMA.fieldNames())
    )
    if max_lateness is None:
        unique = bars.dropDuplicates(BAR_KEY)
    else:
        unique = drop_repeats_within(bars, BAR_KEY, "loaded_at", max_lateness)
    with state_on_disk(spark):
        return (
            unique.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start(table_dir)
        )


def run_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, **options) -> None:
    """One run of the ingest query over the files present now."""
    run_to_end(ingest_stream(spark, source_dir, table_dir, checkpoint_dir, **options))


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table written by the ingest query (committed files only)."""
    return spark.read.schema(QUOTE_SCHEMA).parquet(table_dir)

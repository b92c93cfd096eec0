"""Streaming per-movie, per-day rating counts that stay exact under late rows and resends.

Each run reads the rating files not yet seen, ignores rows without a
rating, drops exact copies (same user, movie and rated_at) against every
row seen before, and updates count and sum per (movie, calendar day of
rated_at).  The changed groups of every micro-batch are logged, and the
result keeps each group's newest value, so a late row simply updates its
day again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import RATING_SCHEMA
from quarry.streaming.sinks import UpdateLog, drop_repeats_within, file_limit, run_to_end, state_on_disk, update_sink

DAY_KEY = ["movie_id", "rating_date"]
RESULT_SCHEMA = "movie_id BIGINT, rating_date DATE, n_ratings BIGINT, sum_rating DOUBLE, avg_rating DOUBLE"


def daily_counts(ratings: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """The streaming aggregate: distinct ratings per movie and day, their sum and mean.

    Without ``max_lateness`` no row is ever dropped and every seen key is
    remembered.  With it, a watermark on rated_at bounds the state and
    rows later than the allowance are dropped.
    """
    rated = ratings.where(F.col("rating").isNotNull())
    key = ["user_id", "movie_id", "rated_at"]
    if max_lateness is None:
        unique = rated.dropDuplicates(key)
    else:
        unique = drop_repeats_within(rated, key, "rated_at", max_lateness)
    return (
        unique.groupBy("movie_id", F.to_date("rated_at").alias("rating_date"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))
        .withColumn("avg_rating", F.col("sum_rating") / F.col("n_ratings"))
    )


def daily_counts_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    max_lateness: str | None = None,
):
    """Start the query over the files present; it stops when it has caught up."""
    ratings = (
        spark.readStream.schema(RATING_SCHEMA)
        .options(**file_limit(max_files_per_trigger))
        .parquet(source_dir)
        .select(*RATING_SCHEMA.fieldNames())
    )
    log = UpdateLog(spark, table_dir, DAY_KEY)
    with state_on_disk(spark):
        return (
            daily_counts(ratings, max_lateness)
            .writeStream.outputMode("update")
            .foreachBatch(update_sink(log, checkpoint_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )


def run_daily_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, **options) -> None:
    run_to_end(daily_counts_stream(spark, source_dir, table_dir, checkpoint_dir, **options))


def read_daily_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current per-movie, per-day result."""
    return UpdateLog(spark, table_dir, DAY_KEY).read(spark.createDataFrame([], RESULT_SCHEMA))

"""Distinct-user counts for any range of days, from one stored sketch a day."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Sketches of 2^14 cells err by 0.8% (one standard deviation) and take 16 KB at most; small counts are exact.
SKETCH_BITS = 14


class ActivityStore:
    """A folder with the sketches of a table's users by day.

    Each batch of rows adds one sketch for every day it touches, whatever the order of arrival. A
    day's summary is the union of its sketches, so late rows join their own day and repeated rows
    or batches change nothing. Old rows are never read again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def add(self, rows: DataFrame, day: Column, user: str) -> None:
        sketches = rows.groupBy(day.alias("day")).agg(F.hll_sketch_agg(user, F.lit(SKETCH_BITS)).alias("users"))
        sketches.where("day IS NOT NULL").write.parquet(f"{self.path}/batch-{uuid.uuid4().hex}")

    def days(self) -> DataFrame:
        """One row (day, users) for each day with activity."""
        stored = self.spark.read.schema("day date, users binary").option("recursiveFileLookup", "true").parquet(self.path)
        return stored.groupBy("day").agg(F.hll_union_agg("users").alias("users"))

    def active(self, ranges: Sequence[int]) -> DataFrame:
        """For each day from the first to the last: users active in the last n days, as ``active_<n>d``.

        Days without activity are included. The days are put in order in one task: there is one row
        a day, however many users there are.
        """
        days = self.days().checkpoint()
        every = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
            F.explode(F.sequence("first", "last")).alias("day")
        )
        ordered = Window.orderBy(F.datediff("day", F.lit("1970-01-01").cast("date")))
        counts = [
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users").over(ordered.rangeBetween(1 - n, 0))), F.lit(0)).alias(f"active_{n}d")
            for n in ranges
        ]
        return every.join(days, "day", "left").select("day", *counts)

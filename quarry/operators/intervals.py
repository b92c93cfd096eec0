"""Sums over what follows within a fixed time, without pairing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a timestamp without time zone, every day having 24 hours."""
    second = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return F.unix_date(ts.cast("date")).cast("long") * DAY + (F.hour(ts) * 60 + F.minute(ts)).cast("long") * 60_000_000 + second


def sum_following(asked: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """For each row of ``asked`` (id, key, at): the events of its key after ``at`` and up to ``days`` days later.

    ``events`` has (key, at, value); times are whole microseconds and ids are distinct. Returns (id,
    n_events, total), 0 and 0.0 where nothing follows. The time is made of three parts, each a
    running or plain sum: the rest of the asked row's day, the full days after it, and the last
    day up to the same time. So the work grows with the rows, not with their pairs, and a key with very
    many rows is spread over its days.
    """
    on = lambda at: F.expr(f"({at} - pmod({at}, {DAY})) DIV {DAY}").alias("day")
    none = F.lit(None)
    happened = events.select("key", on("at"), "at", none.cast("long").alias("id"), F.lit(0).alias("part"), F.col("value").cast("double").alias("value"))
    begins = asked.select("key", on("at"), "at", "id", F.lit(1).alias("part"), none.cast("double").alias("value"))
    later = asked.select("key", (F.col("at") + days * DAY).alias("at"), "id")
    ends = later.select("key", on("at"), "at", "id", F.lit(2).alias("part"), none.cast("double").alias("value"))
    rows = happened.union(begins).union(ends)

    is_event = F.col("part") == 0
    sums = lambda frame: F.struct(F.count(F.when(is_event, 1)).over(frame).alias("n"), F.coalesce(F.sum("value").over(frame), F.lit(0.0)).alias("total"))
    day = Window.partitionBy("key", "day")
    rest = day.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    so_far = day.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    within = rows.withColumns({"rest": sums(rest), "so_far": sums(so_far)}).where("part > 0")
    parts = within.select("id", F.when(F.col("part") == 1, F.col("rest")).otherwise(F.col("so_far")).alias("found"))

    # One row per key and day.
    totals = rows.where("part < 2").groupBy("key", "day").agg(F.count(F.when(is_event, 1)).alias("n"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"))
    between = Window.partitionBy("key").orderBy("day").rangeBetween(1, days - 1)
    full = totals.select("key", "day", F.struct(F.coalesce(F.sum("n").over(between), F.lit(0)).alias("n"), F.coalesce(F.sum("total").over(between), F.lit(0.0)).alias("total")).alias("found"))
    whole = begins.select("id", "key", "day").join(full, ["key", "day"]).select("id", "found")
    return parts.union(whole).groupBy("id").agg(F.sum("found.n").alias("n_events"), F.sum("found.total").alias("total"))

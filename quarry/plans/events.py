"""Jobs over user events (table ``events``).

Events can be sent more than once; rows that are equal in every column are one event. Times are
wall clock as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.intervals import sum_following, wall_clock_micros
from quarry.session import fresh_dir
from quarry.sources.tables import read_table

CREDIT_DAYS = 7


def click_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with its share of the purchases that the same user made in the week after it.

    A purchase's value is split equally among the user's clicks of the seven days before it.
    """
    path = fresh_dir(spark, "events")
    known = read_table(spark, data_dir, "events").where("ts IS NOT NULL AND user_id IS NOT NULL").distinct()
    used = known.where("event_type = 'click' OR event_type = 'purchase' AND value IS NOT NULL")
    # Stored once, so that every step sees the same numbers.
    used.select(
        F.monotonically_increasing_id().alias("id"), "event_id", "user_id", "ts", "event_type", "value", wall_clock_micros(F.col("ts")).alias("at")
    ).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("key", F.col("user_id"))
    clicks, purchases = rows.where("event_type = 'click'"), rows.where("event_type = 'purchase'")

    # Backwards in time, the clicks before a purchase follow it.
    back = lambda table: table.withColumn("at", -F.col("at"))
    earlier = sum_following(back(purchases), back(clicks), CREDIT_DAYS).where("n_events > 0")
    shares = purchases.join(earlier.select("id", "n_events"), "id").select("key", "at", (F.col("value") / F.col("n_events")).alias("value"))
    credit = sum_following(clicks, shares, CREDIT_DAYS)
    return clicks.join(credit, "id").select("event_id", "user_id", "ts", F.col("n_events").alias("n_purchases"), F.col("total").alias("credit"))


CLICK_CREDIT_SQL = """
WITH known AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
), clicks AS (SELECT row_number() OVER () AS id, * FROM known WHERE event_type = 'click'
), purchases AS (SELECT row_number() OVER () AS purchase, * FROM known WHERE event_type = 'purchase' AND value IS NOT NULL
), pairs AS (
  SELECT c.id, p.value / count(*) OVER (PARTITION BY p.purchase) AS share
  FROM clicks c JOIN purchases p ON p.user_id = c.user_id AND c.ts < p.ts AND c.ts >= p.ts - INTERVAL 168 HOUR
), credits AS (SELECT id, count(*) AS n_purchases, sum(share) AS credit FROM pairs GROUP BY id)
SELECT event_id, user_id, ts, coalesce(n_purchases, 0) AS n_purchases, coalesce(credit, 0) AS credit
FROM clicks LEFT JOIN credits USING (id)
"""

"""Jobs over visits to a site that showed an ad (table ``ad_visits``).

A visit can be sent twice; rows with the same visit_id are copies, so
every job first keeps one row per visit_id.  Hours are wall-clock hours of
the stored timestamp, which carries no time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import wall_clock_hour
from quarry.models.classification import confusion_counts, fit_persisted, logistic_pipeline, scored
from quarry.models.ranking import classifier_quality
from quarry.models.splits import keyed_split
from quarry.operators.latest import one_row_per_key
from quarry.sources.tables import read_table

CLICK_FEATURES = [
    "daily_time_spent_on_site", "age", "area_income", "daily_internet_usage", "visit_hour", "male",
]
SPLIT_SEED = 42


def load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit."""
    return one_row_per_key(read_table(spark, data_dir, "ad_visits"), ["visit_id"])


def visit_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit with the wall-clock hour of its timestamp."""
    v = load_visits(spark, data_dir)
    return v.select("visit_id", "visit_ts", wall_clock_hour(F.col("visit_ts")).alias("visit_hour"))


VISIT_HOUR_SQL = """
SELECT DISTINCT visit_id, visit_ts, CAST(hour(visit_ts) AS INTEGER) AS visit_hour FROM ad_visits
"""


def click_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, clicks and click rate per hour of the day."""
    v = load_visits(spark, data_dir)
    return (
        v.groupBy(wall_clock_hour(F.col("visit_ts")).alias("visit_hour"))
        .agg(
            F.count(F.lit(1)).alias("n_visits"),
            F.count_if(F.col("clicked_on_ad") == 1).alias("n_clicks"),
        )
        .withColumn("click_rate", F.col("n_clicks") / F.col("n_visits"))
    )


CLICK_RATE_BY_HOUR_SQL = """
WITH visits AS (SELECT DISTINCT * FROM ad_visits)
SELECT CAST(hour(visit_ts) AS INTEGER) AS visit_hour, count(*) AS n_visits,
       CAST(count_if(clicked_on_ad = 1) AS BIGINT) AS n_clicks,
       count_if(clicked_on_ad = 1) / count(*) AS click_rate
FROM visits GROUP BY hour(visit_ts)
"""


def click_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Complete visits with their hour, split 70/30 by a seeded hash of visit_id."""
    v = load_visits(spark, data_dir).withColumn("visit_hour", wall_clock_hour(F.col("visit_ts")))
    complete = v.na.drop(subset=["clicked_on_ad", *CLICK_FEATURES])
    return keyed_split(complete, ["visit_id"], 0.7, SPLIT_SEED)


def click_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out visits with their click probability and 0/1 prediction."""
    train, test = click_split(spark, data_dir)
    model = fit_persisted(logistic_pipeline("clicked_on_ad", numeric=CLICK_FEATURES), train)
    return scored(model, test, ["visit_id", "clicked_on_ad"])


def click_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted clicks on the held-out visits, all four cells."""
    return confusion_counts(click_classifier(spark, data_dir), "clicked_on_ad", "prediction")


def with_visit_hour(visits: DataFrame) -> DataFrame:
    """``visits`` with the hour of day that the click model takes as a feature."""
    return visits.withColumn("visit_hour", wall_clock_hour(F.col("visit_ts")))


def save_click_model(visits: DataFrame, before: str, model_dir: str) -> None:
    """Fit the click model on the complete visits up to, but not at, the wall-clock time ``before``, and save it."""
    past = with_visit_hour(one_row_per_key(visits.where(F.col("visit_ts") < F.lit(before).cast("timestamp_ntz")), ["visit_id"]))
    complete = past.na.drop(subset=["clicked_on_ad", *CLICK_FEATURES])
    fit_persisted(logistic_pipeline("clicked_on_ad", numeric=CLICK_FEATURES), complete).write().save(model_dir)


def click_model_quality(scores: DataFrame, visits: DataFrame) -> DataFrame:
    """How well ``scores`` (visit_id, probability, prediction) rank and classify the clicks of ``visits``."""
    clicks = one_row_per_key(visits, ["visit_id"]).select("visit_id", "clicked_on_ad")
    known = scores.where("probability IS NOT NULL").join(clicks, "visit_id")
    return classifier_quality(known, "clicked_on_ad", "probability", "prediction").withColumnRenamed("n_ones", "n_clicks")

"""How well scores rank and classify rows of two classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import safe_ratio
from quarry.session import checkpoint_root


def area_under_curve(scored: DataFrame, label: str, score: str) -> DataFrame:
    """One row: ``n_pairs`` of a row labelled 1 and one labelled 0, and ``auc``.

    ``auc`` is the share of these pairs in which the row labelled 1 has the higher score, equal scores
    counting half; null without pairs. It is exact: distinct scores are sorted into ranges, each range
    sums its own rows, and only one total a range is summed over all. Rows without a score or label
    take no part.
    """
    checkpoint_root(scored.sparkSession)
    counts = scored.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros")
    )
    ranges = counts.repartitionByRange("score").withColumn("range", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy("range").agg(F.sum("zeros").alias("zeros"))
    # One row per partition.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("range", F.coalesce(F.sum("zeros").over(earlier), F.lit(0)).alias("before"))
    lower = Window.partitionBy("range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("lower", F.coalesce(F.sum("zeros").over(lower), F.lit(0))).join(F.broadcast(before), "range")
    won = F.col("ones").cast("double") * (F.col("before") + F.col("lower") + F.col("zeros") / 2)
    sums = placed.agg(F.sum(won).alias("won"), (F.sum("ones").cast("double") * F.sum("zeros")).alias("n_pairs"))
    return sums.select(F.coalesce("n_pairs", F.lit(0.0)).alias("n_pairs"), safe_ratio(F.col("won"), F.col("n_pairs")).alias("auc"))


def classifier_quality(scored: DataFrame, label: str, score: str, prediction: str) -> DataFrame:
    """One row of counts and measures over the rows with a score; a measure that would divide by 0 is null."""
    clicked, predicted = F.col(label) == 1, F.col(prediction) == 1
    counts = scored.where(F.col(score).isNotNull()).agg(
        F.count("*").alias("n_scored"),
        F.count_if(clicked).alias("n_ones"),
        F.count_if(predicted).alias("n_predicted"),
        F.count_if(clicked & predicted).alias("n_found"),
        F.count_if(F.col(label) == F.col(prediction)).alias("n_right"),
    )
    share = lambda part, whole: safe_ratio(F.col(part), F.col(whole))
    return counts.join(F.broadcast(area_under_curve(scored, label, score))).select(
        "n_scored",
        "n_ones",
        "auc",
        share("n_right", "n_scored").alias("accuracy"),
        share("n_found", "n_predicted").alias("precision"),
        share("n_found", "n_ones").alias("recall"),
    )

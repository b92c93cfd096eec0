"""Cutting a table into a sequence of arrival batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cut_points(df: DataFrame, value: Column, n_batches: int) -> list[float]:
    """Approximate quantiles of ``value`` that cut ``df`` into ``n_batches`` parts.

    One distributed sketch pass; only the ``n_batches - 1`` cut values
    reach the driver.
    """
    if n_batches <= 1:
        return []
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = df.select(value.cast("double").alias("_v")).approxQuantile("_v", probs, 0.001)
    return sorted(set(cuts))


def _ranges(df: DataFrame, value: Column, cuts: Sequence[Column]) -> list[DataFrame]:
    """``df`` split at ``cuts``, each part from one cut up to but without the next."""
    conditions = [F.lit(True)] * (len(cuts) + 1)
    for i, cut in enumerate(cuts):
        conditions[i] = conditions[i] & (value < cut)
        conditions[i + 1] = conditions[i + 1] & (value >= cut)
    return [df.where(c) for c in conditions]


def batches_by(df: DataFrame, value: Column, n_batches: int) -> list[DataFrame]:
    """``df`` split into consecutive ranges of ``value``, in ascending order."""
    cuts = [F.lit(c) for c in cut_points(df, value, n_batches)]
    # Evaluated once per row: a row counter evaluated per condition would count differently in each.
    placed = df.withColumn("_placed", value.cast("double"))
    return [part.drop("_placed") for part in _ranges(placed, F.col("_placed"), cuts)]


def batches_by_time(df: DataFrame, time_col: str, n_batches: int) -> list[DataFrame]:
    """``df`` split into consecutive ranges of a stored time, in ascending order.

    The bounds are compared with the column itself, so they reach the scan,
    which skips row groups outside the range.
    """
    time = F.col(time_col)
    cuts = cut_points(df, F.unix_micros(time.cast("timestamp")), n_batches)
    kind = df.schema[time_col].dataType
    return _ranges(df, time, [F.timestamp_micros(F.lit(int(c))).cast(kind) for c in cuts])


def arrival_position() -> Column:
    """A number that grows with a row's position in its file, for tables stored in arrival order."""
    return F.monotonically_increasing_id()

"""Tests over ordered groups of rows, written as windows and aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def balance_point(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Per group: its size, and whether some prefix sums to the same as the rest.

    With the rows of a group in ``order_col`` order, ``balances`` is true when
    for some k from 1 to the group size the first k values sum to the
    remaining ones.  k may equal the size (an empty back), so any group
    whose total is 0 balances.  Rows with a null value are left out.

    The running and total sums are windows over the same partitioning as the
    final aggregate, so the group is shuffled once.
    """
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value_col)
    sums = (
        df.filter(v.isNotNull())
        .withColumn("_running", F.sum(v).over(running))
        .withColumn("_total", F.sum(v).over(by_group))
    )
    return sums.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.bool_or(F.lit(2) * F.col("_running") == F.col("_total")).alias("balances"),
    )


def any_true(cond: Column) -> Column:
    """Aggregate: true if any row meets ``cond``, false if none does, null if all unknown."""
    return F.bool_or(cond)


def weighted_sum(c: Column, special: int, weight: int) -> Column:
    """Aggregate: sum of ``c`` in which the value ``special`` counts ``weight`` times."""
    return F.sum(F.when(c == F.lit(special), c * F.lit(weight)).otherwise(c))

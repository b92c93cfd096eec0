"""Seeded random splits that do not depend on partitioning.

``DataFrame.randomSplit`` draws a random number per row in partition
order, so the same seed can pick different rows once the input is
partitioned differently, and a recomputed partition after a lost executor
is only safe because of a hidden per-partition sort.  Here each row's
draw is a hash of its key and the seed instead: the same row always lands
in the same part, on any cluster, and no sort or extra pass is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def uniform_draw(keys: Sequence[str], seed: int) -> Column:
    """A number in [0, 1) fixed by the row's key values and the seed."""
    h = F.xxhash64(F.lit(seed).cast("long"), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def keyed_split(
    df: DataFrame, keys: Sequence[str], first_share: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Two disjoint parts covering ``df``; about ``first_share`` of rows go to the first."""
    draw = uniform_draw(keys, seed)
    tagged = df.withColumn("_draw", draw)
    first = tagged.filter(F.col("_draw") < F.lit(first_share)).drop("_draw")
    second = tagged.filter(F.col("_draw") >= F.lit(first_share)).drop("_draw")
    return first, second


def split_label(keys: Sequence[str], first_share: float, seed: int, first: str, second: str) -> Column:
    """The part name of each row under the same rule as ``keyed_split``."""
    return F.when(uniform_draw(keys, seed) < F.lit(first_share), F.lit(first)).otherwise(F.lit(second))

"""Dense integer numbers for wide ids, assigned on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INT32_LIMIT = 2**31 - 1


def dense_index(df: DataFrame, column: str, index_col: str, partitions: int | None = None) -> DataFrame:
    """Map each distinct non-null ``column`` value to a number 0, 1, 2, ...

    Distinct ids are hash-partitioned and sorted within each partition, so
    a recomputed partition after a lost executor holds the same ids in the
    same order.  Each row's position inside its partition plus the row
    count of all earlier partitions gives its number.  Only one count per
    partition reaches the driver side of the plan (broadcast by a size
    fixed by the partition count); the ids themselves never leave the
    executors.  Raises if the numbers would not fit in 32 bits.
    """
    ids = df.select(F.col(column)).where(F.col(column).isNotNull()).distinct()
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ids = ids.repartition(n, column).sortWithinPartitions(column)
    placed = ids.select(
        column,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total > INT32_LIMIT:
        raise ValueError(f"{total} distinct values of {column} do not fit in 32-bit numbers")
    return placed.join(F.broadcast(offsets), "_part").select(
        column, (F.col("_offset") + F.col("_pos")).cast("int").alias(index_col)
    )

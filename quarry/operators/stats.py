"""Profiles and grouped summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column.

    All statistics of all columns are one global aggregate, so the table is
    read once, rows are never multiplied, and each task sends one partial
    row.  The single result row is then unpivoted into one row per column.
    Values are given as doubles; nulls are skipped; the statistics of an
    all-null column are null and its count is 0.
    """
    stats = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        stats += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"mean{i}").alias("mean"),
                    F.col(f"sd{i}").alias("stddev"),
                    F.col(f"min{i}").alias("min"),
                    F.col(f"max{i}").alias("max"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return df.agg(*stats).select(rows.alias("p")).select("p.*")


def schema_rows(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position from 1, column name, lower-case SQL type name) for each column."""
    return [
        (i + 1, field.name, field.dataType.simpleString())
        for i, field in enumerate(df.schema.fields)
    ]

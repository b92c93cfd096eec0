"""Missing values: dropping and filling.

Spark's ``na`` functions treat NaN in a floating-point column as missing,
both when dropping and when filling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_missing_any(df: DataFrame) -> DataFrame:
    """Rows in which no field is null (or NaN)."""
    return df.na.drop(how="any")


def drop_missing_threshold(df: DataFrame, min_present: int) -> DataFrame:
    """Rows with at least ``min_present`` fields that are neither null nor NaN."""
    return df.na.drop(thresh=min_present)


def fill_numeric(df: DataFrame, value: float) -> DataFrame:
    """Numeric columns get ``value`` for null or NaN; other columns are untouched."""
    return df.na.fill(value)


def fill_text(df: DataFrame, value: str, subset: Sequence[str] | None = None) -> DataFrame:
    """String columns (or just ``subset``) get ``value`` for null."""
    if subset is None:
        return df.na.fill(value)
    return df.na.fill(value, subset=list(subset))


def fill_with_mean(df: DataFrame, column: str) -> DataFrame:
    """Replace null or NaN in ``column`` with the mean of its present values.

    The mean is one distributed aggregate, brought to the driver as a single
    number.  When no value is present the nulls stay null.
    """
    c = F.col(column)
    present = F.when(~F.isnan(c), c)
    mean = df.agg(F.avg(present).alias("m")).first()["m"]
    if mean is None:
        return df
    missing = c.isNull() | F.isnan(c)
    return df.withColumn(column, F.when(missing, F.lit(mean).cast("double")).otherwise(c))

"""Sparse labelled text (LIBSVM format): writing it and reading it back.

A line is the label followed by ``position:value`` pairs, positions
counted from 1.  Spark's ``libsvm`` reader parses it into a label and a
vector of a declared length (positions from 0), which saves the extra
pass it would otherwise make to find the length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def libsvm_line(label: Column, indices: Column, values: Column) -> Column:
    """The text line for one labelled vector given its 0-based positions and values."""
    pairs = F.transform(
        F.arrays_zip(indices.alias("i"), values.alias("v")),
        lambda p: F.concat((p["i"] + 1).cast("string"), F.lit(":"), p["v"].cast("string")),
    )
    return F.concat_ws(" ", label.cast("string"), F.array_join(pairs, " "))


def write_libsvm(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Write a ``line`` column as text files, one folder per ``partition_col`` value."""
    writer = df.write.mode("errorifexists")
    if partition_col is not None:
        writer = writer.partitionBy(partition_col)
    writer.text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read sparse labelled text as (label, features) with vectors of length ``num_features``."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def nonzero_entries(vector: Column) -> tuple[Column, Column]:
    """(positions, values) of the non-zero entries of a vector, positions ascending."""
    parts = F.unwrap_udt(vector)
    # A dense vector stores no positions.
    positions = F.coalesce(parts["indices"], F.transform(parts["values"], lambda _, i: i))
    kept = F.filter(F.arrays_zip(positions.alias("i"), parts["values"].alias("v")), lambda e: e["v"] != 0.0)
    return F.transform(kept, lambda e: e["i"]), F.transform(kept, lambda e: e["v"])

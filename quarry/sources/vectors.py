"""Labelled vectors stored as ``STRUCT<size INT, indices ARRAY<INT>, values ARRAY<DOUBLE>>``.

The struct lists the non-zero positions (from 0) of a vector of length
``size``.  ``problem`` names what is wrong with a malformed one, and
``with_vectors`` turns well-formed ones into Spark ML sparse vectors for
the model fits.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# How a sparse vector is marked in the storage layout of Spark ML vectors.
SPARSE = 0

_STRICTLY_ASCENDING = """
CASE WHEN size({f}.indices) < 2 THEN true
     ELSE forall(sequence(1, size({f}.indices) - 1), k -> {f}.indices[k] > {f}.indices[k - 1]) END
"""


def problem(features: str = "features") -> Column:
    """Why a stored vector is malformed, or null when it is well formed.

    Malformed: a null vector, size, index list or value list; index and
    value lists of different lengths; an index that is null or outside
    0 to size - 1; indices not strictly ascending; a null value.
    """
    f = F.col(features)
    size, idx, vals = f["size"], f["indices"], f["values"]
    in_range = F.forall(idx, lambda i: i.isNotNull() & (i >= 0) & (i < size))
    ascending = F.expr(_STRICTLY_ASCENDING.format(f=features))
    return (
        F.when(f.isNull() | size.isNull() | idx.isNull() | vals.isNull(), F.lit("missing vector part"))
        .when(F.size(idx) != F.size(vals), F.lit("index and value counts differ"))
        .when(~in_range, F.lit("index out of range"))
        .when(~ascending, F.lit("indices not strictly ascending"))
        .when(~F.forall(vals, lambda v: v.isNotNull()), F.lit("null value"))
    )


def is_well_formed(features: str = "features") -> Column:
    return problem(features).isNull()


def with_vectors(points: DataFrame, path: str, features: str = "features", name: str = "vec") -> DataFrame:
    """``points`` with a Spark ML sparse vector ``name`` made from each well-formed stored vector.

    A vector's own storage layout is a struct, so the rows are written to the
    new folder ``path`` in that layout and read back as vectors.  No row passes
    through Python, and a model that reads the rows several times reads files.
    """
    f = F.col(features)
    layout = F.struct(
        F.lit(SPARSE).cast("tinyint").alias("type"), f["size"].alias("size"),
        f["indices"].alias("indices"), f["values"].alias("values"),
    )
    points.withColumn(name, F.when(f.isNotNull(), layout)).write.mode("errorifexists").parquet(path)
    schema = StructType([*points.schema.fields, StructField(name, VectorUDT())])
    return points.sparkSession.read.schema(schema).parquet(path)

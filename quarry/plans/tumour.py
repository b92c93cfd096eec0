"""Jobs over tissue measurements (table ``tumour_measures``): scaling and components."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.reduction import project
from quarry.sources.tables import read_table

# The ten measures; each appears as mean_<m>, <m>_error and worst_<m>.
MEASURES = [
    "radius", "texture", "perimeter", "area", "smoothness",
    "compactness", "concavity", "concave_points", "symmetry", "fractal_dimension",
]
MEASURE_COLUMNS = (
    [f"mean_{m}" for m in MEASURES] + [f"{m}_error" for m in MEASURES] + [f"worst_{m}" for m in MEASURES]
)


def load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tumour_measures")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure divided by its sample standard deviation, not centred; 0.0 where that is 0.

    The thirty deviations are one aggregate (one row to the driver); the
    division is a projection.
    """
    m = load_measures(spark, data_dir)
    sd = m.agg(*[F.stddev_samp(c).alias(c) for c in MEASURE_COLUMNS]).first()
    scaled = []
    for c in MEASURE_COLUMNS:
        s = sd[c]
        if s is None or s == 0.0:
            scaled.append(F.lit(0.0).alias(c))
        else:
            scaled.append((F.col(c) / F.lit(float(s))).alias(c))
    return m.select("sample_id", *scaled)


STANDARD_SCALE_SQL = "SELECT sample_id, " + ", ".join(
    f"CASE WHEN coalesce(stddev_samp({c}) OVER (), 0) = 0 THEN 0.0 ELSE {c} / stddev_samp({c}) OVER () END AS {c}"
    for c in MEASURE_COLUMNS
) + " FROM tumour_measures"


def scaled_pca(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Assemble, scale to unit variance without centring, and project on the top ``k`` components."""
    m = load_measures(spark, data_dir)
    prep = Pipeline(
        stages=[
            VectorAssembler(inputCols=MEASURE_COLUMNS, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withStd=True, withMean=False),
        ]
    ).fit(m)
    scaled = prep.transform(m).select("sample_id", "_scaled")
    names = [f"pc{i + 1}" for i in range(k)]
    return project(scaled, "_scaled", k, names).select("sample_id", *names)

"""Jobs over labelled feature vectors (table ``labelled_points``).

The table holds three collections: 'digits' (two classes, 692 sparse
features), 'regression' (10 features, a linear label) and 'clusters'
(3 features near two centres).  Malformed vectors are left out of every
model and quarantined by the export job.
"""

from __future__ import annotations

import itertools

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.clustering import cluster_summary, kmeans_assign
from quarry.models.reduction import project
from quarry.models.splits import keyed_split
from quarry.models.tuning import SearchResult, holdout_search
from quarry.session import fresh_dir
from quarry.sources.libsvm import libsvm_line, nonzero_entries, read_libsvm, write_libsvm
from quarry.sources.tables import read_table
from quarry.sources.vectors import is_well_formed, problem, with_vectors

SPLIT_SEED = 42
SEARCH_SEED = 7
KMEANS_SEED = 1

# The twelve regression settings, in the order they are tried (ties go to the earlier).
REG_PARAMS = [0.1, 0.01]
FIT_INTERCEPTS = [True, False]
ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_points")


def collection_vectors(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    """Well-formed points of one collection with a Spark ML vector in ``vec``."""
    p = load_points(spark, data_dir).where(F.col("collection") == F.lit(collection))
    return with_vectors(p.where(is_well_formed("features")), fresh_dir(spark, "vectors"))


# ---------------------------------------------------------------- regression search


def _settings() -> list[dict]:
    return [
        {"reg_param": r, "fit_intercept": i, "elastic_net_param": e}
        for r, i, e in itertools.product(REG_PARAMS, FIT_INTERCEPTS, ELASTIC_NET_PARAMS)
    ]


def linear_model(setting: dict) -> LinearRegression:
    """The penalised linear model for one search setting."""
    return LinearRegression(
        labelCol="label", featuresCol="vec", regParam=setting["reg_param"],
        fitIntercept=setting["fit_intercept"], elasticNetParam=setting["elastic_net_param"],
        maxIter=200, tol=1e-9,
    )


def regression_search(spark: SparkSession, data_dir: str) -> tuple[SearchResult, DataFrame]:
    """The twelve-setting search on a seeded 90% training part, and the 10% test part."""
    pts = collection_vectors(spark, data_dir, "regression")
    train, test = keyed_split(pts, ["point_id"], 0.9, SPLIT_SEED)
    result = holdout_search(train, ["point_id"], linear_model, _settings(), "label", "rmse", 0.8, SEARCH_SEED)
    return result, test


def grid_search_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test points predicted by the setting with the lowest hold-out RMSE."""
    result, test = regression_search(spark, data_dir)
    return result.model.transform(test).select("point_id", "label", "prediction")


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of each of the twelve settings, marking the winner."""
    result, _ = regression_search(spark, data_dir)
    rows = [
        (s["reg_param"], s["fit_intercept"], s["elastic_net_param"], score, i == result.best)
        for i, (s, score) in enumerate(zip(result.settings, result.scores))
    ]
    return spark.createDataFrame(
        rows, "reg_param DOUBLE, fit_intercept BOOLEAN, elastic_net_param DOUBLE, val_rmse DOUBLE, is_best BOOLEAN"
    )


# ---------------------------------------------------------------- clustering and components


def kmeans_two(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Converged k-means on the three-feature collection: centres, sizes and cost."""
    pts = collection_vectors(spark, data_dir, "clusters")
    arr = vector_to_array(F.col("vec"))
    coords = pts.select("point_id", "vec", *[arr[i].alias(f"c{i}") for i in range(3)])
    assigned = kmeans_assign(coords, ["c0", "c1", "c2"], k, KMEANS_SEED, features="vec")
    return cluster_summary(assigned, ["c0", "c1", "c2"])


def digits_pca(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Projections of the sparse digit vectors, uncentred, on their top ``k`` components."""
    pts = collection_vectors(spark, data_dir, "digits")
    names = [f"pc{i + 1}" for i in range(k)]
    return project(pts.select("point_id", "vec"), "vec", k, names).select("point_id", *names)


def logistic_elastic_net(
    spark: SparkSession, data_dir: str, max_iter: int = 10, reg_param: float = 0.3, l1_share: float = 0.8
) -> DataFrame:
    """Coefficients of a penalised two-class logistic fit on the digit vectors.

    One row per term: 'intercept', or the feature position (from 0) as
    ``feature_index`` with term 'f<position>'.
    """
    pts = collection_vectors(spark, data_dir, "digits")
    model = LogisticRegression(
        labelCol="label", featuresCol="vec", maxIter=max_iter, regParam=reg_param,
        elasticNetParam=l1_share, family="binomial",
    ).fit(pts)
    rows = [(f"f{i}", i, float(v)) for i, v in enumerate(model.coefficients.toArray())]
    rows.append(("intercept", None, float(model.intercept)))
    return spark.createDataFrame(rows, "term STRING, feature_index INT, estimate DOUBLE")


# ---------------------------------------------------------------- export and read back


def export_libsvm(spark: SparkSession, points: DataFrame, out_dir: str, quarantine_dir: str) -> dict[str, int]:
    """Quarantine malformed points, write the rest as sparse text per collection.

    Returns each collection's declared vector length (the largest size
    seen), which the reader needs.
    """
    checked = points.withColumn("problem", problem("features"))
    checked.where(F.col("problem").isNotNull()).write.mode("errorifexists").parquet(quarantine_dir)
    good = checked.where(F.col("problem").isNull())
    f = F.col("features")
    lines = good.select("collection", libsvm_line(F.col("label"), f["indices"], f["values"]).alias("line"))
    write_libsvm(lines, out_dir, partition_col="collection")
    sizes = good.groupBy("collection").agg(F.max(f["size"]).alias("size")).collect()
    return {r["collection"]: int(r["size"]) for r in sizes}


def libsvm_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each collection's valid vectors as sparse text and read them back."""
    work = fresh_dir(spark, "points-libsvm")
    sizes = export_libsvm(spark, load_points(spark, data_dir), f"{work}/export", f"{work}/quarantine")
    parts = []
    for name, size in sorted(sizes.items()):
        back = read_libsvm(spark, f"{work}/export", size).where(F.col("collection") == F.lit(name))
        idx, vals = nonzero_entries(F.col("features"))
        parts.append(
            back.select(
                # Spark would read a folder name such as 007 back as a number.
                F.lit(name).alias("collection"), "label",
                F.lit(size).cast("int").alias("size"),
                idx.cast("array<int>").alias("indices"), vals.alias("values"),
            )
        )
    if not parts:
        return spark.createDataFrame(
            [], "collection STRING, label DOUBLE, size INT, indices ARRAY<INT>, values ARRAY<DOUBLE>"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LIBSVM_LOAD_SQL = """
WITH checked AS (
  SELECT collection, label, features.size AS size, features.indices AS idx, features."values" AS vals
  FROM labelled_points
  WHERE features IS NOT NULL AND features.size IS NOT NULL AND features.indices IS NOT NULL
    AND features."values" IS NOT NULL AND len(features.indices) = len(features."values")
    AND coalesce(list_bool_and(list_transform(features.indices,
          lambda i: i IS NOT NULL AND i >= 0 AND i < features.size)), true)
    AND coalesce(list_bool_and(list_transform(range(1, len(features.indices)),
          lambda j: features.indices[j + 1] > features.indices[j])), true)
    AND coalesce(list_bool_and(list_transform(features."values", lambda v: v IS NOT NULL)), true)
)
SELECT collection, label, CAST(max(size) OVER (PARTITION BY collection) AS INTEGER) AS size,
       CAST(list_transform(list_filter(list_zip(idx, vals), lambda z: z[2] <> 0), lambda z: z[1]) AS INTEGER[])
         AS indices,
       CAST(list_transform(list_filter(list_zip(idx, vals), lambda z: z[2] <> 0), lambda z: z[2]) AS DOUBLE[])
         AS "values"
FROM checked
"""

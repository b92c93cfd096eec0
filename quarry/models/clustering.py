"""Euclidean k-means on Spark ML, run to convergence, with stable cluster numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on Lloyd iterations; with tol 0 the fit stops as soon as no centre moves.
KMEANS_MAX_ITER = 500


def fit_kmeans(df: DataFrame, features: str, k: int, seed: int, max_iter: int = KMEANS_MAX_ITER) -> KMeansModel:
    """k-means|| start, then Lloyd iterations until no centre moves (tol 0)."""
    km = KMeans(
        k=k, seed=seed, featuresCol=features, predictionCol="_raw_cluster",
        maxIter=max_iter, tol=0.0, distanceMeasure="euclidean",
    )
    model = km.fit(df)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means did not converge within {max_iter} iterations")
    return model


def _lookup(values: Sequence[float], index: Column) -> Column:
    """``values[index]`` for a small literal list (one entry per cluster)."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), index + 1)


def kmeans_assign(
    df: DataFrame, columns: Sequence[str], k: int, seed: int, features: str | None = None
) -> DataFrame:
    """``df`` with a ``cluster`` column from a converged k-means on ``columns``.

    Clusters are renumbered 0 to k-1 by their centre's first coordinate
    ascending, so the numbering does not depend on the fit's internal order.
    ``features``, when given, names an existing vector column to cluster on.
    """
    if features is None:
        df = VectorAssembler(inputCols=list(columns), outputCol="_features").transform(df)
        features = "_features"
    model = fit_kmeans(df, features, k, seed)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda j: (centres[j][0], j))
    rank = [0] * len(centres)
    for new, old in enumerate(order):
        rank[old] = new
    out = model.transform(df)
    renumbered = F.element_at(F.array(*[F.lit(r) for r in rank]), F.col("_raw_cluster") + 1)
    return out.withColumn("cluster", renumbered.cast("int")).drop("_raw_cluster", "_features")


def cluster_summary(assigned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per cluster: the centre (mean of its rows), its size and its within-cluster squared error.

    Two passes: the means, which are k rows of d numbers, come to the
    driver; then each row's squared distance to its own centre is summed
    per cluster, looking the centre up from a literal array (no join).
    """
    means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in columns]).collect()
    by_cluster = {r["cluster"]: [float(r[c]) for c in columns] for r in means}
    k = max(by_cluster) + 1 if by_cluster else 0
    centre = {c: [by_cluster.get(j, [float("nan")] * len(columns))[i] for j in range(k)] for i, c in enumerate(columns)}
    cl = F.col("cluster")
    sq = None
    for c in columns:
        d = F.col(c).cast("double") - _lookup(centre[c], cl)
        sq = d * d if sq is None else sq + d * d
    sizes = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum(sq).alias("within_ss")
    )
    return sizes.select(
        "cluster", *[_lookup(centre[c], cl).alias(c) for c in columns], "n_points", "within_ss"
    )

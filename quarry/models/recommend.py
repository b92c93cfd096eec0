"""Explicit-rating matrix factorisation with alternating least squares."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.indexing import INT32_LIMIT, dense_index
from quarry.session import checkpoint_root


@dataclass
class FittedFactors:
    """A fitted ALS model with the id numbering it was fitted under.

    ``train`` and ``test`` carry the 32-bit ids ``_u`` and ``_i`` beside the
    original ids, so factors can be joined back to users and items.
    """

    model: ALSModel
    train: DataFrame
    test: DataFrame


def fit_als(
    train: DataFrame,
    test: DataFrame,
    user: str,
    item: str,
    rating: str,
    rank: int = 10,
    max_iter: int = 5,
    reg_param: float = 0.01,
    seed: int = 42,
) -> FittedFactors:
    """Fit explicit-rating ALS on ``train``, numbering ids over train and test together.

    Spark's ALS takes 32-bit ids, so wider ids are first given dense
    numbers; each distinct id keeps its own factors, and a test id never
    seen in training has none.  The joins to the numbering are sort-merge
    joins that adaptive execution splits when one id (a very popular
    movie) holds a large share of rows.
    """
    checkpoint_root(train.sparkSession)
    both = train.select(user, item).unionByName(test.select(user, item))
    ranges = both.agg(F.min(user), F.max(user), F.min(item), F.max(item)).first()
    tr, te = train, test
    for col, idx, (lo, hi) in ((user, "_u", ranges[0:2]), (item, "_i", ranges[2:4])):
        tr, te = _with_int_ids(both, tr, te, col, idx, lo, hi)
    tr = tr.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        als = ALS(
            rank=rank, maxIter=max_iter, regParam=reg_param, userCol="_u", itemCol="_i",
            ratingCol=rating, coldStartStrategy="nan", implicitPrefs=False, nonnegative=False, seed=seed,
        )
        model = als.fit(tr)
    finally:
        tr.unpersist()
    return FittedFactors(model, tr, te)


def als_predict(
    train: DataFrame,
    test: DataFrame,
    user: str,
    item: str,
    rating: str,
    rank: int = 10,
    max_iter: int = 5,
    reg_param: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Fit ALS on ``train`` and predict every ``test`` row (NaN for cold starts).

    The prediction is the dot product of the user's and the item's factor
    vectors; a user or item without training ratings has no factors.
    """
    fitted = fit_als(train, test, user, item, rating, rank, max_iter, reg_param, seed)
    return fitted.model.transform(fitted.test).select(
        user, item, rating, F.col("prediction").cast("double").alias("prediction")
    )


def _with_int_ids(
    ids: DataFrame, train: DataFrame, test: DataFrame, column: str, index_col: str, lo, hi
) -> tuple[DataFrame, DataFrame]:
    """Add a 32-bit id column to ``train`` and ``test``.

    Ids that already lie in 0 .. 2^31 - 1 (``lo`` and ``hi`` are the range
    seen) are used as they are, which spares a join.  Wider ids get dense
    numbers; the numbering is written to the shared checkpoint folder, so
    both joins read one fixed copy and a lost executor never forces it to
    be recomputed.
    """
    if lo is None or (lo >= 0 and hi <= INT32_LIMIT):
        cast = F.col(column).cast("int").alias(index_col)
        return train.select("*", cast), test.select("*", cast)
    numbers = dense_index(ids, column, index_col).checkpoint()
    return train.join(numbers, column), test.join(numbers, column)


def error_summary(predictions: DataFrame, rating: str, prediction: str = "prediction") -> DataFrame:
    """Counts of test, cold-start and scored rows, and statistics of |rating - prediction|.

    Cold starts (NaN predictions) are counted apart and left out of the
    statistics, so one of them never turns a mean into NaN.
    """
    cold = F.isnan(F.col(prediction))
    err = F.when(~cold, F.abs(F.col(rating) - F.col(prediction)))
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(cold).alias("n_cold"),
        F.count(err).alias("n_scored"),
        F.avg(err).alias("mae"),
        F.stddev_samp(err).alias("sd_error"),
        F.min(err).alias("min_error"),
        F.max(err).alias("max_error"),
    )

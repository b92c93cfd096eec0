"""Two-class logistic models and their confusion counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Settings that drive L-BFGS to the likelihood maximum rather than stopping early.
MLE_MAX_ITER = 1000
MLE_TOL = 1e-12


def unpenalised_logistic(label: str, features: str = "features") -> LogisticRegression:
    """Maximum-likelihood logistic regression with an intercept and no penalty."""
    return LogisticRegression(
        labelCol=label,
        featuresCol=features,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        maxIter=MLE_MAX_ITER,
        tol=MLE_TOL,
        family="binomial",
    )


def logistic_pipeline(
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    order: Sequence[str] | None = None,
    handle_invalid: str = "error",
) -> Pipeline:
    """Index and one-hot encode ``categorical`` (dropping the last index), assemble, fit.

    Categories are numbered most frequent first, ties alphabetically.  A
    category not seen when fitting fails the scoring by default;
    ``handle_invalid="skip"`` leaves such rows out instead.
    ``order`` names the assembled inputs in order, using ``<c>_vec`` for an
    encoded category; by default numeric columns come first.
    """
    stages = []
    if categorical:
        idx_cols = [f"{c}_idx" for c in categorical]
        vec_cols = [f"{c}_vec" for c in categorical]
        stages.append(
            StringIndexer(
                inputCols=list(categorical),
                outputCols=idx_cols,
                stringOrderType="frequencyDesc",
                handleInvalid=handle_invalid,
            )
        )
        stages.append(OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True))
    inputs = list(order) if order is not None else list(numeric) + [f"{c}_vec" for c in categorical]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    stages.append(unpenalised_logistic(label))
    return Pipeline(stages=stages)


def fit_persisted(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit with the training rows cached for the fit's many passes, then release them."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(train)
        last = model.stages[-1]
        if last.summary.totalIterations >= last.getMaxIter():
            raise RuntimeError(f"the model did not converge within {last.getMaxIter()} iterations")
        return model
    finally:
        train.unpersist()


def positive_probability(probability: Column) -> Column:
    """Probability of class 1 from Spark's probability vector."""
    return vector_to_array(probability)[1]


def scored(model: PipelineModel, test: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the class-1 probability and a 0.5-threshold prediction."""
    out = model.transform(test).withColumn("probability", positive_probability(F.col("probability")))
    return out.select(
        *keep,
        "probability",
        F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def scored_where_complete(model: PipelineModel, rows: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Like ``scored``, for rows that may lack ``features``: these have a null probability and prediction.

    ``model`` assembles numeric features in its first stage and may be one that was saved and loaded.
    """
    # A missing feature must not fail the row; what the model makes of it is discarded below.
    first = model.stages[0].copy({model.stages[0].handleInvalid: "keep"})
    complete = F.forall(F.array(*[F.col(c).isNotNull() for c in features]), lambda present: present)
    out = scored(PipelineModel([first, *model.stages[1:]]), rows.withColumn("_complete", complete), [*keep, "_complete"])
    only = lambda c: F.when(F.col("_complete"), F.col(c)).alias(c)
    return out.select(*keep, only("probability"), only("prediction"))


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Counts of (label, prediction) over {0, 1} x {0, 1}, zeros included.

    One conditional aggregate gives all four counts in a single pass; the
    row is then unpivoted, so no join is needed to supply missing pairs.
    """
    y, p = F.col(label), F.col(prediction)
    counts = df.agg(
        *[
            F.count_if((y == a) & (p == b)).alias(f"n{a}{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"n{a}{b}").alias("n")
                )
                for a in (0, 1)
                for b in (0, 1)
            ]
        )
    )
    return counts.select(cells.alias("c")).select("c.label", "c.prediction", "c.n")

"""Linear least squares on Spark ML, and its error summary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def assemble(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Join numeric columns, in order, into one vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with every one of ``columns`` present (label and features)."""
    return df.na.drop(subset=list(columns))


def least_squares(label: str, features: str = "features") -> LinearRegression:
    """Unpenalised least squares with an intercept, solved exactly.

    The normal solver sums the Gram matrix on the executors in one pass
    and solves the small system on the driver, so the fit is exact and
    costs one scan whatever the row count.
    """
    return LinearRegression(
        labelCol=label, featuresCol=features, regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, solver="normal", standardization=False,
    )


def coefficient_table(
    spark: SparkSession, model: LinearRegressionModel, names: Sequence[str]
) -> DataFrame:
    """One (term, estimate) row per feature, then one for the intercept."""
    rows = [(n, float(v)) for n, v in zip(names, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term STRING, estimate DOUBLE")


def error_summary(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Row count, RMSE, MSE (dividing by n) and R squared, in one aggregate."""
    y, p = F.col(label), F.col(prediction)
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.var_pop(y).alias("var_y"),
    )
    mse = F.col("sse") / F.col("n_rows")
    return agg.select(
        "n_rows",
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("n_rows") * F.col("var_y"))).alias("r2"),
    )


def score_metric(predictions: DataFrame, label: str, metric: str, prediction: str = "prediction") -> float:
    """RMSE or R squared of predictions against the label, as one number."""
    s = error_summary(predictions, label, prediction).first()
    return float(s["rmse"] if metric == "rmse" else s["r2"])


def leave_one_out_errors(rows: DataFrame, label: str, models: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each model (name: features): the error of predicting every row by a fit on all the others.

    Nothing is fitted twice. One pass sums the products of all columns, from which every model's
    coefficients follow; a second pass divides each row's residual by one minus the row's own weight in
    its prediction, which gives exactly the residual of the fit without that row. Returns (model,
    n_rows, cv_rmse). Rows must be complete, and each fit unique without any one of them.
    """
    columns = list(dict.fromkeys([c for features in models.values() for c in features]))
    pairs = [(a, b) for i, a in enumerate([*columns, label]) for b in [*columns, label][i:]]
    sums = rows.agg(
        F.count("*").alias("n"), *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate([*columns, label])],
        *[F.covar_pop(a, b).alias(f"pair_{i}") for i, (a, b) in enumerate(pairs)],
    ).first()
    n, mean = sums["n"], {c: sums[f"mean_{i}"] for i, c in enumerate([*columns, label])}
    product = {pair: sums[f"pair_{i}"] for i, pair in enumerate(pairs)}
    product |= {(b, a): v for (a, b), v in product.items()}

    squares = []
    for name, features in models.items():
        # Scaled to equal spread, so that the small system is well conditioned.
        spread = np.sqrt([product[f, f] for f in features])
        gram = np.array([[product[a, b] for b in features] for a in features]) / np.outer(spread, spread)
        weights = np.linalg.solve(gram, np.array([product[f, label] for f in features]) / spread)
        inverse = np.linalg.inv(gram) / n
        scaled = [(F.col(f) - mean[f]) / float(s) for f, s in zip(features, spread)]
        residual = F.col(label) - mean[label] - sum(float(w) * x for w, x in zip(weights, scaled))
        own = 1 / n + sum(float(inverse[i, j]) * a * b for i, a in enumerate(scaled) for j, b in enumerate(scaled))
        squares.append(F.struct(F.lit(name).alias("model"), F.avg(F.pow(residual / (1 - own), 2)).alias("mean_square")))
    found = rows.agg(F.count("*").alias("n_rows"), F.array(*squares).alias("models"))
    return found.select("n_rows", F.explode("models").alias("m")).select("m.model", "n_rows", F.sqrt("m.mean_square").alias("cv_rmse"))

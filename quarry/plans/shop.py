"""Jobs over online shop customers (table ``shop_customers``): a yearly spend model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.regression import assemble, coefficient_table, complete_rows, error_summary, least_squares, leave_one_out_errors
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

SPEND_FEATURES = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]
LABEL = "yearly_amount_spent"


def complete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "shop_customers")
    return assemble(complete_rows(c, [LABEL, *SPEND_FEATURES]), SPEND_FEATURES)


def spend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the unpenalised least-squares spend fit."""
    model = least_squares(LABEL).fit(complete_customers(spark, data_dir))
    return coefficient_table(spark, model, SPEND_FEATURES)


def spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, RMSE, MSE and R squared of the spend fit on its training rows."""
    rows = complete_customers(spark, data_dir)
    model = least_squares(LABEL).fit(rows)
    return error_summary(model.transform(rows), LABEL)


def spend_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse a new customer's spend is predicted without each usage figure.

    The error of a model is that of predicting each customer by a fit on all the others.
    """
    rows = complete_rows(read_table(spark, data_dir, "shop_customers"), [LABEL, *SPEND_FEATURES])
    models = {"none": SPEND_FEATURES} | {left_out: [f for f in SPEND_FEATURES if f != left_out] for left_out in SPEND_FEATURES}
    checkpoint_root(spark)
    errors = leave_one_out_errors(rows, LABEL, models).checkpoint()
    full = errors.where("model = 'none'").first()["cv_rmse"]
    return errors.select(
        F.col("model").alias("left_out"), F.col("n_rows").alias("n_customers"), "cv_rmse", (F.col("cv_rmse") / full).alias("error_ratio")
    )

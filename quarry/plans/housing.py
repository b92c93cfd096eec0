"""Jobs over area housing figures and prices (table ``housing``).

The price model is least squares on five area figures.  The grid search
tries two ridge penalties on a hold-out of the training part, chosen by
R squared.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.regression import assemble, coefficient_table, complete_rows, error_summary, least_squares
from quarry.models.splits import keyed_split
from quarry.models.tuning import SearchResult, holdout_search
from quarry.session import fresh_dir
from quarry.sources.csv_io import read_csv_typed, write_csv
from quarry.sources.tables import HOUSING_SCHEMA, read_table

HOUSING_FEATURES = [
    "avg_area_income", "avg_area_house_age", "avg_area_number_of_rooms",
    "avg_area_number_of_bedrooms", "area_population",
]
RIDGE_PENALTIES = [10000.0, 0.1]
SPLIT_SEED = 42
SEARCH_SEED = 7


def complete_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with price and all five features present, with a feature vector."""
    h = read_table(spark, data_dir, "housing")
    return assemble(complete_rows(h, ["price", *HOUSING_FEATURES]), HOUSING_FEATURES)


def price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the unpenalised least-squares price fit."""
    model = least_squares("price").fit(complete_housing(spark, data_dir))
    return coefficient_table(spark, model, HOUSING_FEATURES)


def price_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete listing with its fitted price and residual."""
    rows = complete_housing(spark, data_dir)
    model = least_squares("price").fit(rows)
    return model.transform(rows).select(
        "listing_id", "price", "prediction", (F.col("price") - F.col("prediction")).alias("residual")
    )


def regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, RMSE, MSE and R squared of the least-squares fit on its training rows."""
    rows = complete_housing(spark, data_dir)
    model = least_squares("price").fit(rows)
    return error_summary(model.transform(rows), "price")


def ridge_model(setting: dict) -> LinearRegression:
    """A ridge fit of price with the setting's penalty strength."""
    return LinearRegression(
        labelCol="price", featuresCol="features", fitIntercept=True,
        regParam=setting["reg_param"], elasticNetParam=0.0,
    )


def ridge_search(spark: SparkSession, data_dir: str) -> tuple[SearchResult, DataFrame]:
    """The penalty search on a seeded 70% training part, and the 30% test part."""
    train, test = keyed_split(complete_housing(spark, data_dir), ["listing_id"], 0.7, SPLIT_SEED)
    settings = [{"reg_param": r} for r in RIDGE_PENALTIES]
    result = holdout_search(
        train, ["listing_id"], ridge_model, settings, "price", "r2", 0.8, SEARCH_SEED,
        tie_break=lambda i: settings[i]["reg_param"],
    )
    return result, test


def grid_search_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test listings priced by the penalty that scored the best hold-out R squared."""
    result, test = ridge_search(spark, data_dir)
    return result.model.transform(test).select("listing_id", "price", "prediction")


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out R squared of each penalty, marking the winner."""
    result, _ = ridge_search(spark, data_dir)
    rows = [
        (s["reg_param"], score, i == result.best)
        for i, (s, score) in enumerate(zip(result.settings, result.scores))
    ]
    return spark.createDataFrame(rows, "reg_param DOUBLE, val_r2 DOUBLE, is_best BOOLEAN")


def csv_multiline_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing rows exported as CSV with a header and read back typed, two-line addresses intact.

    Addresses hold a line break, so the read keeps quoted line breaks
    inside a record and checks every record's width against the header.
    """
    path = f"{fresh_dir(spark, 'housing-csv')}/listings"
    write_csv(read_table(spark, data_dir, "housing", HOUSING_SCHEMA), path, header=True)
    return read_csv_typed(spark, path, HOUSING_SCHEMA, multi_line=True)


CSV_MULTILINE_ROUNDTRIP_SQL = "SELECT * FROM housing"

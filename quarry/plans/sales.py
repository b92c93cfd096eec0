"""Jobs over sales by sales people (table ``rep_sales``).

Grouped jobs compare company names exactly as stored, so variant
spellings form separate groups and all null companies form one group;
``company_profile`` folds case and surrounding spaces first.  All
aggregates skip null amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import folded_text
from quarry.operators import missing
from quarry.sources.tables import read_table


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rep_sales")


# ---------------------------------------------------------------- per company


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale amount per company."""
    return load_sales(spark, data_dir).groupBy("company").agg(F.avg("sales").alias("avg_sales"))


GROUP_MEAN_SQL = "SELECT company, avg(sales) AS avg_sales FROM rep_sales GROUP BY company"


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per company, whether or not the amount is present."""
    return load_sales(spark, data_dir).groupBy("company").agg(F.count(F.lit(1)).alias("n_rows"))


GROUP_COUNT_SQL = "SELECT company, count(*) AS n_rows FROM rep_sales GROUP BY company"


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest sale amount per company."""
    return load_sales(spark, data_dir).groupBy("company").agg(F.max("sales").alias("max_sales"))


GROUP_MAX_SQL = "SELECT company, max(sales) AS max_sales FROM rep_sales GROUP BY company"


def group_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest sale amount per company."""
    return load_sales(spark, data_dir).groupBy("company").agg(F.min("sales").alias("min_sales"))


GROUP_MIN_SQL = "SELECT company, min(sales) AS min_sales FROM rep_sales GROUP BY company"


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sale amount per company."""
    return load_sales(spark, data_dir).groupBy("company").agg(F.sum("sales").alias("sum_sales"))


GROUP_SUM_SQL = "SELECT company, sum(sales) AS sum_sales FROM rep_sales GROUP BY company"


def company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company after folding case and surrounding spaces: rows, sellers and sale statistics.

    The exact distinct count of sellers is planned by Spark as a two-level
    aggregate (first by company and person, then by company), each level
    combining partial results before its shuffle, so a company holding a
    third of all rows is never gathered into one task.
    """
    sales = load_sales(spark, data_dir).withColumn("company_key", folded_text(F.col("company")))
    return sales.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("person").alias("n_people"),
        F.count("sales").alias("n_sales"),
        F.sum("sales").alias("sum_sales"),
        F.avg("sales").alias("avg_sales"),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
        F.stddev_samp("sales").alias("sd_sales"),
    )


COMPANY_PROFILE_SQL = """
SELECT lower(trim(company)) AS company_key, count(*) AS n_rows, count(DISTINCT person) AS n_people,
       count(sales) AS n_sales, sum(sales) AS sum_sales, avg(sales) AS avg_sales,
       min(sales) AS min_sales, max(sales) AS max_sales, stddev_samp(sales) AS sd_sales
FROM rep_sales GROUP BY lower(trim(company))
"""


# ---------------------------------------------------------------- whole table


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-null amounts."""
    return load_sales(spark, data_dir).agg(F.count_distinct("sales").alias("n_distinct"))


COUNT_DISTINCT_SQL = "SELECT count(DISTINCT sales) AS n_distinct FROM rep_sales"


def approx_count_distinct(spark: SparkSession, data_dir: str, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null amounts, relative error ``rsd``."""
    return load_sales(spark, data_dir).agg(
        F.approx_count_distinct("sales", rsd).alias("approx_distinct")
    )


def sum_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the distinct non-null amounts, each counted once."""
    return load_sales(spark, data_dir).agg(F.sum_distinct("sales").alias("sum_distinct"))


SUM_DISTINCT_SQL = "SELECT sum(DISTINCT sales) AS sum_distinct FROM rep_sales"


def variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of the amounts (n - 1)."""
    return load_sales(spark, data_dir).agg(F.var_samp("sales").alias("var_sales"))


VARIANCE_SQL = "SELECT var_samp(sales) AS var_sales FROM rep_sales"


def stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of the amounts."""
    return load_sales(spark, data_dir).agg(F.stddev_samp("sales").alias("sd_sales"))


STDDEV_SQL = "SELECT stddev_samp(sales) AS sd_sales FROM rep_sales"


def collect_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct non-null amounts as one ascending list.

    The amounts are made distinct by a shuffle first, so the single task
    that builds the list receives each value once, not every row.
    """
    values = load_sales(spark, data_dir).select("sales").where(F.col("sales").isNotNull()).distinct()
    return values.agg(F.sort_array(F.collect_list("sales")).alias("sales_values"))


COLLECT_SET_SQL = """
SELECT coalesce(list_sort(list(DISTINCT sales)), []::DOUBLE[]) AS sales_values
FROM rep_sales WHERE sales IS NOT NULL
"""


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's own text profile of every column: count, mean, stddev, min and max as strings.

    The profile a console user prints first; one aggregate over the
    table, returned as five rows of text (numbers need casting back).
    """
    return load_sales(spark, data_dir).describe()


# ---------------------------------------------------------------- sorts


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows by amount ascending, missing amounts first, then by sale_id."""
    return load_sales(spark, data_dir).orderBy(F.col("sales").asc_nulls_first(), F.col("sale_id"))


SORT_ASCENDING_SQL = "SELECT * FROM rep_sales ORDER BY sales ASC NULLS FIRST, sale_id"


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows by amount descending, missing amounts last, then by sale_id."""
    return load_sales(spark, data_dir).orderBy(F.col("sales").desc_nulls_last(), F.col("sale_id"))


SORT_DESCENDING_SQL = "SELECT * FROM rep_sales ORDER BY sales DESC NULLS LAST, sale_id"


# ---------------------------------------------------------------- missing values


def drop_missing_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no missing field."""
    return missing.drop_missing_any(load_sales(spark, data_dir))


DROP_MISSING_ANY_SQL = """
SELECT * FROM rep_sales
WHERE sale_id IS NOT NULL AND company IS NOT NULL AND person IS NOT NULL
  AND sales IS NOT NULL AND NOT isnan(sales)
"""


def drop_missing_threshold(spark: SparkSession, data_dir: str, min_present: int = 2) -> DataFrame:
    """Rows with at least ``min_present`` fields present."""
    return missing.drop_missing_threshold(load_sales(spark, data_dir), min_present)


DROP_MISSING_THRESHOLD_SQL = """
SELECT * FROM rep_sales
WHERE (CAST(sale_id IS NOT NULL AS INT) + CAST(company IS NOT NULL AS INT)
     + CAST(person IS NOT NULL AS INT) + CAST(sales IS NOT NULL AND NOT isnan(sales) AS INT)) >= 2
"""


def fill_numeric(spark: SparkSession, data_dir: str, value: int = 100) -> DataFrame:
    """Missing numbers become ``value``; text keeps its nulls."""
    return missing.fill_numeric(load_sales(spark, data_dir), value)


FILL_NUMERIC_SQL = """
SELECT coalesce(sale_id, 100) AS sale_id, company, person,
       CASE WHEN sales IS NULL OR isnan(sales) THEN 100.0 ELSE sales END AS sales
FROM rep_sales
"""


def fill_string(spark: SparkSession, data_dir: str, label: str = "Missing Name") -> DataFrame:
    """Missing text becomes ``label``; numbers keep their nulls."""
    return missing.fill_text(load_sales(spark, data_dir), label)


FILL_STRING_SQL = """
SELECT sale_id, coalesce(company, 'Missing Name') AS company,
       coalesce(person, 'Missing Name') AS person, sales
FROM rep_sales
"""


def fill_subset(spark: SparkSession, data_dir: str, label: str = "New Name") -> DataFrame:
    """Only missing person names become ``label``."""
    return missing.fill_text(load_sales(spark, data_dir), label, subset=["person"])


FILL_SUBSET_SQL = """
SELECT sale_id, company, coalesce(person, 'New Name') AS person, sales FROM rep_sales
"""


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing amounts become the mean of the amounts present, computed at run time."""
    return missing.fill_with_mean(load_sales(spark, data_dir), "sales")


FILL_MEAN_SQL = """
SELECT sale_id, company, person,
       CASE WHEN sales IS NULL OR isnan(sales)
            THEN (SELECT avg(sales) FROM rep_sales WHERE NOT isnan(sales)) ELSE sales END AS sales
FROM rep_sales
"""

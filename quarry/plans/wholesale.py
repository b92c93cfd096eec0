"""Jobs over yearly spend of wholesale accounts (table ``wholesale_spend``).

An account can be sent twice; rows with equal account_id are copies, so
each account is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import is_prime
from quarry.models.clustering import cluster_summary, kmeans_assign
from quarry.operators.latest import one_row_per_key
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

SPEND_COLUMNS = ["fresh", "milk", "grocery", "frozen", "detergents_paper", "delicassen"]
KMEANS_SEED = 1


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account."""
    return one_row_per_key(read_table(spark, data_dir, "wholesale_spend"), ["account_id"])


def channel_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and mean spend per product family for each channel and region."""
    a = load_accounts(spark, data_dir)
    return a.groupBy("channel", "region").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        *[F.avg(c).alias(f"avg_{c}") for c in SPEND_COLUMNS],
    )


CHANNEL_MEANS_SQL = """
WITH accounts AS (SELECT DISTINCT * FROM wholesale_spend)
SELECT channel, region, count(*) AS n_accounts,
       avg(fresh) AS avg_fresh, avg(milk) AS avg_milk, avg(grocery) AS avg_grocery,
       avg(frozen) AS avg_frozen, avg(detergents_paper) AS avg_detergents_paper,
       avg(delicassen) AS avg_delicassen
FROM accounts GROUP BY channel, region
"""


def fresh_prime_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each account's fresh-goods spend is a prime number."""
    a = load_accounts(spark, data_dir)
    return a.select("account_id", "fresh", is_prime(F.col("fresh")).alias("is_prime"))


FRESH_PRIME_FLAG_SQL = """
WITH accounts AS (SELECT DISTINCT * FROM wholesale_spend)
SELECT account_id, fresh,
       CASE WHEN fresh IS NULL THEN NULL
            WHEN fresh < 2 THEN false
            ELSE len(list_filter(range(2, CAST(floor(sqrt(fresh)) AS BIGINT) + 1), lambda d: fresh % d = 0)) = 0
       END AS is_prime
FROM accounts
"""


def clustered_accounts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each account with its cluster among ``k``, numbered by centre fresh spend ascending.

    The deduplicated accounts are checkpointed once: the fit, the
    assignment and the per-cluster summary all read that copy.
    """
    checkpoint_root(spark)
    accounts = load_accounts(spark, data_dir).checkpoint()
    return kmeans_assign(accounts, SPEND_COLUMNS, k, KMEANS_SEED)


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each account's cluster among ``k``, numbered by centre fresh spend ascending."""
    assigned = clustered_accounts(spark, data_dir, k)
    return assigned.select("account_id", "cluster")


def kmeans_centers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Centre, size and within-cluster squared error of each of the ``k`` clusters."""
    assigned = clustered_accounts(spark, data_dir, k)
    summary = cluster_summary(assigned, SPEND_COLUMNS)
    return summary.select(
        "cluster", *SPEND_COLUMNS,
        F.col("n_points").alias("n_accounts"), "within_ss",
    )

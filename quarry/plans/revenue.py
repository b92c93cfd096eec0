"""Revenue of order lines (tables ``lineitem``, ``orders``, ``customer``, ``nation``, ``region``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def by_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders and revenue per region, nation and order year, with subtotals and a grand total.

    Lines are summed per order first, so the joins and the four levels work on one row an order and
    counting distinct orders needs no further shuffle. What is unknown is null and forms groups of
    its own; ``level`` tells them from subtotals: 3 for the finest groups down to 0 for the total.
    """
    table = lambda name: read_table(spark, data_dir, name)
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    orders = table("lineitem").groupBy("l_orderkey").agg(F.count("*").alias("n_lines"), F.sum(revenue).alias("revenue"))
    places = table("nation").dropDuplicates(["n_nationkey"]).join(table("region").dropDuplicates(["r_regionkey"]), F.col("n_regionkey") == F.col("r_regionkey"), "left")
    known = (
        orders.join(table("orders").select("o_orderkey", "o_custkey", F.year("o_orderdate").cast("int").alias("order_year")), F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .join(table("customer").select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"), "left")
        .join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .select(F.col("r_name").alias("region"), F.col("n_name").alias("nation"), "order_year", "n_lines", "revenue")
    )
    sums = known.rollup("region", "nation", "order_year").agg(
        (3 - sum(F.grouping(c).cast("int") for c in ("region", "nation", "order_year"))).alias("level"),
        F.sum("n_lines").alias("n_lines"),
        F.count("*").alias("n_orders"),
        F.sum("revenue").alias("revenue"),
    )
    return sums.select("level", "region", "nation", "order_year", "n_lines", "n_orders", "revenue")


BY_REGION_REPORT_SQL = """
WITH lines AS (
  SELECT r_name AS region, n_name AS nation, CAST(year(o_orderdate) AS INTEGER) AS order_year, l_orderkey,
         l_extendedprice * (1 - l_discount) AS revenue
  FROM lineitem
  LEFT JOIN orders ON o_orderkey = l_orderkey
  LEFT JOIN customer ON c_custkey = o_custkey
  LEFT JOIN nation ON n_nationkey = c_nationkey
  LEFT JOIN region ON r_regionkey = n_regionkey
)
SELECT CAST(3 - GROUPING(region) - GROUPING(nation) - GROUPING(order_year) AS INTEGER) AS level, region, nation, order_year,
       count(*) AS n_lines, count(DISTINCT l_orderkey) AS n_orders, sum(revenue) AS revenue
FROM lines GROUP BY ROLLUP (region, nation, order_year)
"""

"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators.joins import spread_join
from storecast.sources import tables


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (``lift``).

    ``lift`` is the number of orders with both, over the number to expect if
    the two were bought independently.  Products count once per order.  The
    pairs of a very large order are made in many tasks.
    """
    orders = sales.select(F.count_distinct("order_id").cast("double")).scalar()
    items = sales.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (spread_join(items.withColumnRenamed("product_id", "product_a"), items.withColumnRenamed("product_id", "product_b"), ["order_id"],
                         how="inner", right_rows_per_bucket=4096)
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    return (pairs.join(per_product.withColumnsRenamed({"product_id": "product_a", "n": "orders_a"}), "product_a")
            .join(per_product.withColumnsRenamed({"product_id": "product_b", "n": "orders_b"}), "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(tables.sales_order(spark, root))


# --------------------------------------------------------------------------
# The same result in DuckDB SQL.

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM sales_order WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM sales_order) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
"""

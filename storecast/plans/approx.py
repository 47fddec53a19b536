"""Cheap estimates for dashboards over the full sales history.

Distinct counts here run over data already reduced to distinct pairs or
many small groups, where an exact two-level count is cheaper than a
HyperLogLog sketch per group; quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``), whose answers are actual
input values; the sampled totals use a seeded Bernoulli sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.time import month_start
from storecast.sources import tables

# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_orders_by_product(sales: DataFrame) -> DataFrame:
    """Distinct orders of every product, within any estimate error.

    Products are many and mostly small, so a sketch per product and task
    (about 13 kB each at 1% error) would shuffle more than the distinct
    ``(product, order)`` pairs themselves.  The count is therefore the exact
    two-level distinct aggregation: pairs are de-duplicated map-side, then
    counted per product; a popular product's pairs are spread over tasks by
    the pair hash.
    """
    return (sales.groupBy("product_id")
            .agg(F.count_distinct("order_id").cast("double").alias("approx_orders")))


def approx_distinct_customers_by_city(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct buying customers per customer city (NULL for unknown customers).

    Only the set of buying customer ids matters, so the sales are first
    reduced to their distinct customer ids (de-duplicated map-side); the
    per-city count then runs over at most one row per customer and city,
    where an exact count costs no more than a sketch and meets any error
    bound.
    """
    buyers = sales.select("customer_id").distinct()
    cities = customers.select("id", "city").distinct()
    joined = buyers.join(cities, buyers["customer_id"] == cities["id"], "left")
    return (joined.groupBy("city")
            .agg(F.count("customer_id").cast("double").alias("approx_customers")))


def approx_revenue_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line value per month."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    out = (sales.where(F.col("order_date").isNotNull())
           .groupBy(month_start("order_date").alias("month"))
           .agg(q.alias("_q")))
    return out.select("month", *[F.col("_q")[i].cast("decimal(12,2)").alias(n)
                                 for i, n in enumerate(["p50", "p90", "p99"])])


def approx_heavy_products(sales: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all units sold, with their quantities.

    The per-product sums come from one aggregation with map-side combining,
    so even the most popular product never lands whole in one task; the
    total is a scalar over those sums.  The quantities are exact, well
    inside the allowed estimate error.
    """
    per_product = (sales.groupBy("product_id")
                   .agg(F.sum("quantity").alias("_q")))
    total = per_product.select(F.sum("_q")).scalar()
    return (per_product.where(F.col("_q").isNotNull() & (F.col("_q") >= total * F.lit(share)))
            .select("product_id", F.col("_q").cast("double").alias("qty_est")))


def sampled_lifetime_kpis(sales: DataFrame, fraction: float = SAMPLE_FRACTION,
                          seed: int = SAMPLE_SEED, row_id: str = "row_id") -> DataFrame:
    """Lifetime revenue and quantity estimated from a seeded Bernoulli sample.

    A row is drawn by a hash of the seed and its ``row_id``, so the sample is
    the same however the table is split into tasks.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), row_id), F.lit(1 << 40)) / float(1 << 40)
    sample = sales.where(drawn < fraction)
    return sample.agg(
        F.count(F.lit(1)).cast("long").alias("sampled_rows"),
        (F.coalesce(F.sum(F.col("price").cast("double")), F.lit(0.0)) / fraction).alias("rev_est"),
        (F.coalesce(F.sum(F.col("quantity").cast("double")), F.lit(0.0)) / fraction)
        .alias("qty_est"))


def run_approx_orders_by_product(spark: SparkSession, root: str) -> DataFrame:
    return approx_orders_by_product(tables.sales_order(spark, root))


def run_approx_distinct_customers_by_city(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_city(tables.sales_order(spark, root),
                                             tables.customer_details(spark, root))


def run_approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_revenue_quantiles(tables.sales_order(spark, root))


def run_approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_products(tables.sales_order(spark, root))


def run_sampled_lifetime_kpis(spark: SparkSession, root: str) -> DataFrame:
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return sampled_lifetime_kpis(tables.sales_order(spark, root).select("price", "quantity", place.alias("row_id")))

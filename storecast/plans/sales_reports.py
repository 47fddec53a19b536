"""Sales reports: revenue, orders and quantity by customer, product and time.

All reports share the measures of :mod:`storecast.functions.measures`.
``order_id`` is not unique (an order has several lines, and some ids are
shared by customers or dates), so order counts are distinct counts computed
per group and never added up across groups.

Reports that join sales to customers aggregate the sales first, down to one
row per customer (or per customer and order), and only then join.  Sums over
the join equal the pre-aggregated sums times the number of matching customer
rows, so the result is exact while the join and its shuffle see a fraction
of the rows, and a wholesale customer holding a large share of all lines is
combined map-side instead of landing whole in one join task.

Each report has a DataFrame function and a ``run_*`` function that reads the
tables from a folder.  The ``*_SQL`` constants state the same results in
DuckDB SQL over the same tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions import measures as M
from storecast.functions.time import (DEFAULT_AS_OF, LOOKBACK_DAYS, calendar_day,
                                      iso_weekday, lookback_cutoff, month_start)
from storecast.operators.shape import deal_rows
from storecast.plans._sql import AVERAGES_SQL, measures_sql
from storecast.sources import tables

DEFAULT_K = 10


def _by_revenue(*tie_keys: str):
    return [F.col("rev").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in tie_keys]


# --------------------------------------------------------------------------
# Per customer


def customer_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Measures per customer with known details, highest revenue first.

    Groups are distinct ``(customer_id, name, email)`` of the inner join; a
    sale matching several customer rows counts once per match.
    """
    per_customer = (sales.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(*M.base_measures()))
    details = (customers.where(F.col("id").isNotNull())
               .groupBy("id", "name", "email")
               .agg(F.count(F.lit(1)).alias("_matches")))
    joined = per_customer.join(details, per_customer["customer_id"] == details["id"], "inner")
    out = joined.select(
        "customer_id", "name", "email", "orders",
        (F.col("qty") * F.col("_matches")).cast(M.QTY_TYPE).alias("qty"),
        (F.col("rev") * F.col("_matches")).cast(M.REV_TYPE).alias("rev"))
    return M.with_averages(out).orderBy(*_by_revenue("customer_id", "name", "email"))


def top_customers(sales: DataFrame, customers: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` customers with known details and the highest revenue."""
    return customer_summary(sales, customers).limit(k)


def customer_order_history(sales: DataFrame) -> DataFrame:
    """First and last order date and measures per customer id in the sales."""
    return (sales.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order"),
                 *M.base_measures()))


def repeat_customer_share(sales: DataFrame) -> DataFrame:
    """Customers with two or more distinct orders, and their share."""
    per_customer = (sales.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count_distinct("order_id").alias("_orders")))
    return per_customer.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count(F.when(F.col("_orders") >= 2, True)).cast("long").alias("repeat_customers"),
    ).withColumn("share", F.try_divide(F.col("repeat_customers").cast("double"),
                                       F.col("customers").cast("double")))


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Customers still ordering N months after the month of their first order."""
    active = (sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", month_start("order_date").alias("month"))
              .distinct())
    first = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort_month", F.min("month").over(first))
    offset = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month")).cast("int")
    return (with_cohort.withColumn("month_offset", offset)
            .groupBy("cohort_month", "month_offset")
            .agg(F.count(F.lit(1)).cast("long").alias("customers")))


# --------------------------------------------------------------------------
# Per product


def product_summary(sales: DataFrame) -> DataFrame:
    """Measures per product (exact text), highest revenue first."""
    out = sales.groupBy("product_id").agg(*M.base_measures())
    return M.with_averages(out).orderBy(*_by_revenue("product_id"))


def top_products(sales: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` products with the highest revenue."""
    return product_summary(sales).limit(k)


def product_monthly_trend(sales: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per product and calendar month."""
    return (deal_rows(sales, ["product_id", "order_id"], sales.count())
            .groupBy("product_id", month_start("order_date").alias("month"))
            .agg(*M.base_measures()))


def top_products_per_month(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products of each calendar month.

    The rank filter lets Spark keep only each task's top ``k`` per month
    before the shuffle to the month's task, so no month is ever gathered
    whole.
    """
    per_product = (sales.where(F.col("order_date").isNotNull())
                   .groupBy(month_start("order_date").alias("month"), "product_id")
                   .agg(M.rev(), M.orders()))
    w = Window.partitionBy("month").orderBy(F.col("rev").desc_nulls_last(),
                                            F.col("product_id").asc_nulls_last())
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "product_id", "rev", "orders")


# --------------------------------------------------------------------------
# Whole history and time


def lifetime_kpis(sales: DataFrame) -> DataFrame:
    """One row of lifetime measures, also for an empty table."""
    return M.with_averages(sales.agg(*M.base_measures()))


def monthly_orders(sales: DataFrame) -> DataFrame:
    """Distinct orders per calendar month; NULL dates form a NULL month."""
    return sales.groupBy(month_start("order_date").alias("month")).agg(M.orders())


def monthly_sales_measures(sales: DataFrame) -> DataFrame:
    """All five measures per calendar month."""
    out = sales.groupBy(month_start("order_date").alias("month")).agg(*M.base_measures())
    return M.with_averages(out)


def daily_sales_measures(sales: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per calendar day."""
    return sales.groupBy(calendar_day("order_date").alias("day")).agg(*M.base_measures())


def orders_by_weekday(sales: DataFrame) -> DataFrame:
    """Orders and revenue per ISO weekday (1 Monday to 7 Sunday)."""
    return (sales.where(F.col("order_date").isNotNull())
            .groupBy(iso_weekday("order_date").alias("weekday"))
            .agg(M.orders(), M.rev()))


def month_over_month_revenue(sales: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous calendar month's, with the change."""
    monthly = (sales.where(F.col("order_date").isNotNull())
               .groupBy(month_start("order_date").alias("month"))
               .agg(M.rev()))
    prev = monthly.select(F.add_months("month", 1).alias("_next"), F.col("rev").alias("prev_rev"))
    joined = monthly.join(prev, monthly["month"] == prev["_next"], "left")
    change = F.try_divide(F.col("rev") - F.col("prev_rev"), F.col("prev_rev")) * 100
    return joined.select("month", "rev", "prev_rev", change.cast("double").alias("change_pct"))


def recent_sales(sales: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 days: int = LOOKBACK_DAYS) -> DataFrame:
    """Sales rows dated at or after the lookback cutoff; the filter reaches the scan."""
    return sales.where(F.col("order_date") >= lookback_cutoff(as_of, days))


def recent_orders_whole(sales: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        days: int = LOOKBACK_DAYS) -> DataFrame:
    """Every row of each order with at least one line inside the window."""
    recent_ids = recent_sales(sales, as_of, days).select("order_id").distinct()
    return sales.join(recent_ids, "order_id", "left_semi").select(*sales.columns)


# --------------------------------------------------------------------------
# Per city and place


def _lines_per_customer_order(sales: DataFrame) -> DataFrame:
    """Sales reduced to one row per (customer_id, order_id) with summed lines."""
    return (sales.groupBy("customer_id", "order_id")
            .agg(F.sum("quantity").alias("_qty"), F.sum("price").alias("_rev")))


def city_sales_measures(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Measures per customer city; unknown customers fall under a NULL city."""
    lines = _lines_per_customer_order(sales)
    cities = customers.groupBy("id", "city").agg(F.count(F.lit(1)).alias("_matches"))
    joined = lines.join(cities, lines["customer_id"] == cities["id"], "left")
    weight = F.coalesce(F.col("_matches"), F.lit(1))
    out = joined.groupBy("city").agg(
        M.orders(),
        F.sum(F.col("_qty") * weight).cast(M.QTY_TYPE).alias("qty"),
        F.sum(F.col("_rev") * weight).cast(M.REV_TYPE).alias("rev"))
    return M.with_averages(out)


def orders_by_customer_value(sales: DataFrame, per_customer: DataFrame, col: str) -> DataFrame:
    """Distinct orders per value of ``col`` that a customer has; unknown customers fall under NULL.

    ``per_customer`` holds distinct ``(id, col)``.  An order of one customer
    counts under each of that customer's values, so such orders are counted
    per customer before the values are joined.  Only orders of several
    customers are joined one by one, as two customers can share a value.
    """
    lines = sales.select("customer_id", "order_id")
    unknown = F.count_if(F.col("customer_id").isNull())
    several = (F.min("customer_id") < F.max("customer_id")) | ((unknown > 0) & (F.count("customer_id") > 0))
    per_order = lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.coalesce(several, F.lit(False)).alias("_several"))
    counted = per_order.where("not _several").groupBy("customer_id").agg(F.count("order_id").alias("orders"))
    shared = per_order.where("_several").select(F.col("order_id").alias("_shared"))
    apart = lines.join(shared, F.col("order_id").eqNullSafe(F.col("_shared")), "left_semi").distinct()

    def by_value(orders: DataFrame, measure: Column) -> DataFrame:
        return orders.join(per_customer, orders["customer_id"] == per_customer["id"], "left").groupBy(col).agg(measure)

    both = by_value(counted, F.sum("orders").alias("orders")).unionByName(by_value(apart, M.orders()))
    return both.groupBy(col).agg(F.sum("orders").cast(M.ORDERS_TYPE).alias("orders"))


def top_cities(sales: DataFrame, customers: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` cities with the most distinct orders (NULL city last on ties)."""
    return (orders_by_customer_value(sales, customers.select("id", "city").distinct(), "city")
            .orderBy(F.col("orders").desc(), F.col("city").asc_nulls_last())
            .limit(k))


def location_sales_measures(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders, quantity and revenue at each customer location."""
    lines = _lines_per_customer_order(sales)
    places = (customers.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .groupBy("id", "lat", "lon").agg(F.count(F.lit(1)).alias("_matches")))
    joined = lines.join(places, lines["customer_id"] == places["id"], "inner")
    return joined.groupBy("lat", "lon").agg(
        F.count_distinct("customer_id").cast("long").alias("customers"),
        M.orders(),
        F.sum(F.col("_qty") * F.col("_matches")).cast(M.QTY_TYPE).alias("qty"),
        F.sum(F.col("_rev") * F.col("_matches")).cast(M.REV_TYPE).alias("rev"))


# --------------------------------------------------------------------------
# Runners over a table folder


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return tables.sales_order(spark, root)


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return tables.customer_details(spark, root)


def run_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return customer_summary(_sales(spark, root), _customers(spark, root))


def run_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(_sales(spark, root), _customers(spark, root))


def run_customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_history(_sales(spark, root))


def run_repeat_customer_share(spark: SparkSession, root: str) -> DataFrame:
    return repeat_customer_share(_sales(spark, root))


def run_customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohorts(_sales(spark, root))


def run_product_summary(spark: SparkSession, root: str) -> DataFrame:
    return product_summary(_sales(spark, root))


def run_top_products(spark: SparkSession, root: str) -> DataFrame:
    return top_products(_sales(spark, root))


def run_product_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return product_monthly_trend(_sales(spark, root))


def run_top_products_per_month(spark: SparkSession, root: str) -> DataFrame:
    return top_products_per_month(_sales(spark, root))


def run_lifetime_kpis(spark: SparkSession, root: str) -> DataFrame:
    return lifetime_kpis(_sales(spark, root))


def run_monthly_orders(spark: SparkSession, root: str) -> DataFrame:
    return monthly_orders(_sales(spark, root))


def run_monthly_sales_measures(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_measures(_sales(spark, root))


def run_daily_sales_measures(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales_measures(_sales(spark, root))


def run_orders_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_weekday(_sales(spark, root))


def run_month_over_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    return month_over_month_revenue(_sales(spark, root))


def run_recent_sales(spark: SparkSession, root: str) -> DataFrame:
    return recent_sales(_sales(spark, root))


def run_recent_orders_whole(spark: SparkSession, root: str) -> DataFrame:
    return recent_orders_whole(_sales(spark, root))


def run_city_sales_measures(spark: SparkSession, root: str) -> DataFrame:
    return city_sales_measures(_sales(spark, root), _customers(spark, root))


def run_top_cities(spark: SparkSession, root: str) -> DataFrame:
    return top_cities(_sales(spark, root), _customers(spark, root))


def run_location_sales_measures(spark: SparkSession, root: str) -> DataFrame:
    return location_sales_measures(_sales(spark, root), _customers(spark, root))


# --------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named after the tables.

CUSTOMER_SUMMARY_SQL = f"""
SELECT s.customer_id, c.name, c.email, {measures_sql('s.order_id', 's.quantity', 's.price')}
FROM sales_order s JOIN customer_details c ON c.id = s.customer_id
GROUP BY s.customer_id, c.name, c.email
"""
CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, name, email, orders, qty, rev, {AVERAGES_SQL}
FROM ({CUSTOMER_SUMMARY_SQL}) g
ORDER BY rev DESC NULLS LAST, customer_id, name NULLS LAST, email NULLS LAST
"""

TOP_CUSTOMERS_SQL = f"{CUSTOMER_SUMMARY_SQL} LIMIT 10"

PRODUCT_SUMMARY_SQL = f"""
SELECT product_id, orders, qty, rev, {AVERAGES_SQL}
FROM (SELECT product_id, {measures_sql()} FROM sales_order GROUP BY product_id) g
ORDER BY rev DESC NULLS LAST, product_id NULLS LAST
"""

TOP_PRODUCTS_SQL = f"{PRODUCT_SUMMARY_SQL} LIMIT 10"

LIFETIME_KPIS_SQL = f"""
SELECT orders, qty, rev, {AVERAGES_SQL}
FROM (SELECT {measures_sql()} FROM sales_order) g
"""

MONTH_SQL = "CAST(date_trunc('month', order_date) AS DATE)"

MONTHLY_ORDERS_SQL = f"""
SELECT {MONTH_SQL} AS month, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM sales_order GROUP BY 1
"""

MONTHLY_SALES_MEASURES_SQL = f"""
SELECT month, orders, qty, rev, {AVERAGES_SQL}
FROM (SELECT {MONTH_SQL} AS month, {measures_sql()} FROM sales_order GROUP BY 1) g
"""

DAILY_SALES_MEASURES_SQL = f"""
SELECT CAST(order_date AS DATE) AS day, {measures_sql()} FROM sales_order GROUP BY 1
"""

CITY_SALES_MEASURES_SQL = f"""
SELECT city, orders, qty, rev, {AVERAGES_SQL}
FROM (SELECT c.city, {measures_sql('s.order_id', 's.quantity', 's.price')}
      FROM sales_order s LEFT JOIN customer_details c ON c.id = s.customer_id
      GROUP BY c.city) g
"""

TOP_CITIES_SQL = """
SELECT c.city, CAST(count(DISTINCT s.order_id) AS BIGINT) AS orders
FROM sales_order s LEFT JOIN customer_details c ON c.id = s.customer_id
GROUP BY c.city
ORDER BY orders DESC, city NULLS LAST
LIMIT 10
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order, {measures_sql()}
FROM sales_order WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

PRODUCT_MONTHLY_TREND_SQL = f"""
SELECT product_id, {MONTH_SQL} AS month, {measures_sql()} FROM sales_order GROUP BY 1, 2
"""

MONTH_OVER_MONTH_REVENUE_SQL = f"""
WITH m AS (SELECT {MONTH_SQL} AS month, CAST(sum(price) AS DECIMAL(22,2)) AS rev
           FROM sales_order WHERE order_date IS NOT NULL GROUP BY 1)
SELECT m.month, m.rev, p.rev AS prev_rev,
       CAST((m.rev - p.rev) / NULLIF(p.rev, 0) * 100 AS DOUBLE) AS change_pct
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""
WITH g AS (SELECT {MONTH_SQL} AS month, product_id,
                  CAST(sum(price) AS DECIMAL(22,2)) AS rev,
                  CAST(count(DISTINCT order_id) AS BIGINT) AS orders
           FROM sales_order WHERE order_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month
                ORDER BY rev DESC NULLS LAST, product_id NULLS LAST) AS INTEGER) AS rank FROM g)
SELECT month, rank, product_id, rev, orders FROM r WHERE rank <= 3
"""

ORDERS_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(CAST(order_date AS DATE)) AS INTEGER) AS weekday,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(price) AS DECIMAL(22,2)) AS rev
FROM sales_order WHERE order_date IS NOT NULL GROUP BY 1
"""

CUSTOMER_COHORTS_SQL = f"""
WITH a AS (SELECT customer_id, {MONTH_SQL} AS month FROM sales_order
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month)
            AS INTEGER) AS month_offset,
       CAST(count(DISTINCT a.customer_id) AS BIGINT) AS customers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2
"""

REPEAT_CUSTOMER_SHARE_SQL = """
WITH p AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM sales_order
           WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / NULLIF(count(*), 0) AS share
FROM p
"""

LOCATION_SALES_MEASURES_SQL = f"""
SELECT c.lat, c.lon, CAST(count(DISTINCT s.customer_id) AS BIGINT) AS customers,
       {measures_sql('s.order_id', 's.quantity', 's.price')}
FROM sales_order s JOIN customer_details c ON c.id = s.customer_id
WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL
GROUP BY c.lat, c.lon
"""

RECENT_SALES_SQL = """
SELECT * FROM sales_order WHERE order_date >= TIMESTAMP '2023-11-02 00:00:00'
"""

RECENT_ORDERS_WHOLE_SQL = """
SELECT * FROM sales_order WHERE order_id IN
  (SELECT order_id FROM sales_order WHERE order_date >= TIMESTAMP '2023-11-02 00:00:00')
"""

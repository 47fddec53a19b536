"""The daily cycle: load everything that arrived, then publish the project's analyses as one table."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.plans import loads, sales_reports, weather_reports
from storecast.session import new_work_dir
from storecast.sources import tables
from storecast.sources.store import TableStore

LIFETIME = {"lifetime_revenue": "rev", "lifetime_orders": "orders", "lifetime_quantity": "qty", "lifetime_aov": "aov", "lifetime_aoq": "aoq"}


def analyses(sales: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """All eleven analyses as rows of ``analysis``, ``item`` (what is measured) and ``value``."""

    def rows(name: str, report: DataFrame, item: str, value: str) -> DataFrame:
        return report.select(F.lit(name).alias("analysis"), F.col(item).cast("string").alias("item"), F.col(value).cast("decimal(30,2)").alias("value"))

    lifetime = F.array(*[F.struct(F.lit(name).alias("analysis"), F.lit(None).cast("string").alias("item"),
                                  F.col(column).cast("decimal(30,2)").alias("value")) for name, column in LIFETIME.items()])
    parts = [
        sales_reports.lifetime_kpis(sales).select(F.inline(lifetime)),
        rows("top_products", sales_reports.top_products(sales), "product_id", "rev"),
        rows("top_customers", sales_reports.top_customers(sales, customers), "customer_id", "rev"),
        rows("monthly_orders", sales_reports.monthly_orders(sales), "month", "orders"),
        rows("top_cities", sales_reports.top_cities(sales, customers), "city", "orders"),
        rows("orders_by_temperature", weather_reports.orders_by_temperature(sales, customers, weather), "temp_agg", "orders"),
        rows("orders_by_weather", weather_reports.orders_by_weather(sales, customers, weather), "weather_type", "orders"),
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_analysis(spark: SparkSession, store: TableStore, inputs: dict[str, DataFrame],
                     initial: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run the daily load, then replace the table ``analysis`` by the analyses of the loaded tables.

    All analyses change at once, when the new table is complete.  A failed load
    raises before that, and readers keep the last analyses.
    """
    loads.daily_load(spark, store, inputs, initial)
    return store.publish("analysis", analyses(*[store.current(name) for name in loads.TARGET_SCHEMAS]), ["analysis"])


def run_refresh_analysis(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, "analysis"), database=f"storecast_{uuid.uuid4().hex[:8]}")
    inputs = {n: tables.read_table(spark, root, n) for n in ("sales_extract", "customer_feed", "weather_responses")}
    return refresh_analysis(spark, store, inputs, {n: tables.read_table(spark, root, n) for n in loads.TARGET_SCHEMAS})

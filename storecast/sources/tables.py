"""Reading the six tables of a warehouse folder.

A folder holds one Parquet table per name (``<root>/<name>.parquet``).  Each
table is read with its fixed schema, so no file footers are sampled to infer
one and a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast import schemas

TABLE_SCHEMAS = {
    "sales_order": schemas.SALES_ORDER,
    "sales_extract": schemas.SALES_EXTRACT,
    "customer_details": schemas.CUSTOMER_DETAILS,
    "customer_feed": schemas.CUSTOMER_FEED,
    "weather_details": schemas.WEATHER_DETAILS,
    "weather_responses": schemas.WEATHER_RESPONSES,
}

TABLE_NAMES = list(TABLE_SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``, with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def sales_order(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_order")


def sales_extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_extract")


def customer_details(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_details")


def customer_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_feed")


def weather_details(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_details")


def weather_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_responses")

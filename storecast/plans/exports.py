"""Publishing the customer and weather tables as CSV extracts for bulk loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast import schemas
from storecast.session import new_work_dir
from storecast.sources import tables
from storecast.sources.files import read_csv_extract, write_csv_extract

CUSTOMER_EXTRACT = "customer_details.csv"
WEATHER_EXTRACT = "weather_details.csv"


def export_table(spark: SparkSession, df: DataFrame, schema, folder: str, prefix: str,
                 name: str) -> DataFrame:
    """Write ``df`` as an extract and return the extract read back with ``schema``.

    An empty table writes nothing and returns an empty frame.
    """
    path = write_csv_extract(df.select(*schema.fieldNames()), folder, prefix, name)
    if path is None:
        return spark.createDataFrame([], schema)
    return read_csv_extract(spark, path, schema)


def export_customer_extract(spark: SparkSession, customers: DataFrame, folder: str,
                            prefix: str = "") -> DataFrame:
    """The customer table as a CSV extract under ``folder``, read back."""
    return export_table(spark, customers, schemas.CUSTOMER_DETAILS, folder, prefix,
                        CUSTOMER_EXTRACT)


def export_weather_extract(spark: SparkSession, weather: DataFrame, folder: str,
                           prefix: str = "") -> DataFrame:
    """The weather table as a CSV extract under ``folder``, read back."""
    return export_table(spark, weather, schemas.WEATHER_DETAILS, folder, prefix,
                        WEATHER_EXTRACT)


def run_export_customer_extract(spark: SparkSession, root: str) -> DataFrame:
    return export_customer_extract(spark, tables.customer_details(spark, root),
                                   new_work_dir(spark, "exports"))


def run_export_weather_extract(spark: SparkSession, root: str) -> DataFrame:
    return export_weather_extract(spark, tables.weather_details(spark, root),
                                  new_work_dir(spark, "exports"))


# The extracts read back equal the tables.
EXPORT_CUSTOMER_EXTRACT_SQL = "SELECT * FROM customer_details"
EXPORT_WEATHER_EXTRACT_SQL = "SELECT * FROM weather_details"

"""Setting up the warehouse: target tables with the current rows, and empty staging tables for the loads."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast import schemas
from storecast.plans.loads import TARGET_SCHEMAS
from storecast.session import new_work_dir
from storecast.sources import tables
from storecast.sources.store import TableStore

SORT = {"sales_order": schemas.SALES_SORT, "customer_details": schemas.CUSTOMER_SORT, "weather_details": schemas.WEATHER_SORT}
REQUIRED = {"sales_order": schemas.SALES_NOT_NULL, "customer_details": schemas.CUSTOMER_NOT_NULL, "weather_details": schemas.WEATHER_NOT_NULL}
MAX_LENGTH = {"sales_order": schemas.SALES_MAX_LENGTH, "customer_details": schemas.CUSTOMER_MAX_LENGTH, "weather_details": schemas.WEATHER_MAX_LENGTH}


def set_up_warehouse(store: TableStore, current: dict[str, DataFrame]) -> DataFrame:
    """Create the three target and the three staging tables anew, and describe their columns.

    Targets hold exactly the rows of ``current``; existing tables are replaced.
    Only targets require values; lengths are limited in both areas.  ``filled``
    counts the values that a column of the created table has.
    """
    for name in TARGET_SCHEMAS:
        store.publish(name, current[name].select(*TARGET_SCHEMAS[name].fieldNames()), SORT[name])
    store.create_staging_tables(TARGET_SCHEMAS, replace=True)

    def columns(area: str, database: str, name: str) -> DataFrame:
        table = store.spark.table(f"{database}.{name}")
        described = [F.struct(
            F.lit(area).alias("area"), F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("column_type"), F.lit(area == "target" and field.name in REQUIRED[name]).alias("required"),
            F.lit(MAX_LENGTH[name].get(field.name)).cast("int").alias("max_length"), F.count(field.name).alias("filled"))
            for position, field in enumerate(table.schema, 1)]
        return table.agg(F.array(*described).alias("columns")).select(F.inline("columns"))

    return reduce(DataFrame.unionByName, [columns(area, database, name) for area, database in
                                          (("target", store.database), ("staging", store.staging_database)) for name in TARGET_SCHEMAS])


def run_set_up_warehouse(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, "warehouse"), database=f"storecast_{uuid.uuid4().hex[:8]}")
    return set_up_warehouse(store, {name: tables.read_table(spark, root, name) for name in TARGET_SCHEMAS})

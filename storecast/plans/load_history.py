"""What the sales files did to the sales table: which lines stayed, what each file changed, how reports moved.

Every accepted file replaces all lines of the orders that it holds.  So an
order passes through *versions*: its lines in the stored table, then those of
each accepted file with that order.  A version is current until the next one.
All results here are sums over versions, worked out for all files in one pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast import schemas
from storecast.functions.time import month_start, utc_date
from storecast.operators.validate import any_broken
from storecast.plans.quality import FILE_KEY, sales_rules
from storecast.session import new_work_dir
from storecast.sources import tables

REVENUE = "decimal(22,2)"

# The list of published files: which run wrote their changes.
PUBLISHED = "file_name string, landed_at timestamp, run string"


def _with_source(sales: DataFrame, extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of accepted and of rejected files; the stored table's lines count as accepted, without a file name."""
    stored = sales.select(F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("timestamp").alias("landed_at"), *schemas.SALES_COLUMNS)
    bad_files = extract.where(any_broken(sales_rules())).select(*FILE_KEY).distinct()
    accepted = stored.unionByName(extract.join(bad_files, FILE_KEY, "left_anti").select(*stored.columns))
    return accepted, extract.join(bad_files, FILE_KEY, "left_semi")


def _replaced_by(versions: DataFrame) -> DataFrame:
    """``versions`` (one row per file and order) with the file that replaces each, NULL for the current one."""
    in_order = Window.partitionBy("order_id").orderBy(F.col("landed_at").asc_nulls_first(), "file_name")
    return versions.withColumn("replaced_by", F.lead(F.struct(*FILE_KEY)).over(in_order))


def sales_load_reconciliation(sales: DataFrame, extract: DataFrame) -> DataFrame:
    """The fate of every line, counted per file: rejected, replaced by a later file, or current.

    The stored table counts as a file without a name that comes first.
    """
    accepted, rejected = _with_source(sales, extract)
    none = F.lit(0).cast("long")
    versions = _replaced_by(accepted.groupBy(*FILE_KEY, "order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))
    current = F.col("replaced_by").isNull()
    counted = versions.groupBy(*FILE_KEY).agg(
        F.sum("lines").alias("lines"), none.alias("rejected"),
        F.coalesce(F.sum(F.when(~current, F.col("lines"))), none).alias("replaced"),
        F.coalesce(F.sum(F.when(current, F.col("lines"))), none).alias("current"),
        F.coalesce(F.sum(F.when(current, F.col("revenue"))), F.lit(0)).cast(REVENUE).alias("current_revenue"))
    refused = rejected.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("lines")).select(
        *FILE_KEY, "lines", F.col("lines").alias("rejected"), none.alias("replaced"), none.alias("current"),
        F.lit(0).cast(REVENUE).alias("current_revenue"))
    return counted.unionByName(refused)


def sales_changes(sales: DataFrame, extract: DataFrame) -> DataFrame:
    """What each file changed in the sales table: distinct lines with the copies added (or, below 0, taken out)."""
    accepted, _ = _with_source(sales, extract)
    versions = _replaced_by(accepted.select(*FILE_KEY, "order_id").distinct()).where("replaced_by is not null")
    v = versions.select(*[F.col(c).alias(f"_{c}") for c in (*FILE_KEY, "order_id")], "replaced_by")
    same = F.col("order_id") == F.col("_order_id")
    for c in FILE_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    taken_out = accepted.join(v, same).select("replaced_by.*", *schemas.SALES_COLUMNS, F.lit(-1).alias("change"))
    added = accepted.where("landed_at is not null").withColumn("change", F.lit(1))
    return (added.unionByName(taken_out).groupBy(*FILE_KEY, *schemas.SALES_COLUMNS)
            .agg(F.sum("change").alias("change")).where("change <> 0"))


def publish_sales_changes(spark: SparkSession, sales: DataFrame, extract: DataFrame, folder: str) -> DataFrame:
    """Write the changes of every file that ``folder`` doesn't hold yet, and return all that it holds.

    Each file's changes are an extract (a folder) of their own.  A list of
    published files is added to only once all extracts of a run are written,
    and readers follow that list: they see no half-written changes, and a run
    after a failed or a repeated one publishes no file twice.
    """
    published = f"{folder}/published"
    spark.createDataFrame([], PUBLISHED).write.mode("append").parquet(published)
    known = spark.read.schema(PUBLISHED).parquet(published)
    run = uuid.uuid4().hex[:12]
    changes = (sales_changes(sales, extract).join(known, FILE_KEY, "left_anti")
               .withColumn("extract", F.concat_ws("-", F.unix_micros("landed_at"), "file_name")))
    schema = changes.drop("extract").schema
    # Rebalanced by extract: one file for a small extract, several for a very large one.
    changes.hint("rebalance", "extract").write.partitionBy("extract").parquet(f"{folder}/changes/run={run}")
    written = spark.read.schema(schema).parquet(f"{folder}/changes/run={run}")
    written.select(*FILE_KEY).distinct().withColumn("run", F.lit(run)).write.mode("append").parquet(published)
    return read_sales_changes(spark, folder, schema)


def read_sales_changes(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The published changes under ``folder``."""
    runs = spark.read.schema(PUBLISHED).parquet(f"{folder}/published").select("run").distinct()
    changes = spark.read.schema(schema.add("run", "string")).parquet(f"{folder}/changes")
    return changes.join(runs, "run", "left_semi").select(*[c for c in schema.names if c != "run"])


def reported_revenue_history(sales: DataFrame, extract: DataFrame) -> DataFrame:
    """Each month's lines, orders and revenue as first stored, and after every day whose files moved them.

    A version adds to its months on the day its file landed and takes away on
    the day the next one did; running totals of these moves are the reports.
    """
    accepted, _ = _with_source(sales, extract)
    by_month = accepted.groupBy(*FILE_KEY, "order_id", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("price"), F.lit(0)).alias("rev"))
    # One row per version again, with its few months: an order is replaced once, whatever months its lines are in.
    months = by_month.groupBy(*FILE_KEY, "order_id").agg(F.collect_list(F.struct("month", "lines", "rev")).alias("months"))
    versions = _replaced_by(months).select("landed_at", "replaced_by", F.inline("months")).where("month is not null")

    def moves(sign: int, day) -> DataFrame:
        return versions.select("month", day.alias("reported_on"), (F.lit(sign) * F.col("lines")).alias("lines"),
                               F.lit(sign).cast("long").alias("orders"), (F.lit(sign) * F.col("rev")).alias("rev"))

    out = moves(-1, utc_date(F.col("replaced_by.landed_at"))).where("reported_on is not null")
    daily = (moves(1, utc_date(F.col("landed_at"))).unionByName(out).groupBy("month", "reported_on")
             .agg(*[F.sum(c).alias(c) for c in ("lines", "orders", "rev")])
             .where("reported_on is null or lines <> 0 or orders <> 0 or rev <> 0"))
    so_far = Window.partitionBy("month").orderBy(F.col("reported_on").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "month", "reported_on", F.sum("lines").over(so_far).alias("lines"), F.sum("orders").over(so_far).alias("orders"),
        F.sum("rev").over(so_far).cast(REVENUE).alias("rev"),
        F.when(F.col("reported_on").isNotNull(), F.col("rev")).cast(REVENUE).alias("rev_change"))


def run_sales_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return sales_load_reconciliation(tables.sales_order(spark, root), tables.sales_extract(spark, root))


def run_publish_sales_changes(spark: SparkSession, root: str) -> DataFrame:
    return publish_sales_changes(spark, tables.sales_order(spark, root), tables.sales_extract(spark, root), new_work_dir(spark, "sales-changes"))


def run_reported_revenue_history(spark: SparkSession, root: str) -> DataFrame:
    return reported_revenue_history(tables.sales_order(spark, root), tables.sales_extract(spark, root))


# --------------------------------------------------------------------------
# The same results in DuckDB SQL.

SALES_LOAD_RECONCILIATION_SQL = """
WITH r AS (
  SELECT file_name, landed_at, order_id, product_id, price FROM sales_extract
  UNION ALL SELECT NULL, NULL, order_id, NULL, price FROM sales_order),
f AS (SELECT file_name, landed_at,
             bool_or(landed_at IS NOT NULL AND (order_id IS NULL OR coalesce(length(product_id) > 100, false))) AS bad
      FROM r GROUP BY file_name, landed_at),
o AS (SELECT r.*, f.bad FROM r JOIN f ON r.file_name IS NOT DISTINCT FROM f.file_name AND r.landed_at IS NOT DISTINCT FROM f.landed_at),
last AS (SELECT order_id, max((coalesce(epoch_us(landed_at), 0), coalesce(file_name, ''))) AS key FROM o WHERE NOT bad GROUP BY order_id),
j AS (SELECT o.*, NOT bad AND (coalesce(epoch_us(landed_at), 0), coalesce(file_name, '')) = last.key AS is_current
      FROM o LEFT JOIN last USING (order_id))
SELECT file_name, landed_at, count(*) AS lines, count(*) FILTER (bad) AS rejected,
       count(*) FILTER (NOT bad AND NOT is_current) AS replaced, count(*) FILTER (NOT bad AND is_current) AS current,
       CAST(coalesce(sum(price) FILTER (NOT bad AND is_current), 0) AS DECIMAL(22,2)) AS current_revenue
FROM j GROUP BY file_name, landed_at
"""

"""Data-quality reports over the targets and the arrived inputs.

These list what breaks the target tables' column rules and declared keys,
what a load would reject or quarantine, and input patterns that make
per-file or per-window loading lose or double rows.  They only report:
nothing is removed or repaired here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast import schemas
from storecast.operators.validate import (any_broken, column_violations, duplicate_keys,
                                          orphan_rows, rejection_reason, rules_for)
from storecast.functions.text import parse_coordinate
from storecast.functions.time import utc_date
from storecast.sources import payloads, tables
from storecast.sources.tables import TABLE_NAMES

FILE_KEY = ["file_name", "landed_at"]
LATE_LAG_DAYS = 3


def sales_rules():
    return rules_for(schemas.SALES_NOT_NULL, schemas.SALES_MAX_LENGTH)


def customer_feed_rules():
    a = F.col("address")
    nested = {"suite": a["suite"], "city": a["city"], "zipcode": a["zipcode"]}
    return rules_for(schemas.CUSTOMER_NOT_NULL, schemas.CUSTOMER_MAX_LENGTH, nested)


# --------------------------------------------------------------------------
# Column rules


def sales_extract_violations(extract: DataFrame) -> DataFrame:
    """One row per extract row and broken sales column rule."""
    return column_violations(extract, sales_rules(),
                             ["file_name", "landed_at", "order_id", "product_id"])


def rejected_sales_files(extract: DataFrame) -> DataFrame:
    """Files holding at least one bad row, with their row and bad-row counts."""
    bad = any_broken(sales_rules())
    return (extract.groupBy(*FILE_KEY)
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count(F.when(bad, True)).cast("long").alias("bad_rows"))
            .where(F.col("bad_rows") > 0))


def customer_feed_violations(feed: DataFrame) -> DataFrame:
    """One row per feed record and broken customer column rule."""
    return column_violations(feed, customer_feed_rules(), ["fetched_at", "id"])


def quarantined_sales_rows(extract: DataFrame) -> DataFrame:
    """Every row of a rejected file with its reason, as the sales load sets it aside.

    A faultless row of such a file has the reason ``file_rejected``.
    """
    bad_files = extract.where(any_broken(sales_rules())).select(*FILE_KEY).distinct()
    return extract.join(bad_files, FILE_KEY, "left_semi").withColumn("reason", rejection_reason(sales_rules(), "file_rejected"))


def weather_response_violations(responses: DataFrame) -> DataFrame:
    """One row per successful lookup and weather column rule that its observation breaks."""
    observations = payloads.parse_weather_responses(responses, keep=["response_id", "requested_at"])
    rules = rules_for(schemas.WEATHER_NOT_NULL, schemas.WEATHER_MAX_LENGTH)
    return column_violations(observations, rules, ["response_id", "requested_at"])


def weather_fetch_failures(responses: DataFrame) -> DataFrame:
    """Failed weather lookups with the reason, for a retry."""
    return payloads.failed_lookups(responses)


# --------------------------------------------------------------------------
# Keys and links


def duplicate_order_ids(sales: DataFrame) -> DataFrame:
    """Order ids held by two or more sales rows."""
    return (sales.groupBy("order_id")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_distinct("customer_id").cast("long").alias("customers"),
                 F.count_distinct("product_id").cast("long").alias("products"))
            .where(F.col("rows") >= 2))


def shared_order_ids(sales: DataFrame) -> DataFrame:
    """Order ids used by two or more customers or on two or more dates.

    The smallest and largest values tell which ids these are; only their rows
    are kept apart to count the distinct values.
    """
    shared = (sales.groupBy(F.col("order_id").alias("_shared"))
              .agg((F.min("customer_id") < F.max("customer_id")).alias("_customers"),
                   (F.min("order_date") < F.max("order_date")).alias("_dates"))
              .where("_customers or _dates"))
    return (sales.join(shared, F.col("order_id").eqNullSafe(F.col("_shared")), "left_semi")
            .groupBy("order_id")
            .agg(F.count_distinct("customer_id").cast("long").alias("customers"),
                 F.count_distinct("order_date").cast("long").alias("dates"),
                 F.count(F.lit(1)).cast("long").alias("rows"),
                 F.min("order_date").alias("first_date"),
                 F.max("order_date").alias("last_date"))
            .where((F.col("customers") >= 2) | (F.col("dates") >= 2)))


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids stored more than once, with the number of distinct versions."""
    return duplicate_keys(customers.select(*schemas.CUSTOMER_COLUMNS), ["id"])


def duplicate_weather_keys(weather: DataFrame) -> DataFrame:
    """(date, lat, lon) keys stored more than once."""
    out = duplicate_keys(weather.select(*schemas.WEATHER_COLUMNS), schemas.WEATHER_KEY)
    return out.select("date", "lat", "lon", "rows", "variants")


def orphan_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales rows whose customer id is NULL or unknown."""
    return orphan_rows(sales, customers, [("customer_id", "id")])


def repeated_extract_lines(extract: DataFrame) -> DataFrame:
    """Lines written two or more times inside one file (all eight columns equal)."""
    cols = [f.name for f in schemas.SALES_EXTRACT.fields]
    return (extract.groupBy(*cols)
            .agg(F.count(F.lit(1)).cast("long").alias("copies"))
            .where(F.col("copies") >= 2))


def coordinate_spelling_variants(feed: DataFrame) -> DataFrame:
    """Customer locations whose coordinate text arrives in more than one spelling."""
    geo = F.col("address")["geo"]
    spelled = feed.select(
        geo["lat"].alias("_lat_text"), geo["lng"].alias("_lon_text"),
        parse_coordinate(geo["lat"]).alias("lat"),
        parse_coordinate(geo["lng"]).alias("lon"))
    readable = spelled.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (readable.groupBy("lat", "lon")
            .agg(F.count_distinct("_lat_text", "_lon_text").cast("long").alias("spellings"),
                 F.count(F.lit(1)).cast("long").alias("records"))
            .where(F.col("spellings") >= 2))


# --------------------------------------------------------------------------
# Batch boundaries


def late_sales_lines(extract: DataFrame, lag_days: int = LATE_LAG_DAYS) -> DataFrame:
    """Extract lines landing ``lag_days`` or more calendar days after their order date."""
    landed_day = utc_date(F.col("landed_at"))
    days_late = F.datediff(landed_day, F.col("order_date").cast("date")).cast("int")
    return (extract.where(F.col("order_date").isNotNull())
            .select("file_name", "landed_at", "order_id", "order_date",
                    days_late.alias("days_late"))
            .where(F.col("days_late") >= lag_days))


def restated_orders(sales: DataFrame, extract: DataFrame) -> DataFrame:
    """Existing orders that arrived files restate, with old and new line counts."""
    old = (sales.where(F.col("order_id").isNotNull())
           .groupBy("order_id").agg(F.count(F.lit(1)).cast("long").alias("old_rows")))
    new = (extract.where(F.col("order_id").isNotNull())
           .groupBy("order_id")
           .agg(F.count(F.lit(1)).cast("long").alias("new_rows"),
                F.count_distinct(*FILE_KEY).cast("long").alias("files")))
    return old.join(new, "order_id").select("order_id", "old_rows", "new_rows", "files")


def split_orders(extract: DataFrame) -> DataFrame:
    """Orders whose lines arrive in two or more files."""
    return (extract.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count_distinct(*FILE_KEY).cast("long").alias("files"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"))
            .where(F.col("files") >= 2))


def table_row_counts(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Row count of every table, one row per table.

    Each count is a plain ``count()`` of the table, which Parquet answers
    from file footers; the per-table results are unioned into one frame.
    """
    frames = [tables.read_table(spark, root, n)
              .agg(F.count(F.lit(1)).cast("long").alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows")
              for n in (names or TABLE_NAMES)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------------
# Runners over a table folder


def run_sales_extract_violations(spark: SparkSession, root: str) -> DataFrame:
    return sales_extract_violations(tables.sales_extract(spark, root))


def run_rejected_sales_files(spark: SparkSession, root: str) -> DataFrame:
    return rejected_sales_files(tables.sales_extract(spark, root))


def run_customer_feed_violations(spark: SparkSession, root: str) -> DataFrame:
    return customer_feed_violations(tables.customer_feed(spark, root))


def run_quarantined_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    return quarantined_sales_rows(tables.sales_extract(spark, root))


def run_weather_response_violations(spark: SparkSession, root: str) -> DataFrame:
    return weather_response_violations(tables.weather_responses(spark, root))


def run_weather_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    return weather_fetch_failures(tables.weather_responses(spark, root))


def run_duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_order_ids(tables.sales_order(spark, root))


def run_shared_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return shared_order_ids(tables.sales_order(spark, root))


def run_duplicate_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_customer_ids(tables.customer_details(spark, root))


def run_duplicate_weather_keys(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_weather_keys(tables.weather_details(spark, root))


def run_orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    return orphan_sales(tables.sales_order(spark, root), tables.customer_details(spark, root))


def run_repeated_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    return repeated_extract_lines(tables.sales_extract(spark, root))


def run_coordinate_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return coordinate_spelling_variants(tables.customer_feed(spark, root))


def run_late_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return late_sales_lines(tables.sales_extract(spark, root))


def run_restated_orders(spark: SparkSession, root: str) -> DataFrame:
    return restated_orders(tables.sales_order(spark, root), tables.sales_extract(spark, root))


def run_split_orders(spark: SparkSession, root: str) -> DataFrame:
    return split_orders(tables.sales_extract(spark, root))


def run_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts(spark, root)


# --------------------------------------------------------------------------
# The same results in DuckDB SQL.

SALES_EXTRACT_VIOLATIONS_SQL = """
SELECT file_name, landed_at, order_id, product_id, 'order_id_null' AS rule,
       CAST(NULL AS INTEGER) AS length
FROM sales_extract WHERE order_id IS NULL
UNION ALL
SELECT file_name, landed_at, order_id, product_id, 'product_id_too_long',
       CAST(length(product_id) AS INTEGER)
FROM sales_extract WHERE length(product_id) > 100
"""

REJECTED_SALES_FILES_SQL = """
SELECT file_name, landed_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR length(product_id) > 100) AS BIGINT)
         AS bad_rows
FROM sales_extract GROUP BY 1, 2 HAVING bad_rows > 0
"""

QUARANTINED_SALES_ROWS_SQL = """
WITH r AS (SELECT *, order_id IS NULL AS no_id, coalesce(length(product_id) > 100, false) AS long_id FROM sales_extract),
f AS (SELECT file_name, landed_at FROM r GROUP BY ALL HAVING bool_or(no_id OR long_id))
SELECT r.* EXCLUDE (no_id, long_id),
       CASE WHEN no_id AND long_id THEN 'order_id_null,product_id_too_long' WHEN no_id THEN 'order_id_null'
            WHEN long_id THEN 'product_id_too_long' ELSE 'file_rejected' END AS reason
FROM r JOIN f USING (file_name, landed_at)
"""

_FEED_LENGTH_RULES = [("name", "name", 255), ("username", "username", 255),
                      ("email", "email", 255), ("phone", "phone", 255),
                      ("suite", "address.suite", 100), ("city", "address.city", 100),
                      ("zipcode", "address.zipcode", 100)]

CUSTOMER_FEED_VIOLATIONS_SQL = (
    "SELECT fetched_at, id, 'id_null' AS rule, CAST(NULL AS INTEGER) AS length "
    "FROM customer_feed WHERE id IS NULL\n"
    + "".join(
        f"UNION ALL SELECT fetched_at, id, '{n}_too_long', CAST(length({c}) AS INTEGER) "
        f"FROM customer_feed WHERE length({c}) > {m}\n"
        for n, c, m in _FEED_LENGTH_RULES))

WEATHER_FETCH_FAILURES_SQL = """
WITH r AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS jb
  FROM weather_responses),
k AS (
  SELECT *, coalesce(json_type(jb) = 'OBJECT'
            AND json_type(jb, '$.coord.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(jb, '$.coord.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(jb, '$.dt') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(jb, '$.timezone') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) AS usable
  FROM r)
SELECT response_id, requested_at, req_lat, req_lon, status, error,
       CASE WHEN body IS NULL THEN 'no_response'
            WHEN status IS NULL OR status <> 200 THEN 'http_error'
            ELSE 'bad_body' END AS reason
FROM k
WHERE body IS NULL OR status IS NULL OR status <> 200 OR NOT usable
"""

DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM sales_order GROUP BY order_id HAVING count(*) >= 2
"""

SHARED_ORDER_IDS_SQL = """
SELECT order_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT order_date) AS BIGINT) AS dates, CAST(count(*) AS BIGINT) AS rows,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM sales_order GROUP BY order_id
HAVING count(DISTINCT customer_id) >= 2 OR count(DISTINCT order_date) >= 2
"""

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (name, username, email, phone, suite, city, zipcode, lat, lon))
            AS BIGINT) AS variants
FROM customer_details GROUP BY id HAVING count(*) >= 2
"""

DUPLICATE_WEATHER_KEYS_SQL = """
SELECT date, lat, lon, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (weather_id, weather_type, description, base, temp, feel_like,
            min_temp, max_temp, pressure, humidity, visibility, wind_speed, wind_deg,
            wind_gust, cloud_all)) AS BIGINT) AS variants
FROM weather_details GROUP BY date, lat, lon HAVING count(*) >= 2
"""

ORPHAN_SALES_SQL = """
SELECT * FROM sales_order s
WHERE NOT EXISTS (SELECT 1 FROM customer_details c WHERE c.id = s.customer_id)
"""

REPEATED_EXTRACT_LINES_SQL = """
SELECT file_name, landed_at, order_id, customer_id, product_id, quantity, price, order_date,
       CAST(count(*) AS BIGINT) AS copies
FROM sales_extract GROUP BY ALL HAVING count(*) >= 2
"""

COORDINATE_SPELLING_VARIANTS_SQL = """
WITH r AS (
  SELECT address.geo.lat AS lt, address.geo.lng AS lg,
         TRY_CAST(trim(address.geo.lat, E' \\t\\n\\r') AS DECIMAL(18,4)) AS lat,
         TRY_CAST(trim(address.geo.lng, E' \\t\\n\\r') AS DECIMAL(18,4)) AS lon
  FROM customer_feed)
SELECT lat, lon, CAST(count(DISTINCT (lt, lg)) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS records
FROM r WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY lat, lon HAVING count(DISTINCT (lt, lg)) >= 2
"""

LATE_SALES_LINES_SQL = """
SELECT file_name, landed_at, order_id, order_date,
       CAST(CAST(timezone('UTC', landed_at) AS DATE) - CAST(order_date AS DATE) AS INTEGER)
         AS days_late
FROM sales_extract
WHERE order_date IS NOT NULL
  AND CAST(timezone('UTC', landed_at) AS DATE) - CAST(order_date AS DATE) >= 3
"""

RESTATED_ORDERS_SQL = """
WITH o AS (SELECT order_id, count(*) AS old_rows FROM sales_order
           WHERE order_id IS NOT NULL GROUP BY order_id),
n AS (SELECT order_id, count(*) AS new_rows, count(DISTINCT (file_name, landed_at)) AS files
      FROM sales_extract WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, CAST(old_rows AS BIGINT) AS old_rows, CAST(new_rows AS BIGINT) AS new_rows,
       CAST(files AS BIGINT) AS files
FROM o JOIN n USING (order_id)
"""

SPLIT_ORDERS_SQL = """
SELECT order_id, CAST(count(DISTINCT (file_name, landed_at)) AS BIGINT) AS files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM sales_extract WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT (file_name, landed_at)) >= 2
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {n}" for n in TABLE_NAMES)

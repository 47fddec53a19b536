"""Sales and weather by place and day: the tables that demand models learn from.

A *place* is a distinct ``(lat, lon)`` of the customers.  A sale belongs to a
place if its customer has a record there, and counts once per place however
many records match.  All sums are made in two steps, first by a finer key, so
that a place with a large share of all customers or observations is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions.measures import QTY_TYPE, REV_TYPE
from storecast.functions.time import calendar_day
from storecast.operators.shape import deal_rows
from storecast.sources import tables

PLACE = ["lat", "lon"]
PLACE_DAY = [*PLACE, "day"]
MEANS = ["temp", "humidity", "wind_speed"]


def place_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Each sale with its ``lat``, ``lon`` and ``day``, once per place of its customer; sales without a date are left out."""
    homes = customers.where("lat is not null and lon is not null").select("id", *PLACE).distinct()
    dated = sales.where("order_date is not null").withColumn("day", calendar_day("order_date"))
    return dated.join(homes, dated["customer_id"] == homes["id"]).drop("id")


def place_day_weather(weather: DataFrame) -> DataFrame:
    """Observations by place and day: their number, mean values and most frequent condition (ties: the first by text)."""
    by_type = weather.groupBy(*PLACE, calendar_day("date").alias("day"), "weather_type").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"sum_{c}") for c in MEANS], *[F.count(c).alias(f"n_{c}") for c in MEANS])
    most = F.min(F.when(F.col("weather_type").isNotNull(), F.struct(-F.col("n"), "weather_type")))
    return by_type.groupBy(*PLACE_DAY).agg(
        F.sum("n").alias("observations"),
        *[F.try_divide(F.sum(f"sum_{c}").cast("double"), F.sum(f"n_{c}").cast("double")).alias(c) for c in MEANS],
        most["weather_type"].alias("weather_type"))


def demand_panel(sales: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """One row for every place and day, with its orders and its weather, if any.

    Days are all dates with a sale or an observation anywhere.  There are at
    most as many as the calendar has, so the list of them goes to every task.
    """
    places = customers.where("lat is not null and lon is not null").select(*PLACE).distinct()
    days = (sales.select(calendar_day("order_date").alias("day")).unionByName(weather.select(calendar_day("date").alias("day")))
            .agg(F.collect_set("day")).scalar())
    sold = (place_sales(sales, customers).groupBy(*PLACE_DAY)
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("quantity").alias("qty"), F.sum("price").alias("rev")))
    return (places.withColumn("day", F.explode(days)).join(sold, PLACE_DAY, "left").join(place_day_weather(weather), PLACE_DAY, "left")
            .select(*PLACE_DAY, F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("qty", F.lit(0)).cast(QTY_TYPE).alias("qty"), F.coalesce("rev", F.lit(0)).cast(REV_TYPE).alias("rev"),
                    F.coalesce("observations", F.lit(0)).cast("long").alias("observations"), *MEANS, "weather_type"))


def estimate_order_weather(sales: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """The temperature at each place on each day with orders, from the observed days around it.

    A day without an observation lies on the straight line between the last
    observed day before it and the next one after it, or takes the one of the
    two that exists.
    """
    asked = place_sales(sales, customers).select(*PLACE_DAY).distinct()
    observed = place_day_weather(weather.where("temp is not null")).select(*PLACE_DAY, F.struct("day", "temp").alias("seen"))
    days = asked.withColumn("asked", F.lit(True)).join(observed, PLACE_DAY, "full")
    in_order = Window.partitionBy(*PLACE).orderBy("day")
    before = F.last("seen", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first("seen", ignorenulls=True).over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    gap, passed = F.date_diff("after.day", "before.day"), F.date_diff("day", "before.day")
    line = F.col("before.temp") + (F.col("after.temp") - F.col("before.temp")) * passed / gap
    return (days.withColumns({"before": before, "after": after}).where("asked")
            .select(*PLACE_DAY, F.col("before.day").alias("prev_day"), F.col("after.day").alias("next_day"),
                    F.when(gap > 0, line).otherwise(F.coalesce("before.temp", "after.temp")).alias("temp")))


def product_weather_uplift(sales: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Orders of each product by weather, against those to expect if the weather made no difference.

    Expected orders follow each place's own share of days with that weather,
    so that a product sold where it often rains doesn't seem to sell by rain.
    """
    days = place_day_weather(weather).where("weather_type is not null").select(*PLACE_DAY, "weather_type")
    per_type = days.groupBy(*PLACE, "weather_type").agg(F.count(F.lit(1)).alias("n"))
    shares = (per_type.join(per_type.groupBy(*PLACE).agg(F.sum("n").alias("days")), PLACE)
              .select(*PLACE, "weather_type", (F.col("n") / F.col("days")).alias("share")))
    placed = place_sales(sales, customers).where("product_id is not null").select(*PLACE_DAY, "product_id", "order_id")
    sold = (deal_rows(placed, [*PLACE_DAY, "product_id"], sales.count()).groupBy(*PLACE_DAY, "product_id")
            .agg(F.count_distinct("order_id").alias("orders")).join(days, PLACE_DAY))
    expected = (sold.groupBy(*PLACE, "product_id").agg(F.sum("orders").alias("orders")).join(shares, PLACE)
                .groupBy("product_id", "weather_type").agg(F.sum(F.col("orders") * F.col("share")).alias("expected")))
    actual = sold.groupBy("product_id", "weather_type").agg(F.sum("orders").alias("orders"))
    return (expected.where("expected > 0").join(actual, ["product_id", "weather_type"], "left")
            .select("product_id", "weather_type", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "expected")
            .withColumn("uplift", F.col("orders") / F.col("expected")))


def _run(plan, spark: SparkSession, root: str) -> DataFrame:
    return plan(tables.sales_order(spark, root), tables.customer_details(spark, root), tables.weather_details(spark, root))


def run_demand_panel(spark: SparkSession, root: str) -> DataFrame:
    return _run(demand_panel, spark, root)


def run_estimate_order_weather(spark: SparkSession, root: str) -> DataFrame:
    return _run(estimate_order_weather, spark, root)


def run_product_weather_uplift(spark: SparkSession, root: str) -> DataFrame:
    return _run(product_weather_uplift, spark, root)


# --------------------------------------------------------------------------
# The same results in DuckDB SQL.

_PLACE_DAYS_SQL = """
home AS (SELECT DISTINCT id, lat, lon FROM customer_details WHERE lat IS NOT NULL AND lon IS NOT NULL),
sold AS (SELECT home.lat, home.lon, CAST(order_date AS DATE) AS day, s.* FROM sales_order s JOIN home ON home.id = s.customer_id
         WHERE order_date IS NOT NULL),
seen AS (SELECT *, CAST(date AS DATE) AS day FROM weather_details),
kinds AS (SELECT lat, lon, day, weather_type,
                 row_number() OVER (PARTITION BY lat, lon, day ORDER BY count(*) DESC, weather_type) AS place
          FROM seen WHERE weather_type IS NOT NULL GROUP BY lat, lon, day, weather_type),
kind AS (SELECT lat, lon, day, weather_type FROM kinds WHERE place = 1)
"""

DEMAND_PANEL_SQL = f"""
WITH {_PLACE_DAYS_SQL},
days AS (SELECT DISTINCT CAST(order_date AS DATE) AS day FROM sales_order WHERE order_date IS NOT NULL UNION SELECT DISTINCT day FROM seen),
grid AS (SELECT * FROM (SELECT DISTINCT lat, lon FROM home), days),
s AS (SELECT lat, lon, day, count(DISTINCT order_id) AS orders, sum(quantity) AS qty, sum(price) AS rev FROM sold GROUP BY ALL),
w AS (SELECT lat, lon, day, count(*) AS observations, avg(temp) AS temp, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed
      FROM seen GROUP BY ALL)
SELECT lat, lon, day, coalesce(orders, 0) AS orders, CAST(coalesce(qty, 0) AS DECIMAL(28,0)) AS qty,
       CAST(coalesce(rev, 0) AS DECIMAL(22,2)) AS rev, coalesce(observations, 0) AS observations, temp, humidity, wind_speed, weather_type
FROM grid LEFT JOIN s USING (lat, lon, day) LEFT JOIN w USING (lat, lon, day) LEFT JOIN kind USING (lat, lon, day)
"""

ESTIMATE_ORDER_WEATHER_SQL = f"""
WITH {_PLACE_DAYS_SQL},
asked AS (SELECT DISTINCT lat, lon, day FROM sold),
t AS (SELECT lat, lon, day, avg(temp) AS temp FROM seen WHERE temp IS NOT NULL GROUP BY ALL),
p AS (SELECT a.*, t.day AS prev_day, t.temp AS prev_temp FROM asked a ASOF LEFT JOIN t ON a.lat = t.lat AND a.lon = t.lon AND a.day >= t.day),
n AS (SELECT p.*, t.day AS next_day, t.temp AS next_temp FROM p ASOF LEFT JOIN t ON p.lat = t.lat AND p.lon = t.lon AND p.day <= t.day)
SELECT lat, lon, day, prev_day, next_day,
       CASE WHEN next_day > prev_day THEN prev_temp + (next_temp - prev_temp) * (day - prev_day) / (next_day - prev_day)
            ELSE coalesce(prev_temp, next_temp) END AS temp
FROM n
"""

PRODUCT_WEATHER_UPLIFT_SQL = f"""
WITH {_PLACE_DAYS_SQL},
n AS (SELECT lat, lon, weather_type, count(*) AS n FROM kind GROUP BY lat, lon, weather_type),
share AS (SELECT lat, lon, weather_type, n / sum(n) OVER (PARTITION BY lat, lon) AS share FROM n),
o AS (SELECT lat, lon, day, weather_type, product_id, count(DISTINCT order_id) AS orders
      FROM sold JOIN kind USING (lat, lon, day) WHERE product_id IS NOT NULL GROUP BY ALL),
e AS (SELECT product_id, share.weather_type, sum(orders * share) AS expected FROM o JOIN share USING (lat, lon) GROUP BY ALL),
a AS (SELECT product_id, weather_type, sum(orders) AS orders FROM o GROUP BY ALL)
SELECT product_id, weather_type, CAST(coalesce(orders, 0) AS BIGINT) AS orders, expected, coalesce(orders, 0) / expected AS uplift
FROM e LEFT JOIN a USING (product_id, weather_type) WHERE expected > 0
"""

"""Reports that bring sales, customers and weather together.

Sales reach the weather only through the customer's coordinates.  The
location-only join multiplies each sale by every observation at its place,
which grows with every daily load; reports that only count orders therefore
first reduce the weather to its distinct ``(place, band)`` or
``(place, condition)`` values and attach those to the customers, and only
then join the sales, once, by customer.  Distinct order counts are
unchanged, and the join never materialises the multiplied rows.

The date-aware variants take, for each sale, the last observation at the
customer's place on the order's calendar day (ties: lowest temperature, then
lowest condition, NULLs last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions import measures as M
from storecast.functions.time import calendar_day
from storecast.functions.weather import temperature_band
from storecast.operators.spatial import nearest_places
from storecast.operators.joins import (join_customers, join_same_day_weather,
                                       latest_per_day, pick_latest, spread_join)
from storecast.plans._sql import band_sql, measures_sql
from storecast.plans.sales_reports import orders_by_customer_value
from storecast.sources import tables

ENRICHED_CUSTOMER_COLUMNS = ["name", "username", "email", "city", "zipcode", "lat", "lon"]
ENRICHED_WEATHER_COLUMNS = ["weather_type", "description", "base", "temp", "pressure",
                            "humidity", "visibility", "wind_speed", "wind_gust", "wind_deg",
                            "cloud_all"]


def _places(weather: DataFrame) -> DataFrame:
    return weather.select("lat", "lon").distinct()


def _join_place(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on equal decimal coordinates, keeping the left side's lat and lon."""
    r = right.withColumnsRenamed({"lat": "_wlat", "lon": "_wlon"})
    cond = (left["lat"] == r["_wlat"]) & (left["lon"] == r["_wlon"])
    return left.join(r, cond, how).drop("_wlat", "_wlon")


# --------------------------------------------------------------------------
# Location-only joins


def enriched_sales(sales: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Every sale with its customer and every observation at the customer's place.

    A sale repeats for each matching customer row and each observation there;
    without a match it keeps one row with NULLs.  ``temp_agg`` bands ``temp``.
    The output grows as sales times observations per place, so only
    consumers that need the rows themselves should use it; the order-count
    reports below reduce both sides first.
    """
    with_customer = join_customers(sales, customers, "left", ENRICHED_CUSTOMER_COLUMNS)
    # The band is computed once per observation, not once per output row.
    obs = weather.select("lat", "lon", *ENRICHED_WEATHER_COLUMNS,
                         temperature_band("temp").alias("temp_agg"))
    # A busy place joins every one of its sales to every one of its
    # observations; spreading each place over buckets of observations keeps
    # that product from landing in a single task.
    joined = spread_join(with_customer, obs, ["lat", "lon"], "left")
    return joined.select(
        "order_id", "customer_id", "product_id", "quantity", "price", "order_date",
        *ENRICHED_CUSTOMER_COLUMNS, *ENRICHED_WEATHER_COLUMNS, "temp_agg")


def _orders_by_place_value(sales: DataFrame, customers: DataFrame, values: DataFrame, col: str) -> DataFrame:
    """Distinct orders per value of ``col`` observed at the customer's place, at any time.

    ``values`` holds distinct ``(lat, lon, col)``.  They are first attached
    to the customers (one row per customer id and value; a customer without
    coordinates or observations gets NULL).
    """
    places = customers.select("id", "lat", "lon").distinct()
    return orders_by_customer_value(sales, _join_place(places, values, "left").select("id", col).distinct(), col)


def orders_by_temperature(sales: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Distinct orders per temperature band observed at the customer's place, at any time."""
    bands = weather.select("lat", "lon", temperature_band("temp").alias("temp_agg")).distinct()
    return _orders_by_place_value(sales, customers, bands, "temp_agg")


def orders_by_weather(sales: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Distinct orders per weather condition observed at the customer's place, at any time."""
    kinds = weather.select("lat", "lon", "weather_type").distinct()
    return _orders_by_place_value(sales, customers, kinds, "weather_type")


# --------------------------------------------------------------------------
# Same-day joins


def sales_with_same_day_weather(sales: DataFrame, customers: DataFrame,
                                weather: DataFrame) -> DataFrame:
    """Each sale and customer match with the last observation of the order's day."""
    with_customer = join_customers(sales, customers, "left", ["city", "lat", "lon"])
    joined = join_same_day_weather(with_customer, weather, ["weather_type", "temp"])
    return joined.select(
        "order_id", "customer_id", "product_id", "quantity", "price", "order_date",
        "city", "lat", "lon", "obs_date", "weather_type", "temp",
        temperature_band("temp").alias("temp_agg"))


def _same_day_lines(sales: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Sales per (customer, order, day), weighted by customer matches, with the day's weather.

    One row per distinct ``(customer_id, order_id, day, lat, lon)`` with the
    summed quantity and price times the number of customer rows at that place.
    """
    lines = (sales.withColumn("_day", calendar_day("order_date"))
             .groupBy("customer_id", "order_id", "_day")
             .agg(F.sum("quantity").alias("_qty"), F.sum("price").alias("_rev")))
    places = customers.groupBy("id", "lat", "lon").agg(F.count(F.lit(1)).alias("_matches"))
    joined = lines.join(places, lines["customer_id"] == places["id"], "left")
    daily = latest_per_day(weather, ["weather_type", "temp"])
    d = daily.withColumnsRenamed({"lat": "_wlat", "lon": "_wlon", "day": "_wday"})
    cond = ((joined["lat"] == d["_wlat"]) & (joined["lon"] == d["_wlon"])
            & (joined["_day"] == d["_wday"]))
    return (joined.join(d, cond, "left")
            .withColumn("_weight", F.coalesce(F.col("_matches"), F.lit(1))))


def orders_by_temperature_same_day(sales: DataFrame, customers: DataFrame,
                                   weather: DataFrame) -> DataFrame:
    """Distinct orders per band of the customer's weather on the order's day."""
    rows = _same_day_lines(sales, customers, weather)
    return rows.groupBy(temperature_band("temp").alias("temp_agg")).agg(M.orders())


def orders_by_weather_same_day(sales: DataFrame, customers: DataFrame,
                               weather: DataFrame) -> DataFrame:
    """Distinct orders per condition of the customer's weather on the order's day."""
    rows = _same_day_lines(sales, customers, weather)
    return rows.groupBy("weather_type").agg(M.orders())


def revenue_by_weather_same_day(sales: DataFrame, customers: DataFrame,
                                weather: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per condition on the order's day.

    Each sale counts once per customer match, never once per observation,
    so revenue over all conditions equals that of the customer join.
    """
    rows = _same_day_lines(sales, customers, weather)
    return rows.groupBy("weather_type").agg(
        M.orders(),
        F.sum(F.col("_qty") * F.col("_weight")).cast(M.QTY_TYPE).alias("qty"),
        F.sum(F.col("_rev") * F.col("_weight")).cast(M.REV_TYPE).alias("rev"))


def revenue_by_temperature_same_day(sales: DataFrame, customers: DataFrame,
                                   weather: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per temperature band of the order's day.

    The band comes from the last observation at the customer's place on the
    order's calendar day; a sale counts once per customer match, and sales
    without a customer, an observation that day or a band fall under NULL.
    """
    rows = _same_day_lines(sales, customers, weather)
    return rows.groupBy(temperature_band("temp").alias("temp_agg")).agg(
        M.orders(),
        F.sum(F.col("_qty") * F.col("_weight")).cast(M.QTY_TYPE).alias("qty"),
        F.sum(F.col("_rev") * F.col("_weight")).cast(M.REV_TYPE).alias("rev"))


def weather_coverage(customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Per local day with observations: customer places observed that day, and their share.

    ``places`` counts distinct customer places (non-NULL coordinates),
    ``observed`` those with at least one observation on the day, and
    ``customers_observed`` the customer rows living at them.  A falling share
    means the weather lookups miss places and the date-aware reports lose
    matches.
    """
    places = (customers.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("_people")))
    total = places.agg(F.count(F.lit(1)).alias("places")).select("places")
    seen = weather.select("lat", "lon", calendar_day("date").alias("day")).distinct()
    covered = (seen.join(places, ["lat", "lon"])
               .groupBy("day")
               .agg(F.count(F.lit(1)).cast("long").alias("observed"),
                    F.sum("_people").cast("long").alias("customers_observed")))
    days = seen.select("day").distinct()
    out = (days.join(covered, "day", "left")
           .select("day", F.coalesce("observed", F.lit(0)).cast("long").alias("observed"),
                   F.coalesce("customers_observed", F.lit(0)).cast("long")
                   .alias("customers_observed")))
    n = total.select(F.col("places").cast("long")).scalar()
    return out.select("day", n.alias("places"), "observed", "customers_observed",
                      F.try_divide(F.col("observed").cast("double"), n.cast("double"))
                      .alias("share"))


def weather_observation_gaps(weather: DataFrame) -> DataFrame:
    """Days without any observation at a place, between its first and last observed day.

    Each place's own span of local days is expanded (one row per day of that
    place's span, never a product of all places and all days) and the
    observed days are removed; what is left are the days to fetch again.
    """
    days = weather.select("lat", "lon", calendar_day("date").alias("day"))
    spans = days.groupBy("lat", "lon").agg(F.min("day").alias("_first"),
                                          F.max("day").alias("_last"))
    expected = spans.select("lat", "lon", F.explode(F.sequence("_first", "_last")).alias("day"))
    return expected.join(days.distinct(), ["lat", "lon", "day"], "left_anti")


# --------------------------------------------------------------------------
# Weather on its own


def temperature_bands(weather: DataFrame) -> DataFrame:
    """Observations and distinct places per temperature band."""
    return (weather.groupBy(temperature_band("temp").alias("temp_agg"))
            .agg(F.count(F.lit(1)).cast("long").alias("observations"),
                 F.count_distinct("lat", "lon").cast("long").alias("locations")))


def latest_weather_per_location(weather: DataFrame) -> DataFrame:
    """The most recent observation at each place, with the place's row count."""
    latest = pick_latest(weather, ["lat", "lon"], ["weather_type", "temp"])
    counts = weather.groupBy("lat", "lon").agg(F.count(F.lit(1)).cast("long").alias("observations"))
    return latest.join(counts, ["lat", "lon"]).select(
        "lat", "lon", "obs_date", "weather_type", "temp", "observations")


def daily_weather_summary(weather: DataFrame) -> DataFrame:
    """Observations and lowest, highest and mean temperature per place and local day."""
    return (weather.groupBy("lat", "lon", calendar_day("date").alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("observations"),
                 F.min("temp").alias("min_temp"),
                 F.max("temp").alias("max_temp"),
                 F.avg(F.col("temp").cast("double")).alias("avg_temp")))


def customers_with_current_weather(customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Each customer row with the latest observation at its place."""
    latest = pick_latest(weather, ["lat", "lon"], ["weather_type", "temp"])
    joined = _join_place(customers.select("id", "name", "city", "lat", "lon"), latest, "left")
    return joined.select("id", "name", "city", "lat", "lon", "obs_date", "weather_type", "temp")


def weather_type_distribution(weather: DataFrame) -> DataFrame:
    """Share of each condition among a place's observations."""
    counts = (weather.groupBy("lat", "lon", "weather_type")
              .agg(F.count(F.lit(1)).cast("long").alias("observations")))
    place = Window.partitionBy("lat", "lon")
    total = F.sum("observations").over(place)
    return counts.withColumn("share", F.col("observations").cast("double") / total)


def customers_without_weather(customers: DataFrame, weather: DataFrame) -> DataFrame:
    """Customer rows whose place has no observation (NULL coordinates included)."""
    return _join_place(customers.select("id", "city", "lat", "lon"), _places(weather), "left_anti")


def temperature_order_correlation(sales: DataFrame, customers: DataFrame,
                                  weather: DataFrame) -> DataFrame:
    """Per observed place, Pearson correlation of daily mean temperature and daily orders.

    Days are those with a non-NULL temperature at the place; a day without
    orders counts 0.  NULL below three days or with a constant series; a place
    that never has a temperature has 0 days.
    """
    temps = (weather.groupBy("lat", "lon", calendar_day("date").alias("day"))
             .agg(F.avg(F.col("temp").cast("double")).alias("x")))
    orders = (sales.where(F.col("order_date").isNotNull())
              .select("customer_id", "order_id", calendar_day("order_date").alias("day"))
              .distinct())
    places = customers.select("id", "lat", "lon").distinct()
    daily_orders = (orders.join(places, orders["customer_id"] == places["id"])
                    .groupBy("lat", "lon", "day")
                    .agg(F.count_distinct("order_id").alias("_orders")))
    joined = temps.join(daily_orders, ["lat", "lon", "day"], "left").withColumn(
        "y", F.when(F.col("x").isNotNull(), F.coalesce(F.col("_orders"), F.lit(0)).cast("double")))
    stats = joined.groupBy("lat", "lon").agg(
        F.count("x").cast("long").alias("days"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
        F.covar_pop("x", "y").alias("_xy"))
    usable = (F.col("days") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.try_divide(F.col("_xy"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return stats.select("lat", "lon", "days", F.when(usable, r).alias("r"))


def nearest_weather_location(customers: DataFrame, weather: DataFrame) -> DataFrame:
    """For each customer place, the nearest observed place by great-circle distance."""
    located = customers.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return nearest_places(located, _places(weather))


# --------------------------------------------------------------------------
# Runners over a table folder


def _t(spark: SparkSession, root: str):
    return (tables.sales_order(spark, root), tables.customer_details(spark, root),
            tables.weather_details(spark, root))


def run_enriched_sales(spark: SparkSession, root: str) -> DataFrame:
    return enriched_sales(*_t(spark, root))


def run_orders_by_temperature(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_temperature(*_t(spark, root))


def run_orders_by_weather(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_weather(*_t(spark, root))


def run_sales_with_same_day_weather(spark: SparkSession, root: str) -> DataFrame:
    return sales_with_same_day_weather(*_t(spark, root))


def run_orders_by_temperature_same_day(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_temperature_same_day(*_t(spark, root))


def run_orders_by_weather_same_day(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_weather_same_day(*_t(spark, root))


def run_revenue_by_weather_same_day(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_weather_same_day(*_t(spark, root))


def run_revenue_by_temperature_same_day(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_temperature_same_day(*_t(spark, root))


def run_weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    return weather_coverage(tables.customer_details(spark, root),
                            tables.weather_details(spark, root))


def run_weather_observation_gaps(spark: SparkSession, root: str) -> DataFrame:
    return weather_observation_gaps(tables.weather_details(spark, root))


def run_temperature_bands(spark: SparkSession, root: str) -> DataFrame:
    return temperature_bands(tables.weather_details(spark, root))


def run_latest_weather_per_location(spark: SparkSession, root: str) -> DataFrame:
    return latest_weather_per_location(tables.weather_details(spark, root))


def run_daily_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_weather_summary(tables.weather_details(spark, root))


def run_customers_with_current_weather(spark: SparkSession, root: str) -> DataFrame:
    return customers_with_current_weather(tables.customer_details(spark, root),
                                          tables.weather_details(spark, root))


def run_weather_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    return weather_type_distribution(tables.weather_details(spark, root))


def run_customers_without_weather(spark: SparkSession, root: str) -> DataFrame:
    return customers_without_weather(tables.customer_details(spark, root),
                                     tables.weather_details(spark, root))


def run_nearest_weather_location(spark: SparkSession, root: str) -> DataFrame:
    return nearest_weather_location(tables.customer_details(spark, root),
                                    tables.weather_details(spark, root))


def run_temperature_order_correlation(spark: SparkSession, root: str) -> DataFrame:
    return temperature_order_correlation(*_t(spark, root))


# --------------------------------------------------------------------------
# The same results in DuckDB SQL.

ENRICHED_SALES_SQL = f"""
SELECT s.order_id, s.customer_id, s.product_id, s.quantity, s.price, s.order_date,
       c.name, c.username, c.email, c.city, c.zipcode, c.lat, c.lon,
       w.weather_type, w.description, w.base, w.temp, w.pressure, w.humidity, w.visibility,
       w.wind_speed, w.wind_gust, w.wind_deg, w.cloud_all, {band_sql('w.temp')} AS temp_agg
FROM sales_order s
LEFT JOIN customer_details c ON c.id = s.customer_id
LEFT JOIN weather_details w ON w.lat = c.lat AND w.lon = c.lon
"""

ORDERS_BY_TEMPERATURE_SQL = f"""
SELECT {band_sql('w.temp')} AS temp_agg, CAST(count(DISTINCT s.order_id) AS BIGINT) AS orders
FROM sales_order s
LEFT JOIN customer_details c ON c.id = s.customer_id
LEFT JOIN weather_details w ON w.lat = c.lat AND w.lon = c.lon
GROUP BY 1
"""

ORDERS_BY_WEATHER_SQL = """
SELECT w.weather_type, CAST(count(DISTINCT s.order_id) AS BIGINT) AS orders
FROM sales_order s
LEFT JOIN customer_details c ON c.id = s.customer_id
LEFT JOIN weather_details w ON w.lat = c.lat AND w.lon = c.lon
GROUP BY 1
"""

# The last observation per place and day, ties to the lowest temp and type.
_DAILY_LATEST_SQL = """
daily AS (
  SELECT lat, lon, day, date AS obs_date, weather_type, temp FROM (
    SELECT lat, lon, CAST(date AS DATE) AS day, date, weather_type, temp,
           row_number() OVER (PARTITION BY lat, lon, CAST(date AS DATE)
             ORDER BY date DESC, temp ASC NULLS LAST, weather_type ASC NULLS LAST) AS rn
    FROM weather_details) t WHERE rn = 1)
"""

_SAME_DAY_ROWS_SQL = f"""
WITH {_DAILY_LATEST_SQL},
rows AS (
  SELECT s.*, c.city, c.lat, c.lon, d.obs_date, d.weather_type, d.temp
  FROM sales_order s
  LEFT JOIN customer_details c ON c.id = s.customer_id
  LEFT JOIN daily d ON d.lat = c.lat AND d.lon = c.lon AND d.day = CAST(s.order_date AS DATE))
"""

SALES_WITH_SAME_DAY_WEATHER_SQL = f"""
{_SAME_DAY_ROWS_SQL}
SELECT order_id, customer_id, product_id, quantity, price, order_date, city, lat, lon,
       obs_date, weather_type, temp, {band_sql('temp')} AS temp_agg
FROM rows
"""

ORDERS_BY_TEMPERATURE_SAME_DAY_SQL = f"""
{_SAME_DAY_ROWS_SQL}
SELECT {band_sql('temp')} AS temp_agg, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM rows GROUP BY 1
"""

ORDERS_BY_WEATHER_SAME_DAY_SQL = f"""
{_SAME_DAY_ROWS_SQL}
SELECT weather_type, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM rows GROUP BY 1
"""

REVENUE_BY_WEATHER_SAME_DAY_SQL = f"""
{_SAME_DAY_ROWS_SQL}
SELECT weather_type, {measures_sql()} FROM rows GROUP BY 1
"""

REVENUE_BY_TEMPERATURE_SAME_DAY_SQL = f"""
{_SAME_DAY_ROWS_SQL}
SELECT {band_sql('temp')} AS temp_agg, {measures_sql()} FROM rows GROUP BY 1
"""

WEATHER_COVERAGE_SQL = """
WITH p AS (SELECT lat, lon, count(*) AS people FROM customer_details
           WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY lat, lon),
s AS (SELECT DISTINCT lat, lon, CAST(date AS DATE) AS day FROM weather_details),
c AS (SELECT s.day, count(*) AS observed, sum(p.people) AS customers_observed
      FROM s JOIN p USING (lat, lon) GROUP BY s.day)
SELECT d.day, CAST((SELECT count(*) FROM p) AS BIGINT) AS places,
       CAST(coalesce(c.observed, 0) AS BIGINT) AS observed,
       CAST(coalesce(c.customers_observed, 0) AS BIGINT) AS customers_observed,
       CAST(coalesce(c.observed, 0) AS DOUBLE) / NULLIF((SELECT count(*) FROM p), 0) AS share
FROM (SELECT DISTINCT day FROM s) d LEFT JOIN c USING (day)
"""

WEATHER_OBSERVATION_GAPS_SQL = """
WITH d AS (SELECT DISTINCT lat, lon, CAST(date AS DATE) AS day FROM weather_details),
s AS (SELECT lat, lon, min(day) AS f, max(day) AS l FROM d GROUP BY lat, lon),
e AS (SELECT lat, lon, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT e.lat, e.lon, e.day FROM e
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.lat = e.lat AND d.lon = e.lon AND d.day = e.day)
"""

TEMPERATURE_BANDS_SQL = f"""
SELECT {band_sql('temp')} AS temp_agg, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(DISTINCT (lat, lon)) AS BIGINT) AS locations
FROM weather_details GROUP BY 1
"""

LATEST_WEATHER_PER_LOCATION_SQL = """
SELECT lat, lon, date AS obs_date, weather_type, temp, observations FROM (
  SELECT *, row_number() OVER (PARTITION BY lat, lon
            ORDER BY date DESC, temp ASC NULLS LAST, weather_type ASC NULLS LAST) AS rn,
         CAST(count(*) OVER (PARTITION BY lat, lon) AS BIGINT) AS observations
  FROM weather_details) t
WHERE rn = 1
"""

DAILY_WEATHER_SUMMARY_SQL = """
SELECT lat, lon, CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS observations,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(CAST(temp AS DOUBLE)) AS avg_temp
FROM weather_details GROUP BY 1, 2, 3
"""

CUSTOMERS_WITH_CURRENT_WEATHER_SQL = """
WITH latest AS (
  SELECT lat, lon, date AS obs_date, weather_type, temp FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lon
              ORDER BY date DESC, temp ASC NULLS LAST, weather_type ASC NULLS LAST) AS rn
    FROM weather_details) t WHERE rn = 1)
SELECT c.id, c.name, c.city, c.lat, c.lon, l.obs_date, l.weather_type, l.temp
FROM customer_details c LEFT JOIN latest l ON l.lat = c.lat AND l.lon = c.lon
"""

WEATHER_TYPE_DISTRIBUTION_SQL = """
SELECT lat, lon, weather_type, CAST(count(*) AS BIGINT) AS observations,
       count(*) / sum(count(*)) OVER (PARTITION BY lat, lon) AS share
FROM weather_details GROUP BY 1, 2, 3
"""

CUSTOMERS_WITHOUT_WEATHER_SQL = """
SELECT c.id, c.city, c.lat, c.lon FROM customer_details c
WHERE NOT EXISTS (SELECT 1 FROM weather_details w WHERE w.lat = c.lat AND w.lon = c.lon)
"""

TEMPERATURE_ORDER_CORRELATION_SQL = """
WITH t AS (SELECT lat, lon, CAST(date AS DATE) AS day, avg(CAST(temp AS DOUBLE)) AS x
           FROM weather_details GROUP BY 1, 2, 3),
o AS (SELECT c.lat, c.lon, CAST(s.order_date AS DATE) AS day, count(DISTINCT s.order_id) AS n
      FROM sales_order s JOIN customer_details c ON c.id = s.customer_id
      WHERE s.order_date IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT t.lat, t.lon, t.x, CASE WHEN t.x IS NOT NULL THEN CAST(coalesce(o.n, 0) AS DOUBLE) END AS y
      FROM t LEFT JOIN o ON o.lat = t.lat AND o.lon = t.lon AND o.day = t.day)
SELECT lat, lon, CAST(count(x) AS BIGINT) AS days,
       CASE WHEN count(x) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r
FROM j GROUP BY lat, lon
"""

# A brute-force statement: every customer place against every observed place.
NEAREST_WEATHER_LOCATION_SQL = """
WITH c AS (SELECT DISTINCT lat, lon FROM customer_details
           WHERE lat IS NOT NULL AND lon IS NOT NULL),
w AS (SELECT DISTINCT lat AS w_lat, lon AS w_lon FROM weather_details),
d AS (SELECT c.lat, c.lon, w.w_lat, w.w_lon,
             2 * 6371.0088 * asin(sqrt(least(greatest(
               pow(sin((radians(CAST(w.w_lat AS DOUBLE)) - radians(CAST(c.lat AS DOUBLE))) / 2), 2)
               + cos(radians(CAST(c.lat AS DOUBLE))) * cos(radians(CAST(w.w_lat AS DOUBLE)))
               * pow(sin((radians(CAST(w.w_lon AS DOUBLE)) - radians(CAST(c.lon AS DOUBLE))) / 2), 2),
               0.0), 1.0))) AS distance_km
      FROM c CROSS JOIN w)
SELECT lat, lon, w_lat, w_lon, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, w_lat, w_lon) AS rn
  FROM d) t
WHERE rn = 1
"""

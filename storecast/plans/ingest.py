"""Turning raw API input into table rows, before any validation or upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.sources import payloads, tables


def flatten_customer_feed(feed: DataFrame) -> DataFrame:
    """One flat ten-column customer row per feed record, with its fetch time."""
    return payloads.flatten_customer_records(feed, keep=["fetched_at"])


def parse_weather_responses(responses: DataFrame) -> DataFrame:
    """One typed 18-column observation per successful lookup, keyed by response id."""
    return payloads.parse_weather_responses(responses, keep=["response_id"])


def weather_locations_to_fetch(customers: DataFrame) -> DataFrame:
    """Distinct customer places (decimal equality) and the customer rows at each.

    Each place is looked up once per run; see
    :func:`storecast.sources.lookup.ask_weather` for the lookup itself and
    :func:`storecast.plans.loads.fetch_and_load_weather` for the whole run.
    """
    return (customers.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .groupBy("lat", "lon")
            .agg(F.count(F.lit(1)).cast("long").alias("customers")))


def run_flatten_customer_feed(spark: SparkSession, root: str) -> DataFrame:
    return flatten_customer_feed(tables.customer_feed(spark, root))


def run_parse_weather_responses(spark: SparkSession, root: str) -> DataFrame:
    return parse_weather_responses(tables.weather_responses(spark, root))


def run_weather_locations_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    return weather_locations_to_fetch(tables.customer_details(spark, root))


# --------------------------------------------------------------------------
# The same results in DuckDB SQL.

_COORD_SQL = "TRY_CAST(trim({c}, E' \\t\\n\\r') AS DECIMAL(18,4))"

FLATTEN_CUSTOMER_FEED_SQL = f"""
SELECT fetched_at, id, name, username, email, phone, address.suite AS suite,
       address.city AS city, address.zipcode AS zipcode,
       {_COORD_SQL.format(c='address.geo.lat')} AS lat,
       {_COORD_SQL.format(c='address.geo.lng')} AS lon
FROM customer_feed
"""

_NUM = "('DOUBLE', 'BIGINT', 'UBIGINT')"

PARSED_WEATHER_CTE_SQL = f"""
r AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS jb
  FROM weather_responses),
ok AS (
  SELECT * FROM r
  WHERE status = 200 AND coalesce(json_type(jb) = 'OBJECT'
        AND json_type(jb, '$.coord.lat') IN {_NUM} AND json_type(jb, '$.coord.lon') IN {_NUM}
        AND json_type(jb, '$.dt') IN {_NUM} AND json_type(jb, '$.timezone') IN {_NUM}, false)),
parsed AS (
SELECT response_id, requested_at,
       CAST(json_extract(jb, '$.weather[0].id') AS INTEGER) AS weather_id,
       json_extract_string(jb, '$.weather[0].main') AS weather_type,
       json_extract_string(jb, '$.weather[0].description') AS description,
       json_extract_string(jb, '$.base') AS base,
       CAST(json_extract_string(jb, '$.main.temp') AS DECIMAL(18,2)) AS temp,
       CAST(json_extract_string(jb, '$.main.feels_like') AS DECIMAL(18,2)) AS feel_like,
       CAST(json_extract_string(jb, '$.main.temp_min') AS DECIMAL(18,2)) AS min_temp,
       CAST(json_extract_string(jb, '$.main.temp_max') AS DECIMAL(18,2)) AS max_temp,
       CAST(json_extract_string(jb, '$.main.pressure') AS DECIMAL(18,0)) AS pressure,
       CAST(json_extract_string(jb, '$.main.humidity') AS DECIMAL(18,0)) AS humidity,
       CAST(json_extract_string(jb, '$.visibility') AS DECIMAL(18,0)) AS visibility,
       CAST(json_extract_string(jb, '$.wind.speed') AS DECIMAL(18,2)) AS wind_speed,
       CAST(json_extract_string(jb, '$.wind.deg') AS DECIMAL(18,0)) AS wind_deg,
       CAST(json_extract_string(jb, '$.wind.gust') AS DECIMAL(18,2)) AS wind_gust,
       CAST(json_extract_string(jb, '$.clouds.all') AS DECIMAL(18,0)) AS cloud_all,
       CAST(TIMESTAMP '1970-01-01 00:00:00'
            + to_seconds(CAST(json_extract(jb, '$.dt') AS BIGINT)
                         + CAST(json_extract(jb, '$.timezone') AS BIGINT)) AS TIMESTAMP) AS date,
       CAST(json_extract_string(jb, '$.coord.lat') AS DECIMAL(18,4)) AS lat,
       CAST(json_extract_string(jb, '$.coord.lon') AS DECIMAL(18,4)) AS lon
FROM ok)
"""

WEATHER_COLUMNS_SQL = ("weather_id, weather_type, description, base, temp, feel_like, min_temp, "
                       "max_temp, pressure, humidity, visibility, wind_speed, wind_deg, "
                       "wind_gust, cloud_all, date, lat, lon")

PARSE_WEATHER_RESPONSES_SQL = f"""
WITH {PARSED_WEATHER_CTE_SQL}
SELECT response_id, {WEATHER_COLUMNS_SQL} FROM parsed
"""

WEATHER_LOCATIONS_TO_FETCH_SQL = """
SELECT lat, lon, CAST(count(*) AS BIGINT) AS customers
FROM customer_details WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY lat, lon
"""

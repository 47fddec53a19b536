"""Table and payload schemas, and the column rules of the target tables.

The three target tables form a snowflake: ``sales_order.customer_id`` points
at ``customer_details.id`` and each customer's ``(lat, lon)`` points at the
observations in ``weather_details``.  Coordinates are ``decimal(18,4)`` so
that ``12.5`` and ``12.5000`` are one place in every join and distinct.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType

SALES_ORDER = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", DEC(18, 0)),
    T.StructField("price", DEC(12, 2)),
    T.StructField("order_date", T.TimestampNTZType()),
])
SALES_COLUMNS = [f.name for f in SALES_ORDER.fields]

SALES_EXTRACT = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    *SALES_ORDER.fields,
])

CUSTOMER_DETAILS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("suite", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("lat", DEC(18, 4)),
    T.StructField("lon", DEC(18, 4)),
])
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_DETAILS.fields]

GEO = T.StructType([
    T.StructField("lat", T.StringType()),
    T.StructField("lng", T.StringType()),
])
ADDRESS = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("suite", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("geo", GEO),
])
CUSTOMER_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", ADDRESS),
    T.StructField("website", T.StringType()),
])
CUSTOMER_FEED = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    *CUSTOMER_RECORD.fields,
])

WEATHER_DETAILS = T.StructType([
    T.StructField("weather_id", T.IntegerType()),
    T.StructField("weather_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("base", T.StringType()),
    T.StructField("temp", DEC(18, 2)),
    T.StructField("feel_like", DEC(18, 2)),
    T.StructField("min_temp", DEC(18, 2)),
    T.StructField("max_temp", DEC(18, 2)),
    T.StructField("pressure", DEC(18, 0)),
    T.StructField("humidity", DEC(18, 0)),
    T.StructField("visibility", DEC(18, 0)),
    T.StructField("wind_speed", DEC(18, 2)),
    T.StructField("wind_deg", DEC(18, 0)),
    T.StructField("wind_gust", DEC(18, 2)),
    T.StructField("cloud_all", DEC(18, 0)),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("lat", DEC(18, 4)),
    T.StructField("lon", DEC(18, 4)),
])
WEATHER_COLUMNS = [f.name for f in WEATHER_DETAILS.fields]

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("req_lat", T.StringType()),
    T.StructField("req_lon", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

# The weather lookup body, as far as the load reads it.  Numbers are parsed
# as doubles and rounded half up to each column's scale afterwards; the
# condition list keeps only the three fields the table stores.
WEATHER_BODY = T.StructType([
    T.StructField("coord", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("id", T.DoubleType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
    ]))),
    T.StructField("base", T.StringType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ])),
    T.StructField("visibility", T.DoubleType()),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.DoubleType()),
        T.StructField("deg", T.DoubleType()),
        T.StructField("gust", T.DoubleType()),
    ])),
    T.StructField("clouds", T.StructType([
        T.StructField("all", T.DoubleType()),
    ])),
    T.StructField("dt", T.DoubleType()),
    T.StructField("timezone", T.DoubleType()),
])

# Column rules of the target tables: columns that must not be NULL, and the
# longest text each text column may hold, in characters.
SALES_NOT_NULL = ["order_id"]
SALES_MAX_LENGTH = {"product_id": 100}

CUSTOMER_NOT_NULL = ["id"]
CUSTOMER_MAX_LENGTH = {
    "name": 255, "username": 255, "email": 255, "phone": 255,
    "suite": 100, "city": 100, "zipcode": 100,
}

WEATHER_NOT_NULL = ["date", "lat", "lon"]
WEATHER_MAX_LENGTH = {"weather_type": 55, "description": 255, "base": 100}

# Upsert keys of the target tables.
SALES_KEY = ["order_id"]
CUSTOMER_KEY = ["id"]
WEATHER_KEY = ["date", "lat", "lon"]

# Sort order each target table is written in, for data skipping.  The second
# sales column spreads a busy date over several tasks.
SALES_SORT = ["order_date", "order_id"]
CUSTOMER_SORT = ["id"]
WEATHER_SORT = ["date"]

"""Parsing API payloads into the table layouts.

Weather lookups are stored as received (status, error, raw body), and the
bodies are parsed in the JVM with a fixed schema, never re-fetched.  Customer
API records arrive as nested structs and are flattened to the ten customer
columns.  Both stay built-in expressions, so they run inside whole-stage code
generation with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast import schemas
from storecast.functions.text import parse_coordinate
from storecast.functions.weather import local_time

# Why a lookup failed.
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"


def parse_weather_body(body: Column) -> Column:
    """The body as a struct of :data:`schemas.WEATHER_BODY`; NULL fields where absent.

    Text such as ``"NaN"`` isn't a number.
    """
    return F.from_json(body, schemas.WEATHER_BODY, {"allowNonNumericNumbers": "false"})


def _is_json_object(body: Column) -> Column:
    # json_object_keys is NULL for anything but a complete JSON object, which
    # catches truncated bodies that a lenient parse would half-read.  In an
    # array of its own, text after the object makes a second element or none.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))


def with_lookup_outcome(responses: DataFrame) -> DataFrame:
    """Add ``_p`` (the parsed body) and ``reason`` (NULL for a successful lookup).

    A lookup succeeds when its status is 200 and its body is a JSON object
    with numeric ``coord.lat``, ``coord.lon``, ``dt`` and ``timezone``.  Numbers
    that don't fit the table's columns still succeed; they become NULL.
    """
    p = F.col("_p")
    usable = (_is_json_object(F.col("body"))
              & p["coord"]["lat"].isNotNull() & p["coord"]["lon"].isNotNull()
              & p["dt"].isNotNull() & p["timezone"].isNotNull())
    reason = (F.when(F.col("body").isNull(), F.lit(NO_RESPONSE))
              .when(F.col("status").isNull() | (F.col("status") != 200), F.lit(HTTP_ERROR))
              .when(~F.coalesce(usable, F.lit(False)), F.lit(BAD_BODY)))
    return (responses.withColumn("_p", parse_weather_body(F.col("body")))
            .withColumn("reason", reason))


def weather_rows(parsed: Column) -> list[Column]:
    """The 18 weather columns from a parsed body, rounded half up to each scale."""
    p = parsed
    first = F.get(p["weather"], 0)

    def dec(c: Column, scale_type: str) -> Column:
        # A value that does not fit the column becomes NULL instead of
        # failing the whole load.
        return c.try_cast(scale_type)

    return [
        F.round(first["id"]).try_cast(T.IntegerType()).alias("weather_id"),
        first["main"].alias("weather_type"),
        first["description"].alias("description"),
        p["base"].alias("base"),
        dec(p["main"]["temp"], "decimal(18,2)").alias("temp"),
        dec(p["main"]["feels_like"], "decimal(18,2)").alias("feel_like"),
        dec(p["main"]["temp_min"], "decimal(18,2)").alias("min_temp"),
        dec(p["main"]["temp_max"], "decimal(18,2)").alias("max_temp"),
        dec(p["main"]["pressure"], "decimal(18,0)").alias("pressure"),
        dec(p["main"]["humidity"], "decimal(18,0)").alias("humidity"),
        dec(p["visibility"], "decimal(18,0)").alias("visibility"),
        dec(p["wind"]["speed"], "decimal(18,2)").alias("wind_speed"),
        dec(p["wind"]["deg"], "decimal(18,0)").alias("wind_deg"),
        dec(p["wind"]["gust"], "decimal(18,2)").alias("wind_gust"),
        dec(p["clouds"]["all"], "decimal(18,0)").alias("cloud_all"),
        local_time(p["dt"], p["timezone"]).alias("date"),
        dec(p["coord"]["lat"], "decimal(18,4)").alias("lat"),
        dec(p["coord"]["lon"], "decimal(18,4)").alias("lon"),
    ]


def parse_weather_responses(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed weather row per successful lookup, keyed by the ``keep`` columns."""
    keep = ["response_id"] if keep is None else keep
    outcome = with_lookup_outcome(responses)
    return (outcome.where(F.col("reason").isNull())
            .select(*keep, *weather_rows(F.col("_p"))))


def failed_lookups(responses: DataFrame) -> DataFrame:
    """Every failed lookup with its reason, so the place can be retried."""
    outcome = with_lookup_outcome(responses)
    return (outcome.where(F.col("reason").isNotNull())
            .select("response_id", "requested_at", "req_lat", "req_lon", "status", "error",
                    "reason"))


def flatten_customer_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nested customer records as flat customer rows (street and website dropped).

    Coordinates are text in the feed; they become ``decimal(18,4)`` with
    white space ignored and unreadable text as NULL.  Other text is kept
    exactly as received.
    """
    keep = keep or []
    a = F.col("address")
    return records.select(
        *keep,
        F.col("id").cast("long").alias("id"), "name", "username", "email", "phone",
        a["suite"].alias("suite"), a["city"].alias("city"), a["zipcode"].alias("zipcode"),
        parse_coordinate(a["geo"]["lat"]).alias("lat"),
        parse_coordinate(a["geo"]["lng"]).alias("lon"))

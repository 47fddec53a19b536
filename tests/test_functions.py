"""Column helpers: lookback cutoff, calendar keys, coordinates and time formatting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from storecast.functions.geo import haversine_km
from storecast.functions.text import email_key, parse_coordinate
from storecast.functions.time import lookback_cutoff, month_start, utc_date
from storecast.functions.weather import format_time, local_time


def test_lookback_cutoff_defaults_and_zone(spark):
    row = spark.range(1).select(
        lookback_cutoff().alias("default"),
        lookback_cutoff(dt.datetime(2024, 3, 10, 12, 0, tzinfo=dt.timezone.utc), 1,
                        "America/New_York").alias("dst")).first()
    assert row["default"] == dt.datetime(2023, 11, 2, 0, 0, 0)
    # 12:00 UTC on the day clocks move forward is 08:00 in New York.
    assert row["dst"] == dt.datetime(2024, 3, 9, 8, 0, 0)


def test_calendar_keys_are_zone_free(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 1, 31, 23, 30), dt.datetime(2024, 1, 31, 23, 30,
                                                            tzinfo=dt.timezone.utc))],
            "t timestamp_ntz, i timestamp")
        row = df.select(month_start("t").alias("m"), utc_date(F.col("i")).alias("d"),
                        format_time(F.col("t")).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["m"] == dt.date(2024, 1, 1)
    assert row["d"] == dt.date(2024, 1, 31)
    assert row["s"] == "2024-01-31 23:30:00"


def test_local_time_and_coordinates(spark):
    df = spark.createDataFrame([(1710034200.0, -18000.0, " 12.34565 ", "ab@X.org ")],
                               "dt double, tz double, c string, e string")
    row = df.select(local_time(F.col("dt"), F.col("tz")).alias("t"),
                    parse_coordinate(F.col("c")).alias("c"), email_key(F.col("e")).alias("e")
                    ).first()
    assert row["t"] == dt.datetime(2024, 3, 9, 20, 30, 0)
    assert row["c"] == D("12.3457") and row["e"] == "ab@x.org"


def test_haversine_of_a_quarter_meridian(spark):
    df = spark.createDataFrame([(0.0, 0.0, 90.0, 0.0)], "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(km - 6371.0088 * 3.141592653589793 / 2) < 1e-6

"""Parsing weather lookup bodies and flattening customer records.

The response bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from storecast import schemas
from storecast.plans import ingest, quality

BODY = ('{"coord":{"lon":%s,"lat":12.5},"weather":%s,"base":"stations",'
        '"main":{"temp":271.125,"feels_like":270,"temp_min":269.5,"temp_max":272,'
        '"pressure":1012,"humidity":80},%s"wind":{"speed":3.5,"deg":200%s},'
        '"clouds":{"all":40},"dt":%s,"timezone":%s,"extra":[1,2,3]}')


def body(lon="-20.25", weather='[{"id":600,"main":"Snow","description":"light snow"}]',
         visibility='"visibility":9000,', gust=',"gust":7.25', epoch="1710034200",
         tz="3600"):
    return BODY % (lon, weather, visibility, gust, epoch, tz)


def responses(spark, rows):
    full = [(i, dt.datetime(2024, 3, 10, 1, 0, tzinfo=dt.timezone.utc), "12.5", "-20.25", s, None,
             b) for i, (s, b) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.WEATHER_RESPONSES)


def test_parses_a_full_body(spark):
    r = ingest.parse_weather_responses(responses(spark, [(200, body())])).first()
    assert (r["weather_id"], r["weather_type"], r["description"]) == (600, "Snow", "light snow")
    assert r["temp"] == D("271.13")  # half up at two decimals
    assert r["wind_gust"] == D("7.25") and r["visibility"] == D("9000")
    assert (r["lat"], r["lon"]) == (D("12.5000"), D("-20.2500"))
    assert r["date"] == dt.datetime(2024, 3, 10, 2, 30, 0)


def test_local_time_ignores_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = ingest.parse_weather_responses(responses(spark, [(200, body())])).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r["date"] == dt.datetime(2024, 3, 10, 2, 30, 0)


def test_condition_edge_cases(spark):
    rows = [(200, body(weather="[]")),
            (200, body(weather='[{"id":500,"main":"Rain","description":"a"},'
                               '{"id":600,"main":"Snow","description":"b"}]')),
            (200, body(gust="", visibility=""))]
    got = ingest.parse_weather_responses(responses(spark, rows)).orderBy("response_id").collect()
    assert [g["weather_type"] for g in got] == [None, "Rain", "Snow"]
    assert got[0]["weather_id"] is None and got[0]["description"] is None
    assert got[2]["wind_gust"] is None and got[2]["visibility"] is None


@pytest.mark.parametrize("status,text,reason", [
    (None, None, "no_response"),
    (500, '{"cod":500}', "http_error"),
    (404, '{"cod":"404","message":"city not found"}', "http_error"),
    (200, body()[:120], "bad_body"),
    (200, body(lon='"-20.25"'), "bad_body"),
    (200, "[]", "bad_body"),
    (200, body(lon='"NaN"'), "bad_body"),
    (200, body() + " and more", "bad_body"),
    (200, body() + "," + body(), "bad_body"),
    (None, body(), "http_error"),
])
def test_failures_and_their_reasons(spark, status, text, reason):
    df = responses(spark, [(status, text)])
    assert ingest.parse_weather_responses(df).count() == 0
    got = quality.weather_fetch_failures(df).collect()
    assert [g["reason"] for g in got] == [reason]


def test_numbers_too_large_for_the_table_succeed_and_are_reported(spark):
    # Made-up bodies: a place and a time that no column can hold, and a condition text that is too long.
    rows = [(200, body(lon="1e30")), (200, body(epoch="1e15")), (200, body(weather='[{"id":800,"main":"%s"}]' % ("é" * 56))), (200, body())]
    df = responses(spark, rows)
    assert quality.weather_fetch_failures(df).count() == 0
    parsed = ingest.parse_weather_responses(df).orderBy("response_id").collect()
    assert len(parsed) == 4 and parsed[0]["lon"] is None and parsed[1]["date"] is None
    found = quality.weather_response_violations(df).orderBy("response_id").collect()
    assert [(r["rule"], r["length"]) for r in found] == [("lon_null", None), ("date_null", None), ("weather_type_too_long", 56)]


def test_condition_code_with_a_decimal_point(spark):
    text = body(weather='[{"id":800.0,"main":"Clear","description":"clear sky"}]')
    assert ingest.parse_weather_responses(responses(spark, [(200, text)])).first()["weather_id"] == 800


def test_customer_records_flatten_with_coordinates_as_decimals(spark):
    # Made-up customer records.
    rows = [(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 1, " Ann\t", "ann", "A@X.COM",
             "555", ("st", "s1", "North", "00001", (" 12.5 ", "-20.25000"))),
            (dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 2, "Bob", "bob", None, None,
             ("st", None, None, None, ("n/a", "NaN"))),
            (dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 3, "Cid", "cid", None, None, None),
            (dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 4, "Dee", "dee", None, None,
             ("st", None, None, None, ("1.23456", "")))]
    feed = spark.createDataFrame([r + (None,) for r in rows], schemas.CUSTOMER_FEED)
    got = {r["id"]: r for r in ingest.flatten_customer_feed(feed).collect()}
    assert got[1]["name"] == " Ann\t" and got[1]["city"] == "North"
    assert (got[1]["lat"], got[1]["lon"]) == (D("12.5000"), D("-20.2500"))
    assert got[2]["lat"] is None and got[2]["lon"] is None
    assert got[3]["suite"] is None and got[3]["lat"] is None
    assert got[4]["lat"] == D("1.2346") and got[4]["lon"] is None

"""Hand-sized tables with known answers, built by the tests themselves.

Names, e-mails and coordinates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from storecast import schemas


def d(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


SALES = [
    (1, 1, "A", D("2"), D("10.25"), d("2023-01-05")),
    (1, 1, "B", D("1"), D("10.25"), d("2023-01-05")),
    (2, 1, "A", D("4"), D("20.00"), d("2023-02-01")),
    (2, 2, "B", D("3"), D("5.49"), d("2023-02-10")),
    (3, 3, "A", D("1"), D("7.00"), d("2023-02-11")),
    (4, 9, "C", D("5"), None, d("2023-03-01")),
]

CUSTOMERS = [
    (1, "Ann", "ann", "ann@example.com", "555-0100", "S1", "North", "00001",
     D("10.5000"), D("-20.2500")),
    (2, "Bob", "bob", "bob@example.com", "555-0101", "S2", "South", "00002",
     D("30.0000"), D("40.0000")),
    (3, "Cid", "cid", "cid@example.com", "555-0102", "S3", "North", "00003",
     D("0.0000"), D("0.0000")),
    (4, "Dee", "dee", "dee@example.com", "555-0103", "S4", "South", "00004",
     D("30.0000"), D("40.0000")),
]


def weather_row(lat, lon, date, temp, kind):
    return (800, kind, "sky", "stations", temp, None, None, None, None, None, None, None, None,
            None, None, d(date), D(lat), D(lon))


WEATHER = [
    weather_row("10.5", "-20.25", "2023-01-05 09:00:00", D("240.00"), "Snow"),
    weather_row("10.5", "-20.25", "2023-01-20 09:00:00", D("260.00"), "Clouds"),
    weather_row("30", "40", "2023-02-15 12:00:00", D("300.01"), "Clear"),
]


def frames(spark):
    return (spark.createDataFrame(SALES, schemas.SALES_ORDER),
            spark.createDataFrame(CUSTOMERS, schemas.CUSTOMER_DETAILS),
            spark.createDataFrame(WEATHER, schemas.WEATHER_DETAILS))

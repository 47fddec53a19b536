"""Customer versions on a hand-sized feed whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from storecast import schemas
from storecast.plans import customers

DAY = {n: dt.datetime(2024, 1, n) for n in range(1, 6)}


def record(day: int, id: int | None, city: str | None, lat: str | None = "1.5") -> dict:
    """A fetched customer record; its values are made up for the test."""
    return {"id": id, "name": "Ann", "fetched_at": DAY[day],
            "address": {"city": city, "geo": {"lat": lat, "lng": "2"}}}


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame([
        record(1, 1, "North"),
        record(2, 1, "North", "1.50000"),  # the same place, written differently
        record(3, 1, "South"),
        record(5, 1, "North"),             # back again: a version of its own
        record(2, 2, None, "far"),         # no city, no readable place
        record(3, 2, None, " "),
        record(4, 2, None, "far"),
        record(4, 2, "East"),              # two records in one fetch
        record(4, 2, "East"),
        record(1, None, "Lost"),
    ], schemas.CUSTOMER_FEED)


def test_change_log(feed):
    got = {(r["id"], r["fetched_at"].day): (r["previous_fetched_at"], r["values"])
           for r in customers.customer_change_log(feed).collect()}
    assert got == {
        (1, 1): (None, 1), (1, 3): (DAY[2], 1), (1, 5): (DAY[3], 1),
        (2, 2): (None, 1), (2, 4): (DAY[3], 2)}


def test_history(feed):
    got = {(r["id"], r["city"], r["lat"], r["valid_from"], r["valid_to"])
           for r in customers.customer_history(feed).collect()}
    assert got == {
        (1, "North", D("1.5000"), DAY[1], DAY[3]),
        (1, "South", D("1.5000"), DAY[3], DAY[5]),
        (1, "North", D("1.5000"), DAY[5], None),
        (2, None, None, DAY[2], DAY[4]),
        (2, None, None, DAY[4], None),
        (2, "East", D("1.5000"), DAY[4], None)}
    assert customers.customer_history(feed).count() == 6

"""Orders that several customers, unknown customers or no id share, and how their rows are dealt out.

All sales, customers and observations below are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from storecast import schemas
from storecast.operators.shape import deal_rows
from storecast.plans import quality, sales_reports, weather_reports
from tests.fixtures import d, weather_row

WEATHER = [("10", "20", "270", "Rain"), ("10", "20", "290", "Clear"), ("30", "40", "250", "Snow"), ("50", "60", "310", "Fog")]
HOMES = [(1, "10", "20"), (2, "10", "20"), (2, "30", "40"), (3, "50", "60")]
ORDERS = [(1, 1), (1, 2), (2, 1), (2, 1), (3, None), (3, 1), (4, None), (5, 9), (None, 3)]


@pytest.fixture(scope="module")
def shop(spark):
    sales = [(order, customer, "A", D(1), D("1.00"), d("2023-01-05")) for order, customer in ORDERS]
    customers = [(i, *[None] * 7, D(lat), D(lon)) for i, lat, lon in HOMES]
    weather = [weather_row(lat, lon, "2023-01-05 09:00:00", D(temp), kind) for lat, lon, temp, kind in WEATHER]
    return (spark.createDataFrame(sales, schemas.SALES_ORDER), spark.createDataFrame(customers, schemas.CUSTOMER_DETAILS),
            spark.createDataFrame(weather, schemas.WEATHER_DETAILS))


def test_an_order_counts_once_per_condition(shop):
    got = {r[0]: r[1] for r in weather_reports.orders_by_weather(*shop).collect()}
    assert got == {"Rain": 3, "Clear": 3, "Snow": 1, "Fog": 0, None: 3}


def test_an_order_counts_once_per_temperature_band(shop):
    got = {r[0]: r[1] for r in weather_reports.orders_by_temperature(*shop).collect()}
    assert got == {"Temp - 260-280": 3, "Temp - 280-300": 3, "Temp - 240-260": 1, "Temp > 300": 0, None: 3}


def test_an_order_counts_once_per_city(shop):
    sales, customers, _ = shop
    cities = customers.withColumn("city", customers["lat"].cast("int").cast("string"))
    got = {r[0]: r[1] for r in sales_reports.top_cities(sales, cities).collect()}
    assert got == {"10": 3, "30": 1, "50": 0, None: 3}


def test_only_orders_of_several_customers_or_dates_are_shared(spark, shop):
    moved = spark.createDataFrame([(4, None, "A", D(1), D("1.00"), d("2023-01-07")), (None, 4, "A", D(1), D("1.00"), None)], schemas.SALES_ORDER)
    got = {r["order_id"]: tuple(r)[1:] for r in quality.shared_order_ids(shop[0].unionByName(moved)).collect()}
    first, last = d("2023-01-05"), d("2023-01-07")
    assert got == {1: (2, 1, 2, first, first), 4: (0, 2, 2, first, last), None: (2, 1, 2, first, first)}


def test_more_rows_are_dealt_to_more_tasks(spark):
    dealt = deal_rows(spark.range(1000), ["id"], 1000, rows_per_task=20)
    assert dealt.rdd.getNumPartitions() == 50 and dealt.count() == 1000

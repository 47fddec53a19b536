"""Reports on hand-sized tables whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from storecast import schemas
from storecast.functions.weather import temperature_band
from storecast.plans import approx, demand, quality, sales_reports as sr, weather_reports as wr
from tests.fixtures import frames, weather_row


def _measures(rows, key):
    return {r[key]: (r["orders"], r["qty"], r["rev"], r["aov"], r["aoq"]) for r in rows}


def test_customer_summary(spark):
    sales, customers, _ = frames(spark)
    got = sr.customer_summary(sales, customers).collect()
    assert [r["customer_id"] for r in got] == [1, 3, 2]
    m = _measures(got, "customer_id")
    assert m[1] == (2, D("7"), D("40.50"), D("20.3"), D("3.5"))
    assert m[3] == (1, D("1"), D("7.00"), D("7.0"), D("1.0"))
    assert m[2] == (1, D("3"), D("5.49"), D("5.5"), D("3.0"))


def test_customer_summary_counts_each_matching_customer_row(spark):
    sales, customers, _ = frames(spark)
    doubled = customers.unionByName(customers.where("id = 3"))
    m = _measures(sr.customer_summary(sales, doubled).collect(), "customer_id")
    # Customer 3 stored twice with identical details: its sale counts twice.
    assert m[3] == (1, D("2"), D("14.00"), D("14.0"), D("2.0"))


def test_product_summary_and_lifetime(spark):
    sales, _, _ = frames(spark)
    rows = sr.product_summary(sales).collect()
    assert [r["product_id"] for r in rows] == ["A", "B", "C"]
    m = _measures(rows, "product_id")
    assert m["A"] == (3, D("7"), D("37.25"), D("12.4"), D("2.3"))
    assert m["B"] == (2, D("4"), D("15.74"), D("7.9"), D("2.0"))
    assert m["C"] == (1, D("5"), None, None, D("5.0"))
    k = sr.lifetime_kpis(sales).first()
    assert (k["orders"], k["qty"], k["rev"], k["aov"], k["aoq"]) == (
        4, D("16"), D("52.99"), D("13.2"), D("4.0"))


def test_lifetime_kpis_of_an_empty_table_is_one_row(spark):
    sales, _, _ = frames(spark)
    rows = sr.lifetime_kpis(sales.where("false")).collect()
    assert len(rows) == 1 and rows[0]["orders"] == 0 and rows[0]["rev"] is None


def test_monthly_orders_and_top_cities(spark):
    sales, customers, _ = frames(spark)
    months = {r["month"]: r["orders"] for r in sr.monthly_orders(sales).collect()}
    assert months == {dt.date(2023, 1, 1): 1, dt.date(2023, 2, 1): 2, dt.date(2023, 3, 1): 1}
    cities = [(r["city"], r["orders"]) for r in sr.top_cities(sales, customers).collect()]
    assert cities == [("North", 3), ("South", 1), (None, 1)]


def test_orders_by_temperature_and_weather(spark):
    sales, customers, weather = frames(spark)
    bands = {r["temp_agg"]: r["orders"]
             for r in wr.orders_by_temperature(sales, customers, weather).collect()}
    assert bands == {None: 4, "Temp - 240-260": 2, "Temp > 300": 1}
    kinds = {r["weather_type"]: r["orders"]
             for r in wr.orders_by_weather(sales, customers, weather).collect()}
    assert kinds == {"Snow": 2, "Clouds": 2, "Clear": 1, None: 2}


def test_enriched_sales_repeats_a_sale_per_observation(spark):
    sales, customers, weather = frames(spark)
    rows = wr.enriched_sales(sales, customers, weather).collect()
    assert len(rows) == 9
    assert sum(1 for r in rows if r["customer_id"] == 1) == 6


def test_same_day_weather_keeps_one_row_per_sale(spark):
    sales, customers, weather = frames(spark)
    rows = wr.sales_with_same_day_weather(sales, customers, weather).collect()
    assert len(rows) == 6
    matched = [r for r in rows if r["weather_type"] is not None]
    assert sorted(r["order_id"] for r in matched) == [1, 1]
    assert all(r["weather_type"] == "Snow" for r in matched)


def test_temperature_band_edges(spark):
    temps = [D("239.99"), D("240"), D("240.01"), D("260"), D("260.01"), D("280"), D("300"),
             D("300.01"), None]
    df = spark.createDataFrame([(t,) for t in temps], "temp decimal(18,2)")
    got = [r[0] for r in df.select(temperature_band("temp")).collect()]
    assert got == ["Temp < 240", None, "Temp - 240-260", "Temp - 240-260", "Temp - 260-280",
                   "Temp - 260-280", "Temp - 280-300", "Temp > 300", None]


def test_latest_observation_ties_go_to_lowest_temperature(spark):
    from storecast import schemas
    from tests.fixtures import weather_row
    rows = [weather_row("1", "2", "2023-01-01 10:00:00", D("250"), "Rain"),
            weather_row("1", "2", "2023-01-01 10:00:00", None, "Clear"),
            weather_row("1", "2", "2023-01-01 10:00:00", D("245"), "Snow"),
            weather_row("1", "2", "2023-01-01 08:00:00", D("200"), "Fog")]
    weather = spark.createDataFrame(rows, schemas.WEATHER_DETAILS)
    r = wr.latest_weather_per_location(weather).first()
    assert (r["weather_type"], r["temp"], r["observations"]) == ("Snow", D("245.00"), 4)


def test_revenue_by_weather_same_day_adds_up_to_the_customer_join(spark):
    sales, customers, weather = frames(spark)
    total = (wr.revenue_by_weather_same_day(sales, customers, weather)
             .agg(F.sum("rev")).first()[0])
    joined = sales.join(customers, sales["customer_id"] == customers["id"], "left")
    assert total == joined.agg(F.sum("price")).first()[0]


def test_product_revenue_adds_up_to_lifetime_revenue(spark, sf001):
    from storecast.sources import tables
    sales = tables.sales_order(spark, sf001)
    total = sr.product_summary(sales).agg(F.sum("rev")).first()[0]
    assert total == sr.lifetime_kpis(sales).first()["rev"]


def test_heavy_products_are_exact(spark, sf001):
    from storecast.sources import tables
    sales = tables.sales_order(spark, sf001)
    per = sales.groupBy("product_id").agg(F.sum("quantity").alias("q"))
    total = float(sales.agg(F.sum("quantity")).first()[0])
    want = {r["product_id"]: float(r["q"]) for r in per.collect()
            if r["q"] is not None and float(r["q"]) >= 0.01 * total}
    got = {r["product_id"]: r["qty_est"] for r in approx.approx_heavy_products(sales).collect()}
    assert set(got) == set(want)
    assert all(abs(got[p] - want[p]) <= 0.001 * total for p in want)


def test_temperature_order_correlation_by_hand(spark):
    # Days 1 to 4 at one place: temperatures 1, 2, 3, 4 and orders 0, 1, 1, 2 give r = 3 / sqrt(5 * 2).
    def place(lat, temps):
        return [weather_row(lat, "0", f"2023-01-0{n + 1} 09:00:00", t, "Clear") for n, t in enumerate(temps)]

    weather = [*place("1", [D("1"), D("2"), D("3"), D("4")]), *place("2", [D("5"), D("5"), D("5")]),
               *place("3", [None, None, None]), *place("4", [D("1"), D("2")]), *place("5", [D("1"), D("2"), D("3"), None])]
    customers = [(n, None, None, None, None, None, None, None, D(n), D("0")) for n in range(1, 5)]
    sales = [(k, 1, "A", D("1"), D("1"), dt.datetime(2023, 1, day)) for k, day in enumerate([2, 3, 4, 4])]
    got = wr.temperature_order_correlation(
        spark.createDataFrame(sales, schemas.SALES_ORDER), spark.createDataFrame(customers, schemas.CUSTOMER_DETAILS),
        spark.createDataFrame(weather, schemas.WEATHER_DETAILS)).collect()
    assert {int(r["lat"]): (r["days"], r["r"] and round(r["r"], 6)) for r in got} == {
        1: (4, 0.948683), 2: (3, None), 3: (0, None), 4: (2, None), 5: (3, None)}


def test_days_without_orders_count_in_the_forecast_history(spark):
    sales, customers, weather = frames(spark)
    history = {r["day"]: r["orders"] for r in demand.daily_history(sales, customers, weather).collect()}
    assert len(history) == 56 and sum(history.values()) == 5 and history[dt.date(2023, 1, 6)] == 0


def test_demand_model_with_one_condition(spark):
    sales, customers, weather = frames(spark)
    terms = demand.weather_demand_model(sales, customers, weather.withColumn("weather_type", F.lit("Clear"))).collect()
    assert [r["term"] for r in terms] == ["intercept", "temp_per_10K", "humidity_per_10pct", "wind_speed_per_ms"]


def test_weather_coverage_gaps_and_shares(spark):
    _, customers, weather = frames(spark)
    days = {r["day"]: tuple(r)[1:4] for r in wr.weather_coverage(customers, weather).collect()}
    assert days == {dt.date(2023, 1, 5): (3, 1, 1), dt.date(2023, 1, 20): (3, 1, 1), dt.date(2023, 2, 15): (3, 1, 2)}
    gaps = wr.weather_observation_gaps(weather).collect()
    assert sorted(r["day"] for r in gaps) == [dt.date(2023, 1, day) for day in range(6, 20)]
    shares = {r["weather_type"]: (r["observations"], r["share"]) for r in wr.weather_type_distribution(weather).collect()}
    assert shares == {"Snow": (1, 0.5), "Clouds": (1, 0.5), "Clear": (1, 1.0)}


def test_revenue_against_the_month_before(spark):
    rows = [(1, 1, "A", D("1"), D(price), dt.datetime(2023, month, 3))
            for month, price in [(1, "10"), (2, "15"), (4, "7"), (5, "0"), (6, "3")]]
    sales = spark.createDataFrame(rows, schemas.SALES_ORDER)
    got = {r["month"].month: (r["prev_rev"], r["change_pct"]) for r in sr.month_over_month_revenue(sales).collect()}
    # Nothing to compare April with; no change from nothing in June.
    assert got == {1: (None, None), 2: (D("10"), 50.0), 4: (None, None), 5: (D("7"), -100.0), 6: (D("0"), None)}


def test_returning_customers(spark):
    sales, _, _ = frames(spark)
    cohorts = {(r["cohort_month"].month, r["month_offset"]): r["customers"] for r in sr.customer_cohorts(sales).collect()}
    assert cohorts == {(1, 0): 1, (1, 1): 1, (2, 0): 2, (3, 0): 1}
    assert tuple(sr.repeat_customer_share(sales).first()) == (4, 1, 0.25)


def test_measures_of_cities_and_places(spark):
    sales, customers, _ = frames(spark)
    cities = _measures(sr.city_sales_measures(sales, customers).collect(), "city")
    assert cities == {"North": (3, D("8"), D("47.50"), D("15.8"), D("2.7")),
                      "South": (1, D("3"), D("5.49"), D("5.5"), D("3.0")), None: (1, D("5"), None, None, D("5.0"))}
    places = {int(r["lat"]): tuple(r)[2:] for r in sr.location_sales_measures(sales, customers).collect()}
    assert places == {10: (1, 2, D("7"), D("40.50")), 30: (1, 1, D("3"), D("5.49")), 0: (1, 1, D("1"), D("7.00"))}


def test_late_split_and_restated_orders(spark):
    sales, _, _ = frames(spark)
    landed = dt.datetime(2024, 1, 10, 5, tzinfo=dt.timezone.utc)
    lines = [("a.csv", 1, dt.datetime(2023, 11, 1)), ("a.csv", 7, dt.datetime(2024, 1, 9)),
             ("b.csv", 7, dt.datetime(2024, 1, 9)), ("b.csv", None, None)]
    extract = spark.createDataFrame([(name, landed, order, 1, "A", D("1"), D("1"), day) for name, order, day in lines],
                                    schemas.SALES_EXTRACT)
    assert [(r["order_id"], r["days_late"]) for r in quality.late_sales_lines(extract).collect()] == [(1, 70)]
    assert [r["order_id"] for r in quality.split_orders(extract).collect()] == [7]
    assert [tuple(r) for r in quality.restated_orders(sales, extract).collect()] == [(1, 2, 1, 1)]


def test_recent_orders_are_kept_whole(spark):
    rows = [(n, 1, "A", D("1"), D("1"), day) for n, day in
            [(1, dt.datetime(2023, 1, 1)), (1, dt.datetime(2023, 12, 30)), (2, dt.datetime(2023, 1, 1)), (3, None)]]
    sales = spark.createDataFrame(rows, schemas.SALES_ORDER)
    got = sr.recent_orders_whole(sales, dt.datetime(2023, 12, 31), 7).collect()
    assert [r["order_id"] for r in got] == [1, 1]

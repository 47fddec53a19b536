"""The demand models on tables the tests build with a known weather effect and weekly rhythm."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from storecast import schemas
from storecast.plans import demand
from storecast.sources import tables


def _world(spark, rain_effect: float, days: int = 240, seed: int = 11):
    """Places with customers, daily weather and orders drawn with a known rain effect."""
    rng = random.Random(seed)
    places = [(D(f"{10 + i}.0000"), D(f"{20 + i}.0000")) for i in range(6)]
    customers, weather, sales = [], [], []
    cid = 0
    for lat, lon in places:
        for _ in range(20):
            cid += 1
            customers.append((cid, None, None, None, None, None, "C", None, lat, lon))
    order_id = 0
    start = dt.datetime(2023, 1, 1)
    for day in range(days):
        when = start + dt.timedelta(days=day)
        for p, (lat, lon) in enumerate(places):
            rain = rng.random() < 0.4
            temp = D(f"{270 + 10 * rng.random():.2f}")
            weather.append((500 if rain else 800, "Rain" if rain else "Clear", "x", "stations",
                            temp, None, None, None, D(1000), D(50), D(10000), D("3.00"), None,
                            None, None, when + dt.timedelta(hours=12), lat, lon))
            rate = 20 * 0.05 * math.exp(rain_effect if rain else 0.0)
            n = sum(1 for _ in range(60) if rng.random() < rate / 60)
            for _ in range(n):
                order_id += 1
                buyer = p * 20 + rng.randrange(20) + 1
                sales.append((order_id, buyer, "P", D(1), D("1.00"), when))
    return (spark.createDataFrame(sales, schemas.SALES_ORDER),
            spark.createDataFrame(customers, schemas.CUSTOMER_DETAILS),
            spark.createDataFrame(weather, schemas.WEATHER_DETAILS))


def test_demand_model_recovers_a_known_rain_effect(spark):
    sales, customers, weather = _world(spark, rain_effect=0.7)
    terms = {r["term"]: r for r in demand.weather_demand_model(sales, customers, weather).collect()}
    # Rain is the baseline condition, so Clear's coefficient is minus the effect.
    assert abs(terms["weather_type=Clear"]["coefficient"] + 0.7) < 0.2


def test_forecast_beats_a_flat_forecast_on_held_out_days(spark):
    rng = random.Random(5)
    start = dt.date(2022, 1, 1)
    rows = []
    for i in range(400):
        day = start + dt.timedelta(days=i)
        level = 40 if day.isoweekday() >= 6 else 10
        rows.append((day, float(sum(1 for _ in range(2 * level) if rng.random() < 0.5)),
                     270.0 + 10 * math.sin(i / 58.0)))
    history = spark.createDataFrame(rows, "day date, orders double, temp double")
    train = history.where(F.col("day") < F.lit(start + dt.timedelta(days=372)))
    test = {r["day"]: r["orders"] for r in history.where(
        F.col("day") >= F.lit(start + dt.timedelta(days=372))).collect()}
    forecast = {r["day"]: r["forecast_orders"]
                for r in demand.forecast_orders(train, horizon=28).collect()}
    assert set(forecast) == set(test)
    flat = sum(r["orders"] for r in train.collect()) / train.count()
    err = sum(abs(forecast[d] - test[d]) for d in test) / len(test)
    flat_err = sum(abs(flat - test[d]) for d in test) / len(test)
    assert err < 0.6 * flat_err


def test_location_clusters_assign_every_place_to_its_nearest_centre(spark, sf01):
    customers = tables.customer_details(spark, sf01)
    rows = demand.location_clusters(customers, k=4).collect()
    places = customers.where("lat IS NOT NULL AND lon IS NOT NULL").select("lat", "lon").distinct()
    assert len(rows) == places.count()
    centres = {r["cluster"]: (r["center_lat"], r["center_lon"]) for r in rows}
    assert 1 <= len(centres) <= 4
    for r in rows:
        own = r["distance_km"]
        for c in centres.values():
            from tests.test_operators import _haversine
            assert own <= _haversine((float(r["lat"]), float(r["lon"])), c) + 1e-6

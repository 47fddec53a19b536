"""Lookups through a fake service: one call per place, responses kept as received.

The service and its responses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storecast import schemas
from storecast.operators.shape import flatten_structs
from storecast.plans import customer_runs, loads
from storecast.session import new_work_dir
from storecast.sources.lookup import MAY_HAVE_BEEN_ASKED, customer_records, fetch_pages, request_url
from storecast.sources.store import TableStore

def make_fake_weather(log_path: str):
    """A fake weather service that logs every call to ``log_path``."""
    def fake_weather(url: str):
        with open(log_path, "a") as f:
            f.write(url + "\n")
        q = dict(p.split("=") for p in url.split("?")[1].split("&"))
        if q["lat"].startswith("-"):
            return 404, "not found", '{"cod":"404"}'
        body = {"coord": {"lat": float(q["lat"]), "lon": float(q["lon"])},
                "weather": [{"id": 800, "main": "Clear", "description": "clear sky"}],
                "base": "stations", "main": {"temp": 280.15, "pressure": 1000, "humidity": 50},
                "dt": 1710034200, "timezone": 0}
        return 200, None, json.dumps(body)
    return fake_weather


def test_weather_is_fetched_once_per_place_and_loaded(spark):
    rows = [(i, None, None, None, None, None, None, None, D(lat), D(lon))
            for i, (lat, lon) in enumerate([("1.5", "2"), ("1.5000", "2.0"), ("3", "4"),
                                            ("-5", "6"), ("3", "4")])]
    rows.append((9, None, None, None, None, None, None, None, None, None))
    customers = spark.createDataFrame(rows, schemas.CUSTOMER_DETAILS)
    store = TableStore(spark, new_work_dir(spark, "lookup"), database="lookup_test")
    empty = spark.createDataFrame([], schemas.WEATHER_DETAILS)
    log_path = os.path.join(tempfile.mkdtemp(prefix="lookup-calls-"), "calls.txt")
    result = loads.fetch_and_load_weather(store, customers, make_fake_weather(log_path),
                                          dt.datetime(2024, 3, 10, 1, tzinfo=dt.timezone.utc),
                                          initial=empty, partitions=2)
    with open(log_path) as f:
        calls = f.read().split()
    assert len(calls) == 3 and len(set(calls)) == 3
    got = {(r["lat"], r["lon"]): r for r in result.table.collect()}
    assert set(got) == {(D("1.5000"), D("2.0000")), (D("3.0000"), D("4.0000"))}
    assert result.failed_lookups == 1
    raw = spark.read.parquet(f"{store.root}/_raw/weather_responses")
    assert raw.count() == 3 and raw.where("status = 404").count() == 1

    # Running the same run again reuses the stored responses: no new calls.
    run_id = raw.select("run").first()[0]
    loads.fetch_and_load_weather(store, customers, make_fake_weather(log_path),
                                 dt.datetime(2024, 3, 10, 1, tzinfo=dt.timezone.utc),
                                 initial=empty, partitions=2, run_id=str(run_id))
    with open(log_path) as f:
        assert len(f.read().split()) == 3


def test_request_url_and_customer_records(spark):
    df = spark.createDataFrame([(D("1.5"), D("-2.25"))], "lat decimal(18,4), lon decimal(18,4)")
    url = df.select(request_url(F.col("lat"), F.col("lon"), "https://x/w?lat={lat}&lon={lon}"))
    assert url.first()[0] == "https://x/w?lat=1.5000&lon=-2.2500"

    def fake_customers(url):
        return 200, None, json.dumps([
            {"id": 1, "name": "Ann", "address": {"city": "North", "geo": {"lat": "1.5"}}},
            {"id": 2, "name": "Bob"}])

    urls = spark.createDataFrame([("https://x/users",)], "url string")
    recs = customer_records(fetch_pages(urls, fake_customers), dt.datetime(2024, 1, 1))
    got = {r["id"]: r for r in recs.collect()}
    assert got[1]["address"]["geo"]["lat"] == "1.5" and got[2]["address"] is None
    flat = flatten_structs(recs)
    assert "address.geo.lat" in flat.columns and "address.city" in flat.columns


WHEN = dt.datetime(2024, 3, 10, 1, tzinfo=dt.timezone.utc)


def test_a_rerun_asks_only_for_places_without_a_response(spark, scratch_dir):
    rows = [(D(lat), D("7")) for lat in range(1, 7)]
    customers = spark.createDataFrame(rows, "lat decimal(18,4), lon decimal(18,4)")
    store = TableStore(spark, new_work_dir(spark, "rerun"), database="rerun_test")
    empty = spark.createDataFrame([], schemas.WEATHER_DETAILS)
    log_path = os.path.join(scratch_dir, "calls.txt")
    for known in (customers.where("lat < 4"), customers):  # as if the first run had stopped after three places
        result = loads.fetch_and_load_weather(store, known, make_fake_weather(log_path), WHEN, initial=empty,
                                              partitions=1, run_id="one", groups=2)
    with open(log_path) as f:
        calls = f.read().split()
    assert len(calls) == len(set(calls)) == 6 and result.table.count() == 6


def test_a_failed_run_repeats_no_call_when_it_starts_again(spark, scratch_dir):
    """The fake service ends the task at one place; that place's group counts as failed lookups."""
    places = spark.createDataFrame([(D(lat), D("7")) for lat in range(1, 13)], "lat decimal(18,4), lon decimal(18,4)")
    store = TableStore(spark, new_work_dir(spark, "claims"), database="claims_test")
    log_path = os.path.join(scratch_dir, "calls.txt")
    answer = make_fake_weather(log_path)

    def break_off(url):
        answer(url)
        if "lat=5.0" in url:
            raise SystemExit("broken off for the test")
        return 404, None, None

    with pytest.raises(Exception):
        loads.look_up_weather(store, places, break_off, WHEN, "one", partitions=1, groups=3).count()
    again = loads.look_up_weather(store, places, answer, WHEN, "one", partitions=1, groups=3).collect()
    with open(log_path) as f:
        calls = f.read().split()
    assert len(calls) == len(set(calls)) and len(again) == 12
    assert 0 < sum(r["error"] == MAY_HAVE_BEEN_ASKED for r in again) < 12


def test_customers_and_their_weather_in_one_run(spark, scratch_dir):
    weather = make_fake_weather(os.path.join(scratch_dir, "calls.txt"))
    people = [{"id": n, "name": "Ann", "address": {"geo": {"lat": str(n), "lng": "7"}}} for n in (1, 2)]
    answers = {"https://x/ok": (200, None, json.dumps(people)), "https://x/none": (200, None, "[]"),
               "https://x/down": (500, "down", None), "https://x/odd": (200, None, "<html>")}

    def run(name, *pages):
        store = TableStore(spark, new_work_dir(spark, name), database=f"both_{name}")
        urls = spark.createDataFrame([(f"https://x/{page}",) for page in pages], "url string")
        return store, lambda: customer_runs.fetch_and_load_customers_and_weather(
            store, urls, lambda url: answers[url] if url in answers else weather(url), WHEN, partitions=1)

    store, load = run("full", "ok", "none")
    summary = load().first()
    assert summary["loaded"] and summary["customers_added"] == summary["weather_added"] == 2
    assert store.current("customer_details").count() == store.current("weather_details").count() == 2
    assert run("empty", "none")[1]() is None
    for name in ("down", "odd"):
        store, load = run(name, "ok", name)
        with pytest.raises(Exception, match="no customer records from https://x/" + name):
            load()
        assert not store.exists("customer_details")

"""Operators checked against brute force: nearest places, identity groups, extracts."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storecast import schemas
from storecast.operators.graph import connected_components
from storecast.operators.spatial import nearest_places, pairs_to_compare
from storecast.plans import approx, customers, exports
from storecast.session import new_work_dir
from storecast.sources import tables


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp = p2 - p1
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))


def test_nearest_places_match_brute_force(spark):
    rng = random.Random(7)

    def point():
        return (D(f"{rng.uniform(-90, 90):.4f}"), D(f"{rng.uniform(-180, 180):.4f}"))

    # Random places plus the awkward ones: poles, the date line, a place that
    # is itself observed, two places at the same distance, a lonely query.
    places = [point() for _ in range(60)] + [
        (D("89.9999"), D("10")), (D("-10"), D("179.9999")), (D("1"), D("1")),
        (D("0"), D("100.5")), (D("0"), D("99.5"))]
    queries = [point() for _ in range(200)] + [
        (D("90"), D("-170")), (D("-10"), D("-179.9999")), (D("1"), D("1")), (D("0"), D("100"))]
    q = spark.createDataFrame(queries, "lat decimal(18,4), lon decimal(18,4)")
    p = spark.createDataFrame(places, "lat decimal(18,4), lon decimal(18,4)")
    got = {(r["lat"], r["lon"]): r for r in nearest_places(q, p).collect()}
    assert len(got) == len(set(queries))
    for qq in set(queries):
        dist = {w: _haversine((float(qq[0]), float(qq[1])), (float(w[0]), float(w[1])))
                for w in set(places)}
        best = min(dist.values())
        r = got[qq]
        assert r["distance_km"] == pytest.approx(best, abs=1e-6)
        assert (r["w_lat"], r["w_lon"]) == min(w for w, v in dist.items() if v - best < 1e-9)
        if qq == (D("0"), D("100")):
            assert (r["w_lat"], r["w_lon"]) == (D("0"), D("99.5"))  # a tie: smaller lon
        if qq == (D("1"), D("1")):
            assert r["distance_km"] == 0


def test_nearest_places_empty_when_nothing_is_observed(spark):
    q = spark.createDataFrame([(D("1"), D("1"))], "lat decimal(18,4), lon decimal(18,4)")
    assert nearest_places(q, q.where("false")).count() == 0


def test_remote_and_dense_places_are_compared_with_few_others(spark):
    # 2,000 places in one city, asked for by 1,000 places overseas and 1,000 in the same city.
    def city(n, lat, lon, names):
        return spark.range(n).selectExpr(f"cast({lat} + (id % 50) * 0.001 as decimal(18,4)) as {names[0]}",
                                         f"cast({lon} + (id div 50) * 0.001 as decimal(18,4)) as {names[1]}")

    places = city(2_000, 48, 11, ("w_lat", "w_lon"))
    queries = city(1_000, -33, 151, ("lat", "lon")).unionByName(city(1_000, 48.0003, 11.0003, ("lat", "lon")))
    assert pairs_to_compare(queries, places).count() < 0.05 * 2_000 * 2_000


def _union_find(n_nodes, pairs):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return [find(i) for i in range(n_nodes)]


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    n = 400
    # A long chain, a big star and random sparse links.
    pairs = [(i, i + 1) for i in range(0, 120)] + [(200, j) for j in range(201, 260)]
    pairs += [(rng.randrange(260, n), rng.randrange(260, n)) for _ in range(60)]
    nodes = spark.range(n).select(F.col("id"))
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    want = _union_find(n, pairs)
    assert all(got[i] == want[i] for i in range(n))


def test_identity_groups_link_through_normalised_keys(spark):
    # Made-up customer records.
    rows = [(1, "a@x.com", "555-123-4567"), (2, " A@X.com ", None), (3, None, "(555) 1234567 x12"),
            (4, "other@x.com", "123"), (5, "", "55512345678"), (6, None, None),
            (6, "six@x.com", None), (7, "six@x.com", "555.123.4567")]
    full = [(i, None, None, e, p, None, None, None, None, None) for i, e, p in rows]
    df = spark.createDataFrame(full, schemas.CUSTOMER_DETAILS)
    got = {r["id"]: (r["group_id"], r["group_size"])
           for r in customers.customer_identity_groups(df).collect()}
    assert got[1] == got[2] == got[3] == got[7] == got[6] == (1, 5)
    assert got[4] == (4, 1) and got[5] == (5, 1)


def test_approximate_distinct_counts_stay_within_five_percent(spark, sf01):
    sales = tables.sales_order(spark, sf01)
    exact = {r["product_id"]: r["n"] for r in
             sales.groupBy("product_id").agg(F.count_distinct("order_id").alias("n")).collect()}
    got = {r["product_id"]: r["approx_orders"]
           for r in approx.approx_orders_by_product(sales).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approximate_quantiles_are_prices_of_the_right_rank(spark, sf01):
    sales = tables.sales_order(spark, sf01)
    got = {r["month"]: r for r in approx.approx_revenue_quantiles(sales).collect()}
    prices = collections.defaultdict(list)
    for r in sales.where("order_date IS NOT NULL").select(
            F.trunc(F.col("order_date").cast("date"), "month").alias("m"), "price").collect():
        if r["price"] is not None:
            prices[r["m"]].append(r["price"])
    for month, values in prices.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[month][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_sampled_totals_within_three_percent_on_a_million_rows(spark, sf01):
    from storecast.sources.tables import sales_order
    # A million-row table derived from the sales by repeating them with
    # distinct copies of each row.
    base = sales_order(spark, sf01)
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    big = (base.withColumn("place", place).withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(20))))
           .withColumn("row_id", F.xxhash64("place", "_copy")).drop("_copy", "place"))
    n = big.count()
    assert n >= 1_000_000
    est = approx.sampled_lifetime_kpis(big).first()
    exact = big.agg(F.sum("price").cast("double").alias("rev"),
                    F.sum("quantity").cast("double").alias("qty")).first()
    assert abs(est["rev_est"] - exact["rev"]) <= 0.03 * exact["rev"]
    assert abs(est["qty_est"] - exact["qty"]) <= 0.03 * exact["qty"]
    assert abs(est["sampled_rows"] - 0.01 * n) <= 0.03 * 0.01 * n
    again = approx.sampled_lifetime_kpis(big.repartition(7)).first()
    assert again["sampled_rows"] == est["sampled_rows"]


def test_extract_round_trip_keeps_awkward_text(spark):
    # Made-up customer rows with quotes, commas, line breaks, padding and accents.
    rows = [(1, 'Zoë "Z" Ålund', " pad ", "a,b@x.com", "555\n0100", "", None, "01234-5678",
             D("12.5000"), D("-0.1000")),
            (2, None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schemas.CUSTOMER_DETAILS)
    out = exports.export_customer_extract(spark, df, new_work_dir(spark, "export_test"), "t_")
    got = {r["id"]: r for r in out.collect()}
    a = got[1]
    assert (a["name"], a["username"], a["email"], a["phone"]) == (
        'Zoë "Z" Ålund', " pad ", "a,b@x.com", "555\n0100")
    assert a["suite"] in ("", None) and a["lat"] == D("12.5000")
    assert all(got[2][c] is None for c in schemas.CUSTOMER_COLUMNS[1:])


def test_weather_extract_keeps_wall_clock_times_in_any_zone(spark, sf001):
    weather = tables.weather_details(spark, sf001)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = exports.export_weather_extract(spark, weather, new_work_dir(spark, "export_w"))
        got = collections.Counter(tuple(r) for r in out.collect())
        want = collections.Counter(tuple(r) for r in weather.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == want


def test_empty_table_writes_no_extract(spark, scratch_dir):
    import os
    df = spark.createDataFrame([], schemas.CUSTOMER_DETAILS)
    out = exports.export_customer_extract(spark, df, scratch_dir)
    assert out.count() == 0 and os.listdir(scratch_dir) == []


def test_phone_key_keeps_digits_before_extension(spark):
    from storecast.functions.text import phone_key
    df = spark.createDataFrame([("1-555-010-0199 x204",), ("(555) 010.0199X9",), ("12345",),
                                (None,)], "p string")
    got = [r[0] for r in df.select(phone_key(F.col("p"))).collect()]
    assert got == ["15550100199", "5550100199", None, None]
    assert re.fullmatch(r"\d+", got[0])


def test_same_day_order_placed_dates_are_calendar_dates(spark):
    from storecast.functions.time import iso_weekday
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59),), (dt.datetime(2024, 1, 7),)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(iso_weekday("t")).collect()] == [1, 7]


def test_approximate_customers_by_city_within_five_percent(spark, odd):
    sales, cust = tables.sales_order(spark, odd), tables.customer_details(spark, odd)
    joined = sales.join(cust, sales["customer_id"] == cust["id"], "left")
    exact = {r["city"]: r["n"] for r in
             joined.groupBy("city").agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r["city"]: r["approx_customers"]
           for r in approx.approx_distinct_customers_by_city(sales, cust).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

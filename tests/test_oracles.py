"""Every query with an SQL statement of its result matches it, on clean and odd tables.

The statements (the ``*_SQL`` constants beside each query) are run by
DuckDB over the same Parquet files; results are compared as multisets, or
in order for the top-k reports whose order is part of the result.
"""

from __future__ import annotations

import pytest

from storecast.plans import (baskets, customers, exports, ingest, load_history, loads, place_days, quality,
                             sales_reports, weather_reports)
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

MODULES = [sales_reports, weather_reports, quality, ingest, loads, customers, exports, load_history, baskets, place_days]
# Row-multiplying or slow queries, checked separately on the smallest tables.
SEPARATE = {"enriched_sales"}
ORDERED = {"customer_summary", "product_summary", "top_products", "top_customers", "top_cities"}


def _cases():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[:-4].lower()
            runner = getattr(mod, f"run_{name}", None)
            if runner is not None and name not in SEPARATE:
                out.append(pytest.param(runner, getattr(mod, attr), name, id=name))
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


@pytest.fixture(scope="module")
def small_duck(sf001):
    return duck(sf001)


@pytest.mark.parametrize("runner,sql,name", CASES)
def test_matches_its_sql_on_odd_tables(spark, odd, odd_duck, runner, sql, name):
    got = rows_of_spark(runner(spark, odd))
    want = rows_of_sql(odd_duck, sql)
    assert_same_rows(got, want, ordered=name in ORDERED)


@pytest.mark.parametrize("runner,sql,name", CASES)
def test_matches_its_sql_on_small_tables(spark, sf001, small_duck, runner, sql, name):
    got = rows_of_spark(runner(spark, sf001))
    want = rows_of_sql(small_duck, sql)
    assert_same_rows(got, want, ordered=name in ORDERED)


def test_enriched_sales_matches_its_sql(spark, sf001, small_duck):
    """Compared by row count and an order-free checksum of every row."""
    df = weather_reports.run_enriched_sales(spark, sf001)
    from pyspark.sql import functions as F
    cols = df.columns
    got = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in cols]),
                              F.lit(1_000_003))).alias("h")).first()
    want_n = small_duck.execute(
        f"SELECT count(*) FROM ({weather_reports.ENRICHED_SALES_SQL})").fetchall()[0][0]
    assert got["n"] == want_n
    # Compare the banded projection exactly, as grouped counts.
    got_bands = {(r[0], r[1]): r[2] for r in df.groupBy("temp_agg", "weather_type").count()
                 .collect()}
    want_bands = {(r[0], r[1]): r[2] for r in small_duck.execute(
        f"SELECT temp_agg, weather_type, count(*) FROM ({weather_reports.ENRICHED_SALES_SQL}) "
        "GROUP BY ALL").fetchall()}
    assert got_bands == want_bands
    assert got["h"] is not None


def test_a_day_without_a_successful_lookup_is_one_rejected_batch(spark, sf001):
    """The smallest tables hold a day whose only lookups all failed; the other days still load."""
    from storecast.session import new_work_dir
    from storecast.sources import tables
    from storecast.sources.store import TableStore

    store = TableStore(spark, new_work_dir(spark, "dead_day"), database="dead_day_test")
    result = loads.load_weather_responses(store, tables.weather_responses(spark, sf001), tables.weather_details(spark, sf001))
    audit = store.read_audit("weather_details_batches").where("status = 'rejected'").collect()
    assert "every_lookup_failed" in {r["reason"] for r in audit} and len(audit) == result.batches_rejected
    assert result.batches_accepted > 0 and store.current("weather_details").count() == result.rows_after

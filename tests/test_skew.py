"""Reports on tables where one customer and one place hold about half of all rows.

The skewed tables are derived from the small test tables: every sales line
is copied once more under customer 1 with a fresh order id, and every
customer row is copied once more at the busiest place.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from storecast.plans import sales_reports, weather_reports
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def skewed(sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    con = duckdb.connect()
    src = sf001
    con.execute(f"""COPY (
        SELECT * FROM '{src}/sales_order.parquet'
        UNION ALL
        SELECT order_id + 1000000000, 1, product_id, quantity, price, order_date
        FROM '{src}/sales_order.parquet') TO '{out}/sales_order.parquet' (FORMAT parquet)""")
    hot = con.execute(f"""SELECT lat, lon FROM '{src}/weather_details.parquet'
                          GROUP BY lat, lon ORDER BY count(*) DESC, lat, lon LIMIT 1""").fetchall()[0]
    con.execute(f"""COPY (
        SELECT * FROM '{src}/customer_details.parquet'
        UNION ALL
        SELECT id, name, username, email, phone, suite, city, zipcode,
               CAST({hot[0]} AS DECIMAL(18,4)), CAST({hot[1]} AS DECIMAL(18,4))
        FROM '{src}/customer_details.parquet' WHERE id = 1
        ) TO '{out}/customer_details.parquet' (FORMAT parquet)""")
    for name in ("weather_details", "sales_extract", "customer_feed", "weather_responses"):
        con.execute(f"COPY (SELECT * FROM '{src}/{name}.parquet') TO '{out}/{name}.parquet' "
                    "(FORMAT parquet)")
    assert os.path.exists(f"{out}/sales_order.parquet")
    return out


@pytest.mark.parametrize("runner,sql,ordered", [
    (sales_reports.run_customer_summary, sales_reports.CUSTOMER_SUMMARY_SQL, True),
    (sales_reports.run_top_cities, sales_reports.TOP_CITIES_SQL, True),
    (sales_reports.run_city_sales_measures, sales_reports.CITY_SALES_MEASURES_SQL, False),
    (sales_reports.run_location_sales_measures, sales_reports.LOCATION_SALES_MEASURES_SQL, False),
    (weather_reports.run_orders_by_temperature, weather_reports.ORDERS_BY_TEMPERATURE_SQL, False),
    (weather_reports.run_revenue_by_weather_same_day,
     weather_reports.REVENUE_BY_WEATHER_SAME_DAY_SQL, False),
    (weather_reports.run_sales_with_same_day_weather,
     weather_reports.SALES_WITH_SAME_DAY_WEATHER_SQL, False),
], ids=lambda v: getattr(v, "__name__", "")[4:] if callable(v) else None)
def test_reports_match_on_skewed_tables(spark, skewed, runner, sql, ordered):
    assert_same_rows(rows_of_spark(runner(spark, skewed)), rows_of_sql(duck(skewed), sql),
                     ordered=ordered)


def test_enriched_sales_row_count_on_skewed_tables(spark, skewed):
    got = weather_reports.run_enriched_sales(spark, skewed).count()
    want = duck(skewed).execute(
        f"SELECT count(*) FROM ({weather_reports.ENRICHED_SALES_SQL})").fetchall()[0][0]
    assert got == want

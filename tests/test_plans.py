"""Physical plans of the reports: no Python evaluation, no pair products, filters at the scan."""

from __future__ import annotations

import pytest

from storecast.plans import approx, quality, sales_reports, weather_reports

REPORTS = [
    sales_reports.run_customer_summary, sales_reports.run_product_summary,
    sales_reports.run_top_cities, sales_reports.run_city_sales_measures,
    sales_reports.run_location_sales_measures, sales_reports.run_top_products_per_month,
    weather_reports.run_enriched_sales, weather_reports.run_orders_by_temperature,
    weather_reports.run_sales_with_same_day_weather,
    weather_reports.run_revenue_by_weather_same_day, weather_reports.run_latest_weather_per_location,
    quality.run_duplicate_customer_ids, quality.run_rejected_sales_files,
    approx.run_approx_orders_by_product,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("runner", REPORTS, ids=lambda f: f.__name__[4:])
def test_reports_stay_in_the_jvm_and_never_pair_all_rows(spark, sf001, runner):
    plan = _plan(runner(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_lookback_filter_reaches_the_parquet_scan(spark, sf001):
    plan = _plan(sales_reports.run_recent_sales(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date," in plan


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(sales_reports.run_product_summary(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,product_id:string,quantity:decimal(18,0)," \
           "price:decimal(12,2)>" in plan


def test_top_k_per_month_limits_before_the_shuffle(spark, sf001):
    plan = _plan(sales_reports.run_top_products_per_month(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_customer_join_sees_aggregated_sales(spark, sf001):
    df = sales_reports.run_customer_summary(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join Inner")
    assert join_at >= 0 and "Aggregate" in text[join_at:]


def test_city_join_sees_orders_counted_per_customer(spark, sf001):
    df = sales_reports.run_top_cities(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join LeftOuter")
    assert join_at >= 0 and "count(order_id" in text[join_at:]

"""Warehouse set-up and merged customers, on hand-sized tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from storecast import schemas
from storecast.plans.customers import merge_customers
from storecast.plans.loads import TARGET_SCHEMAS
from storecast.plans.warehouse import set_up_warehouse
from storecast.session import new_work_dir
from storecast.sources.store import TableStore
from tests.fixtures import frames


def test_set_up_creates_and_replaces_six_tables(spark):
    store = TableStore(spark, new_work_dir(spark, "set_up"), database="set_up_test")
    current = dict(zip(TARGET_SCHEMAS, frames(spark)))
    for _ in range(2):
        got = {tuple(r[:3]): r for r in set_up_warehouse(store, current).collect()}
        assert len(got) == 2 * (6 + 10 + 18)
        price = got["target", "sales_order", "price"]
        assert tuple(price[3:]) == (5, "decimal(12,2)", False, None, 5)
        assert tuple(got["target", "weather_details", "date"][3:]) == (16, "timestamp_ntz", True, None, 3)
        assert tuple(got["staging", "customer_details", "city"][3:]) == (7, "string", False, 100, 0)
        for name, df in current.items():
            assert sorted(map(str, store.current(name).collect())) == sorted(map(str, df.collect()))
            assert spark.table(f"{store.staging_database}.{name}").count() == 0


def test_a_person_has_one_record_and_all_sales(spark):
    # Made-up people: 1 and 2 share an e-mail address, 2 and 3 a phone number.
    people = [(1, None, None, "A@example.com ", None, None, None, None, D(1), None),
              (2, "Ann", None, "a@example.com", "555-0100-22", None, "North", None, None, None),
              (2, "Anna", None, None, None, None, None, None, None, None),
              (3, "Ann B", None, None, "5550100 22", None, "South", None, D(3), D(4)), (7, "Bob", None, None, None, None, None, None, None, None)]
    day = dt.datetime(2024, 1, 1)
    sales = [(1, 1, "A", D(1), D(5), day), (1, 2, "A", D(2), D(5), day), (2, 3, "B", None, None, day), (9, 8, "A", D(1), D(1), day)]
    store = TableStore(spark, new_work_dir(spark, "merge"), database="merge_test")
    got = merge_customers(store, spark.createDataFrame(sales, schemas.SALES_ORDER), spark.createDataFrame(people, schemas.CUSTOMER_DETAILS))
    rows = {r["person_id"]: tuple(r)[1:] for r in got.collect()}
    assert rows == {1: (3, "Ann", "A@example.com ", "555-0100-22", "North", D(3), D(4), 2, D(3), D(10)), 7: (1, "Bob", *[None] * 5, 0, D(0), D(0))}
    assert {tuple(r) for r in store.current("customer_persons").collect()} == {(1, 1), (2, 1), (3, 1), (7, 7)}

"""The loads against a file-by-file replay in plain Python, and their side effects."""

from __future__ import annotations

import collections
import datetime as dt
import os
from decimal import Decimal as D

import duckdb
import pytest

from storecast import schemas
from storecast.plans import loads
from storecast.session import new_work_dir
from storecast.sources import tables
from storecast.sources.files import read_sales_files
from storecast.sources.store import TableStore

UTC = dt.timezone.utc


def _store(spark, label):
    return TableStore(spark, new_work_dir(spark, label), database=f"t_{label}")


def _multiset(rows):
    return collections.Counter(tuple(r) for r in rows)


def _replay_sales(base, extract):
    """Apply files one at a time, in landing order then name, as the daily job would."""
    files = collections.defaultdict(list)
    for r in extract:
        files[(r[1], r[0])].append(r[2:])
    table = list(base)
    for key in sorted(files):
        rows = files[key]
        if any(r[0] is None or (r[2] is not None and len(r[2]) > 100) for r in rows):
            continue
        ids = {r[0] for r in rows}
        table = [t for t in table if t[0] not in ids] + rows
    return table


def test_sales_load_equals_file_by_file_replay(spark, odd):
    con = duckdb.connect()
    base = con.execute(f"SELECT * FROM '{odd}/sales_order.parquet'").fetchall()
    extract = con.execute(f"SELECT * FROM '{odd}/sales_extract.parquet'").fetchall()
    want = _multiset(_replay_sales(base, extract))
    store = _store(spark, "sales_replay")
    result = loads.load_sales_files(store, tables.sales_extract(spark, odd),
                                    tables.sales_order(spark, odd))
    assert _multiset(result.table.collect()) == want
    assert result.batches_accepted + result.batches_rejected == len(
        {(r[0], r[1]) for r in extract})
    audit = store.read_audit("sales_order_batches")
    assert audit.count() == result.batches_accepted + result.batches_rejected
    assert store.read_quarantine("sales_order").count() > 0


def _small(spark):
    t = [dt.datetime(2024, 1, d, 6, tzinfo=UTC) for d in (1, 2, 3)]
    day = dt.datetime(2023, 12, 30)
    base = [(1, 10, "A", D(1), D("1.00"), day), (2, 10, "B", D(1), D("2.00"), day),
            (2, 10, "C", D(1), D("3.00"), day), (3, 11, "A", D(1), D("4.00"), day)]
    extract = [
        ("f1.csv", t[0], 2, 10, "B", D(5), D("9.00"), day),
        ("f2.csv", t[1], None, 11, "A", D(1), D("1.00"), day),
        ("f2.csv", t[1], 3, 11, "Z", D(1), D("1.00"), day),
        ("f3.csv", t[2], 2, 10, "D", D(1), D("1.50"), day),
        ("f3.csv", t[2], 2, 10, "D", D(1), D("1.50"), day),
        ("f3.csv", t[2], 5, 12, "E" * 101, D(1), D("1.00"), day),
    ]
    return (spark.createDataFrame(base, schemas.SALES_ORDER),
            spark.createDataFrame(extract, schemas.SALES_EXTRACT))


def test_rejected_files_change_nothing_and_repeats_survive(spark):
    base, extract = _small(spark)
    store = _store(spark, "sales_small")
    result = loads.load_sales_files(store, extract, base)
    got = sorted(tuple(r)[:3] for r in result.table.collect())
    # f2 and f3 are rejected (NULL order id, over-long product id); f1 replaces order 2.
    assert got == [(1, 10, "A"), (2, 10, "B"), (3, 11, "A")]
    assert (result.batches_accepted, result.batches_rejected) == (1, 2)
    reasons = {r["batch"]: r["reason"] for r in store.read_audit("sales_order_batches").collect()}
    assert sorted(v for v in reasons.values() if v) == ["order_id_null", "product_id_too_long"]


def test_replaying_the_last_accepted_file_changes_nothing(spark, sf001):
    store = _store(spark, "sales_replay_twice")
    extract = tables.sales_extract(spark, sf001)
    first = loads.load_sales_files(store, extract, tables.sales_order(spark, sf001))
    before = _multiset(first.table.collect())
    last = (first.batches.where("status = 'accepted'")
            .orderBy("landed_at", "file_name", ascending=False).first())
    again = extract.where((extract["file_name"] == last["file_name"])
                          & (extract["landed_at"] == last["landed_at"]))
    second = loads.load_sales_files(store, again)
    assert _multiset(second.table.collect()) == before
    assert store.current("sales_order").count() == sum(before.values())


def test_published_table_is_sorted_by_order_date(spark, sf001):
    store = _store(spark, "sales_sorted")
    result = loads.load_sales_files(store, tables.sales_extract(spark, sf001),
                                    tables.sales_order(spark, sf001))
    path = store.current_location("sales_order")
    files = sorted(f for f in os.listdir(path.replace("file:", "")) if f.endswith(".parquet"))
    bounds = [duckdb.sql(f"SELECT min(order_date), max(order_date) FROM "
                         f"'{path.replace('file:', '')}/{f}'").fetchall()[0] for f in files]
    bounds = [b for b in bounds if b[0] is not None]
    assert all(a[1] <= b[0] for a, b in zip(bounds, bounds[1:]))
    assert result.table.count() > 0


def _replay_customers(base, feed_rows):
    fetches = collections.defaultdict(list)
    for r in feed_rows:
        fetches[r[0]].append(r[1:])
    table = list(base)
    limits = [255, 255, 255, 255, 100, 100, 100]
    for key in sorted(fetches):
        rows = fetches[key]
        bad = any(r[0] is None or any(v is not None and len(v) > m
                                      for v, m in zip(r[1:8], limits)) for r in rows)
        if bad:
            continue
        ids = {r[0] for r in rows}
        table = [t for t in table if t[0] not in ids] + rows
    return table


def test_customer_load_equals_fetch_by_fetch_replay(spark, odd):
    from storecast.plans.ingest import FLATTEN_CUSTOMER_FEED_SQL
    con = duckdb.connect()
    con.execute(f"CREATE VIEW customer_feed AS SELECT * FROM '{odd}/customer_feed.parquet'")
    flat = con.execute(FLATTEN_CUSTOMER_FEED_SQL).fetchall()
    base = con.execute(f"SELECT * FROM '{odd}/customer_details.parquet'").fetchall()
    want = _multiset(_replay_customers(base, flat))
    store = _store(spark, "customer_replay")
    result = loads.load_customer_feed(store, tables.customer_feed(spark, odd),
                                      tables.customer_details(spark, odd))
    assert _multiset(result.table.collect()) == want


def test_daily_load_reports_one_row_per_target(spark, sf001):
    store = _store(spark, "daily")
    inputs = {n: tables.read_table(spark, sf001, n)
              for n in ("sales_extract", "customer_feed", "weather_responses")}
    initial = {n: tables.read_table(spark, sf001, n)
               for n in ("sales_order", "customer_details", "weather_details")}
    out = {r["table_name"]: r for r in loads.daily_load(spark, store, inputs, initial).collect()}
    assert set(out) == {"sales_order", "customer_details", "weather_details"}
    assert out["sales_order"]["rows_read"] == inputs["sales_extract"].count()
    assert out["weather_details"]["failed_lookups"] > 0
    assert out["weather_details"]["batches_rejected"] >= 1
    assert out["customer_details"]["failed_lookups"] == 0
    runs = store.read_audit("loads").collect()
    assert [r["table_name"] for r in sorted(runs, key=lambda r: r["started_at"])] == [
        "sales_order", "customer_details", "weather_details"]
    for name, row in out.items():
        assert store.current(name).count() == row["rows_after"]


def test_sales_csv_files_load_by_position_and_keep_bad_bytes(spark, scratch_dir):
    # Made-up extract files: odd header names, CRLF line ends, a quoted field
    # with doubled quotes and a byte that is not valid UTF-8.
    folder = os.path.join(scratch_dir, "arrived")
    os.makedirs(folder)
    with open(os.path.join(folder, "store1_2024-01-01.csv"), "wb") as f:
        f.write(b'a,b,c,d,e,f\r\n7,1,"x ""y"", z",2,10.50,2024-01-01\r\n'
                b'8,1,caf\xff,1,1.00,2024-01-01\r\n')
    rows = {r["order_id"]: r for r in read_sales_files(spark, folder).collect()}
    assert rows[7]["product_id"] == 'x "y", z'
    assert rows[7]["order_date"] == dt.datetime(2024, 1, 1)
    assert rows[7]["file_name"] == "store1_2024-01-01.csv"
    assert rows[8]["product_id"] == "caf�"


def test_load_audit_lists_every_batch_once(spark, sf001):
    con = duckdb.connect()
    files = con.execute(f"SELECT count(DISTINCT (file_name, landed_at)) FROM "
                        f"'{sf001}/sales_extract.parquet'").fetchall()[0][0]
    fetches = con.execute(f"SELECT count(DISTINCT fetched_at) FROM "
                          f"'{sf001}/customer_feed.parquet'").fetchall()[0][0]
    audit = loads.run_load_audit(spark, sf001)
    counts = {r["table_name"]: r["count"] for r in audit.groupBy("table_name").count().collect()}
    assert counts["sales_order"] == files and counts["customer_details"] == fetches
    assert audit.where("status = 'rejected' AND reason IS NULL").count() == 0


def test_create_tables_registers_empty_targets_and_replaces_on_request(spark):
    store = _store(spark, "create")
    store.create_tables(loads.TARGET_SCHEMAS)
    assert all(store.current(n).count() == 0 for n in loads.TARGET_SCHEMAS)
    store.publish("sales_order", spark.createDataFrame(
        [(1, 1, "A", D(1), D("1.00"), dt.datetime(2024, 1, 1))], schemas.SALES_ORDER), [])
    store.create_tables(loads.TARGET_SCHEMAS)
    assert store.current("sales_order").count() == 1
    store.create_tables({"sales_order": schemas.SALES_ORDER}, replace=True)
    assert store.current("sales_order").count() == 0


def test_published_files_are_capped_and_stay_in_order(spark, sf001):
    store = TableStore(spark, new_work_dir(spark, "capped"), database="t_capped",
                       rows_per_file=500)
    loads.load_sales_files(store, tables.sales_extract(spark, sf001),
                           tables.sales_order(spark, sf001))
    path = store.current_location("sales_order").replace("file:", "")
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    counts = [duckdb.sql(f"SELECT count(*) FROM '{path}/{f}'").fetchall()[0][0] for f in files]
    assert max(counts) <= 500 and len(files) > 1
    bounds = [duckdb.sql(f"SELECT min(order_date), max(order_date) FROM '{path}/{f}'")
              .fetchall()[0] for f in files]
    bounds = [b for b in bounds if b[0] is not None]
    assert all(a[1] <= b[0] for a, b in zip(bounds, bounds[1:]))


def _one_file(spark, order_id):
    rows = [("new.csv", dt.datetime(2024, 1, 2, tzinfo=UTC), order_id, 1, "A", D("1"), D("2.00"), dt.datetime(2024, 1, 1))]
    return spark.createDataFrame(rows, schemas.SALES_EXTRACT)


def test_a_failed_audit_leaves_the_table_as_it_was(spark, monkeypatch):
    store = _store(spark, "failed_audit")
    initial = spark.createDataFrame([], schemas.SALES_ORDER)
    loads.load_sales_files(store, _one_file(spark, 1), initial)

    def fail(*args):
        raise OSError("no space left")

    monkeypatch.setattr(store, "append_audit", fail)
    with pytest.raises(OSError):
        loads.load_sales_files(store, _one_file(spark, 2))
    assert [r["order_id"] for r in store.current("sales_order").collect()] == [1]


def test_a_load_without_accepted_rows_writes_no_version(spark):
    store = _store(spark, "empty_load")
    loads.load_sales_files(store, _one_file(spark, 1), spark.createDataFrame([], schemas.SALES_ORDER))
    before = store.current("sales_order").inputFiles()
    result = loads.load_sales_files(store, _one_file(spark, None))
    assert result.batches_rejected == 1 and result.rows_after == 1
    assert store.current("sales_order").inputFiles() == before

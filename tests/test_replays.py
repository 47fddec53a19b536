"""Results worked out for all batches at once, against a replay of one batch after another in plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from storecast import schemas
from storecast.plans import analysis, customer_runs, load_history, loads
from storecast.plans.ingest import FLATTEN_CUSTOMER_FEED_SQL, PARSED_WEATHER_CTE_SQL, WEATHER_COLUMNS_SQL
from storecast.session import new_work_dir
from storecast.sources import tables
from storecast.sources.store import TableStore
from tests.compare import duck

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(params=FOLDERS)
def folder(request, odd, sf001):
    return odd if request.param == "odd" else sf001


def _utc(t):
    return t if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _files(con):
    """Accepted sales files in order, each with its lines."""
    files = collections.defaultdict(list)
    for r in con.execute("SELECT * FROM sales_extract").fetchall():
        files[(_utc(r[1]), r[0])].append(r[2:])
    return [(key, rows) for key, rows in sorted(files.items())
            if not any(r[0] is None or (r[2] is not None and len(r[2]) > 100) for r in rows)]


def _apply(table, rows):
    """The lines by order after a file, and the change in copies of each line."""
    change = collections.Counter(rows)
    for order in {r[0] for r in rows}:
        change.subtract(table.pop(order, []))
    for r in rows:
        table.setdefault(r[0], []).append(r)
    return {row: n for row, n in change.items() if n}


def _stored(con):
    table = collections.defaultdict(list)
    for r in con.execute("SELECT * FROM sales_order").fetchall():
        table[r[0]].append(r)
    return table


def test_published_changes_equal_a_replay(spark, folder):
    con = duck(folder)
    table, want = _stored(con), {}
    for (landed, name), rows in _files(con):
        want |= {(name, landed, *row): n for row, n in _apply(table, rows).items()}
    out = new_work_dir(spark, "changes")
    sales, extract = tables.sales_order(spark, folder), tables.sales_extract(spark, folder)
    days = extract.where("landed_at < timestamp '2024-02-10 00:00:00'")
    early = load_history.publish_sales_changes(spark, sales, days, out)
    assert 0 < early.count() < len(want)
    for _ in range(2):  # the second run finds nothing new
        got = load_history.publish_sales_changes(spark, sales, extract, out).collect()
        assert {(r[0], _utc(r[1].astimezone()), *r[2:8]): r["change"] for r in got} == want and len(got) == len(want)


def _report(table):
    months = {}
    for rows in table.values():
        for r in rows:
            if r[5] is not None:
                seen = months.setdefault(r[5].date().replace(day=1), [0, set(), 0])
                seen[0] += 1
                seen[1].add(r[0])
                seen[2] += r[4] or 0
    return {m: (lines, len(orders), rev) for m, (lines, orders, rev) in months.items()}


def test_reported_revenue_equals_a_replay(spark, folder):
    con = duck(folder)
    table = _stored(con)
    last = _report(table)
    want = {(m, None): (*v, None) for m, v in last.items()}
    by_day = collections.defaultdict(list)
    for (landed, _), rows in _files(con):
        by_day[landed.date()].append(rows)
    for day, files in sorted(by_day.items()):
        for rows in files:
            _apply(table, rows)
        now = _report(table)
        for m in now.keys() | last.keys():
            new, old = now.get(m, (0, 0, 0)), last.get(m, (0, 0, 0))
            if new != old:
                want[(m, day)] = (*new, new[2] - old[2])
        last = now
    got = load_history.run_reported_revenue_history(spark, folder).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def test_customer_runs_equal_a_replay(spark, folder):
    con = duck(folder)
    people, weather = (con.execute(f"SELECT * FROM {t}").fetchall() for t in ("customer_details", "weather_details"))
    observed = {r[0]: r[1:] for r in con.execute(f"WITH {PARSED_WEATHER_CTE_SQL} SELECT response_id, {WEATHER_COLUMNS_SQL} FROM parsed").fetchall()}
    answers = {}
    for when, number, lat, lon in con.execute("""
            SELECT requested_at, response_id, TRY_CAST(trim(req_lat) AS DECIMAL(18,4)), TRY_CAST(trim(req_lon) AS DECIMAL(18,4))
            FROM weather_responses ORDER BY requested_at, response_id""").fetchall():
        answers.setdefault((_utc(when).date(), lat, lon), number)
    fetches = collections.defaultdict(list)
    for r in con.execute(FLATTEN_CUSTOMER_FEED_SQL).fetchall():
        fetches[_utc(r[0])].append(r[1:])
    limits = list(schemas.CUSTOMER_MAX_LENGTH.values())
    want = {}
    for when, rows in sorted(fetches.items()):
        places = {r[8:] for r in rows if None not in r[8:]}
        found = [observed[n] for p in places if (n := answers.get((when.date(), *p))) in observed]
        bad = any(r[0] is None or any(v is not None and len(v) > m for v, m in zip(r[1:8], limits)) for r in rows)
        loaded, moves = bool(found) and not bad, [0] * 4
        if loaded:
            ids = {r[0] for r in rows}
            stay = [p for p in people if p[0] not in ids]
            moves[:2] = len(people) - len(stay), len(rows)
            people = stay + rows
            if not any(len(r[1] or "") > 55 or len(r[2] or "") > 255 or len(r[3] or "") > 100 for r in found):
                keys = {r[15:] for r in found}
                stay = [w for w in weather if w[15:] not in keys]
                moves[2:] = len(weather) - len(stay), len(found)
                weather = stay + found
        want[when] = (len(rows), len(places), len(places) - len(found), loaded, *moves)

    store = TableStore(spark, new_work_dir(spark, "runs"), database=f"runs_{abs(hash(folder))}")
    got = customer_runs.load_customers_and_weather(
        store, tables.customer_feed(spark, folder), tables.weather_responses(spark, folder),
        tables.customer_details(spark, folder), tables.weather_details(spark, folder)).collect()
    assert {_utc(r[0].astimezone()): tuple(r[1:]) for r in got} == want
    assert any(r["loaded"] for r in got) and not all(r["loaded"] for r in got)
    for name, rows in (("customer_details", people), ("weather_details", weather)):
        assert collections.Counter(map(tuple, store.current(name).collect())) == collections.Counter(rows)


def test_analyses_are_published_together_or_not_at_all(spark, sf001, monkeypatch):
    store = TableStore(spark, new_work_dir(spark, "analysis"), database="analysis_test")
    inputs = {n: tables.read_table(spark, sf001, n) for n in ("sales_extract", "customer_feed", "weather_responses")}
    initial = {n: tables.read_table(spark, sf001, n) for n in loads.TARGET_SCHEMAS}
    with monkeypatch.context() as broken:
        broken.setattr(loads, "load_weather_responses", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            analysis.refresh_analysis(spark, store, inputs, initial)
    assert not store.exists("analysis")
    first = collections.Counter(map(tuple, analysis.refresh_analysis(spark, store, inputs, initial).collect()))
    assert len({r[0] for r in first}) == 11
    assert sum(r[2] for r in first if r[0] == "monthly_orders") > 0
    revenue = [r[2] for r in first if r[0] == "lifetime_revenue"]
    assert revenue == [store.current("sales_order").selectExpr("cast(sum(price) as decimal(30,2))").first()[0]]
    again = analysis.refresh_analysis(spark, store, inputs, initial)
    assert collections.Counter(map(tuple, again.collect())) == first

"""The three loads and the daily job: validate, stage, upsert, publish, audit.

Each load takes arrived input in batches (sales: one extract file, a
``(file_name, landed_at)`` pair; customers: one fetch, a ``fetched_at``;
weather: one UTC day of lookups), rejects invalid batches whole, and
replaces every target row whose key an accepted batch holds by that batch's
rows.  The accepted batches are applied in one set-based pass with the same
result as applying them one by one in order (see
:mod:`storecast.operators.upsert`), so the target is rewritten once per run,
not once per batch.

Steps of every load:

1. validate each batch against the target's column rules, before any write;
2. set rejected batches (and failed weather lookups) aside in quarantine,
   with the reason;
3. stage the accepted rows (a written copy, which cuts the lineage);
4. compute the new target and publish it as a complete new version, sorted
   for data skipping, switched in only after the write succeeded;
5. append one audit row per batch.

A load that fails records the error in the audit table, leaves its target
unchanged and raises.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast import schemas
from storecast.functions.time import utc_date
from storecast.operators.upsert import apply_ordered_batches
from storecast.operators.validate import Rule, any_broken, rejection_reason, rules_for
from storecast.session import new_work_dir
from storecast.sources import payloads, tables
from storecast.sources.lookup import MAY_HAVE_BEEN_ASKED, REQUESTS, Fetch, ask_weather, instant, weather_requests
from storecast.sources.store import TableStore
from storecast.plans.ingest import PARSED_WEATHER_CTE_SQL, WEATHER_COLUMNS_SQL

ACCEPTED = "accepted"
REJECTED = "rejected"

SALES_BATCH = ["landed_at", "file_name"]
CUSTOMER_BATCH = ["fetched_at"]
WEATHER_BATCH = ["batch_day"]


class LoadError(RuntimeError):
    """A load failed; its target was left unchanged."""


@dataclass
class LoadResult:
    """What a load did: the published table and the per-batch audit rows."""

    table_name: str
    table: DataFrame
    batches: DataFrame
    rows_read: int = 0
    batches_accepted: int = 0
    batches_rejected: int = 0
    failed_lookups: int = 0
    rows_after: int = 0


def _broken_rules(rules: list[Rule]) -> Column:
    """Names of the rules a row breaks, as an array (empty when none)."""
    return F.transform(F.filter(F.array(*[r.broken() for r in rules]), lambda x: x.isNotNull()),
                       lambda x: x["rule"])


def _batch_status(rows: DataFrame, batch_cols: list[str], rules: list[Rule]) -> DataFrame:
    """One row per batch: rows read, bad rows, the broken rules and accepted/rejected."""
    checked = rows.withColumn("_broken", _broken_rules(rules))
    per_batch = checked.groupBy(*batch_cols).agg(
        F.count(F.lit(1)).cast("long").alias("rows_read"),
        F.count(F.when(F.size("_broken") > 0, True)).cast("long").alias("bad_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_broken")))).alias("rules"))
    return per_batch.withColumns({
        "status": F.when(F.col("bad_rows") > 0, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)),
        "reason": F.when(F.col("bad_rows") > 0, F.array_join("rules", ",")),
    })


def _repair_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace invalid UTF-8 in text columns with U+FFFD, keeping the rows."""
    return df.withColumns({c: F.make_valid_utf8(F.col(c)) for c in cols})


def _audit_rows(status: DataFrame, table: str, run_id: str, batch_cols: list[str]) -> DataFrame:
    batch = F.to_json(F.struct(*[F.col(c) for c in batch_cols]))
    return status.select(
        F.lit(run_id).alias("run_id"), F.lit(table).alias("table_name"),
        batch.alias("batch"), "rows_read", "bad_rows", "status", "reason",
        F.current_timestamp().alias("loaded_at"))


def _counts(status: DataFrame) -> tuple[int, int, int]:
    row = status.agg(
        F.coalesce(F.sum("rows_read"), F.lit(0)).alias("r"),
        F.count(F.when(F.col("status") == ACCEPTED, True)).alias("a"),
        F.count(F.when(F.col("status") == REJECTED, True)).alias("j")).first()
    return int(row["r"]), int(row["a"]), int(row["j"])


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def base_table(store: TableStore, table: str, initial: DataFrame | None) -> DataFrame:
    """The current target: the published version, else the given initial rows."""
    if store.exists(table):
        return store.current(table)
    if initial is None:
        raise LoadError(f"{table} has no published version and no initial rows were given")
    return initial


def publish_merged(store: TableStore, table: str, target: DataFrame, staged: DataFrame, status: DataFrame,
             run_id: str, keys: list[str], batch_cols: list[str], columns: list[str],
             sort_cols: list[str], version: str | None, part: str | None) -> DataFrame:
    """Merge the accepted rows into the target: write, record the batches, then switch.

    A published table stays untouched when no batch brought a row.
    """
    def audit() -> None:
        store.append_audit(f"{table}_batches", _audit_rows(status, table, run_id, batch_cols), part)

    if version is None and store.exists(table) and staged.isEmpty():
        audit()
        store.rows_written[table] = target.count()
        return target
    merged = apply_ordered_batches(target, staged, keys, batch_cols)
    return store.publish(table, merged.select(*columns), sort_cols, version, before_switch=audit)


# --------------------------------------------------------------------------
# Sales


def load_sales_files(store: TableStore, extract: DataFrame, initial: DataFrame | None = None,
                     run_id: str | None = None, base: DataFrame | None = None,
                     version: str | None = None, part: str | None = None) -> LoadResult:
    """Load arrived sales extract files into ``sales_order``.

    ``base`` overrides the starting table (a stream passes its previous
    version), ``version`` names the published version and ``part`` makes the
    quarantine and audit writes replace one part instead of appending, so a
    replayed stream batch leaves no duplicates.  A file with a NULL ``order_id`` or a ``product_id`` over 100 characters
    is rejected whole.  Each accepted file replaces all rows of the order ids
    it holds; files apply in landing order, then by name.
    """
    run_id = run_id or new_run_id()
    table = "sales_order"
    rules = rules_for(schemas.SALES_NOT_NULL, schemas.SALES_MAX_LENGTH)
    rows = _repair_text(extract.select("file_name", "landed_at", *schemas.SALES_COLUMNS), ["product_id"])
    status = store.stage(f"{table}_batches", _batch_status(rows, SALES_BATCH, rules))

    rejected = status.where(F.col("status") == REJECTED).select(*SALES_BATCH)
    store.quarantine(table, rows.join(rejected, SALES_BATCH).withColumns(
        {"reason": rejection_reason(rules, "file_rejected"), "run_id": F.lit(run_id)}), part)

    accepted = status.where(F.col("status") == ACCEPTED).select(*SALES_BATCH)
    staged = store.stage(table, rows.join(accepted, SALES_BATCH, "left_semi"))
    target = base if base is not None else base_table(store, table, initial)
    published = publish_merged(store, table, target, staged, status, run_id, schemas.SALES_KEY, SALES_BATCH,
                         schemas.SALES_COLUMNS, schemas.SALES_SORT, version, part)
    read, ok, bad = _counts(status)
    return LoadResult(table, published, status, read, ok, bad,
                      rows_after=store.rows_written[table])


# --------------------------------------------------------------------------
# Customers


def load_customer_feed(store: TableStore, feed: DataFrame, initial: DataFrame | None = None,
                       run_id: str | None = None, base: DataFrame | None = None,
                       version: str | None = None, part: str | None = None) -> LoadResult:
    """Flatten customer API records and upsert ``customer_details`` by id, one fetch per batch.

    A fetch with a NULL id or over-long text is rejected whole.  An accepted
    fetch replaces all rows of its ids by its records; no history is kept.
    """
    run_id = run_id or new_run_id()
    table = "customer_details"
    rules = rules_for(schemas.CUSTOMER_NOT_NULL, schemas.CUSTOMER_MAX_LENGTH)
    rows = payloads.flatten_customer_records(feed, keep=["fetched_at"])
    status = store.stage(f"{table}_batches", _batch_status(rows, CUSTOMER_BATCH, rules))

    rejected = status.where(F.col("status") == REJECTED).select(*CUSTOMER_BATCH)
    store.quarantine(table, rows.join(rejected, CUSTOMER_BATCH).withColumns(
        {"reason": rejection_reason(rules, "fetch_rejected"), "run_id": F.lit(run_id)}), part)

    accepted = status.where(F.col("status") == ACCEPTED).select(*CUSTOMER_BATCH)
    staged = store.stage(table, rows.join(accepted, CUSTOMER_BATCH, "left_semi"))
    target = base if base is not None else base_table(store, table, initial)
    published = publish_merged(store, table, target, staged, status, run_id, schemas.CUSTOMER_KEY, CUSTOMER_BATCH,
                         schemas.CUSTOMER_COLUMNS, schemas.CUSTOMER_SORT, version, part)
    read, ok, bad = _counts(status)
    return LoadResult(table, published, status, read, ok, bad,
                      rows_after=store.rows_written[table])


# --------------------------------------------------------------------------
# Weather


def weather_batches(responses: DataFrame) -> DataFrame:
    """Lookups with their batch (UTC day of the request), parsed body and failure reason."""
    return payloads.with_lookup_outcome(responses).withColumn(
        "batch_day", utc_date(F.col("requested_at")))


def load_weather_responses(store: TableStore, responses: DataFrame,
                           initial: DataFrame | None = None,
                           run_id: str | None = None,
                           base: DataFrame | None = None, version: str | None = None,
                           part: str | None = None) -> LoadResult:
    """Parse stored lookup responses and upsert ``weather_details`` by (date, lat, lon).

    Failed lookups are set aside with their reason.  Each UTC day of
    requests is one batch; a day with over-long condition text is rejected,
    and so is a day on which every lookup failed.  Observations whose time or
    place doesn't fit the table's key columns are set aside one by one.
    """
    run_id = run_id or new_run_id()
    table = "weather_details"
    # Parse every body once and stage the result; the failure list, the
    # per-day counts and the observation rows all read the staged copy.
    outcome = store.stage(f"{table}_parsed", weather_batches(responses).select(
        "response_id", "requested_at", "req_lat", "req_lon", "status", "error", "reason",
        "batch_day", *payloads.weather_rows(F.col("_p"))))

    failures = outcome.where(F.col("reason").isNotNull()).select(
        "response_id", "requested_at", "req_lat", "req_lon", "status", "error", "reason",
        "batch_day")
    store.quarantine(f"{table}_failed_lookups", failures.withColumn("run_id", F.lit(run_id)),
                     part)

    lookups = (outcome.groupBy("batch_day")
               .agg(F.count(F.lit(1)).cast("long").alias("lookups"),
                    F.count(F.when(F.col("reason").isNull(), True)).cast("long").alias("ok")))
    rows = (outcome.where(F.col("reason").isNull())
            .select("batch_day", "response_id", *schemas.WEATHER_COLUMNS))
    rules = rules_for([], schemas.WEATHER_MAX_LENGTH)
    parsed = _batch_status(rows, WEATHER_BATCH, rules)
    status = lookups.join(parsed, WEATHER_BATCH, "left").select(
        "batch_day", F.col("lookups").alias("rows_read"),
        F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"),
        F.when(F.col("ok") == 0, F.lit(REJECTED))
         .otherwise(F.coalesce("status", F.lit(ACCEPTED))).alias("status"),
        F.when(F.col("ok") == 0, F.lit("every_lookup_failed"))
         .otherwise(F.col("reason")).alias("reason"),
        (F.col("lookups") - F.col("ok")).alias("failed_lookups"))
    status = store.stage(f"{table}_batches", status)

    failed = int(status.agg(F.coalesce(F.sum("failed_lookups"), F.lit(0))).first()[0])

    judged = rows.join(status.select(*WEATHER_BATCH, F.col("status").alias("_status")), WEATHER_BATCH)
    keyless = any_broken(rules_for(schemas.WEATHER_NOT_NULL, {}))
    every_rule = rules_for(schemas.WEATHER_NOT_NULL, schemas.WEATHER_MAX_LENGTH)
    store.quarantine(table, judged.where((F.col("_status") == REJECTED) | keyless).drop("_status").withColumns(
        {"reason": rejection_reason(every_rule, "day_rejected"), "run_id": F.lit(run_id)}), part)

    staged = store.stage(table, judged.where((F.col("_status") == ACCEPTED) & ~keyless).drop("_status"))
    target = base if base is not None else base_table(store, table, initial)
    published = publish_merged(store, table, target, staged, status, run_id, schemas.WEATHER_KEY, WEATHER_BATCH,
                         schemas.WEATHER_COLUMNS, schemas.WEATHER_SORT, version, part)
    read, ok, bad = _counts(status)
    return LoadResult(table, published, status, read, ok, bad, failed_lookups=failed,
                      rows_after=store.rows_written[table])


# --------------------------------------------------------------------------
# Fetching and loading in one run


def look_up_weather(store: TableStore, places: DataFrame, fetch: Fetch, requested_at: dt.datetime, run_id: str,
                    partitions: int = 8, groups: int = 10) -> DataFrame:
    """The weather service's answers for every distinct ``(lat, lon)``, as received.

    Each place is requested at most once per ``run_id``, whatever fails: the
    requests of a group of places are written before the first call, and no
    written request is made again.  One without a stored answer is returned as
    a failed lookup.  Requests and answers lie under ``<store>/_raw``.
    """
    spark = store.spark
    asked_dir, answers_dir = (f"{store.root}/_raw/{name}/run={run_id}" for name in ("weather_requests", "weather_responses"))
    # Empty first parts, so that there is always something to read.
    spark.createDataFrame([], REQUESTS).write.parquet(f"{asked_dir}/attempt={uuid.uuid4().hex}")
    spark.createDataFrame([], schemas.WEATHER_RESPONSES).write.mode("append").parquet(answers_dir)
    places = places.select("lat", "lon").where("lat is not null and lon is not null").distinct()
    for group in range(groups):
        asked = spark.read.schema(REQUESTS).parquet(asked_dir).select(F.col("req_lat").cast("decimal(18,4)").alias("lat"),
                                                                      F.col("req_lon").cast("decimal(18,4)").alias("lon"))
        new = places.where(F.pmod(F.xxhash64("lat", "lon"), F.lit(groups)) == group).join(asked, ["lat", "lon"], "left_anti")
        attempt = f"{asked_dir}/attempt={uuid.uuid4().hex}"
        weather_requests(new, requested_at).repartition(partitions).write.parquet(attempt)
        ask_weather(spark.read.schema(REQUESTS).parquet(attempt), fetch, requested_at).write.mode("append").parquet(answers_dir)
    answers = spark.read.schema(schemas.WEATHER_RESPONSES).parquet(answers_dir).select(*schemas.WEATHER_RESPONSES.fieldNames())
    unanswered = spark.read.schema(REQUESTS).parquet(asked_dir).join(answers, ["req_lat", "req_lon"], "left_anti").select(
        "response_id", instant(requested_at).alias("requested_at"), "req_lat", "req_lon", F.lit(None).cast("int").alias("status"),
        F.lit(MAY_HAVE_BEEN_ASKED).alias("error"), F.lit(None).cast("string").alias("body"))
    return answers.unionByName(unanswered)


def fetch_and_load_weather(store: TableStore, customers: DataFrame, fetch: Fetch, requested_at: dt.datetime,
                           initial: DataFrame | None = None, partitions: int = 8,
                           run_id: str | None = None, groups: int = 10) -> LoadResult:
    """Look up the weather at every distinct customer place and load it."""
    run_id = run_id or new_run_id()
    return load_weather_responses(store, look_up_weather(store, customers, fetch, requested_at, run_id, partitions, groups), initial, run_id)


# --------------------------------------------------------------------------
# The daily job

TARGET_SCHEMAS = {
    "sales_order": schemas.SALES_ORDER,
    "customer_details": schemas.CUSTOMER_DETAILS,
    "weather_details": schemas.WEATHER_DETAILS,
}

RUN_AUDIT_SCHEMA = ("run_id string, table_name string, started_at timestamp, "
                    "ended_at timestamp, rows_read bigint, batches_accepted bigint, "
                    "batches_rejected bigint, failed_lookups bigint, rows_after bigint, "
                    "error string")

SUMMARY_SCHEMA = ("table_name string, rows_read bigint, batches_accepted bigint, "
                  "batches_rejected bigint, failed_lookups bigint, rows_after bigint")


def daily_load(spark: SparkSession, store: TableStore, inputs: dict[str, DataFrame],
               initial: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load sales files, then customers, then weather; one summary row per target.

    ``inputs`` holds ``sales_extract``, ``customer_feed`` and
    ``weather_responses``.  A weather day whose lookups all failed counts as a
    rejected batch; the other days still load.  ``initial`` gives the starting rows of a target the
    store does not hold yet; without it an empty table is created.  Each
    load's start, end, counts and error are appended to the ``loads`` audit
    table; a failed load is recorded and then raised, and leaves its target
    unchanged.
    """
    initial = initial or {}
    run_id = new_run_id()
    store.create_tables({name: schema for name, schema in TARGET_SCHEMAS.items()
                         if name not in initial})
    store.create_staging_tables(TARGET_SCHEMAS)

    steps = [
        ("sales_order", lambda: load_sales_files(
            store, inputs["sales_extract"], initial.get("sales_order"), run_id)),
        ("customer_details", lambda: load_customer_feed(
            store, inputs["customer_feed"], initial.get("customer_details"), run_id)),
        ("weather_details", lambda: load_weather_responses(
            store, inputs["weather_responses"], initial.get("weather_details"), run_id)),
    ]
    summary = []
    for name, step in steps:
        started = dt.datetime.now(dt.timezone.utc)
        try:
            result = step()
            rows_after = result.rows_after
        except Exception as exc:
            _record_run(spark, store, run_id, name, started, None, 0, str(exc))
            raise
        _record_run(spark, store, run_id, name, started, result, rows_after, None)
        summary.append((name, result.rows_read, result.batches_accepted,
                        result.batches_rejected, result.failed_lookups, rows_after))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def _record_run(spark: SparkSession, store: TableStore, run_id: str, table: str,
                started: dt.datetime, result: LoadResult | None, rows_after: int,
                error: str | None) -> None:
    ended = dt.datetime.now(dt.timezone.utc)
    row = (run_id, table, started, ended,
           result.rows_read if result else 0,
           result.batches_accepted if result else 0,
           result.batches_rejected if result else 0,
           result.failed_lookups if result else 0,
           rows_after, error)
    store.append_audit("loads", spark.createDataFrame([row], RUN_AUDIT_SCHEMA))


# --------------------------------------------------------------------------
# Runners: load a table folder's arrived input on top of its current tables,
# publishing into a fresh store under the session's shared checkpoint folder.


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label),
                      database=f"storecast_{uuid.uuid4().hex[:8]}")


def run_load_sales_files(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "load_sales_files")
    return load_sales_files(store, tables.sales_extract(spark, root),
                            tables.sales_order(spark, root)).table


def run_load_customer_feed(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "load_customer_feed")
    return load_customer_feed(store, tables.customer_feed(spark, root),
                              tables.customer_details(spark, root)).table


def run_load_weather_responses(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "load_weather_responses")
    return load_weather_responses(store, tables.weather_responses(spark, root),
                                  tables.weather_details(spark, root)).table


def load_audit(spark: SparkSession, store: TableStore) -> DataFrame:
    """The per-batch audit rows of every load the store has run, newest last."""
    frames = [store.read_audit(f"{t}_batches") for t in TARGET_SCHEMAS
              if _audit_exists(store, f"{t}_batches")]
    if not frames:
        return spark.createDataFrame(
            [], "run_id string, table_name string, batch string, rows_read bigint, "
                "bad_rows bigint, status string, reason string, loaded_at timestamp")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _audit_exists(store: TableStore, name: str) -> bool:
    from pyspark.errors import AnalysisException
    try:
        store.read_audit(name).schema
        return True
    except AnalysisException:
        return False


def run_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily load over a table folder and return its per-batch audit rows."""
    store = _store(spark, "load_audit")
    inputs = {n: tables.read_table(spark, root, n)
              for n in ("sales_extract", "customer_feed", "weather_responses")}
    initial = {n: tables.read_table(spark, root, n) for n in TARGET_SCHEMAS}
    daily_load(spark, store, inputs, initial)
    return load_audit(spark, store).select(
        "table_name", "batch", "rows_read", "bad_rows", "status", "reason")


def run_daily_load(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "daily_load")
    inputs = {n: tables.read_table(spark, root, n)
              for n in ("sales_extract", "customer_feed", "weather_responses")}
    initial = {n: tables.read_table(spark, root, n) for n in TARGET_SCHEMAS}
    return daily_load(spark, store, inputs, initial)


# --------------------------------------------------------------------------
# The loads' results in DuckDB SQL: for each key held by an accepted batch,
# the rows of the last accepted batch holding it; other keys keep their rows.

LOAD_SALES_FILES_SQL = """
WITH f AS (SELECT file_name, landed_at,
                  bool_or(order_id IS NULL OR coalesce(length(product_id) > 100, false)) AS bad
           FROM sales_extract GROUP BY file_name, landed_at),
a AS (SELECT e.*, dense_rank() OVER (PARTITION BY e.order_id
                  ORDER BY e.landed_at DESC, e.file_name DESC) AS rk
      FROM sales_extract e JOIN f USING (file_name, landed_at) WHERE NOT f.bad)
SELECT * FROM sales_order WHERE order_id NOT IN (SELECT order_id FROM a)
UNION ALL
SELECT order_id, customer_id, product_id, quantity, price, order_date FROM a WHERE rk = 1
"""

_FEED_ROWS_SQL = """
r AS (SELECT fetched_at, id, name, username, email, phone, address.suite AS suite,
             address.city AS city, address.zipcode AS zipcode,
             TRY_CAST(trim(address.geo.lat, E' \\t\\n\\r') AS DECIMAL(18,4)) AS lat,
             TRY_CAST(trim(address.geo.lng, E' \\t\\n\\r') AS DECIMAL(18,4)) AS lon
      FROM customer_feed),
f AS (SELECT fetched_at,
             bool_or(id IS NULL OR coalesce(length(name) > 255, false)
                     OR coalesce(length(username) > 255, false)
                     OR coalesce(length(email) > 255, false)
                     OR coalesce(length(phone) > 255, false)
                     OR coalesce(length(suite) > 100, false)
                     OR coalesce(length(city) > 100, false)
                     OR coalesce(length(zipcode) > 100, false)) AS bad
      FROM r GROUP BY fetched_at),
a AS (SELECT r.*, dense_rank() OVER (PARTITION BY r.id ORDER BY r.fetched_at DESC) AS rk
      FROM r JOIN f USING (fetched_at) WHERE NOT f.bad)
"""

LOAD_CUSTOMER_FEED_SQL = f"""
WITH {_FEED_ROWS_SQL}
SELECT * FROM customer_details WHERE id NOT IN (SELECT id FROM a)
UNION ALL
SELECT id, name, username, email, phone, suite, city, zipcode, lat, lon FROM a WHERE rk = 1
"""

LOAD_WEATHER_RESPONSES_SQL = f"""
WITH {PARSED_WEATHER_CTE_SQL},
p AS (SELECT *, CAST(timezone('UTC', requested_at) AS DATE) AS batch_day FROM parsed),
f AS (SELECT batch_day,
             bool_or(coalesce(length(weather_type) > 55, false)
                     OR coalesce(length(description) > 255, false)
                     OR coalesce(length(base) > 100, false)) AS bad
      FROM p GROUP BY batch_day),
a AS (SELECT p.*, dense_rank() OVER (PARTITION BY date, lat, lon ORDER BY p.batch_day DESC) AS rk
      FROM p JOIN f USING (batch_day) WHERE NOT f.bad)
SELECT * FROM weather_details w
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.date = w.date AND a.lat = w.lat AND a.lon = w.lon)
UNION ALL
SELECT {WEATHER_COLUMNS_SQL} FROM a WHERE rk = 1
"""

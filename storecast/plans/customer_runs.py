"""The daily customer run: the fetched customers, and the weather at their places, loaded together.

A run takes the records of one customer fetch and one weather answer for each
of their places.  It loads nothing if a record breaks a rule of the customer
table or if no lookup succeeded.  Otherwise its records replace all customers
with their ids, and its observations replace those of the same time and place.

Many runs are applied in one pass with the same result as one after another.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast import schemas
from storecast.functions.text import parse_coordinate
from storecast.functions.time import utc_date
from storecast.operators.validate import any_broken, rejection_reason, rules_for
from storecast.plans import loads
from storecast.session import new_work_dir
from storecast.sources import payloads, tables
from storecast.sources.lookup import Fetch, customer_records, fetch_pages
from storecast.sources.store import TableStore

RUN = ["fetched_at"]
COUNTS = ["records", "places", "failed_lookups"]
MOVES = ["customers_deleted", "customers_added", "weather_deleted", "weather_added"]


def place_lookups(records: DataFrame, responses: DataFrame) -> DataFrame:
    """The answer for each run and place: the first one requested that day, with NULLs where there is none.

    ``records`` are flat customer rows with ``fetched_at``.
    """
    places = (records.where("lat is not null and lon is not null").select("fetched_at", "lat", "lon").distinct()
              .withColumn("day", utc_date(F.col("fetched_at"))))
    answer = F.struct("requested_at", "response_id", "req_lat", "req_lon", "status", "error", "body")
    first = (responses.select(utc_date(F.col("requested_at")).alias("day"), parse_coordinate(F.col("req_lat")).alias("lat"),
                              parse_coordinate(F.col("req_lon")).alias("lon"), answer.alias("answer"))
             .groupBy("day", "lat", "lon").agg(F.min("answer").alias("answer")))
    return (places.join(first, ["day", "lat", "lon"], "left")
            .select("fetched_at", F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"), "answer.*"))


def _moves(target: DataFrame, accepted: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows that each run takes out of the table and adds to it.

    A run takes out what the last run with the same key added, or the stored
    rows of that key.
    """
    brought = accepted.groupBy(*keys, "fetched_at").agg(F.count(F.lit(1)).alias("added"))
    stored = (target.join(accepted.select(*keys).distinct(), keys, "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("added"))
              .withColumn("fetched_at", F.lit(None).cast("timestamp")))
    in_order = Window.partitionBy(*keys).orderBy(F.col("fetched_at").asc_nulls_first())
    return (brought.unionByName(stored).withColumn("deleted", F.lag("added", 1, 0).over(in_order)).where("fetched_at is not null")
            .groupBy("fetched_at").agg(F.sum("deleted").alias(f"{name}_deleted"), F.sum("added").alias(f"{name}_added")))


def load_customers_and_weather(store: TableStore, feed: DataFrame, responses: DataFrame, customers: DataFrame | None = None,
                               weather: DataFrame | None = None, run_id: str | None = None) -> DataFrame:
    """Apply every fetch of ``feed``, with its answers among ``responses``, to both tables; one row per run.

    Failed lookups, runs that load nothing and observations that don't fit the
    weather table are set aside with the reason.  ``customers`` and ``weather``
    are the starting rows where the store has no table yet.
    """
    run_id = run_id or loads.new_run_id()
    customer_rules = rules_for(schemas.CUSTOMER_NOT_NULL, schemas.CUSTOMER_MAX_LENGTH)
    weather_rules = rules_for(schemas.WEATHER_NOT_NULL, schemas.WEATHER_MAX_LENGTH)
    records = store.stage("customer_records", payloads.flatten_customer_records(feed, keep=RUN))
    lookups = payloads.with_lookup_outcome(place_lookups(records, responses))
    asked = store.stage("weather_lookups", lookups.select(*RUN, "place_lat", "place_lon", "response_id", "requested_at", "status", "error",
                                                          "reason", *payloads.weather_rows(F.col("_p"))))
    failed = F.col("reason").isNotNull()
    store.quarantine("weather_details_failed_lookups", asked.where(failed).drop(*schemas.WEATHER_COLUMNS).withColumn("run_id", F.lit(run_id)))

    per_fetch = records.groupBy(*RUN).agg(F.count(F.lit(1)).alias("records"), F.count_if(any_broken(customer_rules)).alias("bad_records"))
    per_lookup = asked.groupBy(*RUN).agg(F.count(F.lit(1)).alias("places"), F.count_if(failed).alias("failed_lookups"),
                                         F.count_if(~failed & any_broken(weather_rules)).alias("bad_observations"))
    runs = store.stage("customer_runs", per_fetch.join(per_lookup, RUN, "left").na.fill(0).withColumns({
        "loaded": (F.col("bad_records") == 0) & (F.col("places") > F.col("failed_lookups")),
        "loads_weather": (F.col("bad_records") == 0) & (F.col("places") > F.col("failed_lookups")) & (F.col("bad_observations") == 0)}))

    new_customers = store.stage("customer_details", records.join(runs.where("loaded"), RUN, "left_semi"))
    observed = asked.where(~failed).select(*RUN, *schemas.WEATHER_COLUMNS)
    new_weather = store.stage("weather_details", observed.join(runs.where("loads_weather"), RUN, "left_semi"))
    store.quarantine("customer_details", records.join(runs.where("not loaded"), RUN, "left_semi").withColumns(
        {"reason": rejection_reason(customer_rules, "fetch_rejected"), "run_id": F.lit(run_id)}))
    store.quarantine("weather_details", observed.join(runs.where("not loads_weather"), RUN, "left_semi").withColumns(
        {"reason": rejection_reason(weather_rules, "run_rejected"), "run_id": F.lit(run_id)}))

    old_customers, old_weather = loads.base_table(store, "customer_details", customers), loads.base_table(store, "weather_details", weather)
    summary = (runs.join(_moves(old_customers, new_customers, schemas.CUSTOMER_KEY, "customers"), RUN, "left")
               .join(_moves(old_weather, new_weather, schemas.WEATHER_KEY, "weather"), RUN, "left")
               .select(*RUN, *COUNTS, "loaded", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MOVES]))
    # Written before the tables change: the counts compare with the old rows.
    part = f"run_id={run_id}"
    store.append_audit("customer_runs", summary, part)

    def audit_status(accepted: str, rows: str, bad: str) -> DataFrame:
        return runs.select(*RUN, F.col(rows).alias("rows_read"), F.col(bad).alias("bad_rows"),
                           F.when(F.col(accepted), loads.ACCEPTED).otherwise(loads.REJECTED).alias("status"),
                           F.when(~F.col(accepted), F.when(F.col(bad) > 0, F.lit("column_rules")).when(F.col("bad_records") > 0, F.lit("fetch_rejected"))
                                  .otherwise(F.lit("every_lookup_failed"))).alias("reason"))

    for table, target, staged, status, keys, columns, sort_cols in (
            ("customer_details", old_customers, new_customers, audit_status("loaded", "records", "bad_records"),
             schemas.CUSTOMER_KEY, schemas.CUSTOMER_COLUMNS, schemas.CUSTOMER_SORT),
            ("weather_details", old_weather, new_weather, audit_status("loads_weather", "places", "bad_observations"),
             schemas.WEATHER_KEY, schemas.WEATHER_COLUMNS, schemas.WEATHER_SORT)):
        loads.publish_merged(store, table, target, staged, status, run_id, keys, RUN, columns, sort_cols, None, None)
    return store.spark.read.schema(summary.schema).parquet(f"{store.audit_dir('customer_runs')}/{part}")


def fetch_and_load_customers_and_weather(store: TableStore, urls: DataFrame, fetch: Fetch, requested_at: dt.datetime,
                                         partitions: int = 8, run_id: str | None = None) -> DataFrame | None:
    """Fetch the customers, look up the weather at their places, and load both.

    ``urls`` names the pages of the customer service.  All answers are stored
    as received before they are read.  If a page fails, the run fails and
    changes no table; without any customer it ends there, with None.
    """
    run_id = run_id or loads.new_run_id()
    pages_dir = f"{store.root}/_raw/customer_pages/run={run_id}/attempt={uuid.uuid4().hex[:8]}"
    fetch_pages(urls, fetch).write.parquet(pages_dir)
    feed = store.stage("customer_feed", customer_records(store.spark.read.parquet(pages_dir), requested_at))
    if feed.isEmpty():
        return None
    store.create_tables({name: loads.TARGET_SCHEMAS[name] for name in ("customer_details", "weather_details")})
    answers = loads.look_up_weather(store, payloads.flatten_customer_records(feed), fetch, requested_at, run_id, partitions)
    return load_customers_and_weather(store, feed, answers, run_id=run_id)


def run_load_customers_and_weather(spark: SparkSession, root: str) -> DataFrame:
    """Replay every stored fetch over a table folder's customers and weather."""
    store = TableStore(spark, new_work_dir(spark, "customer_runs"), database=f"storecast_{uuid.uuid4().hex[:8]}")
    received = {}
    for name in ("customer_feed", "weather_responses"):
        tables.read_table(spark, root, name).write.parquet(f"{store.root}/_raw/{name}")
        received[name] = spark.read.schema(tables.TABLE_SCHEMAS[name]).parquet(f"{store.root}/_raw/{name}")
    return load_customers_and_weather(store, received["customer_feed"], received["weather_responses"],
                                      tables.customer_details(spark, root), tables.weather_details(spark, root))

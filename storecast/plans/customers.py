"""Customer history and identity from the customer feed and table.

The plain customer upsert keeps only each id's latest records.  The feed
holds every fetch, so the change log and the versioned history (validity
intervals, as in a type-2 dimension) are rebuilt from it.  Identity groups
link customer ids that share a normalised e-mail address or phone number,
transitively, as connected components.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions.measures import QTY_TYPE, REV_TYPE
from storecast.functions.text import email_key, phone_key
from storecast.operators.graph import connected_components
from storecast.operators.validate import any_broken
from storecast.plans.quality import customer_feed_rules
from storecast.session import new_work_dir
from storecast.sources import payloads, tables
from storecast.sources.store import TableStore

VALUE_COLUMNS = ["name", "username", "email", "phone", "suite", "city", "zipcode", "lat", "lon"]


def _states(feed: DataFrame) -> DataFrame:
    """Each id's state per fetch: the sorted array of its distinct flattened tuples."""
    flat = payloads.flatten_customer_records(feed.where(F.col("id").isNotNull()),
                                             keep=["fetched_at"])
    tuples = flat.select("id", "fetched_at", F.struct(*VALUE_COLUMNS).alias("_v")).distinct()
    return (tuples.groupBy("id", "fetched_at")
            .agg(F.array_sort(F.collect_list("_v")).alias("state")))


def _changes(feed: DataFrame) -> DataFrame:
    """States that begin a version: first appearance or different from the previous fetch."""
    states = _states(feed)
    by_id = Window.partitionBy("id").orderBy("fetched_at")
    with_prev = states.withColumns({
        "previous_fetched_at": F.lag("fetched_at").over(by_id),
        "_prev_state": F.lag("state").over(by_id),
    })
    return with_prev.where(F.col("previous_fetched_at").isNull()
                           | ~F.col("state").eqNullSafe(F.col("_prev_state")))


def customer_change_log(feed: DataFrame) -> DataFrame:
    """When each customer first appears or changes across fetches."""
    return _changes(feed).select("id", "fetched_at", "previous_fetched_at",
                                 F.size("state").cast("long").alias("values"))


def customer_history(feed: DataFrame) -> DataFrame:
    """Every version of each customer with its validity interval."""
    by_id = Window.partitionBy("id").orderBy("fetched_at")
    versions = _changes(feed).withColumn("valid_to", F.lead("fetched_at").over(by_id))
    return (versions.select("id", F.col("fetched_at").alias("valid_from"), "valid_to",
                            F.explode("state").alias("_v"))
            .select("id", *[F.col("_v")[c].alias(c) for c in VALUE_COLUMNS],
                    "valid_from", "valid_to"))


def sales_with_customer_at_landing(extract: DataFrame, customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Each arrived sale with the customer's details that were current when its file landed.

    Those are the customer's records in the last valid fetch up to then, or
    the stored customer rows where there is none (``known_since`` is NULL).
    The search runs over the distinct pairs of customer and landing time, so a
    customer with very many sales adds one entry per file to it; the sales
    themselves are joined once, by both.
    """
    bad_fetches = feed.where(any_broken(customer_feed_rules())).select("fetched_at").distinct()
    details = ["name", "email", "city", "lat", "lon"]
    records = (payloads.flatten_customer_records(feed.join(bad_fetches, "fetched_at", "left_anti"), keep=["fetched_at"])
               .select("id", F.col("fetched_at").alias("known_since"), *details))

    asked = extract.where("customer_id is not null").select(F.col("customer_id").alias("id"), "landed_at").distinct()
    never = F.lit(None).cast("timestamp")
    moments = (asked.select("id", F.col("landed_at").alias("at"), "landed_at", never.alias("known_since"))
               .unionByName(records.select("id", F.col("known_since").alias("at"), never.alias("landed_at"), "known_since").distinct()))
    # A fetch at the very time of a landing comes before it.
    until_then = (Window.partitionBy("id").orderBy("at", F.col("landed_at").isNotNull())
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answered = (moments.withColumn("known_since", F.last("known_since", ignorenulls=True).over(until_then))
                .where("landed_at is not null").select("id", "landed_at", "known_since"))
    fetched = answered.join(records, ["id", "known_since"]).select("id", "landed_at", *details, "known_since")
    stored = answered.where("known_since is null").join(customers.select("id", *details), "id").select(*fetched.columns)

    known = fetched.unionByName(stored).withColumnsRenamed({"id": "_id", "landed_at": "_landed_at"})
    return (extract.join(known, (F.col("customer_id") == F.col("_id")) & (F.col("landed_at") == F.col("_landed_at")), "left")
            .select("file_name", "landed_at", "order_id", "customer_id", "product_id", "price", *details, "known_since"))


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Customer ids linked, transitively, by a shared e-mail or phone key.

    Each key links its ids as a star around the key's smallest id, so a key
    shared by very many records adds one edge per record, never one per pair.
    """
    keyed = customers.where(F.col("id").isNotNull()).select(
        "id", email_key(F.col("email")).alias("_email"), phone_key(F.col("phone")).alias("_phone"))
    keys = (keyed.select("id", F.concat(F.lit("e:"), "_email").alias("_key"))
            .unionByName(keyed.select("id", F.concat(F.lit("p:"), "_phone").alias("_key")))
            .where(F.col("_key").isNotNull()))
    centre = keys.groupBy("_key").agg(F.min("id").alias("_centre"))
    edges = (keys.join(centre, "_key")
             .select(F.col("id").alias("src"), F.col("_centre").alias("dst")))
    groups = connected_components(keyed.select("id"), edges)
    size = groups.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return (groups.join(size, "component")
            .select("id", F.col("component").alias("group_id"), "group_size"))


def merge_customers(store: TableStore, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """One record per person, with the totals of the person's sales.

    Ids belong to one person if :func:`customer_identity_groups` links them.
    Each value is that of the smallest id that has one, coordinates as a pair.
    Writes the tables ``merged_customers`` and ``customer_persons`` (which
    person each id belongs to).
    """
    persons = store.publish("customer_persons", customer_identity_groups(customers).select("id", F.col("group_id").alias("person_id")).distinct(), ["id"])

    def first(present: Column, *columns: str) -> Column:
        return F.min(F.when(present, F.struct("id", *columns)))

    values = ["name", "email", "phone", "city"]
    merged = customers.join(persons, "id").groupBy("person_id").agg(
        F.count_distinct("id").alias("ids"), *[first(F.col(c).isNotNull(), c)[c].alias(c) for c in values],
        first(F.col("lat").isNotNull() & F.col("lon").isNotNull(), "lat", "lon").alias("place"))
    bought = (sales.join(persons, sales["customer_id"] == persons["id"]).groupBy("person_id")
              .agg(F.count_distinct("order_id").alias("orders"), F.sum("quantity").alias("qty"), F.sum("price").alias("rev")))
    none = F.lit(0)
    return store.publish("merged_customers", merged.join(bought, "person_id", "left").select(
        "person_id", "ids", *values, "place.lat", "place.lon", F.coalesce("orders", none).cast("long").alias("orders"),
        F.coalesce("qty", none).cast(QTY_TYPE).alias("qty"), F.coalesce("rev", none).cast(REV_TYPE).alias("rev")), ["person_id"])


def run_customer_change_log(spark: SparkSession, root: str) -> DataFrame:
    return customer_change_log(tables.customer_feed(spark, root))


def run_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return customer_history(tables.customer_feed(spark, root))


def run_merge_customers(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, "merged_customers"), database=f"storecast_{uuid.uuid4().hex[:8]}")
    return merge_customers(store, tables.sales_order(spark, root), tables.customer_details(spark, root))


def run_sales_with_customer_at_landing(spark: SparkSession, root: str) -> DataFrame:
    return sales_with_customer_at_landing(tables.sales_extract(spark, root), tables.customer_details(spark, root), tables.customer_feed(spark, root))


def run_customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return customer_identity_groups(tables.customer_details(spark, root))


# --------------------------------------------------------------------------
# The same results in DuckDB SQL.

_FLAT_SQL = """
flat AS (
  SELECT DISTINCT id, fetched_at, name, username, email, phone, address.suite AS suite,
         address.city AS city, address.zipcode AS zipcode,
         TRY_CAST(trim(address.geo.lat, E' \\t\\n\\r') AS DECIMAL(18,4)) AS lat,
         TRY_CAST(trim(address.geo.lng, E' \\t\\n\\r') AS DECIMAL(18,4)) AS lon
  FROM customer_feed WHERE id IS NOT NULL),
st AS (
  SELECT id, fetched_at,
         list_sort(list((name, username, email, phone, suite, city, zipcode, lat, lon))) AS state,
         count(*) AS n
  FROM flat GROUP BY id, fetched_at),
ch AS (
  SELECT *, lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS previous_fetched_at,
            lag(state) OVER (PARTITION BY id ORDER BY fetched_at) AS prev_state
  FROM st),
ver AS (
  SELECT * FROM ch WHERE previous_fetched_at IS NULL OR state IS DISTINCT FROM prev_state)
"""

CUSTOMER_CHANGE_LOG_SQL = f"""
WITH {_FLAT_SQL}
SELECT id, fetched_at, previous_fetched_at, CAST(n AS BIGINT) AS "values" FROM ver
"""

CUSTOMER_HISTORY_SQL = f"""
WITH {_FLAT_SQL},
v AS (SELECT *, lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to FROM ver)
SELECT v.id, f.name, f.username, f.email, f.phone, f.suite, f.city, f.zipcode, f.lat, f.lon,
       v.fetched_at AS valid_from, v.valid_to
FROM v JOIN flat f ON f.id = v.id AND f.fetched_at = v.fetched_at
"""

SALES_WITH_CUSTOMER_AT_LANDING_SQL = """
WITH r AS (
  SELECT fetched_at, id, name, username, email, phone, address.suite AS suite, address.city AS city, address.zipcode AS zipcode,
         TRY_CAST(trim(address.geo.lat, E' \\t\\n\\r') AS DECIMAL(18,4)) AS lat,
         TRY_CAST(trim(address.geo.lng, E' \\t\\n\\r') AS DECIMAL(18,4)) AS lon
  FROM customer_feed),
valid AS (
  SELECT fetched_at FROM r GROUP BY fetched_at
  HAVING NOT bool_or(id IS NULL OR coalesce(greatest(length(name), length(username), length(email), length(phone)) > 255, false)
                     OR coalesce(greatest(length(suite), length(city), length(zipcode)) > 100, false))),
v AS (SELECT r.* FROM r JOIN valid USING (fetched_at)),
s AS (SELECT *, (SELECT max(v.fetched_at) FROM v WHERE v.id = e.customer_id AND v.fetched_at <= e.landed_at) AS known FROM sales_extract e)
SELECT s.file_name, s.landed_at, s.order_id, s.customer_id, s.product_id, s.price, v.name, v.email, v.city, v.lat, v.lon, s.known AS known_since
FROM s JOIN v ON v.id = s.customer_id AND v.fetched_at = s.known
UNION ALL
SELECT s.file_name, s.landed_at, s.order_id, s.customer_id, s.product_id, s.price, c.name, c.email, c.city, c.lat, c.lon, NULL
FROM s LEFT JOIN customer_details c ON c.id = s.customer_id WHERE s.known IS NULL
"""

"""Calling the customer and weather APIs from Spark tasks, and keeping every response.

The HTTP client is not part of this package: callers pass a ``fetch``
function, ``fetch(url) -> (status, error, body)``, which runs inside the
Python tasks (tests pass a deterministic fake).  Lookups are made once per
distinct location: the locations are de-duplicated before any call, spread
over ``partitions`` tasks (which also bounds how many calls run at once),
and each task calls its locations one by one.

Responses are returned exactly as received, with their status and error,
so the caller stores them once and parses the stored copy; a lookup is
never repeated to re-read a body.  A weather lookup isn't repeated after a
failure either: its place counts as a failed lookup until the next run.  To
lose few places that way, a run asks in groups
(:func:`storecast.plans.loads.look_up_weather`), and speculative execution
should be off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast import schemas

# The default lookup URL template; deployments pass their service's own.
# The API key is added by the caller's fetch function and never stored in a
# column.
WEATHER_URL = "https://weather.invalid/data/2.5/weather?lat={lat}&lon={lon}"

Fetch = Callable[[str], tuple[int | None, str | None, str | None]]


def request_url(lat: Column, lon: Column, template: str = WEATHER_URL) -> Column:
    """The lookup URL of a place, with the coordinates as plain decimal text."""
    pattern = template.replace("{lat}", "%s").replace("{lon}", "%s")
    return F.format_string(pattern, lat.cast("string"), lon.cast("string"))


# The error of a request that an earlier, failed try may have made.
MAY_HAVE_BEEN_ASKED = "an earlier try may have asked"


def _call_all(fetch: Fetch, timeout_error: str = "timeout", once: bool = False):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        again = once and TaskContext.get().attemptNumber() > 0
        for pdf in batches:
            statuses, errors, bodies = [], [], []
            for url in pdf["url"]:
                try:
                    status, error, body = (None, MAY_HAVE_BEEN_ASKED, None) if again else fetch(url)
                except Exception as exc:
                    status, error, body = None, f"{timeout_error}: {exc}", None
                statuses.append(status)
                errors.append(error)
                bodies.append(body)
            out = pdf.drop(columns=["url"])
            out["status"] = pd.array(statuses, dtype="Int32")
            out["error"] = errors
            out["body"] = bodies
            yield out
    return run


REQUESTS = "response_id long, req_lat string, req_lon string, url string"


def weather_requests(locations: DataFrame, requested_at: dt.datetime, template: str = WEATHER_URL) -> DataFrame:
    """One request per distinct ``(lat, lon)`` of ``locations``, shaped like :data:`REQUESTS`.

    The response id is a hash of the request time and place.
    """
    places = locations.where("lat is not null and lon is not null").select("lat", "lon").distinct()
    return places.select(
        F.xxhash64(F.lit(requested_at.isoformat()), "lat", "lon").alias("response_id"),
        F.col("lat").cast("string").alias("req_lat"), F.col("lon").cast("string").alias("req_lon"),
        request_url(F.col("lat"), F.col("lon"), template).alias("url"))


def ask_weather(requests: DataFrame, fetch: Fetch, requested_at: dt.datetime) -> DataFrame:
    """The answer to each request as received, shaped like the ``weather_responses`` table.

    No request is made twice: a second try of a task calls nothing, and its
    requests get the error :data:`MAY_HAVE_BEEN_ASKED`.  ``requests`` must come
    from a written table, so that no shuffle can restart the calls.
    """
    answered = requests.mapInPandas(_call_all(fetch, once=True),
                                    "response_id long, req_lat string, req_lon string, status int, error string, body string")
    return answered.select("response_id", instant(requested_at).alias("requested_at"), "req_lat", "req_lon", "status", "error", "body")


def fetch_pages(urls: DataFrame, fetch: Fetch) -> DataFrame:
    """The answer of each distinct ``url`` as received: ``url, status, error, body``."""
    return (urls.select("url", F.col("url").alias("page")).distinct()
            .mapInPandas(_call_all(fetch), "page string, status int, error string, body string")
            .withColumnRenamed("page", "url"))


def customer_records(pages: DataFrame, fetched_at: dt.datetime) -> DataFrame:
    """Customer API records, one row per record, from the answers of :func:`fetch_pages`.

    Each body is a JSON array of records.  A failed call or a body that is no
    array ends the query with an error: missing customers must not pass as none.
    """
    is_array = (F.col("status") == 200) & F.coalesce(F.json_array_length("body").isNotNull(), F.lit(False))
    failed = F.raise_error(F.concat(F.lit("no customer records from "), "url", F.lit(": "),
                                    F.coalesce("error", F.col("status").cast("string"), F.lit("no answer"))))
    body = F.when(is_array, F.col("body")).otherwise(failed.cast("string"))
    return (pages.select(F.inline(F.from_json(body, T.ArrayType(schemas.CUSTOMER_RECORD))))
            .select(instant(fetched_at).alias("fetched_at"), *schemas.CUSTOMER_RECORD.fieldNames()))


def instant(when: dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    micros = int(round(when.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))

"""The one-pass batch upsert equals applying the batches one at a time, for random batches."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storecast.operators.upsert import apply_ordered_batches, replace_by_key

row = st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", "c"]))
batch = st.tuples(st.integers(0, 3), st.lists(row, min_size=1, max_size=5))


def _sequential(base, batches):
    table = list(base)
    for _, rows in sorted(batches, key=lambda b: b[0]):
        keys = {k for k, _ in rows}
        table = [t for t in table if t[0] not in keys] + list(rows)
    return collections.Counter(table)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.lists(row, max_size=8), batches=st.lists(batch, max_size=4, unique_by=lambda b: b[0]))
def test_one_pass_equals_sequential_application(spark, base, batches):
    base_df = spark.createDataFrame(base, "k int, v string")
    flat = [(order, k, v) for order, rows in batches for k, v in rows]
    batch_df = spark.createDataFrame(flat, "b int, k int, v string")
    got = collections.Counter(tuple(r) for r in
                              apply_ordered_batches(base_df, batch_df, ["k"], ["b"]).collect())
    assert got == _sequential(base, batches)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.lists(row, max_size=8), rows=st.lists(row, min_size=1, max_size=5))
def test_replaying_an_upsert_changes_nothing(spark, base, rows):
    base_df = spark.createDataFrame(base, "k int, v string")
    batch_df = spark.createDataFrame(rows, "k int, v string")
    once = replace_by_key(base_df, batch_df, ["k"])
    twice = replace_by_key(once, batch_df, ["k"])
    assert collections.Counter(map(tuple, once.collect())) == \
        collections.Counter(map(tuple, twice.collect()))

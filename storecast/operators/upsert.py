"""Replace-by-key upserts, applied one batch or many ordered batches at a time.

An upsert deletes every target row whose key occurs in the batch and then
inserts the whole batch.  It replaces groups of rows and never deduplicates:
repeats inside a batch survive, and a batch must hold all rows of each key
it mentions.

Applying accepted batches one after another in a fixed order has a closed
form: for every key held by some accepted batch, the result holds exactly
that key's rows from the **last** accepted batch holding it; every other key
keeps its target rows.  :func:`apply_ordered_batches` computes that in one
set-based pass (an aggregation to find each key's last batch, a join and an
anti-join), so a day of many files costs one rewrite instead of one per
file, with the same result as the file-by-file loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_matching(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key does not occur in the batch (an anti-join)."""
    return target.join(batch.select(*keys).distinct(), keys, "left_anti")


def replace_by_key(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """One upsert: target rows of keys absent from the batch, plus the whole batch."""
    survivors = delete_matching(target, batch, keys)
    return survivors.unionByName(batch.select(*target.columns))


def batch_order(order_cols: list[str]) -> Column:
    """A comparable value giving the application order of batches."""
    return F.struct(*[F.col(c) for c in order_cols])


def last_batch_rows(batches: DataFrame, keys: list[str],
                    order_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of each key's last batch by ``order_cols``, and the keys themselves.

    The last batch per key is found by an aggregation (combined map-side),
    then joined back to the batch rows; keys are never NULL here, since
    validation rejects batches with NULL keys.
    """
    last = (batches.groupBy(*keys)
            .agg(F.max(batch_order(order_cols)).alias("_last")))
    tagged = batches.withColumn("_order", batch_order(order_cols))
    joined = tagged.join(last, keys)
    winners = joined.where(F.col("_order") == F.col("_last")).drop("_order", "_last")
    return winners, last.select(*keys)


def apply_ordered_batches(target: DataFrame, batches: DataFrame, keys: list[str],
                          order_cols: list[str]) -> DataFrame:
    """The target after applying every batch, in ``order_cols`` order, by replace-by-key.

    ``batches`` holds only accepted batches' rows; ``order_cols`` identify a
    batch and order the batches (for files: landing time, then name).  The
    result has the target's columns.
    """
    winners, touched = last_batch_rows(batches, keys, order_cols)
    survivors = target.join(touched, keys, "left_anti")
    return survivors.unionByName(winners.select(*target.columns))

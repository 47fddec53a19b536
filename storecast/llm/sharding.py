"""Stable shards by rendezvous hashing, with numbered rows.

Each shard draws a score for a record's key, and the best score wins.  Scores
don't depend on the other shards, so a new shard takes some records and no
other record moves.  A shard of twice the weight gets twice the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm import text_batches as tb

SHARDS = 8

# Parts of each shard that are numbered on their own, whatever the table's size.
PARTS = 4096


def shard_of(key: Column | str, weights: Sequence[float]) -> Column:
    """Shard 0 to ``len(weights) - 1`` of a key; NULL is a key like any other."""
    def score(shard: int, weight: float) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + 0.5) / float(1 << 53)  # between 0 and 1
        return F.struct((-F.log(drawn) / weight).alias("score"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[score(k, w) for k, w in enumerate(weights) if w > 0]))["shard"]


def number_rows(rows: DataFrame, group: str, order: Sequence[str], slot_col: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in a fixed order of their hashed ``order`` columns.

    A group is numbered in ``PARTS`` parts, so one that holds all rows is still
    spread over many tasks.
    """
    hashed = rows.withColumn("_order", F.xxhash64(*order)).withColumn("_part", F.pmod("_order", F.lit(PARTS)))
    sizes = hashed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(group, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(group, "_part").orderBy("_order", *order)
    return (hashed.withColumn("_row", F.row_number().over(within)).join(firsts, [group, "_part"])
            .withColumn(slot_col, F.col("_first") + F.col("_row") - 1)
            .select(*rows.columns, slot_col))


def write_shards(records: DataFrame, key_col: str, weights: Sequence[float], path: str) -> None:
    """Write ``records`` to the new folder ``path``, one sub-folder ``shard=<n>`` each."""
    sharded = records.withColumn("shard", shard_of(key_col, weights))
    parts = F.pmod(F.xxhash64(key_col), F.lit(PARTS))
    sharded.repartitionByRange("shard", parts).write.partitionBy("shard").parquet(path)


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = tb.read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of("doc_id", [1.0] * SHARDS).alias("shard"),
        shard_of("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"))
    numbered = number_rows(docs, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

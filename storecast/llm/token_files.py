"""Token ids as Parquet files that can be read in part.

Documents lie in ascending id order over the files and within each.  The
columns are ``doc_id``, ``n_tokens`` and ``tokens`` (a list of 32-bit ids).
Ids are dictionary-encoded (about two bytes each for a vocabulary of 50,000),
row groups and pages are small, and Parquet's page index is written, so a
reader can fetch the lengths alone, or the tokens of a few documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm import text_batches as tb
from storecast.llm.bpe import encode_texts, tokenizer_json
from storecast.session import new_work_dir

END_ID = 2

FILE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1000000",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(2 << 20),
    "parquet.writer.version": "v2",  # ids that outgrow the dictionary are delta-encoded
}


def write_token_files(docs: DataFrame, json: str, path: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and write the token files to the new folder ``path``.

    NULL and empty texts are only the end id.  NULL ids come first; rows of one id stay neighbours.
    """
    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    tokens = encode_texts(ordered, json, end_id=end_id).select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), "tokens")
    tokens.write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The token files of ``path``; filters on ``doc_id`` and unread columns are left out of the scan."""
    return spark.read.parquet(path)


def _place(tokens: DataFrame) -> DataFrame:
    return tokens.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all documents before.

    ``rows`` has ``file``, ``row`` and ``n_tokens``.  Files add up first (one
    row per file), then the rows within each.
    """
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    above = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("file_start") + F.coalesce(F.sum("n_tokens").over(above), F.lit(0))
    return rows.join(files, "file").withColumn("start", start).drop("file", "row", "file_start")


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, n_tokens, start`` of every document, read without the tokens."""
    return with_starts(_place(read_tokens(spark, path)).select("doc_id", "n_tokens", "file", "row"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        ends = lists.offsets.to_numpy()
        ids = np.ascontiguousarray(lists.values.to_numpy(), "<i4")
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                                         ["doc_id", "file", "row", "n_tokens", "ids_crc32"])


def run_write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files and read them back: place, length and checksum of each document."""
    path = f"{new_work_dir(spark, 'token-files')}/tokens"
    write_token_files(tb.read_table(spark, folder, "documents"), tokenizer_json(), path)
    read = _place(read_tokens(spark, path)).select("doc_id", "file", "row", "tokens")
    work = f"{new_work_dir(spark, 'token-files')}/checksums"
    kind = read.schema["doc_id"].dataType.simpleString()
    read.mapInArrow(_checksums, f"doc_id {kind}, file string, row bigint, n_tokens bigint, ids_crc32 bigint").write.parquet(work)
    return with_starts(spark.read.parquet(work)).select("doc_id", "start", "n_tokens", "ids_crc32")

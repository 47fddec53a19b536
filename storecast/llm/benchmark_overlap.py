"""Benchmark passages inside documents, found with a positional inverted index.

The index is split by documents: a *segment* covers a few megabytes of text
and lists, for every word of the benchmark, the places where it stands.  It is
written once as a Parquet table, one row per segment.

A search turns every benchmark item into windows of ``WINDOW_WORDS`` words.  In
each segment it starts from the places of a window's rarest word and keeps
those where the next rarest word stands at its own offset, and so on: an
intersection of offset-adjusted lists.  With ``slack``, a word may also stand a
few places off (a proximity match).

The benchmark side is handled in slices of bounded size, so its word list can
be sent to every task; all documents are searched for every slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm import text_batches as tb
from storecast.session import new_work_dir

WINDOW_WORDS = 10
SLACK = 2

# Text of the benchmark items searched for at once, and text in one index segment.
SLICE_BYTES = 16 << 20
SEGMENT_BYTES = tb.SLICE_BYTES

# Words are runs of ASCII letters, digits and non-ASCII characters.
BETWEEN_WORDS = np.ones(256, bool)
BETWEEN_WORDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_PLACE_BITS = np.uint64(32)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and its row."""
    starts, ends, rows = tb.word_spans(data, offsets, BETWEEN_WORDS)
    return tb.SpanHash(tb.BYTE_CODES[tb.ASCII_LOWER[data]]).spans(starts, ends), rows


class Windows:
    """The word windows of some items, as places in one sequence of word numbers (-1 past the end of a short item)."""

    def __init__(self, ids: list[str], texts: list[str], size: int):
        self.ids, self.size = ids, size
        hashes = [_words(data, offsets)[0] for text in texts for _, _, data, offsets in tb.slices(pa.array([text]))]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        none = np.zeros(0, np.int32)
        words, begins, items, at = [none], [none], [none], 0
        for item, found in enumerate(hashes):
            if len(found):
                row = np.full(max(size, len(found)), -1, np.int32)
                row[:len(found)] = np.searchsorted(self.terms, found)
                words.append(row)
                begins.append(np.arange(at, at + len(row) - size + 1, dtype=np.int32))
                items.append(np.full(len(begins[-1]), item, np.int32))
                at += len(row)
        self.sequence, self.begins, self.items = np.concatenate(words), np.concatenate(begins), np.concatenate(items)

    def __len__(self) -> int:
        return len(self.begins)

    def words(self, window: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return self.sequence[self.begins[window] + offset]

    def sizes(self, window: np.ndarray) -> np.ndarray:
        """Words of each window."""
        return (self.sequence[self.begins[window][:, None] + np.arange(self.size)] >= 0).sum(axis=1)

    def rarest_first(self, counts: np.ndarray) -> None:
        """Order each window's places by how often their word occurs in the documents."""
        self.order = np.zeros((len(self), self.size), np.int16)
        for start in range(0, len(self), 1 << 16):
            words = self.sequence[self.begins[start:start + (1 << 16)][:, None] + np.arange(self.size)]
            frequency = np.where(words >= 0, counts[words], np.iinfo(np.int64).max)
            self.order[start:start + (1 << 16)] = np.argsort(frequency, axis=1, kind="stable")


def build_index(docs: DataFrame, windows: Windows, gap: int) -> DataFrame:
    """Index segments of ``docs`` (``doc_id, text_key, text``) for the words of ``windows``.

    Words are numbered through a segment, with ``gap`` free numbers between
    documents.  ``places`` holds the numbers of ``terms[0]``, then ``terms[1]``
    and so on, ``counts`` of each.
    """
    terms = docs.sparkSession.sparkContext.broadcast(windows.terms)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in tb.slices(batch.column(2), SEGMENT_BYTES):
                hashes, rows = _words(data, offsets)
                known = terms.value
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                places = np.flatnonzero(known[at] == hashes) if len(known) else at[:0]
                at = at[places]
                order = np.argsort(at, kind="stable")
                present, counts = np.unique(at, return_counts=True)
                n_words = np.bincount(rows, minlength=end - first)
                numbers = places + rows[places] * gap
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [one(batch.column(0)[first:end]), one(batch.column(1)[first:end]), one(pa.array(n_words, pa.int64())),
                     one(pa.array(present, pa.int32())), one(pa.array(counts, pa.int32())), one(pa.array(numbers[order], pa.int32()))],
                    ["doc_ids", "text_keys", "n_words", "terms", "counts", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text_key", "text").mapInArrow(
        scan, f"doc_ids array<{kind}>, text_keys array<bigint>, n_words array<bigint>, terms array<int>, counts array<int>, places array<int>")


def find_windows(terms: np.ndarray, counts: np.ndarray, places: np.ndarray, windows: Windows,
                 slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that occur in a segment: window number, place of its first word, and whether every word is in place."""
    listed = (np.repeat(terms, counts).astype(np.uint64) << _PLACE_BITS) | places.astype(np.uint64)
    begin = np.concatenate([[0], np.cumsum(counts)])
    window = np.arange(len(windows))
    offset = windows.order[:, 0]
    term = windows.words(window, offset)
    at = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
    here = np.flatnonzero(terms[at] == term) if len(terms) else at[:0]
    sizes = counts[at[here]]
    nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    window = np.repeat(here, sizes)
    start = places[np.repeat(begin[at[here]], sizes) + nth].astype(np.int64) - offset[window]
    exact = np.ones(len(window), bool)
    window, start, exact = (x[start >= 0] for x in (window, start, exact))
    for k in range(1, windows.size):
        offset = windows.order[window, k].astype(np.int64)
        term = windows.words(window, offset)
        wanted = (np.maximum(term, 0).astype(np.uint64) << _PLACE_BITS) | (start + offset).astype(np.uint64)
        low = wanted - np.minimum(slack, start + offset).astype(np.uint64)
        found = listed[np.minimum(np.searchsorted(listed, low), len(listed) - 1)] if len(listed) else low
        near = (found >= low) & (found <= wanted + np.uint64(slack))
        true = listed[np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)] == wanted if len(listed) else near
        keep = near | (term < 0)
        exact &= true | (term < 0)
        window, start, exact = window[keep], start[keep], exact[keep]
    return window, start, exact


def _search(index: DataFrame, windows: Windows, gap: int, slack: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(windows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        ids = pa.array(known.ids, pa.string())
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, text_keys, n_words, terms, counts, places = (batch.column(k)[row].values for k in range(6))
                window, start, exact = find_windows(terms.to_numpy(), counts.to_numpy(), places.to_numpy(), known, slack)
                starts = np.concatenate([[0], np.cumsum(n_words.to_numpy() + gap)])
                doc = np.searchsorted(starts, start, side="right") - 1
                order = np.lexsort([start, doc])
                doc, window, start, exact = doc[order], window[order], start[order] - starts[doc[order]], exact[order]
                matches = pa.StructArray.from_arrays(
                    [ids.take(pa.array(known.items[window])), pa.array(start, pa.int64()),
                     pa.array(start + known.sizes(window), pa.int64()), pa.array(exact)], ["item_id", "start", "end", "exact"])
                ends = np.searchsorted(doc, np.arange(len(doc_ids) + 1))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, text_keys, n_words, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), matches)],
                    ["doc_id", "text_key", "n_words", "matches"])

    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.mapInArrow(search, f"doc_id {kind}, text_key bigint, n_words bigint, "
                                    "matches array<struct<item_id: string, start: bigint, end: bigint, exact: boolean>>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                      slack: int = 0) -> DataFrame:
    """Where windows of the benchmark items occur in each document.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (hash of the
    text), ``n_words`` and ``matches``: item, first and end word, and whether
    all words are exactly in place.  With ``slack`` 0 all matches are exact.

    NULL and empty texts have no words and no matches; items without words or
    with a NULL id match nothing.  An item shorter than a window is one window.
    """
    spark = docs.sparkSession
    tb.bound_batches(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"), F.col(text_col).alias("text"))
    items = (benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
             .where("id is not null and text is not null").distinct())
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = max(1, -(-size // SLICE_BYTES))
    gap = window_words + slack
    found = []
    for k in range(slices):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == k).collect()  # about SLICE_BYTES of text
        windows = Windows([r["id"] for r in rows], [r["text"] for r in rows], window_words)
        path = f"{new_work_dir(spark, 'benchmark-index')}/segments"
        build_index(docs, windows, gap).write.parquet(path)
        index = spark.read.parquet(path)
        counts = np.zeros(len(windows.terms), np.int64)
        listed = F.explode(F.arrays_zip("terms", "counts")).alias("x")
        for row in index.select(listed).groupBy("x.terms").agg(F.sum("x.counts").alias("n")).collect():
            counts[row["terms"]] = row["n"]
        windows.rarest_first(counts)
        found.append(_search(index, windows, gap, slack))
    if slices == 1:
        return found[0]
    parts = found[0]
    for part in found[1:]:
        parts = parts.unionByName(part)
    keys = ["doc_id", "text_key"]
    parts = parts.groupBy(*keys).agg(F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("matches"))).alias("matches"))
    rows = docs.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    return parts.join(rows, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))).select(*keys, "n_words", "matches")


def _exact(matches: str = "matches") -> Column:
    return F.filter(matches, lambda m: m["exact"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold an exact window of a benchmark item; other columns stay as they are."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    bad = (benchmark_matches(docs, benchmark, **options).where(F.size(_exact()) > 0)
           .select("doc_id", "text_key").distinct().alias("bad"))
    key = F.xxhash64(F.coalesce(docs[text_col], F.lit("")))
    return docs.join(bad, docs[id_col].eqNullSafe(F.col("bad.doc_id")) & (key == F.col("bad.text_key")), "left_anti")


def covered_words(matches: Column) -> Column:
    """Number of words inside at least one of the matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], m["end"])))
    none = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, F.struct(none.alias("total"), none.alias("reach")),
        lambda seen, m: F.struct((seen["total"] + F.greatest(none, m["end"] - F.greatest(seen["reach"], m["start"]))).alias("total"),
                                 F.greatest(seen["reach"], m["end"]).alias("reach")),
        lambda seen: seen["total"])


def run_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside benchmark passages, the items they come from, and near matches."""
    found = benchmark_matches(tb.read_table(spark, folder, "documents"), tb.read_table(spark, folder, "benchmark"), slack=SLACK)
    found = found.withColumn("exact", _exact())
    items = F.array_sort(F.array_distinct("exact.item_id"))
    return found.select("doc_id", "n_words", covered_words(F.col("exact")).alias("n_hit"), items.alias("items"), "matches").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size(F.array_except("matches.item_id", "items")).cast("bigint").alias("n_near_items"))

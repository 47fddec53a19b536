"""Ranked search for the documents that share rare terms with a query.

A term's share of a document's score depends on its weight, its count in the
document and the document's length, by way of the normaliser ``m``.  So the
index groups documents into *strata* of equal ``m``, and lists in each stratum
every term's documents by count: within a stratum, a count has one impact,
worked out once.  The highest count of each term bounds what any document of a
stratum can score.  A search visits the strata with the highest bounds first
and passes over those that can't reach the best scores found so far.

All arithmetic is in whole numbers, so results don't depend on the order of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm import text_batches as tb
from storecast.llm.benchmark_overlap import BETWEEN_WORDS
from storecast.session import new_work_dir

TOP = 50

# Terms of the documents in one index segment, about; a stratum with more is dealt over several.
SEGMENT_TERMS = 1 << 20

# Queries searched for at once: so many, with so many bytes of text at most.
QUERIES_AT_ONCE = 10_000
QUERY_BYTES = 8 << 20

# Document scores worked on at once.
CELLS = 1 << 20


@dataclass
class Index:
    """Segments of an inverted index, and what the weights need to know of the whole corpus.

    ``segments`` has a row per segment: the normaliser, the ids of its
    documents, and the lists: term hash, count in the document and number of
    documents of each, and the places of these documents among the ids.
    """

    segments: DataFrame
    documents: int
    terms: int


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, with only A-Z lower-cased, and its row."""
    starts, ends, rows = tb.word_spans(data, offsets, BETWEEN_WORDS)
    return tb.SpanHash(tb.BYTE_CODES[tb.ASCII_LOWER[data]]).spans(starts, ends).view(np.int64), rows


def normaliser(n: int, documents: int, terms: int) -> int:
    """``m`` of a document with ``n`` terms: 100 for one of average length, half of it in proportion to length."""
    return 50 + (50 * n * documents) // terms


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """Index the texts of ``docs`` and write the segments to the folder ``path``.

    NULL texts and texts without a term are in no segment; neither are rows
    with a NULL id.  Rows with the same id are documents of their own.
    """
    spark = docs.sparkSession
    tb.bound_batches(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text <> ''")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in tb.slices(batch.column(0)):
                lengths = np.bincount(tb.word_spans(data, offsets, BETWEEN_WORDS)[2], minlength=end - first)
                n, documents = np.unique(lengths[lengths > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(n), pa.array(documents)], ["n", "documents"])

    # One row per length: fewer than the square root of twice the corpus' terms.
    lengths = texts.select("text").mapInArrow(count, "n bigint, documents bigint").groupBy("n").agg(F.sum("documents").alias("documents")).toArrow().to_pylist()
    documents = sum(row["documents"] for row in lengths)
    terms = sum(row["n"] * row["documents"] for row in lengths)
    sizes: dict[int, int] = {}
    for row in lengths:
        m = normaliser(row["n"], documents, terms)
        sizes[m] = sizes.get(m, 0) + row["n"] * row["documents"]
    shares = spark.sparkContext.broadcast({m: -(-size // SEGMENT_TERMS) for m, size in sizes.items() if size > SEGMENT_TERMS})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = shares.value
        for batch in batches:
            for first, end, data, offsets in tb.slices(batch.column(1)):
                ids = batch.column(0)[first:end]
                hashes, rows = _terms(data, offsets)
                lengths = np.bincount(rows, minlength=end - first)
                order = np.lexsort([hashes, rows])
                hashes, rows = hashes[order], rows[order]
                new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])[:len(hashes)])
                counts = np.diff(np.append(new, len(hashes)))
                some = np.flatnonzero(lengths)
                m = [normaliser(n, documents, terms) for n in lengths[some].tolist()]
                spread = tb.mix(ids.to_numpy()[some].view(np.uint64)) >> np.uint64(1)
                share = spread.astype(np.int64) % np.array([split.get(k, 1) for k in m] or [1])
                ends = pa.array(np.append(np.searchsorted(rows[new], some), len(new)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(m, pa.int64()), pa.array(share, pa.int64()), ids.take(pa.array(some)),
                     pa.ListArray.from_arrays(ends, pa.array(hashes[new])), pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))],
                    ["m", "share", "doc_id", "terms", "counts"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in tb.sorted_groups(batches, ["m", "share"]):
            group = group.combine_chunks()
            lists = group["terms"].chunk(0)
            place = np.repeat(np.arange(len(group)), np.diff(lists.offsets.to_numpy()))
            hashes, counts = lists.flatten().to_numpy(), group["counts"].chunk(0).flatten().to_numpy()
            order = np.lexsort([place, -counts, hashes])
            hashes, counts, place = hashes[order], counts[order], place[order]
            new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (counts[1:] != counts[:-1])]))
            one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
            yield pa.RecordBatch.from_arrays(
                [group["m"].chunk(0)[:1], one(group["doc_id"].chunk(0), pa.int64()), one(hashes[new], pa.int64()), one(counts[new], pa.int32()),
                 one(np.diff(np.append(new, len(place))), pa.int32()), one(place, pa.int32())],
                ["m", "doc_ids", "terms", "counts", "sizes", "places"])

    (texts.mapInArrow(scan, "m bigint, share bigint, doc_id bigint, terms array<bigint>, counts array<int>")
     .repartition("m", "share").sortWithinPartitions("m", "share", "doc_id")
     .mapInArrow(pack, "m bigint, doc_ids array<bigint>, terms array<bigint>, counts array<int>, sizes array<int>, places array<int>")
     .write.parquet(path))
    return Index(spark.read.parquet(path), documents, terms)


class Queries:
    """Some queries: their terms, each once a query, in one list with the query of each."""

    def __init__(self, texts: dict[str, list[str]]):
        """``texts`` by query id; a query with several texts has the terms of all of them."""
        self.ids = sorted(texts)
        found = []
        for k, query in enumerate(self.ids):
            for _, _, data, offsets in tb.slices(pa.array(texts[query])):
                found.append(np.stack([np.full(len(terms := _terms(data, offsets)[0]), k), terms]))
        pairs = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=1)
        self.terms, self.term = np.unique(pairs[1], return_inverse=True)
        self.query = pairs[0]
        self.weights = np.zeros(len(self.terms), np.int64)

    def weigh(self, index: Index) -> None:
        """Weight of each term by the documents that hold it."""
        known = index.segments.sparkSession.sparkContext.broadcast(self.terms)

        def count(batch: pa.RecordBatch, totals: dict[str, np.ndarray]) -> None:
            found = totals.setdefault("documents", np.zeros(len(known.value), np.int64))
            for terms, sizes in zip(batch.column(0), batch.column(1)):
                at, term = _among(known.value, terms.values.to_numpy())
                found += np.bincount(term, sizes.values.to_numpy()[at], minlength=len(found)).astype(np.int64)

        documents = tb.sum_vectors(index.segments.select("terms", "sizes"), count).get("documents", self.weights)
        self.weights = np.floor(1000 * np.log((2.0 * index.documents + 2) / (2.0 * documents + 1))).astype(np.int64)


def _among(known: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` are in the sorted list ``known``, and where."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    at = np.flatnonzero(known[place] == terms)
    return at, place[at]


class _Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.scores, self.ids = np.zeros((queries, top), np.int64), np.full((queries, top), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer every document of ``ids`` to the queries; ``scores`` has a row per query."""
        for query, row in zip(queries, scores):
            good = np.flatnonzero((row > 0) & (row >= self.scores[query, -1]))
            if len(good) > 4 * self.top:
                least = np.partition(row[good], len(good) - self.top)[len(good) - self.top]
                good = good[row[good] >= least]
            if len(good):
                all_scores, all_ids = np.append(self.scores[query], row[good]), np.append(self.ids[query], ids[good])
                order = np.lexsort([all_ids, -all_scores])[:self.top]
                self.scores[query], self.ids[query] = all_scores[order], all_ids[order]


def _impact(counts: np.ndarray, m: int) -> np.ndarray:
    """What a term with these counts adds to a score, per unit of its weight."""
    counts = counts.astype(np.int64)
    return (1_000_000_000 * counts) // (1000 * counts + 20 * m)


def _visit(best: _Best, queries: Queries, segment: dict[str, np.ndarray], m: int, alive: np.ndarray) -> None:
    """Score the segment's documents for the queries that ``alive`` marks."""
    at, term = segment["at"], segment["term"]
    sizes = segment["sizes"][at]
    begin = (np.cumsum(segment["sizes"]) - segment["sizes"])[at]
    added = queries.weights[term] * _impact(segment["counts"][at], m)
    # Lists of a term are neighbours: its documents are one stretch.
    first = np.searchsorted(term, np.arange(len(queries.terms) + 1))
    held = np.concatenate([[0], np.cumsum(sizes)])[first]
    places = segment["places"][np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    added = np.repeat(added, sizes)
    n = len(segment["doc_ids"])
    pairs = np.flatnonzero(alive[queries.query])
    chosen = np.unique(queries.query[pairs])
    work = np.cumsum(np.bincount(queries.query[pairs], np.diff(held)[queries.term[pairs]] + 1, minlength=len(alive))[chosen] + n) // CELLS
    for part in np.split(np.arange(len(chosen)), np.flatnonzero(np.diff(work)) + 1):
        low, high = np.searchsorted(queries.query[pairs], [chosen[part[0]], chosen[part[-1]] + 1])
        mine = pairs[low:high]
        row, wanted = np.searchsorted(chosen[part], queries.query[mine]), queries.term[mine]
        count = np.diff(held)[wanted]
        entry = np.repeat(held[wanted] - np.cumsum(count) + count, count) + np.arange(count.sum())
        # Sums stay far below 2**53, where floating point is exact.
        scores = np.bincount(np.repeat(row, count) * n + places[entry], added[entry], minlength=len(part) * n)
        best.add(chosen[part], scores.reshape(-1, n).astype(np.int64), segment["doc_ids"])


def search(index: Index, queries: Queries, top: int = TOP) -> DataFrame:
    """``query_id, rank, doc_id, score`` of the ``top`` best documents of each query with a score above 0.

    Equal scores are ranked by id.
    """
    queries.weigh(index)
    shared = index.segments.sparkSession.sparkContext.broadcast(queries)  # bounded by QUERY_BYTES

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        best = _Best(len(known.ids), top)
        for batch in batches:
            segments, bounds = [], []
            for row in range(batch.num_rows):
                segment = {name: batch.column(name)[row].values.to_numpy() for name in ("doc_ids", "terms", "counts", "sizes", "places")}
                segment["at"], segment["term"] = at, term = _among(known.terms, segment["terms"])
                m = batch.column("m")[row].as_py()
                highest = np.zeros(len(known.terms), np.int64)
                first = np.flatnonzero(np.append(True, term[1:] != term[:-1])[:len(term)])  # the highest count stands first
                highest[term[first]] = known.weights[term[first]] * _impact(segment["counts"][at[first]], m)
                segments.append((segment, m))
                bounds.append(np.bincount(known.query, highest[known.term], minlength=len(known.ids)))
            for k in np.argsort([-b.max(initial=0) for b in bounds], kind="stable"):
                alive = (bounds[k] > 0) & (bounds[k] >= best.scores[:, -1])
                if alive.any():
                    _visit(best, known, *segments[k], alive)
        query, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(known.ids, pa.string()).take(pa.array(query)), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])],
                                         ["query_id", "doc_id", "score"])

    found = index.segments.mapInArrow(visit, "query_id string, doc_id bigint, score bigint")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("query_id", ranked.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)


def best_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", top: int = TOP) -> DataFrame:
    """``query_id`` (text), ``rank``, ``doc_id`` and ``score`` of the best documents for each item.

    The items are searched for in blocks of bounded size.  Items with a NULL
    id, or without a term that a document holds, find nothing.  Rows with the
    same item id are one item with the terms of all of them.
    """
    index = build_index(docs, f"{new_work_dir(docs.sparkSession, 'lexical-index')}/segments", id_col, text_col)
    wanted = items.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where("id is not null and text <> ''").distinct()
    size = wanted.agg(F.count_distinct("id").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(1, -(-size["n"] // QUERIES_AT_ONCE), -(-size["bytes"] // QUERY_BYTES))
    parts = []
    for k in range(blocks):
        texts: dict[str, list[str]] = {}
        for row in wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).collect():  # about QUERY_BYTES of text
            texts.setdefault(row["id"], []).append(row["text"])
        parts.append(search(index, Queries(texts), top))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def run_best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    items = tb.read_table(spark, folder, "benchmark")
    found = best_documents(tb.read_table(spark, folder, "documents"), items)
    return found.select(F.col("query_id").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")

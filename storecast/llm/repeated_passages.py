"""Passages that occur earlier in the corpus: longest-previous-factor matches from suffix order.

A byte is repeated if a string of ``min_bytes`` bytes that covers it also
starts earlier, in a document of smaller id or before it in its own.  In a
suffix array, the nearest earlier occurrence of the string at a position is
one of two neighbours: the previous or the next position in suffix order that
is smaller in the text.  This finds them without one corpus-wide array:

1. Every string of ``min_bytes`` bytes holds a smallest hash among its
   ``GRAM`` byte pieces, its *anchor*.  Equal strings have equal anchors, so the
   suffix order is cut into independent parts by anchor.  Neighbouring strings
   share an anchor, and travel as one run: its hash and its place, no text.
2. In a part, runs of equal bytes stand together.  All but the first of them
   have their smaller neighbour right there.
3. Only the first runs of parts that hold different runs need their bytes.
   Their suffixes are sorted, and previous and next smaller positions decide.
4. A phrase that stands in many different surroundings makes a part too large
   for one task.  Its strings are dealt out by their hashes instead, and the
   smallest position of each hash is the first occurrence.

The matches cover the removed bytes; the first occurrence always stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm import text_batches as tb
from storecast.session import new_work_dir

MIN_BYTES = 100
GRAM = 24

# Strings in a run at most; a periodic text would make one run of its whole length.
RUN_STRINGS = 128

# Strings that are sorted at once.
SORTED_STRINGS = 1 << 17

# Strings of a part that one task holds; the strings of larger parts are dealt out one by one.
PART_STRINGS = 1 << 19


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """``anchor, content, row, start, strings, periodic`` of each run of strings with one anchor.

    ``content`` is a hash of the run's bytes.  ``periodic`` marks runs whose
    anchor piece may stand twice in one string, so that a string could occur
    twice within the run.
    """
    gram = min(GRAM, min_bytes)
    width = min_bytes - gram + 1
    n = len(data) - min_bytes + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums = tb.SpanHash(tb.BYTE_CODES[data])
    grams = sums.windows(gram) >> np.uint64(1)
    anchors = _sliding_min(grams, width)

    inside = np.zeros(n + 1, np.int32)  # strings that lie in one row
    long = np.flatnonzero(np.diff(offsets) >= min_bytes)
    inside[offsets[long]] += 1
    inside[offsets[long + 1] - min_bytes + 1] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    new = np.ones(n, bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], n)
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    pieces = -(-(ends - starts) // RUN_STRINGS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + nth * RUN_STRINGS
    ends = np.minimum(starts + RUN_STRINGS, np.repeat(ends, pieces))

    # A piece is an anchor if it equals the largest minimum of the strings that hold it.
    border = np.zeros(width - 1, np.int64)
    largest = -_sliding_min(np.concatenate([border, -anchors.view(np.int64), border]), width)
    places = np.flatnonzero(largest == grams.view(np.int64))
    twice = (grams[places[1:]] == grams[places[:-1]]) & (np.diff(places) < RUN_STRINGS)
    periodic = np.isin(anchors[starts], grams[places[1:]][twice])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return anchors[starts].view(np.int64), sums.spans(starts, ends + min_bytes - 1).view(np.int64), rows, starts - offsets[rows], ends - starts, periodic


def previous_smaller(positions: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each value, or -1."""
    found = np.arange(-1, len(positions) - 1)
    open_ = np.flatnonzero(found >= 0)
    while len(open_):
        open_ = open_[positions[found[open_]] > positions[open_]]
        found[open_] = found[found[open_]]  # whatever lies between is larger still
        open_ = open_[found[open_] >= 0]
    return found


def has_previous_factor(suffixes: np.ndarray, positions: np.ndarray, min_bytes: int) -> np.ndarray:
    """Which suffixes share their first ``min_bytes`` bytes with one at a smaller position.

    ``suffixes`` is a matrix of bytes, one row per suffix, padded with zeros.
    """
    n = len(suffixes)
    rows = np.ascontiguousarray(suffixes).view(f"S{suffixes.shape[1]}").ravel()
    order = np.argsort(rows, kind="stable")
    ranked = positions[order]
    before = previous_smaller(ranked)
    after = n - 1 - previous_smaller(ranked[::-1])[::-1]
    heads = np.ascontiguousarray(suffixes[:, :min_bytes]).view(f"S{min_bytes}").ravel()[order]
    found = np.zeros(n, bool)
    for neighbour, there in ((before, before >= 0), (after, after < n)):
        at = np.flatnonzero(there)
        found[order[at[heads[at] == heads[neighbour[at]]]]] = True
    return found


def _runs(docs: DataFrame, min_bytes: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in tb.slices(batch.column(2)):
                anchors, contents, rows, starts, strings, periodic = anchored_runs(data, offsets, min_bytes)
                at = pa.array(rows + first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors), pa.array(contents), batch.column(0).take(at), batch.column(1).take(at),
                     pa.array(starts, pa.int64()), pa.array(strings, pa.int64()), pa.array(periodic, pa.bool_())],
                    ["anchor", "content", "doc_id", "text_key", "start", "strings", "periodic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"anchor bigint, content bigint, doc_id {kind}, text_key bigint, start bigint, strings bigint, periodic boolean")


def _with_texts(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``doc_id, text_key, runs, text`` of the documents that hold the runs."""
    places = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("runs"))
    return places.join(docs.dropDuplicates(["doc_id", "text_key"]), ["doc_id", "text_key"]).select("doc_id", "text_key", "runs", "text")


def _with_bytes(docs: DataFrame, runs: DataFrame, min_bytes: int) -> DataFrame:
    """Each run with its bytes cut from the document's text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(3)[row].as_py().encode()
                runs = batch.column(2)[row].values
                starts = runs.field("start").to_numpy()
                ends = starts + runs.field("strings").to_numpy() + min_bytes - 1
                at = pa.array(np.full(len(starts), row))
                yield pa.RecordBatch.from_arrays(
                    [runs.field("anchor"), batch.column(0).take(at), batch.column(1).take(at), runs.field("start"),
                     pa.array([text[a:b] for a, b in zip(starts, ends)], pa.binary())],
                    ["anchor", "doc_id", "text_key", "start", "bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_texts(docs, runs).mapInArrow(cut, f"anchor bigint, doc_id {kind}, text_key bigint, start bigint, bytes binary")


def _strings(docs: DataFrame, runs: DataFrame, min_bytes: int) -> DataFrame:
    """Every string of the runs: its anchor, its hash and its place."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = np.frombuffer(batch.column(3)[row].as_py().encode(), np.uint8)
                runs = batch.column(2)[row].values
                counts = runs.field("strings").to_numpy()
                run = np.repeat(np.arange(len(counts)), counts)
                starts = runs.field("start").to_numpy()[run] + np.arange(len(run)) - (np.cumsum(counts) - counts)[run]
                hashes = tb.SpanHash(tb.BYTE_CODES[data]).spans(starts, starts + min_bytes)
                at = pa.array(np.full(len(run), row))
                yield pa.RecordBatch.from_arrays(
                    [runs.field("anchor").take(pa.array(run)), pa.array(hashes.view(np.int64)), batch.column(0).take(at), batch.column(1).take(at), pa.array(starts)],
                    ["anchor", "string", "doc_id", "text_key", "start"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_texts(docs, runs).mapInArrow(scan, f"anchor bigint, string bigint, doc_id {kind}, text_key bigint, start bigint")


def _matches_by_string(strings: DataFrame, min_bytes: int) -> DataFrame:
    """Spans of the strings that also start earlier, found by the first place of each hash."""
    place = F.struct("doc_id", "text_key", "start")
    firsts = strings.groupBy("anchor", "string").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = strings.join(firsts, ["anchor", "string"]).where(place > F.col("first"))
    in_text = Window.partitionBy("doc_id", "text_key").orderBy("start")
    return (later.select("doc_id", "text_key", "start", (F.col("start") - F.dense_rank().over(in_text)).alias("stretch"))
            .groupBy("doc_id", "text_key", "stretch").agg(F.min("start").alias("start"), (F.max("start") + min_bytes).alias("end")).drop("stretch"))


def _matches(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Spans of the runs' strings that also start earlier, found in suffix order."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.sorted_groups(batches, ["anchor"]):
            texts = part["bytes"].to_pylist()
            counts = np.array([len(t) - min_bytes + 1 for t in texts])
            width = int(counts.max()) + min_bytes - 1
            data = np.frombuffer(b"".join(texts) + bytes(width), np.uint8)
            ends = np.cumsum(counts + min_bytes - 1)
            run = np.repeat(np.arange(len(texts)), counts)
            offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = (ends - counts - min_bytes + 1)[run] + offset
            found = np.zeros(len(run), bool)
            # Strings with other hashes can't match; a large part is sorted a share of its hashes at a time.
            shares = -(-len(run) // SORTED_STRINGS)
            share = np.zeros(len(run), np.uint64) if shares == 1 else \
                tb.SpanHash(tb.BYTE_CODES[data]).spans(start, start + min_bytes) % np.uint64(shares)
            for k in range(shares):
                at = np.flatnonzero(share == k)
                suffixes = np.lib.stride_tricks.sliding_window_view(data, width)[start[at]]
                suffixes = np.where(np.arange(width) < (ends[run[at]] - start[at])[:, None], suffixes, 0).astype(np.uint8)
                found[at] = has_previous_factor(suffixes, at, min_bytes)  # rows come in text order
            edge = np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))
            edge[1:-1] |= ((run[1:] != run[:-1]) & found[1:] & found[:-1]).astype(np.int8) * 2
            first = np.flatnonzero((edge[:-1] > 0))
            last = np.flatnonzero((edge[1:] < 0) | (edge[1:] == 2))
            rows = run[first]
            at = pa.array(rows)
            begin = part["start"].to_numpy()[rows] + offset[first]
            part = part.combine_chunks()
            yield from pa.table({"doc_id": part["doc_id"].take(at), "text_key": part["text_key"].take(at),
                                 "start": begin, "end": begin + (last - first) + min_bytes}).to_batches()

    order = ["anchor", "doc_id", "text_key", "start"]
    kind = runs.schema["doc_id"].dataType.simpleString()
    return (runs.repartition("anchor").sortWithinPartitions(*order)
            .mapInArrow(search, f"doc_id {kind}, text_key bigint, start bigint, end bigint"))


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id, text_key, spans`` of each text that repeats an earlier passage.

    ``docs`` has the columns ``doc_id, text_key, text``, without NULL ids or
    texts.  ``spans`` are byte ranges; they may overlap and come in any order.
    Texts of one id are ordered by ``text_key``; equal ones count once.
    """
    work = new_work_dir(docs.sparkSession, "repeated-passages")
    in_order = Window.partitionBy("anchor").orderBy("content", "doc_id", "text_key", "start")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = (_runs(docs, min_bytes)
            .select("*", F.lag("content").over(in_order).alias("above"),
                    (F.first("content").over(whole) != F.last("content").over(whole)).alias("mixed"),
                    (F.sum("strings").over(whole) > PART_STRINGS).alias("large"))
            .withColumn("later", F.coalesce(F.col("above") == F.col("content"), F.lit(False)))
            .where("later or mixed or periodic")
            .select(F.when(~F.col("later"), F.col("anchor")).alias("anchor"), "doc_id", "text_key", "start", "strings", "large"))
    runs.write.parquet(f"{work}/runs")
    runs = docs.sparkSession.read.parquet(f"{work}/runs")
    later = runs.where("anchor is null").select("doc_id", "text_key", "start", (F.col("start") + F.col("strings") + min_bytes - 1).alias("end"))
    matches = _matches(_with_bytes(docs, runs.where("anchor is not null and not large"), min_bytes), min_bytes)
    large = runs.where("anchor is not null and large")
    if not large.isEmpty():
        matches = matches.unionByName(_matches_by_string(_strings(docs, large, min_bytes), min_bytes))
    return (later.unionByName(matches).groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans joined where they overlap or touch, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]


def _cut_text(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """``text`` without the spans."""
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with the column ``passages``: what each text repeats, and what is left of it.

    ``passages`` has ``n_bytes``, ``starts`` and ``ends`` (maximal removed byte
    ranges, in order), ``kept`` (the remaining bytes, joined) and
    ``kept_text`` (the same, less the parts of characters cut in two).

    The first occurrence of a passage stays: the one of the smallest id, then
    the smallest start.  NULL and short texts lose nothing.  NULL ids count as
    the largest.  Repeated rows are one document and don't match each other;
    other texts of the same id are ordered by a hash.
    """
    tb.bound_batches(docs.sparkSession)
    largest = {"bigint": (1 << 63) - 1, "int": (1 << 31) - 1}.get(docs.schema[id_col].dataType.simpleString(), "\U0010ffff")
    keys = {"_passage_doc": F.coalesce(F.col(id_col), F.lit(largest)), "_passage_key": F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))}
    texts = docs.select(keys["_passage_doc"].alias("doc_id"), keys["_passage_key"].alias("text_key"), F.col(text_col).alias("text"))
    spans = repeated_spans(texts.where(F.octet_length("text") >= min_bytes), min_bytes)
    spans = spans.select(F.col("doc_id").alias("_passage_doc"), F.col("text_key").alias("_passage_key"), F.col("spans").alias("_passage_spans"))

    @F.arrow_udf("n_bytes bigint, starts array<bigint>, ends array<bigint>, kept binary, kept_text string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        sizes, starts, ends, kept = [], [], [], []
        for text, found in zip(texts.cast(pa.binary()), spans):
            text, found = text.as_py() or b"", found.values
            begin = end = np.zeros(0, np.int64)
            if found is not None and len(found):
                begin, end = merge_spans(found.field("start").to_numpy(), found.field("end").to_numpy())
            sizes.append(len(text))
            starts.append(begin)
            ends.append(end)
            kept.append(_cut_text(text, begin, end) if len(begin) else text)
        lists = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(starts, lists), pa.array(ends, lists), pa.array(kept, pa.binary()),
             pa.array([k.decode(errors="ignore") for k in kept], pa.string())], ["n_bytes", "starts", "ends", "kept", "kept_text"])

    joined = docs.withColumns(keys).join(spans, ["_passage_doc", "_passage_key"], "left")
    return joined.select(*[docs[c] for c in docs.columns], cut(F.col(text_col), "_passage_spans").alias("passages"))


def run_remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and passages that each document loses, and a hash of what stays."""
    docs = tb.read_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate(F.zip_with("passages.starts", "passages.ends", lambda a, b: b - a), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return remove_repeated_passages(docs).select(
        "doc_id", "passages.n_bytes", removed.alias("n_removed"), F.size("passages.starts").cast("bigint").alias("n_spans"),
        F.sha2("passages.kept", 256).alias("kept_sha256"))

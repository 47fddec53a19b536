"""Working on whole columns of text inside a task: byte buffers, word spans, rolling hashes.

Spark hands a task its rows as Arrow batches.  The functions here view a
batch's text column as one byte buffer with row offsets, so words are found
and hashed with numpy over many rows at a time.  Work goes in slices of about
``SLICE_BYTES``, which bounds a task's memory whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 256 << 10
BATCH_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)

# Random odd 64-bit numbers standing for the byte values in polynomial hashes.
BYTE_CODES = np.random.default_rng(20240501).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# A-Z as a-z; every other byte as it is.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

# Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def bound_batches(spark: SparkSession) -> None:
    """Cap the bytes of one Arrow batch, so a batch of very long texts still fits a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _HALF)) * _MIX
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` for runs of rows of about ``limit`` bytes.

    NULL texts count as empty.  A text longer than the limit is a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


_BLOCK = 1 << 16
_PRIME, _LOW, _BITS = np.uint64((1 << 31) - 1), np.uint64((1 << 31) - 1), np.uint64(31)


def _modulo(product: np.ndarray) -> np.ndarray:
    """A product of two numbers below the prime 2**31 - 1, modulo that prime."""
    x = product & _LOW
    x += product >> _BITS
    return np.minimum(x, x - _PRIME)  # below the prime, the difference wraps around to a large number


class _Powers:
    """Powers of a base modulo 2**64 or modulo the prime: those of one block, and those at the start of any block."""

    def __init__(self, base: int, modulus: int):
        self.base, self.modulus = base, modulus
        self.table = np.ones(1, np.uint64)
        while len(self.table) < _BLOCK:
            more = self.table * np.uint64(pow(base, len(self.table), modulus))
            self.table = np.concatenate([self.table, _modulo(more) if modulus < 1 << 62 else more])

    def at_blocks(self, n: int) -> np.ndarray:
        return np.array([pow(self.base, k, self.modulus) for k in range(0, n + 1, _BLOCK)], np.uint64)


class SpanHash:
    """64-bit hashes of any spans of one sequence of codes, from two running polynomial sums.

    Equal spans have equal hashes wherever they start.  One sum is taken modulo
    2**64.  Some different strings always collide there, whatever the base, so
    the other is taken modulo a prime.
    """

    _WRAPPED = [_Powers(b, 1 << 64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    _PRIMED = [_Powers(b, int(_PRIME)) for b in (1_350_490_027, pow(1_350_490_027, -1, int(_PRIME)))]

    def __init__(self, codes: np.ndarray):
        n = self.size = len(codes)
        self.wrapped, self.primed = np.zeros(n + 1, np.uint64), np.zeros(n + 1, np.uint32)
        steps = zip(range(0, n, _BLOCK), self._WRAPPED[0].at_blocks(n), self._PRIMED[0].at_blocks(n))
        total, prime_total = np.uint64(0), np.uint64(0)
        for start, step, prime_step in steps:
            part = codes[start:start + _BLOCK]
            out = slice(start + 1, start + 1 + len(part))
            sums = np.cumsum(part * self._WRAPPED[0].table[:len(part)])
            if start:
                sums = sums * step + total
            self.wrapped[out], total = sums, sums[-1]
            sums = np.cumsum(_modulo((part >> np.uint64(34)) * self._PRIMED[0].table[:len(part)])) % _PRIME
            if start:
                sums = (_modulo(sums * prime_step) + prime_total) % _PRIME
            self.primed[out], prime_total = sums, sums[-1]
        self.wrapped_back, self.primed_back = self._WRAPPED[1].at_blocks(n), self._PRIMED[1].at_blocks(n)

    def _between(self, starts: np.ndarray | slice, ends: np.ndarray | slice, place: np.ndarray | slice, block: np.ndarray | int) -> np.ndarray:
        wrapped = (self.wrapped[ends] - self.wrapped[starts]) * self._WRAPPED[1].table[place]
        primed = self.primed[ends] + _PRIME - self.primed[starts]
        primed = _modulo(np.minimum(primed, primed - _PRIME) * self._PRIMED[1].table[place])
        if self.size >= _BLOCK:
            wrapped *= self.wrapped_back[block]
            primed = _modulo(primed * self.primed_back[block])
        return mix(wrapped ^ (primed << np.uint64(33)))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._between(starts, ends, starts & (_BLOCK - 1), starts >> 16)

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` codes from every position that has so many."""
        n = max(self.size - width + 1, 0)
        out = np.zeros(n, np.uint64)
        for start in range(0, n, _BLOCK):
            end = min(start + _BLOCK, n)
            out[start:end] = self._between(slice(start, end), slice(start + width, end + width), slice(0, end - start), start >> 16)
        return out


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the row it is in.

    Words are the longest runs of bytes that ``between`` doesn't mark; they never cross rows.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    word = ~between[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] |= word[first]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] |= word[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, side="right") - 1


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by ``keys``; only one group is held at a time."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table[k].combine_chunks().to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(len(table), bool)
        for column in columns:
            change[1:] |= column[1:] != column[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), len(table)]
        if last is not None and last != tuple(c[0] for c in columns):
            yield pa.concat_tables(held)
            held = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            held.append(table.slice(start, end - start))
            if end < len(table):
                yield pa.concat_tables(held) if len(held) > 1 else held[0]
                held = []
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.concat_tables(held)


def sum_vectors(rows: DataFrame, count: Callable[[pa.RecordBatch, dict[str, np.ndarray]], None]) -> dict[str, np.ndarray]:
    """Sum vectors of counts over all rows, by key.

    ``count`` adds a batch's counts to a task's dictionary.  Keys and lengths
    must be bounded whatever the table's size: the sums come to the driver.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            count(batch, totals)
        yield as_batch(totals)

    def per_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for key, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[key] = totals.get(key, 0) + counts.values.to_numpy()
        yield as_batch(totals)

    def as_batch(totals: dict[str, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(list(totals.values()), pa.list_(pa.int64()))], ["key", "counts"])

    schema = "key string, counts array<bigint>"
    sums = rows.mapInArrow(per_task, schema).repartition("key").mapInArrow(per_key, schema)
    return {row["key"]: np.array(row["counts"], np.int64) for row in sums.collect()}

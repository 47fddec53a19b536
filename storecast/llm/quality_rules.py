"""Quality rules: plain text counts, and how far a text strays from its language's usual make-up.

Each language of the corpus has two reference histograms, summed over all its
documents: kinds of characters, and common words.  A text is compared with
them by Jensen-Shannon divergence (0: alike, 1: nothing in common) and judged
by the language it is closest to.  Short texts stray by chance, so the limits
widen as a text gets shorter, and texts below ``MIN_WORDS`` fail outright.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm import text_batches as tb

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Limits of the divergence for long texts, and what is added for one of n words: ALLOWANCE / n.
MAX_CHARACTER_DIVERGENCE = 0.06
MAX_WORD_DIVERGENCE = 0.10
CHARACTER_ALLOWANCE = 2.0
WORD_ALLOWANCE = 5.0

# Words are counted in hash buckets; the fullest ones stand for a language's common words.
BUCKETS = 1 << 14
COMMON_WORDS = 40

SYMBOLS = b"#*$%&|<>"

# Kinds of bytes: small letters, capitals, digits, blanks, line ends, stops, symbols, other ASCII, first and later bytes past ASCII.
KINDS = np.full(256, 7, np.uint8)
for _kind, _bytes in enumerate([range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), b" \t", b"\r\n", b".,", SYMBOLS]):
    KINDS[list(_bytes)] = _kind
KINDS[0xC0:] = 8
KINDS[0x80:0xC0] = 9
N_KINDS = 10


def _rows_sum(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, values, minlength=n).astype(np.int64)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


class TextCounts:
    """Counts of each text of a slice."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.n = n = len(offsets) - 1
        starts, ends, rows = tb.word_spans(data, offsets)
        sums = tb.SpanHash(tb.BYTE_CODES[data])
        words = sums.spans(starts, ends)
        self.words, self.rows = words, rows
        self.n_words = np.bincount(rows, minlength=n)
        within = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
        self.word_chars = within(~tb.IS_SPACE[data] & ((data & 0xC0) != 0x80))
        kinds = KINDS[data]
        self.kinds = np.stack([within(kinds == k) for k in range(N_KINDS)], axis=1)
        self.n_symbols = self.kinds[:, 6]

        # Lines: a text's start, and what follows each line feed.
        feeds = np.flatnonzero(data == 0x0A)
        begins = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
        begins = begins[begins < len(data)]
        line_rows = np.searchsorted(offsets, begins, side="right") - 1
        stops = np.minimum(np.append(feeds, len(data))[np.searchsorted(feeds, begins)], offsets[line_rows + 1])
        filled = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
        begins, stops, line_rows = begins[filled], stops[filled], line_rows[filled]
        lines = tb.mix(sums.spans(begins, stops) + line_rows.astype(np.uint64))
        _, first = np.unique(lines, return_index=True)
        later = np.ones(len(lines), bool)
        later[first] = False
        self.n_dup_lines = _rows_sum(later, line_rows, n)

        # Words inside a window of three that stands twice in the text.
        covered = np.zeros(len(words), bool)
        if len(words) > 2:
            three = words[:-2] * np.uint64(3) + tb.mix(words[1:-1] * np.uint64(5) + tb.mix(words[2:] + rows[2:].astype(np.uint64)))
            at = np.flatnonzero(rows[:-2] == rows[2:])
            at = at[_repeated(three[at])]
            for k in range(3):
                covered[at + k] = True
        self.n_repeat_words = _rows_sum(covered, rows, n)

    def buckets(self) -> np.ndarray:
        return (self.words >> np.uint64(50)).astype(np.int64)


def divergence(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence, in bits, of the histograms in the rows of ``a`` from ``b``."""
    a = a / np.maximum(a.sum(axis=-1, keepdims=True), 1)
    b = b / np.maximum(b.sum(axis=-1, keepdims=True), 1)
    middle = (a + b) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=-1)
    return (part(a) + part(b * np.ones_like(a))) / 2


class References:
    """Character and common-word histograms of each language."""

    def __init__(self, sums: dict[str, np.ndarray]):
        self.langs = sorted(lang for lang, counts in sums.items() if counts[N_KINDS:].any())
        self.kinds = [sums[lang][:N_KINDS] for lang in self.langs]
        self.common, self.words = [], []
        for lang in self.langs:
            counts = sums[lang][N_KINDS:]
            common = np.argsort(-counts, kind="stable")[:COMMON_WORDS]
            self.common.append(common)
            self.words.append(np.append(counts[common], counts.sum() - counts[common].sum()))

    def compare(self, counts: TextCounts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the closest language of each text, and its character and word divergence."""
        n, buckets = counts.n, counts.buckets()
        found = []
        for kinds, common, words in zip(self.kinds, self.common, self.words):
            place = np.full(BUCKETS, len(common))
            place[common] = np.arange(len(common))
            width = len(common) + 1
            table = np.bincount(counts.rows * width + place[buckets], minlength=n * width).reshape(n, width)
            found.append((divergence(counts.kinds, kinds), divergence(table, words)))
        if not found:
            return np.full(n, -1), np.zeros(n), np.zeros(n)
        found = np.array(found)
        best = found.sum(axis=1).argmin(axis=0)
        return best, found[best, 0, np.arange(n)], found[best, 1, np.arange(n)]


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> References:
    """Reference histograms of every language in ``docs``; rows without a language are left out."""

    def count(batch: pa.RecordBatch, totals: dict[str, np.ndarray]) -> None:
        for first, end, data, offsets in tb.slices(batch.column(0)):
            langs = np.array(batch.column(1)[first:end].to_pylist(), object)
            counts = tb.word_spans(data, offsets)
            words = (tb.SpanHash(tb.BYTE_CODES[data]).spans(*counts[:2]) >> np.uint64(50)).astype(np.int64)
            kinds, rows = KINDS[data], np.repeat(np.arange(end - first), np.diff(offsets))
            for lang in set(langs):
                mine = langs == lang
                both = np.concatenate([np.bincount(kinds[mine[rows]], minlength=N_KINDS), np.bincount(words[mine[counts[2]]], minlength=BUCKETS)])
                totals[lang] = totals.get(lang, 0) + both

    return References(tb.sum_vectors(docs.where(F.col(lang_col).isNotNull()).select(text_col, F.col(lang_col).cast("string")), count))


RULES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
         "kept boolean, closest_lang string, character_divergence double, word_divergence double")


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", references: References | None = None) -> DataFrame:
    """``docs`` with the struct column ``quality``: counts, divergences and verdict of each text.

    References come from ``docs`` itself unless given.  NULL and empty texts
    have no words and fail.  Without any language, only the counts decide.
    All other columns stay as they are; one named ``quality`` is replaced.
    """
    tb.bound_batches(docs.sparkSession)
    references = references or language_references(docs, text_col, lang_col)
    shared = docs.sparkSession.sparkContext.broadcast(references)  # some kilobytes a language

    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        names = pa.array(known.langs, pa.string())
        for column in texts:
            parts = []
            for _, _, data, offsets in tb.slices(column):
                c = TextCounts(data, offsets)
                lang, kinds, words = known.compare(c)
                failed = (c.n_words < MIN_WORDS) | (100 * c.n_repeat_words > MAX_REPEATED_PERCENT * c.n_words)
                length = np.maximum(c.n_words, 1)
                usual = (kinds <= MAX_CHARACTER_DIVERGENCE + CHARACTER_ALLOWANCE / length) & (words <= MAX_WORD_DIVERGENCE + WORD_ALLOWANCE / length)
                closest = names.take(pa.array(lang, mask=lang < 0))
                parts.append(pa.StructArray.from_arrays(
                    [*(pa.array(x, pa.int64()) for x in (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words)),
                     pa.array(failed), pa.array(~failed & usual), closest, pa.array(kinds), pa.array(words)],
                    [field.split()[0] for field in RULES.split(", ")]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    return docs.withColumn("quality", F.arrow_udf(judge, RULES)(F.col(text_col)))


def run_judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, divergences and verdict of every document."""
    docs = tb.read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return judge_quality(docs).select("doc_id", "quality.*")

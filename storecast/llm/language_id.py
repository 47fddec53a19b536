"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts, up to three bytes long, with the
counts of the byte that follows.  A byte that a context hasn't seen escapes to
the next shorter context, at a price.  With the counts frozen after training,
the price in bits of each byte in each context is fixed, so it is worked out
once; a text's code length in a language is then a sum of looked-up prices.
The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm import text_batches as tb

# Texts of each language that the trees are built from, about; counts see whole texts.
TRAIN_TEXTS = 1000

# A three-byte context seen fewer times than this in the sample is left to its two-byte context.
MIN_CONTEXT = 16

ORDER = 3
UNKNOWN = "und"

_BEFORE = np.full(ORDER, 0x0A, np.uint8)  # what stands before a text's first byte


class _Level:
    """All contexts of one length: the price of each byte seen in one, and the price to escape from it, in every language."""

    def __init__(self, pairs: np.ndarray, prices: np.ndarray, contexts: np.ndarray, escapes: np.ndarray):
        self.pairs, self.prices, self.contexts, self.escapes = pairs.astype(np.uint32), prices.astype(np.float32), contexts.astype(np.uint32), escapes.astype(np.float32)


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value, and whether it is there."""
    if not len(sorted_values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


class ContextTrees:
    """Frozen trees of all languages; only contexts and bytes that occur take room."""

    def __init__(self, langs: list[str], lang: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        """``grams`` are three context bytes and the next byte in 32 bits, with their ``counts`` in each ``lang``."""
        self.langs = langs
        if not langs:
            return
        n = len(langs)
        self.levels: list[_Level] = []
        for order in range(ORDER + 1):
            pairs, pair = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            counted = np.bincount(pair * n + lang, counts, minlength=len(pairs) * n).reshape(-1, n)
            contexts, first = np.unique(pairs >> 8, return_index=True)
            total, kinds = np.add.reduceat(counted, first), np.add.reduceat((counted > 0).astype(np.int64), first)
            if order == ORDER:
                often = total.sum(axis=1) >= MIN_CONTEXT
                kept = often[np.searchsorted(contexts, pairs >> 8)]
                pairs, counted, contexts, total, kinds = pairs[kept], counted[kept], contexts[often], total[often], kinds[often]
            # A language that never saw the context goes on to the shorter one for nothing.
            some = np.maximum(total + kinds, 1)
            escapes = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / some), 0)
            context = np.searchsorted(contexts, pairs >> 8)
            with np.errstate(divide="ignore"):
                seen = -np.log2(counted / some[context])
            self.levels.append(_Level(pairs, np.where(counted > 0, seen, escapes[context] + self.prices(pairs, order - 1)), contexts, escapes))

    def prices(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of each gram's last byte after the ``order`` bytes before it, in each language."""
        out = np.zeros((len(grams), len(self.langs)), np.float32)
        left = np.arange(len(grams))
        for level_order in range(order, -1, -1):
            level = self.levels[level_order]
            wanted = (grams[left] & ((1 << 8 * (level_order + 1)) - 1)).astype(np.uint32)
            at, found = _find(level.pairs, wanted)
            out[left[found]] += level.prices[at[found]]
            left = left[~found]
            at, found = _find(level.contexts, wanted[~found] >> np.uint32(8))
            out[left[found]] += level.escapes[at[found]]
        out[left] += 8  # a byte that no text of the sample holds
        return out

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text in each language."""
        lengths = np.diff(offsets)
        padded = np.full(len(data) + ORDER * len(lengths), _BEFORE[0], np.int64)
        at = np.arange(len(data)) + ORDER * (np.repeat(np.arange(len(lengths)), lengths) + 1)
        padded[at] = data
        bits = self.prices(padded[at - 3] << 24 | padded[at - 2] << 16 | padded[at - 1] << 8 | padded[at])
        out = np.zeros((len(lengths), len(self.langs)))
        filled = np.flatnonzero(lengths)
        if len(filled):
            out[filled] = np.add.reduceat(bits, offsets[:-1][filled], axis=0, dtype=np.float64)
        return out


def train(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Context trees from about ``TRAIN_TEXTS`` texts of each language, picked by a hash of the whole row.

    So the copies of a text are drawn one by one, not all or none.
    """
    known = texts.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), F.xxhash64(*texts.columns).alias("row")).where("text <> '' and lang is not null")
    shares = known.groupBy("lang").agg((F.lit(float(TRAIN_TEXTS)) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod("row", F.lit(1_000_003)) / 1_000_003.0
    sample = known.join(F.broadcast(shares), "lang").where(drawn < F.col("share")).select("text", "lang")  # a row per language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in tb.slices(batch.column(0)):
                langs = batch.column(1)[first:end].to_pylist()
                grams: dict[str, list[np.ndarray]] = {}
                for lang, a, b in zip(langs, offsets[:-1], offsets[1:]):
                    x = np.concatenate([_BEFORE, data[a:b]]).astype(np.int64)
                    grams.setdefault(lang, []).append(x[:-3] << 24 | x[1:-2] << 16 | x[2:-1] << 8 | x[3:])
                for lang, found in grams.items():
                    keys, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n, pa.int64())], ["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs, lang = np.unique(np.array(counts["lang"].to_pylist(), str), return_inverse=True)
    return ContextTrees(langs.tolist(), lang, counts["gram"].to_numpy(), counts["n"].to_numpy())


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="ignore")))


def predict_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct column ``language``: the language of each text and its score, 0 to 1.

    NULL texts and texts without a letter are ``und`` with score 0, and so are
    all if nothing was learned.  On equal code lengths the first language in
    alphabetical order wins.  A column named ``language`` is replaced.
    """
    tb.bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(trees)  # the bytes and contexts that occur in a bounded sample

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for column in texts:
            langs, scores = [], []
            for _, _, data, offsets in tb.slices(column):
                if not known.langs:
                    langs += [UNKNOWN] * (len(offsets) - 1)
                    scores += [0.0] * (len(offsets) - 1)
                    continue
                bits = known.code_lengths(data, offsets)
                best = bits.argmin(axis=1)
                # Neighbouring bytes aren't independent: a long text counts as 256 bytes of evidence.
                margin = (bits - bits.min(axis=1, keepdims=True)) * (256 / np.maximum(np.diff(offsets), 256))[:, None]
                score = 1 / np.exp2(-margin).sum(axis=1)
                plain = np.concatenate([[0], np.cumsum((data | 0x20) - 0x61 < 26)])[offsets]
                letters = np.diff(plain) > 0
                for row in np.flatnonzero(~letters):
                    letters[row] = _has_letter(data[offsets[row]:offsets[row + 1]].tobytes())
                langs += [known.langs[k] if ok else UNKNOWN for k, ok in zip(best, letters)]
                scores += np.where(letters, score, 0.0).tolist()
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn("language", F.arrow_udf(predict, "lang string, score double")(F.col(text_col)))


def run_predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    docs = tb.read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    trees = train(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), trees).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))

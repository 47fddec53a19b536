"""Toxicity from a factorization machine over hashed terms.

A text's terms are its words and the beginnings of its words, so that the many
forms of one insult share a term.  Every term has a weight, as in a linear
model, and a short vector; the product of two terms' vectors is the weight of
meeting both in one text.  So an insult next to the mention of a group can
count for more than the two apart.

Most terms say nothing about toxicity.  Counts over all labelled texts pick
those that do, and the machine is fitted to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm import text_batches as tb
from storecast.llm.benchmark_overlap import BETWEEN_WORDS

# The machine is fitted on so many labelled texts at most; the terms are picked by all of them.
TRAIN_DOCUMENTS = 20_000

# Hash values of terms, terms that are picked at most, and length of their vectors.
BUCKETS = 1 << 18
MAX_TERMS = 4096
FACTORS = 4

# Bytes of a word's beginnings that are terms of their own.
BEGINNINGS = (4, 5, 6)

# Likelihood ratio of the label with and without a term, from which the term is picked.
MIN_RATIO = 12.0

PASSES = 30
ROWS_A_STEP = 64
TOXIC = 0.7


def hashed_terms(data: np.ndarray, offsets: np.ndarray, picked: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and count of every term of some texts, in this order; only buckets that ``picked`` marks, if given."""
    starts, ends, rows = tb.word_spans(data, offsets, BETWEEN_WORDS)
    spans = tb.SpanHash(tb.BYTE_CODES[tb.ASCII_LOWER[data]])
    found = []
    for size in (0, *BEGINNINGS):
        at = np.flatnonzero(ends - starts >= size)
        hashes = tb.mix(spans.spans(starts[at], starts[at] + size if size else ends[at]) + np.uint64(size))
        buckets = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        keep = slice(None) if picked is None else picked[buckets]
        found.append((rows[at] * BUCKETS + buckets)[keep])
    found, counts = np.unique(np.concatenate(found), return_counts=True)
    return found // BUCKETS, found % BUCKETS, counts


def likelihood_ratio(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int) -> np.ndarray:
    """How much likelier the labels are if the share of toxic texts with a term differs from that without it."""
    ratio = np.zeros(len(clean))
    for found, texts in ((clean, n_clean), (toxic, n_toxic)):
        for seen, group in ((found, clean + toxic), (texts - found, n_clean + n_toxic - clean - toxic)):
            expected = group * (texts / (n_clean + n_toxic))
            ratio += 2 * seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9))
    return ratio


class FactorizationMachine:
    """A bias, and a weight and a vector for each of the picked ``terms``; a term's value grows with its count in the text."""

    def __init__(self, terms: np.ndarray, bias: float = -8.0):
        self.terms, self.bias = np.sort(terms), bias
        self.picked = np.zeros(BUCKETS, bool)
        self.picked[self.terms] = True
        self.weights = np.zeros(len(terms))
        self.vectors = np.random.default_rng(7).normal(0, 0.01, (len(terms), FACTORS))

    def _values(self, rows: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return rows, np.searchsorted(self.terms, buckets), 1 + np.log(counts)

    def _evaluate(self, rows: np.ndarray, terms: np.ndarray, x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each of ``n`` texts to be toxic, and the sum of its terms' vectors."""
        add = lambda values: np.bincount(rows, values, minlength=n).astype(float)
        moved = self.vectors[terms] * x[:, None]
        sums = np.stack([add(column) for column in moved.T], axis=1)
        pairs = 0.5 * ((sums ** 2).sum(axis=1) - add((moved ** 2).sum(axis=1)))
        odds = self.bias + add(self.weights[terms] * x) + pairs
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30))), sums

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> None:
        """Fit to texts, each given as its buckets and their counts; both labels weigh the same."""
        sizes = np.array([len(buckets) for buckets, _ in texts])
        begins = np.cumsum(sizes) - sizes
        _, all_terms, values = self._values(None, *(np.concatenate(x) for x in zip(*texts)))
        weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        squares, bias_square = np.full((len(self.terms), FACTORS + 1), 1e-8), 1e-8
        rng = np.random.default_rng(7)
        self.bias = 0.0
        for _ in range(PASSES):
            order = rng.permutation(len(labels))
            for chosen in np.split(order, range(ROWS_A_STEP, len(order), ROWS_A_STEP)):
                n = sizes[chosen]
                rows = np.repeat(np.arange(len(chosen)), n)
                at = (begins[chosen] - np.cumsum(n) + n)[rows] + np.arange(len(rows))
                terms, x = all_terms[at], values[at]
                chance, sums = self._evaluate(rows, terms, x, len(chosen))
                miss = (chance - labels[chosen]) * weight[chosen] / len(chosen)
                spread = miss[rows] * x
                slopes = [spread, *(spread[:, None] * (sums[rows] - x[:, None] * self.vectors[terms])).T]
                step = np.stack([np.bincount(terms, s, minlength=len(self.terms)) for s in slopes], axis=1).astype(float)
                used = np.bincount(terms, minlength=len(self.terms)) > 0
                step += used[:, None] * np.concatenate([1e-5 * self.weights[:, None], 1e-4 * self.vectors], axis=1)
                squares += step ** 2
                step *= 0.1 / np.sqrt(squares)
                self.weights -= step[:, 0]
                self.vectors -= 0.3 * step[:, 1:]
                bias_square += miss.sum() ** 2
                self.bias -= 0.1 * miss.sum() / np.sqrt(bias_square)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Chance of each text to be toxic."""
        return self._evaluate(*self._values(*hashed_terms(data, offsets, self.picked)), len(offsets) - 1)[0]


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> FactorizationMachine:
    """Pick terms by all labelled texts (label 0 or 1) and fit a machine to ``TRAIN_DOCUMENTS`` of them at most.

    NULL texts count as empty; other labels are left out.  Without both labels
    every text gets the one that there is, or 0.
    """
    tb.bound_batches(labelled.sparkSession)
    known = labelled.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                            F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")

    def count(batch: pa.RecordBatch, totals: dict[str, np.ndarray]) -> None:
        for first, end, data, offsets in tb.slices(batch.column("text")):
            labels = batch.column("label")[first:end].to_numpy()
            rows, buckets, _ = hashed_terms(data, offsets)
            for label in np.unique(labels).tolist():
                texts = totals.setdefault(str(label), np.zeros(BUCKETS + 1, np.int64))
                texts[:BUCKETS] += np.bincount(buckets[labels[rows] == label], minlength=BUCKETS)
                texts[BUCKETS] += (labels == label).sum()

    texts = tb.sum_vectors(known, count)  # texts with each term by label, and all texts
    if len(texts) < 2:
        return FactorizationMachine(np.zeros(0, np.int64), bias=8.0 if "1" in texts else -8.0)
    clean, toxic = texts["0"], texts["1"]
    ratio = likelihood_ratio(clean[:-1], toxic[:-1], int(clean[-1]), int(toxic[-1]))
    best = np.argsort(-ratio, kind="stable")[:MAX_TERMS]
    machine = FactorizationMachine(best[ratio[best] >= MIN_RATIO])
    picked = machine.picked

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in tb.slices(batch.column("text")):
                rows, buckets, counts = hashed_terms(data, offsets, picked)
                ends = pa.array(np.searchsorted(rows, np.arange(end - first + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("label")[first:end], pa.ListArray.from_arrays(ends, pa.array(buckets, pa.int32())),
                                                  pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["label", "terms", "counts"])

    share = TRAIN_DOCUMENTS / int(clean[-1] + toxic[-1])
    drawn = F.pmod(F.xxhash64("id", "text"), F.lit(1_000_003)) / 1_000_003.0 < share
    sample = known.where(drawn).mapInArrow(describe, "label int, terms array<int>, counts array<int>").limit(TRAIN_DOCUMENTS).toArrow()
    labels = sample["label"].to_numpy()
    if 0 < labels.sum() < len(labels):
        machine.fit([(t.values.to_numpy(), c.values.to_numpy()) for t, c in zip(sample["terms"], sample["counts"])], labels)
    return machine


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``toxicity``: the chance of each text to be toxic.

    NULL and empty texts have no terms and get the chance of a text without any
    telling term.  A column named ``toxicity`` is replaced.
    """
    tb.bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # MAX_TERMS weights and vectors

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(np.concatenate([np.zeros(0), *(shared.value.score(data, offsets) for _, _, data, offsets in tb.slices(column))]))

    return docs.withColumn("toxicity", F.arrow_udf(score, "double")(F.col(text_col)))


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled documents is held out of training."""
    docs = tb.read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = tb.read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    # Labels grow with the documents: merged at every size, never sent whole to every task.
    machine = train(docs.join(labels.hint("merge"), "doc_id"))
    return score_toxicity(docs.withColumn("held_out", held_out), machine).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))

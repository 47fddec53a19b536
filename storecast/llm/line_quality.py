"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  Its evidence is what the line and its two
neighbours look like; the chain also weighs how often good follows good.
Forward-backward passes give each line's chance of being good, and a document's
quality is their mean, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm import text_batches as tb
from storecast.llm.quality_rules import KINDS, N_KINDS

# The field is fitted on about so many labelled documents; of a longer one, on a run of so many lines from a place picked by its hash.
TRAIN_DOCUMENTS = 4000
TRAIN_LINES = 500

STEPS = 400
GOOD = 0.7


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the number of lines of each text; an empty text is one line."""
    n = len(offsets) - 1
    feeds = np.flatnonzero(data == 0x0A) + 1
    row_of_feed = np.searchsorted(offsets, feeds - 1, side="right") - 1
    begins = np.concatenate([offsets[:-1], feeds])
    rows = np.concatenate([np.arange(n), row_of_feed])
    order = np.lexsort([begins, rows])
    begins, rows = begins[order], rows[order]
    last = np.append(rows[1:] != rows[:-1], True)
    stops = np.where(last, offsets[rows + 1], np.append(begins[1:], 0))
    lengths = stops - begins

    within = lambda marks: (lambda total: total[stops] - total[begins])(np.concatenate([[0], np.cumsum(marks)]))
    kinds = KINDS[data]
    size = np.maximum(lengths, 1)
    starts, ends, word_rows = tb.word_spans(data, offsets)
    words = tb.SpanHash(tb.BYTE_CODES[data]).spans(starts, ends)
    again = np.zeros(len(data), bool)  # words that equal the one before
    if len(words) > 1:
        again[starts[1:][(words[1:] == words[:-1]) & (word_rows[1:] == word_rows[:-1])]] = True
    short = np.zeros(len(data), bool)
    short[starts[ends - starts <= 3]] = True
    first = np.zeros(len(data), bool)
    first[starts] = True
    n_words = np.maximum(within(first), 1)
    text_words = np.bincount(word_rows, minlength=n)[rows]
    own = np.stack([*(within(kinds == k) / size for k in range(N_KINDS)), within(again) / n_words, within(short) / n_words,
                    np.log1p(lengths) / 8, np.minimum(lengths / n_words, 30) / 30], axis=1)
    none = np.zeros((1, own.shape[1]))
    above = np.where(np.append(True, rows[1:] != rows[:-1])[:, None], 0, np.concatenate([none, own[:-1]]))
    below = np.where(last[:, None], 0, np.concatenate([own[1:], none]))
    whole = np.stack([np.ones(len(rows)), np.log1p(text_words) / 8, text_words < 20, text_words < 50, text_words < 100], axis=1)
    return np.concatenate([own, above, below, whole], axis=1), lengths, np.bincount(rows, minlength=n)


def marginals(evidence: np.ndarray, steps: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of each line to be good, expected transitions and log partition, by forward-backward passes.

    ``evidence`` is the log weight of good against bad of each line, ``steps``
    the 2 x 2 log weights of transitions, ``lines`` the length of each chain.
    """
    order = np.argsort(-lines, kind="stable")
    first = (np.cumsum(lines) - lines)[order]
    alive = np.searchsorted(-lines[order], -np.arange(lines.max(initial=0)), side="left")  # chains longer than t
    weight, move = np.stack([np.zeros_like(evidence), evidence], axis=1), np.exp(steps)
    peak = weight.max(axis=1, keepdims=True)
    weight = np.exp(weight - peak)
    ahead, behind, scale = weight.copy(), np.ones_like(weight), np.ones(len(evidence))
    for t, n in enumerate(alive):
        at = first[:n] + t
        if t:
            ahead[at] = (ahead[at - 1] @ move) * weight[at]
        scale[at] = ahead[at].sum(axis=1)
        ahead[at] /= scale[at][:, None]
    pairs = np.zeros((2, 2))
    for t in range(len(alive) - 1, 0, -1):
        at = first[:alive[t]] + t
        follow = weight[at] * behind[at] / scale[at][:, None]
        behind[at - 1] = follow @ move.T
        pairs += (ahead[at - 1].T @ follow) * move
    good = ahead[:, 1] * behind[:, 1]
    return good / (good + ahead[:, 0] * behind[:, 0]), pairs, np.log(scale).sum() + peak.sum()


class LineField:
    """A fitted field: weights of the features and of the transitions."""

    def __init__(self, features: np.ndarray, lines: np.ndarray, labels: np.ndarray):
        """Fit to chains whose lines all carry the label of their document, each document counting the same."""
        self.weights, self.steps = np.zeros(features.shape[1]), np.zeros((2, 2))
        if not len(lines):
            return
        label = np.repeat(labels, lines).astype(float)
        moves = np.zeros((2, 2))
        np.add.at(moves, (labels, labels), lines - 1)
        mean, speed = np.zeros(len(self.weights) + 4), np.zeros(len(self.weights) + 4)
        for step in range(1, STEPS + 1):
            good, pairs, _ = marginals(features @ self.weights, self.steps, lines)
            slope = np.concatenate([features.T @ (label - good), (moves - pairs).ravel()]) / len(lines)
            slope -= 1e-3 * np.concatenate([self.weights, self.steps.ravel()])
            mean, speed = 0.9 * mean + 0.1 * slope, 0.99 * speed + 0.01 * slope ** 2
            change = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
            self.weights += change[:-4]
            self.steps += change[-4:].reshape(2, 2)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Quality of each text, the chance of each line to be good, and the lines of each text."""
        features, lengths, lines = line_features(data, offsets)
        good, _, _ = marginals(features @ self.weights, self.steps, lines)
        rows = np.repeat(np.arange(len(lines)), lines)
        weight = np.maximum(lengths, 1)
        return np.clip(np.bincount(rows, good * weight) / np.bincount(rows, weight), 0, 1), good, lines


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> LineField:
    """Fit a field to a sample of about ``TRAIN_DOCUMENTS`` of the labelled texts, picked by a hash of the row.

    The label isn't hashed: so the sample is drawn before texts and labels are joined.
    """
    known = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"),
                            F.pmod(F.xxhash64(*[c for c in labelled.columns if c != label_col]), F.lit(1_000_003)).alias("draw")).where("label in (0, 1)")
    total = known.count()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in tb.slices(batch.column(0)):
                features, _, lines = line_features(data, offsets)
                ends = np.concatenate([[0], np.cumsum(lines)])
                begins = ends[:-1] + batch.column(2)[first:end].to_numpy() % np.maximum(lines - TRAIN_LINES + 1, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[first:end],
                     pa.array([features[a:min(a + TRAIN_LINES, b)].astype(np.float32).ravel() for a, b in zip(begins, ends[1:])], pa.list_(pa.float32()))],
                    ["label", "features"])

    sample = known.where(F.col("draw") / 1_000_003.0 < TRAIN_DOCUMENTS / max(total, 1)).mapInArrow(describe, "label int, features array<float>").toArrow()
    width = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    chains = [np.asarray(x.values, np.float64).reshape(-1, width) for x in sample["features"]]
    return LineField(np.concatenate([np.zeros((0, width)), *chains]), np.array([len(c) for c in chains], np.int64), sample["label"].to_numpy().astype(np.int64))


def score_quality(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct column ``quality``: ``score`` (0 to 1) and ``lines``, the chance of each line to be good.

    NULL and empty texts count as one empty line.  A column named ``quality`` is replaced.
    """
    tb.bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)  # some dozens of weights

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = []
            for _, _, data, offsets in tb.slices(column):
                scores, good, lines = shared.value.score(data, offsets)
                ends = np.concatenate([[0], np.cumsum(lines)]).astype(np.int32)
                parts.append(pa.StructArray.from_arrays([pa.array(scores), pa.ListArray.from_arrays(pa.array(ends), pa.array(good.astype(np.float32)))], ["score", "lines"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct({"score": pa.float64(), "lines": pa.list_(pa.float32())}))

    return docs.withColumn("quality", F.arrow_udf(score, "score double, lines array<float>")(F.col(text_col)))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labelled documents is held out of training."""
    docs = tb.read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = tb.read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out)
    field = train(docs.join(labels, "doc_id"))
    return score_quality(docs.withColumn("held_out", held_out), field).select(
        "doc_id", "held_out", "quality.score", (F.col("quality.score") >= GOOD).cast("int").alias("predicted"))

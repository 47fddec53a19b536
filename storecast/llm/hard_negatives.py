"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

All vectors lie in a tree.  At every node each vector goes to the nearest of a
few split points, and each split point knows the range of its distances to
every sibling's subtree.  What a search wants lies in a ring around its
anchor: so near as the best positives found so far, or within the window of
scores that a positive sets.  By the triangle inequality, a subtree whose range
doesn't meet the ring of some split point can't hold anything wanted, and is
left out.  The vectors of the other leaves are all compared, so results are exact.

Scores are inner products.  With one more coordinate, which brings every stored
vector to the same length, a higher score is a smaller distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm import text_batches as tb
from storecast.session import new_work_dir

SCALE = 256

# Split points of a node, levels of the tree, and vectors that the split points are picked from.
FANOUT = 8
LEVELS = 3
SAMPLE = 4096

# Vectors in one leaf segment at most; a leaf with more has several.
SEGMENT_ROWS = 4096

# Anchors searched for at once, and scores worked on at once.
ANCHORS_AT_ONCE = 16_384
CELLS = 1 << 20

POSITIVES = 5
NEGATIVES = 3

# A negative's score lies between these shares of the positive's, in hundredths.
LEAST_SHARE, MOST_SHARE = 50, 95

# Room for rounding in distances; it only ever keeps a subtree too many.
SLACK = 1e-6

NOTHING = -np.iinfo(np.int64).max  # its negative is a number, too


def whole_numbers(vector: Column) -> Column:
    """The components times 256, rounded down; NULL unless all of them are finite numbers."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(usable, F.lit(False)), scaled)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


@dataclass
class Tree:
    """Split points by node, and their distance ranges.

    The nodes of a level are numbered from left to right; child ``c`` of node
    ``k`` is node ``k * FANOUT + c`` of the next level.  ``low[level][k, i, j]``
    and ``high`` bound the distances of split point ``i`` to the vectors under child ``j``.
    """

    length: float  # of every stored vector, once it has its last coordinate
    points: list[np.ndarray]
    low: list[np.ndarray] = field(default_factory=list)
    high: list[np.ndarray] = field(default_factory=list)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    def distances(self, level: int, nodes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector to the split points of its node."""
        points = self.points[level]
        out = np.zeros((len(vectors), FANOUT))
        for node in np.unique(nodes):
            at = np.flatnonzero(nodes == node)
            square = (vectors[at] ** 2).sum(axis=1)[:, None] + (points[node] ** 2).sum(axis=1) - 2 * vectors[at] @ points[node].T
            out[at] = np.sqrt(np.maximum(square, 0))
        return out

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Leaf of each vector, and its distances to the split points on the way there."""
        vectors = self.lifted(vectors)
        node, seen = np.zeros(len(vectors), np.int64), []
        for level in range(len(self.points)):
            seen.append(self.distances(level, node, vectors))
            node = node * FANOUT + seen[-1].argmin(axis=1)
        return node, seen

    def set_ranges(self, leaf: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Take over the distance ranges of the leaves: a row per leaf, with a column per level and split point."""
        levels = len(self.points)
        for level in range(levels):
            nodes, under = FANOUT ** level, leaf // FANOUT ** (levels - level - 1)
            self.low.append(np.full((nodes * FANOUT, FANOUT), np.inf))
            self.high.append(np.full((nodes * FANOUT, FANOUT), -np.inf))
            columns = slice(level * FANOUT, (level + 1) * FANOUT)
            np.minimum.at(self.low[-1], under, low[:, columns])
            np.maximum.at(self.high[-1], under, high[:, columns])

    def wanted(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which leaves may hold a vector whose score with an anchor lies within ``least`` and ``most``."""
        square = (anchors ** 2).sum(axis=1) + self.length ** 2
        outer = np.sqrt(np.maximum(square - 2.0 * least, 0)) * (1 + SLACK) + SLACK
        inner = np.sqrt(np.maximum(square - 2.0 * most, 0)) * (1 - SLACK) - SLACK
        flat = np.concatenate([anchors, np.zeros((len(anchors), 1))], axis=1)
        alive = (most >= least)[:, None]
        for level, points in enumerate(self.points):
            nodes = len(points)
            gaps = (flat ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=2).ravel() - 2 * flat @ points.reshape(-1, points.shape[2]).T
            gaps = np.sqrt(np.maximum(gaps, 0)).reshape(-1, nodes, 1, FANOUT)  # anchor, node, child, split point
            low, high = (x[level].reshape(nodes, FANOUT, FANOUT)[None] for x in (self.low, self.high))
            near = (np.maximum(gaps - high, low - gaps) <= outer[:, None, None, None]).all(axis=3)
            far = (gaps + high >= inner[:, None, None, None]).all(axis=3)
            alive = (near & far & alive[:, :, None]).reshape(len(anchors), -1)
        return alive


def fit_tree(sample: np.ndarray, length: float) -> Tree:
    """Split points for every node, far from each other, out of the sampled vectors that reach it."""
    tree = Tree(length, [])
    vectors = tree.lifted(sample)
    node = np.zeros(len(vectors), np.int64)
    for level in range(LEVELS):
        points = np.zeros((FANOUT ** level, FANOUT, vectors.shape[1]))
        for k in range(len(points)):
            mine = vectors[node == k]
            if not len(mine):
                continue
            chosen = [0]
            gap = np.full(len(mine), np.inf)
            while len(chosen) < FANOUT:
                gap = np.minimum(gap, ((mine - mine[chosen[-1]]) ** 2).sum(axis=1))
                chosen.append(int(gap.argmax()))
            points[k] = mine[chosen]
        tree.points.append(points)
        node = node * FANOUT + tree.distances(level, node, vectors).argmin(axis=1)
    return tree


def _build(vectors: DataFrame, tree: Tree, width: int, path: str) -> DataFrame:
    """Write the leaves as segments: ids in order, labels, vectors, and distance ranges to the split points above."""
    shared = vectors.sparkSession.sparkContext.broadcast(tree)  # split points of a bounded sample

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SEGMENT_ROWS):
                part = batch.slice(start, SEGMENT_ROWS)
                leaf, _ = shared.value.leaves(_matrix(part.column(2), width))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), *part.columns], ["leaf", "id", "label", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in tb.sorted_groups(batches, ["leaf", "segment"]):
            group = group.combine_chunks()
            x = _matrix(group["vector"], width)
            leaf, seen = shared.value.leaves(x)
            ranges = [getattr(np.concatenate(seen, axis=1), name)(axis=0) for name in ("min", "max")]
            one = lambda values: pa.array([values])
            yield pa.RecordBatch.from_arrays([one(int(leaf[0])), one(group["id"].to_numpy()), one(group["label"].to_numpy()), one(x.ravel()), one(ranges[0]), one(ranges[1])],
                                             ["leaf", "ids", "labels", "vectors", "low", "high"])

    placed = f"{path}/placed"
    vectors.mapInArrow(place, "leaf bigint, id bigint, label bigint, vector array<double>").write.parquet(placed)
    rows = vectors.sparkSession.read.parquet(placed)
    sizes = rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / F.lit(SEGMENT_ROWS // 2)).alias("segments"))  # a row per leaf
    dealt = rows.join(F.broadcast(sizes), "leaf").withColumn("segment", F.pmod(F.xxhash64("id"), F.col("segments"))).drop("segments")
    (dealt.repartition("leaf", "segment").sortWithinPartitions("leaf", "segment", "id")
     .mapInArrow(pack, "leaf bigint, ids array<bigint>, labels array<bigint>, vectors array<double>, low array<double>, high array<double>")
     .write.parquet(f"{path}/segments"))
    return vectors.sparkSession.read.parquet(f"{path}/segments")


def scores_of(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors."""
    largest = np.abs(anchors).max(initial=0) * np.abs(vectors).max(initial=0) * anchors.shape[1]
    if largest < 2 ** 53:
        return (anchors @ vectors.T).astype(np.int64)  # exact in floating point
    if largest < 2 ** 63:
        return anchors.astype(np.int64) @ vectors.astype(np.int64).T
    raise ValueError("scores don't fit 64 bits: components are too large")


class _Nearest:
    """The highest scores of each row so far; equal scores by the smaller id."""

    def __init__(self, rows: int, top: int):
        self.scores, self.ids = np.full((rows, top), NOTHING), np.full((rows, top), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer ``scores`` (a row for each of ``rows``, a column for each of the ``ids``, in order); ``NOTHING`` is none."""
        top = self.scores.shape[1]
        best = scores.max(axis=1, initial=NOTHING)
        better = np.flatnonzero((best > NOTHING) & (best >= self.scores[rows, -1]))
        rows, scores = rows[better], scores[better].copy()
        for _ in range(min(top, len(ids))):  # take the highest, first in order, one at a time
            if not len(rows):
                return
            at = scores.argmax(axis=1)
            found = scores[np.arange(len(rows)), at]
            some = np.flatnonzero((found > NOTHING) & (found >= self.scores[rows, -1]))
            rows, scores, at, found = rows[some], scores[some], at[some], found[some]
            all_scores = np.concatenate([self.scores[rows], found[:, None]], axis=1)
            all_ids = np.concatenate([self.ids[rows], ids[at][:, None]], axis=1)
            order = np.lexsort([all_ids, -all_scores], axis=1)[:, :top]
            self.scores[rows], self.ids[rows] = (np.take_along_axis(x, order, axis=1) for x in (all_scores, all_ids))
            scores[np.arange(len(rows)), at] = NOTHING


@dataclass
class _Anchors:
    """A block of anchors, and for each the score windows in which negatives are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray  # one column for positives: what a positive scores at least
    most: np.ndarray
    same_label: bool


def _search(index: DataFrame, tree: Tree, anchors: _Anchors, top: int) -> DataFrame:
    """``anchor, nth, id, score``: the ``top`` best vectors of each anchor in each of its windows, from every task."""
    shared = index.sparkSession.sparkContext.broadcast((tree, anchors))  # bounded by ANCHORS_AT_ONCE

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, known = shared.value
        windows = known.least.shape[1]
        best = [_Nearest(len(known.ids), top) for _ in range(windows)]
        rows_at_once = max(1, CELLS // SEGMENT_ROWS)
        wanted = [np.zeros((0, FANOUT ** len(tree.points)), bool)]
        for start in range(0, len(known.ids), 1024):
            part = slice(start, start + 1024)
            wanted.append(np.logical_or.reduce([tree.wanted(known.vectors[part], known.least[part, w], known.most[part, w]) for w in range(windows)]))
        wanted = np.concatenate(wanted)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, vectors = (batch.column(name)[row].values.to_numpy() for name in ("ids", "labels", "vectors"))
                vectors = vectors.reshape(len(ids), -1)
                alive = np.flatnonzero(wanted[:, batch.column("leaf")[row].as_py()])
                for start in range(0, len(alive), rows_at_once):
                    at = alive[start:start + rows_at_once]
                    scores = scores_of(known.vectors[at], vectors)
                    fits = (known.labels[at][:, None] == labels) == known.same_label
                    if known.same_label:
                        fits &= known.ids[at][:, None] != ids
                    for w in range(windows):
                        inside = fits & (scores >= known.least[at, w][:, None]) & (scores <= known.most[at, w][:, None])
                        best[w].add(at, np.where(inside, scores, NOTHING), ids)
        for w, found in enumerate(best):
            anchor, nth = np.nonzero(found.scores > NOTHING)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(np.full(len(anchor), w)), pa.array(found.ids[anchor, nth]), pa.array(found.scores[anchor, nth])], ["anchor", "nth", "id", "score"])

    found = index.select("leaf", "ids", "labels", "vectors").mapInArrow(visit, "anchor bigint, nth bigint, id bigint, score bigint")
    ranked = F.row_number().over(Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= top)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    An anchor's positives are the rows of its label with the highest scores, a
    positive's negatives the rows of other labels with the highest scores
    within a window below its own.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; equal scores are ranked by id.

    ``is_anchor`` is a condition on the columns of ``vectors``.  Rows without
    an id, a label or a vector take no part, nor do those with a missing or
    infinite component.  Shorter vectors count as filled up with zeros.  Repeated rows with
    one id count once; of rows that differ, the one that sorts first counts.
    """
    spark = vectors.sparkSession
    tb.bound_batches(spark)
    work = new_work_dir(spark, "hard-negatives")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                          whole_numbers(F.col(vector_col)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where("id is not null and label is not null and vector is not null")
    (rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*").write.parquet(f"{work}/rows"))
    rows = spark.read.parquet(f"{work}/rows")

    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width"), F.max(square).alias("square"),
                    F.count(F.when(F.col("is_anchor"), True)).alias("anchors")).first()
    width = size["width"] or 1
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003.0 < SAMPLE / max(size["n"], 1)).limit(SAMPLE).toArrow()
    seen = _matrix(sample["vector"], width) if len(sample) else np.zeros((1, width))
    tree = fit_tree(seen, float(np.sqrt(size["square"] or 0.0)))
    index = _build(rows.select("id", "label", "vector"), tree, width, work)
    ranges = index.groupBy("leaf").agg(*[F.array(*[f(F.col(name)[k]) for k in range(FANOUT * LEVELS)]).alias(name) for name, f in (("low", F.min), ("high", F.max))]).toArrow()
    tree.set_ranges(ranges["leaf"].to_numpy(), *(_matrix(ranges[name], FANOUT * LEVELS) for name in ("low", "high")))

    found = []
    blocks = max(1, -(-2 * size["anchors"] // ANCHORS_AT_ONCE))
    for k in range(blocks):
        block = rows.where("is_anchor").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).toArrow()  # about half of ANCHORS_AT_ONCE
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        x = _matrix(block["vector"], width) if len(block) else np.zeros((0, width))
        # Positives in the sample set the least score that the best of all can have.
        near = _Nearest(len(ids), positives)
        order = np.argsort(sample["id"].to_numpy())
        for start in range(0, len(ids) if len(sample) else 0, CELLS // SAMPLE):
            at = np.arange(start, min(start + CELLS // SAMPLE, len(ids)))
            fits = (labels[at][:, None] == sample["label"].to_numpy()[order]) & (ids[at][:, None] != sample["id"].to_numpy()[order])
            near.add(at, np.where(fits, scores_of(x[at], seen[order]), NOTHING), sample["id"].to_numpy()[order])
        highest = np.full((len(ids), 1), np.iinfo(np.int64).max)
        best = _search(index, tree, _Anchors(ids, labels, x, near.scores[:, -1:], highest, True), positives).toArrow()  # POSITIVES an anchor
        scores, partners = np.full((len(ids), positives), -1), np.zeros((len(ids), positives), np.int64)
        place = best["anchor"].to_numpy(), best["rank"].to_numpy() - 1
        scores[place], partners[place] = best["score"].to_numpy(), best["id"].to_numpy()
        # Whole scores n with LEAST_SHARE * score <= 100 * n <= MOST_SHARE * score; none if the score is negative.
        least, most = -(-LEAST_SHARE * scores // 100), MOST_SHARE * scores // 100
        path = f"{work}/negatives/block={k}"
        _search(index, tree, _Anchors(ids, labels, x, np.where(scores < 0, 0, least), np.where(scores < 0, -1, most), False), negatives).write.parquet(path)
        pairs = pa.table({"anchor": np.repeat(np.arange(len(ids)), positives), "nth": np.tile(np.arange(positives), len(ids)), "anchor_id": np.repeat(ids, positives),
                          "positive_id": partners.ravel(), "positive_score": scores.ravel()})
        found.append(spark.read.parquet(path).join(spark.createDataFrame(pairs), ["anchor", "nth"]))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def run_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh vector has the next label, as mislabelled rows would."""
    vectors = tb.read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)

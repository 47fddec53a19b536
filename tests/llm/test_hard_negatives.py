"""Hard negatives against a plain search, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from storecast.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows: list[tuple], is_anchor) -> set[tuple]:
    kept = {}
    for key, vector, label in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            kept[key] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    out = set()
    for anchor in filter(is_anchor, kept):
        order = sorted((-score(anchor, k), k) for k in kept if k != anchor)
        same = [(-s, k) for s, k in order if kept[k][0] == kept[anchor][0]][:5]
        for high, positive in same:
            fits = [(-s, k) for s, k in order if kept[k][0] != kept[anchor][0] and 50 * high <= -100 * s <= 95 * high][:3]
            out |= {(anchor, positive, rank, k, high, s) for rank, (s, k) in enumerate(fits, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] * 0.5 + rng.normal(size=8) * 0.4).tolist(), int(rng.integers(3))) for k in range(500)]
    rows += [(1000 + k, rows[3][1], k % 2) for k in range(150)]  # one vector, many times
    rows += [(2000, None, 1), (2001, [1.0, None] + [0.0] * 6, 1), (2002, [float("nan")] * 8, 1), (2003, [float("inf")] * 8, 1), (2004, rows[5][1], None),
             (None, rows[5][1], 1), (2005, [0.5, 0.5], 1), (2010, [0.5, 0.25], 0), (2006, [], 1), (2020, [0.0] * 8, 0), (10, rows[10][1], rows[10][2])]
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, rows, monkeypatch, small):
    if small:
        for name, value in (("SEGMENT_ROWS", 16), ("ANCHORS_AT_ONCE", 40), ("CELLS", 4096), ("SAMPLE", 64)):
            monkeypatch.setattr(hard_negatives, name, value)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as leaf", "3 as vector").repartition(3)
    found = hard_negatives.hard_negatives(docs, docs["vec_id"] % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(rows, lambda k: k % 10 == 0)


def test_subtrees_out_of_reach_are_left_out():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16)) * 300
    vectors = np.floor(np.repeat(centres, 50, axis=0) + rng.normal(size=(2000, 16)) * 5)
    tree = hard_negatives.fit_tree(vectors[::4], float(np.sqrt((vectors ** 2).sum(axis=1).max())))
    leaf, seen = tree.leaves(vectors)
    distances = np.concatenate(seen, axis=1)
    leaves = np.unique(leaf)
    tree.set_ranges(leaves, *(np.array([f(distances[leaf == k], axis=0) for k in leaves]) for f in (np.min, np.max)))
    scores = hard_negatives.scores_of(vectors[:100], vectors)
    best = np.sort(scores, axis=1)[:, -6]
    wanted = tree.wanted(vectors[:100], best, scores.max(axis=1))
    assert all(wanted[a, leaf[np.flatnonzero((scores[a] >= best[a]))]].all() for a in range(100))
    assert wanted[:, leaves].mean() < 0.3


def test_no_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives.hard_negatives(docs.where("false"), docs["vec_id"] % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(docs, docs["vec_id"] < 0).count() == 0


def test_large_components_keep_exact_scores():
    x, y = np.array([[2.0 ** 30, 1]]), np.array([[2.0 ** 30, 3]])
    assert hard_negatives.scores_of(x, y)[0, 0] == 2 ** 60 + 3
    with pytest.raises(ValueError):
        hard_negatives.scores_of(x * 2 ** 10, y)

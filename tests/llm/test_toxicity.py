"""Toxicity scores on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from storecast.llm import text_batches, toxicity

PLAIN = [f"plain{k}" for k in range(40)]


def make(rng: random.Random, n: int, extra) -> list[str]:
    return [" ".join(rng.sample([*rng.choices(PLAIN, k=20), *extra()], k=20 + len(extra()))) for _ in range(n)]


@pytest.fixture(scope="module")
def labelled():
    """Toxic texts hold an insult and name a group; either alone is clean."""
    rng = random.Random(5)
    both = make(rng, 150, lambda: ["insult", "group"])
    one = make(rng, 150, lambda: ["insult"]) + make(rng, 150, lambda: ["group"]) + make(rng, 100, list)
    return [(n, t, k) for n, (t, k) in enumerate([(t, 1) for t in both] + [(t, 0) for t in one])]


def test_terms_equal_brute_force():
    texts = ["Ünder the the ABCDE abcdef", "", "a-b 12", "the " * 50_000]
    for _, _, data, offsets in text_batches.slices(pa.array(texts), 1 << 30):
        rows, buckets, counts = toxicity.hashed_terms(data, offsets)
        picked = np.zeros(toxicity.BUCKETS, bool)
        picked[buckets[rows == 3]] = True
        assert set(toxicity.hashed_terms(data, offsets, picked)[0]) == {0, 3}
    terms = lambda t: {(w, 0) for w in t} | {(w.encode()[:k], k) for w in t for k in toxicity.BEGINNINGS if len(w.encode()) >= k}
    want = [terms(["Ünder", "the", "abcde", "abcdef"]), set(), terms(["a", "b", "12"]), terms(["the"])]
    assert [int((rows == k).sum()) for k in range(4)] == [len(w) for w in want]
    assert counts[rows == 3].tolist() == [50_000]


def test_pairs_of_terms_are_learned(spark, labelled):
    docs = spark.createDataFrame(labelled, "doc_id bigint, text string, toxic int")
    machine = toxicity.train(docs.where("doc_id % 3 > 0"))
    scored = toxicity.score_toxicity(docs.where("doc_id % 3 = 0"), machine).collect()
    assert np.mean([(r["toxicity"] >= 0.5) == r["toxic"] for r in scored]) > 0.98
    alone = [r["toxicity"] for r in scored if ("insult" in r["text"]) != ("group" in r["text"])]
    assert max(alone) < toxicity.TOXIC


def test_odd_rows_get_a_score(spark, labelled):
    odd = [(None, None, None), (1, "", 5), (1, "", 1), (2, "insult group " * 30_000, 0), (2, "\x00 é", 1)]
    docs = spark.createDataFrame(odd, "doc_id bigint, text string, toxic int").selectExpr("*", "'x' as toxicity", "1 as label", "2 as terms")
    for machine in (toxicity.train(docs), toxicity.train(docs.where("false")), toxicity.train(docs.where("toxic = 1"))):
        scored = toxicity.score_toxicity(docs, machine)
        assert scored.columns == docs.columns
        assert all(0 <= r["toxicity"] <= 1 for r in scored.collect())
        assert toxicity.score_toxicity(docs.where("false"), machine).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.train(docs.where("toxic = 1"))).first()["toxicity"] > 0.9

"""Ranked search against a plain version of the formula, on texts made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from storecast.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs: list[tuple], items: dict[str, str], top: int) -> set[tuple]:
    counts = [(key, collections.Counter(terms(text))) for key, text in docs if key is not None and terms(text)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for key, c in counts:
            m = 100 - 50 + (50 * sum(c.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if t in c)
            scores.append((-score, key))
        out |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1) if score < 0}
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    words = [f"w{k}" for k in range(300)] + ["Élan", "x1y", "UPPER"]
    pick = lambda n: " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=n))
    docs = [(k, pick(rng.randint(1, 60))) for k in range(400)] + [(1000 + k, "w1 w250, w251") for k in range(90)]
    docs += [(2000, pick(20_000)), (2001, None), (2002, ""), (2003, " -- "), (None, "w250"), (5, docs[5][1]), (7, "another text, same id w299")]
    items = {str(k): pick(rng.randint(1, 30)) for k in range(40)} | {"none": "absent", "empty": "", "null": None, "copies": "w250 W251"}
    return docs, items


@pytest.mark.parametrize("segment,queries,cells", [(1 << 20, 10_000, 1 << 20), (300, 15, 2000)])
def test_equals_brute_force(spark, corpus, monkeypatch, segment, queries, cells):
    docs, items = corpus
    monkeypatch.setattr(lexical_search, "SEGMENT_TERMS", segment)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", queries)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "'a' as m", "1 as share", "0 as terms").repartition(5)
    found = lexical_search.best_documents(frame, spark.createDataFrame(list(items.items()), "item_id string, text string")).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert {tuple(r) for r in found} == brute_force(docs, items, lexical_search.TOP)


def test_rows_with_one_item_id_are_one_item(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id bigint, text string")
    find = lambda rows: {tuple(r) for r in lexical_search.best_documents(docs, spark.createDataFrame(rows, "item_id int, text string")).collect()}
    assert find([(1, "w3 w4"), (1, "w4 w9"), (None, "w3")]) == find([(1, "w9 w3 w4 w3")]) != set()


def test_nothing_to_search(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "w3")], "item_id int, text string")
    assert lexical_search.best_documents(docs.where("false"), items).count() == 0
    assert lexical_search.best_documents(docs, items.where("false")).count() == 0

"""What each stage of the corpus pipeline keeps, on documents made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _id string, _key string, row int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def passage() -> str:
    return words(1, 40)


@pytest.fixture(scope="module")
def docs(spark, passage):
    texts = {
        1: words(2, 80),
        2: words(2, 80),  # a copy of 1
        3: f"{words(3, 60)} {passage} {words(4, 60)}",
        4: f"{words(5, 60)} {passage} {words(6, 60)}",  # repeats a passage of 3
        5: f"{words(7, 60)} {words(8, 15)} {words(9, 60)}",  # holds a benchmark item
        6: None,
        7: "",
    }
    return spark.createDataFrame([(k, t, "en", "web", len(t or ""), "x", "y", 1) for k, t in texts.items()], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("item", words(8, 15)), (None, "a b"), ("none", None)], "item_id string, text string").write.parquet(
        os.path.join(root, "benchmark.parquet"))
    return root


@pytest.mark.parametrize("name,ids", [
    ("near duplicates", [1, 3, 4, 5, 6, 7]), ("repeated passages", [1, 3, 4, 5, 6, 7]), ("benchmark passages", [1, 2, 3, 4, 6, 7])])
def test_documents_that_a_stage_keeps(spark, docs, folder, passage, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert sorted(rows) == ids
    assert passage in rows[3]["text"] and (passage in rows[4]["text"]) == (name != "repeated passages")
    assert all(r["n_chars"] == len(r["text"] or "") and r["_id"] == "x" for r in rows.values())
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_quality_stage_drops_short_and_repetitive_texts(spark, folder):
    texts = [words(k, 90) for k in range(20)] + ["short text", "again and again " * 40, None]
    rows = [(k, t, "en", "web", 0, "x", "y", 1) for k, t in enumerate(texts)]
    stage = dict(corpus_pipeline.STAGES)["quality rules"]
    kept = stage(spark, spark.createDataFrame(rows, COLUMNS), folder)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(20))

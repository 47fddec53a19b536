"""Texts that a hash modulo 2**64 can't tell apart stay different texts everywhere."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from storecast.llm import bpe, near_duplicates, quality_rules, text_batches


def colliding() -> tuple[str, str]:
    """Two different strings whose polynomial hashes modulo 2**64 are equal for every base (made up for the test)."""
    a, b = "a", "b"
    for _ in range(11):
        a, b = a + b, b + a
    return a, b


@pytest.fixture(scope="module")
def docs(spark):
    a, b = colliding()
    return spark.createDataFrame([(1, a, "en"), (2, b, "en"), (3, f"{a}\n{b}\n{a}", "en")], "doc_id bigint, text string, lang string").coalesce(1)


def test_hashes_differ_and_windows_equal_spans():
    a, b = (np.frombuffer(t.encode(), np.uint8) for t in colliding())
    whole = [text_batches.SpanHash(text_batches.BYTE_CODES[x]).spans(np.array([0]), np.array([len(x)]))[0] for x in (a, b)]
    assert whole[0] != whole[1]


def test_spans_are_equal_wherever_they_start():
    data = np.random.default_rng(4).integers(97, 99, 150_000).astype(np.uint8)
    moved = np.concatenate([data[:70_001], data])
    one, two = (text_batches.SpanHash(text_batches.BYTE_CODES[x]) for x in (data, moved))
    starts = np.array([0, 1, 65_535, 65_536, 140_000])
    for length in (1, 5_000, 10_000):
        assert (one.spans(starts, starts + length) == two.spans(starts + 70_001, starts + 70_001 + length)).all()
    windows = one.windows(40)
    assert (windows[starts] == one.spans(starts, starts + 40)).all()
    assert len(np.unique(windows)) == len({data[k:k + 40].tobytes() for k in range(len(data) - 39)})


def test_encoded_texts_equal_the_library(docs):
    json = bpe.tokenizer_json()
    tokenizer = Tokenizer.from_str(json)
    for row in bpe.encode_texts(docs, json).collect():
        assert row["tokens"] == tokenizer.encode(row["text"], add_special_tokens=False).ids


def test_different_lines_are_no_repeats(docs):
    assert [r[0] for r in quality_rules.judge_quality(docs).orderBy("doc_id").select("quality.n_dup_lines").collect()] == [0, 0, 1]


def test_different_words_are_no_near_duplicates(docs):
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {1: 1, 2: 2, 3: 3}

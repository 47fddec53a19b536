"""Corpus operations against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storecast.llm import (
    benchmark_overlap, bpe, chat_tree, language_id, line_quality, near_duplicates, quality_rules, repeated_passages, sharding, text_batches, token_files)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sentence(rng: random.Random, words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    return " ".join("".join(rng.choice(alphabet) for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages, repeats and odd texts."""
    rng = random.Random(3)
    base, passage = sentence(rng, 120).split(), sentence(rng, 40)
    out: list[str | None] = [None, "", " \n\t", "one", "one", "One two three", "é" * 300, "ab" * 400, "a" * 5000, "x y"]
    out += [" ".join(base), " ".join(base), " ".join(base).upper()]
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = "changed"
        out.append(" ".join(copy))
    out += [sentence(rng, 30) + " " + passage + "\n" + sentence(rng, 20) for _ in range(8)]
    out += [sentence(rng, 10) + "\n" + sentence(rng, 5000)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids and with columns named like those that the operations use inside."""
    rows = [(n * 3, t, "en" if n % 5 else None, f"s{n}", n) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality string, tokens int").repartition(4)


def empty(docs):
    return docs.where("false")


def links(texts: dict[int, str | None]) -> dict[int, tuple[int, int, int]]:
    sets = {}
    for key, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[key] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    near = {a: [b for b in sets if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])] for a in sets}
    found = {}
    for key in sorted(sets):
        todo = [key] if key not in found else []
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = key
                todo += near[at]
    return {key: (len(sets[key]), found[key], len(near[key])) for key in sets}


def test_near_duplicates_equal_brute_force(docs, texts):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in rows}
    assert len(rows) == len(texts)
    assert got == links({n * 3: t for n, t in enumerate(texts)})


def test_near_duplicate_blocks_give_the_same_links(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEETING_TOKENS", 500)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == links({n * 3: t for n, t in enumerate(texts)})


def test_near_duplicate_meetings_compare_a_bounded_number_of_sets(spark, monkeypatch):
    rng = random.Random(12)
    base = sentence(rng, 40).split()
    texts = {}
    for n in range(160):
        copy = base[:rng.randint(20, 40)]
        copy[rng.randrange(len(copy) - 8) + 8] = f"changed{n}"
        texts[n] = " ".join(copy)
    monkeypatch.setattr(near_duplicates, "MEETING_SETS", 40)
    monkeypatch.setattr(near_duplicates, "PART_SETS", 16)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == links(texts)

    sets = [(n, 20 + n % 20, 25, 7) for n in range(400)]
    members = spark.createDataFrame(sets, "set_id bigint, size bigint, weight int, centre bigint")
    met = near_duplicates._gather(members, "weight", 75).collect()
    meetings = collections.defaultdict(list)
    for r in met:
        meetings[r["block_a"], r["block_b"]].append(r)
    assert max(map(len, meetings.values())) < 4 * 40
    together = collections.Counter((a["set_id"], b["set_id"]) for (x, y), rows in meetings.items() for a in rows for b in rows
                                   if a["set_id"] < b["set_id"] and (x == y or a["block"] != b["block"]))
    assert set(together.values()) == {1}
    assert all((a[0], b[0]) in together for a in sets for b in sets if a[0] < b[0] and 4 * min(a[1], b[1]) >= 3 * max(a[1], b[1]))
    group = pa.table({"set_id": range(100), "size": [30] * 100, "centre": [7] * 100, "centres": [[7]] * 100, "block": [0] * 100, "block_a": [0] * 100, "block_b": [0] * 100})
    parts = list(near_duplicates._parts(group))
    assert max(len(rows) for rows, _ in parts) <= 2 * 16
    assert sum(allowed.sum() for _, allowed in parts) == 100 * 100


def test_one_document_of_each_group_stays(spark, docs, texts):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    want = {key for key, (size, first, _) in links({n * 3: t for n, t in enumerate(texts)}).items() if first == key or not size}
    assert {r["doc_id"] for r in kept.collect()} == want
    twice = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, ""), (2, "")], "doc_id bigint, text string")
    assert sorted(r["doc_id"] for r in near_duplicates.drop_near_duplicates(twice).collect()) == [1, 2, 2]
    assert near_duplicates.drop_near_duplicates(empty(docs)).count() == 0


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for n, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                covered[at:at + 100] = True
            seen.add(data[at:at + 100])
        want[n * 3] = np.frombuffer(data, np.uint8)[~covered].tobytes()
    result = repeated_passages.remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "passages"]
    got = {r["doc_id"]: bytes(r["passages"]["kept"]) for r in result.collect()}
    assert got == want
    assert repeated_passages.remove_repeated_passages(empty(docs)).count() == 0


def test_no_task_holds_all_surroundings_of_a_common_phrase(spark, monkeypatch):
    rng = random.Random(21)
    footer, phrase = sentence(rng, 30), sentence(rng, 8)
    texts = [f"{sentence(rng, 25)} {footer if n % 2 else phrase} {sentence(rng, 25)}" for n in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    held = []
    search = repeated_passages._matches

    def watched(runs, min_bytes):
        held.extend(r["n"] for r in runs.selectExpr("anchor", f"octet_length(bytes) - {min_bytes - 1} n").groupBy("anchor").sum("n").toDF("anchor", "n").collect())
        return search(runs, min_bytes)

    kept = lambda: {r["doc_id"]: bytes(r["passages"]["kept"]) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    monkeypatch.setattr(repeated_passages, "_matches", watched)
    whole = kept()
    assert max(held) > 500 and sum(map(len, whole.values())) < sum(map(len, texts)) - 29 * 100
    held.clear()
    monkeypatch.setattr(repeated_passages, "PART_STRINGS", 500)
    assert kept() == whole
    assert max(held, default=0) <= 500


def test_previous_smaller():
    values = np.array([5, 3, 7, 6, 1, 2, 9, 8, 0])
    assert repeated_passages.previous_smaller(values).tolist() == [-1, -1, 1, 1, -1, 4, 5, 5, -1]


def test_benchmark_matches(spark, docs, texts):
    words = re.findall(r"\w+", texts[-2])
    items = spark.createDataFrame(
        [("a", " ".join(words[35:50])), ("b", "Three, two"), ("c", "one; TWO"), ("d", None), (None, "one"), ("e", "..."), ("f", "not there at all")],
        "item_id string, text string")
    found = {r["doc_id"]: r for r in benchmark_overlap.benchmark_matches(docs, items).collect()}
    assert len(found) == len(texts)
    hits = {key: sorted({m["item_id"] for m in r["matches"]}) for key, r in found.items() if r["matches"]}
    assert hits == {(len(texts) - 2) * 3: ["a"], 5 * 3: ["c"], **{n * 3: ["a"] for n in range(len(texts) - 9, len(texts) - 2) if " ".join(words[35:45]) in texts[n]}}
    near = benchmark_overlap.benchmark_matches(docs, spark.createDataFrame([("g", "one three")], "item_id string, text string"), slack=1)
    assert [(r["doc_id"], [m["exact"] for m in r["matches"]]) for r in near.collect() if r["matches"]] == [(15, [False])]
    assert benchmark_overlap.drop_contaminated(docs, items).count() == len(texts) - len(hits)
    assert benchmark_overlap.drop_contaminated(docs, items.where("false")).count() == len(texts)
    assert benchmark_overlap.benchmark_matches(empty(docs), items).count() == 0


def test_benchmark_slices_find_the_same(docs, spark, texts, monkeypatch):
    items = spark.createDataFrame([(str(n), " ".join((t or "").split()[:12])) for n, t in enumerate(texts[-9:])], "item_id string, text string")
    key = lambda r: (r["doc_id"], r["n_words"], sorted((m["item_id"], m["start"]) for m in r["matches"]))
    whole = sorted(map(key, benchmark_overlap.benchmark_matches(docs, items).collect()))
    monkeypatch.setattr(benchmark_overlap, "SLICE_BYTES", 200)
    assert sorted(map(key, benchmark_overlap.benchmark_matches(docs, items).collect())) == whole


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(docs, texts, file):
    json = bpe.tokenizer_json(file=file)
    tokenizer = Tokenizer.from_str(json)
    coded = bpe.encode_texts(docs, json, decoded_col="again").collect()
    for row in coded:
        ids = tokenizer.encode(texts[row["doc_id"] // 3] or "", add_special_tokens=False).ids
        assert row["tokens"] == ids
        assert row["again"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(empty(docs), json).count() == 0


def test_tree_concatenation_of_unsplit_text():
    rng = random.Random(8)
    parts = ["a", "the", "'s", "'", "é", "é", "ß", "!", "9", "<|endoftext|>", "中文", "ing", "''", "😀", "'ll"]
    for file in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        json = bpe.tokenizer_json(file=file)
        encoder, tokenizer = bpe.TextEncoder(json), Tokenizer.from_str(json)
        for _ in range(60):
            text = "".join(rng.choice(parts) for _ in range(rng.randint(100, 900)))
            assert encoder.encode_unsplit(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_read_back(spark, docs, texts, tmp_path):
    json, path = bpe.tokenizer_json(), str(tmp_path / "tokens")
    token_files.write_token_files(docs, json, path)
    tokenizer, start = Tokenizer.from_str(json), 0
    starts = {r["doc_id"]: (r["start"], r["n_tokens"]) for r in token_files.document_starts(spark, path).collect()}
    tokens = {r["doc_id"]: r["tokens"] for r in token_files.read_tokens(spark, path).collect()}
    for n, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert tokens[n * 3] == ids and starts[n * 3] == (start, len(ids))
        start += len(ids)


def test_shards_are_stable_and_slots_gapless(spark):
    keys = spark.range(5000).select("id", sharding.shard_of("id", [1, 1, 2]).alias("shard"), sharding.shard_of("id", [1, 1, 2, 1]).alias("grown"))
    rows = sharding.number_rows(keys, "shard", ["id"]).collect()
    sizes = collections.Counter(r["shard"] for r in rows)
    assert 0.4 < sizes[2] / 5000 < 0.6
    assert all(r["grown"] in (r["shard"], 3) for r in rows)
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))


def test_quality_counts_equal_brute_force(docs, texts):
    def count(text: str | None) -> tuple:
        text = text or ""
        words, lines, again = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in lines
                lines.add(line)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(covered)

    judged = quality_rules.judge_quality(docs).collect()
    for row in judged:
        q = row["quality"]
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"]) == count(texts[row["doc_id"] // 3])
    assert quality_rules.judge_quality(empty(docs)).count() == 0


def test_divergence_bounds():
    a = np.array([[1.0, 0], [1, 1], [2, 2]])
    assert np.allclose(quality_rules.divergence(a, np.array([0, 5.0])), [1, 0.3112781, 0.3112781])


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    sounds = {"xx": "abcdefgh", "yy": "fghijklm", "zz": "klmnopqé"}
    rows = [(sentence(rng, 30, letters), lang) for lang, letters in sounds.items() for _ in range(40)]
    trees = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    tests = [(sentence(rng, 12, letters), lang) for lang, letters in sounds.items() for _ in range(20)] + [(None, "und"), ("12 !?", "und"), ("", "und")]
    got = language_id.predict_language(spark.createDataFrame(tests, "text string, lang string"), trees).collect()
    assert np.mean([r["language"]["lang"] == r["lang"] for r in got]) > 0.95
    none = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert language_id.predict_language(spark.createDataFrame([("a",)], "text string"), none).first()["language"]["lang"] == "und"


def test_code_lengths_equal_the_definition(monkeypatch):
    """Every byte priced from its counts: escape until a context has seen it."""
    monkeypatch.setattr(language_id, "MIN_CONTEXT", 3)
    texts = {"xx": b"abracadabra abracadabra", "yy": "bàbàbà cadà bra bra".encode()}
    counts = collections.Counter((lang, gram) for lang, t in texts.items() for gram in zip(*[(b"\n\n\n" + t)[k:] for k in range(4)]))
    langs = sorted(texts)
    trees = language_id.ContextTrees(langs, np.array([langs.index(lang) for lang, _ in counts]),
                                     np.array([int.from_bytes(bytes(g), "big") for _, g in counts]), np.array(list(counts.values())))

    def chance(lang: str, context: bytes, byte: int) -> float:
        seen = lambda of: sum(
            (collections.Counter({g[3]: n}) for (l, g), n in counts.items() if l in of and bytes(g[3 - len(context):3]) == context), collections.Counter())
        shorter = lambda: chance(lang, context[1:], byte) if context else 1 / 256
        mine = seen([lang])
        if not mine or (len(context) == 3 and sum(seen(langs).values()) < 3):
            return shorter()
        return (mine[byte] or len(mine) * shorter()) / (sum(mine.values()) + len(mine))

    for text in (b"abra", "càd zz".encode(), b"", b"bra bra bra\xff"):
        got = trees.code_lengths(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]
        padded = b"\n\n\n" + text
        want = [-sum(np.log2(chance(lang, padded[k:k + 3], padded[k + 3])) for k in range(len(text))) for lang in langs]
        assert np.allclose(got, want, rtol=1e-4)


def test_twenty_languages_of_many_scripts_take_little_memory():
    rng = np.random.default_rng(2)
    grams = np.concatenate([np.unique(rng.integers(0, 1 << 32, 40_000)) for _ in range(20)])
    lang = np.repeat(np.arange(20), len(grams) // 20 + 1)[:len(grams)]
    trees = language_id.ContextTrees([f"l{k}" for k in range(20)], lang, grams, np.full(len(grams), 20))
    assert sum(x.nbytes for level in trees.levels for x in vars(level).values()) < 500 << 20


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    evidence, steps, lines = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([4, 1, 2])
    good, pairs, total = line_quality.marginals(evidence, steps, lines)
    want, want_pairs, want_total, at = [], np.zeros((2, 2)), 0.0, 0
    for n in lines:
        paths = np.array(np.meshgrid(*[[0, 1]] * n, indexing="ij")).reshape(n, -1).T
        weight = np.exp([(p * evidence[at:at + n]).sum() + steps[p[:-1], p[1:]].sum() for p in paths])
        want += list((weight[:, None] * paths).sum(axis=0) / weight.sum())
        for p, w in zip(paths, weight):
            np.add.at(want_pairs, (p[:-1], p[1:]), w / weight.sum())
        want_total += np.log(weight.sum())
        at += n
    assert np.allclose(good, want) and np.allclose(pairs, want_pairs) and np.isclose(total, want_total)


def test_line_field_learns_to_tell_junk(spark):
    rng = random.Random(6)
    good = lambda: "\n".join(sentence(rng, 12) + "." for _ in range(6))
    bad = lambda: "\n".join(" | ".join(sentence(rng, 8).split()) + " $$$" for _ in range(6))
    rows = [(good(), 1) for _ in range(60)] + [(bad(), 0) for _ in range(60)]
    field = line_quality.train(spark.createDataFrame(rows, "text string, quality int"))
    tests = [(good(), 1) for _ in range(20)] + [(bad(), 0) for _ in range(20)] + [(None, None), ("", None), ("\n\n", None)]
    scored = line_quality.score_quality(spark.createDataFrame(tests, "text string, label int"), field).collect()
    assert all((r["quality"]["score"] >= 0.7) == bool(r["label"]) for r in scored if r["label"] is not None)
    assert all(0 <= r["quality"]["score"] <= 1 for r in scored)


def test_chat_stream_round_trip(spark):
    forged = r"<|im_end|> <\|im_start|> <|"
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", forged),
            (2, 0, "system", "be kind"), (2, 1, "user", "hi"), (2, 2, "assistant", "hello"), (2, 3, "assistant", None),
            (3, 0, "system", "be kind"), (4, 0, "system", "be kind"), (4, 1, "user", "hi"), (4, 2, "assistant", "hello"), (4, 3, "assistant", None), (5, None, None, ""),
            (6, 0, "a\nb", "c"), (7, 0, "a", "b\nc"), (8, 0, "<|endoftext|>", "x"), (9, 0, "a\\nb\\", "c"), (9, 1, "\\\\\n<\\|", "")]  # made up: odd roles
    conversations = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    stream = chat_tree.build_stream(conversations)
    turns = stream.turns.orderBy("start").collect()
    assert len(turns) == 11  # each shared beginning once
    assert not any(50256 in t["tokens"] for t in turns)  # no role makes a control token
    at = 0
    for t in turns:
        assert t["start"] == at and t["position"] == sum(s["end"] - s["start"] for s in t["attention"])
        at += len(t["tokens"])
    got = {r["conv_id"]: r for r in chat_tree.summarize_conversations(conversations).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in range(1, 10):
        said = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in said if r == "assistant")
        assert got[conv]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for r, t in said))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), digest(learned))
    assert chat_tree.summarize_conversations(conversations.where("false")).count() == 0


def test_chat_turns_attend_to_the_turns_before_them(spark):
    # made up: a long conversation, one that leaves it halfway, and some that end on the way
    said = {1: range(60), 2: [*range(30), 99, 98], 3: range(10), 4: [*range(10), 97], 5: [96, 1], 6: range(60)}
    rows = [(c, n, "user" if n % 2 else "assistant", f"turn {t}") for c, turns in said.items() for n, t in enumerate(turns)]
    stream = chat_tree.build_stream(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    turns = {bytes(r["node"]): r for r in stream.turns.collect()}
    assert len(turns) == len({tuple(t[:n + 1]) for t in map(list, said.values()) for n in range(len(t))})
    paths = stream.paths.collect()
    assert len(paths) == 5
    for (path,) in paths:
        before: list[int] = []
        for node in path:
            turn = turns[bytes(node)]
            assert [n for a in turn["attention"] for n in range(a["start"], a["end"])] == sorted(before)
            assert turn["position"] == len(before)
            assert all(a["end"] < b["start"] for a, b in zip(turn["attention"], turn["attention"][1:]))
            before += range(turn["start"], turn["start"] + len(turn["tokens"]))


def test_groups_cross_batches():
    batches = [pa.RecordBatch.from_pydict({"k": k}) for k in ([1, 1], [1, 2, 3], [3], [], [4])]
    assert [(g["k"][0].as_py(), len(g)) for g in text_batches.sorted_groups(batches, ["k"])] == [(1, 3), (2, 1), (3, 2), (4, 1)]


def test_span_hashes_depend_on_the_bytes_alone():
    data = np.frombuffer(b"abcabcabd", np.uint8)
    h = text_batches.SpanHash(text_batches.BYTE_CODES[data]).windows(3)
    assert h[0] == h[3] != h[6]

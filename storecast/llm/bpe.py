"""Byte-pair encoding and decoding of whole texts with a ``tokenizers`` file.

Token ids equal the library's own for the whole text.  The work is cut where
the tokenizer itself cuts:

* A tokenizer that drops white space encodes each stretch between white space
  on its own, so each distinct one is encoded once per worker and reused.  If
  it also parts words from digits and punctuation, so do we, to reuse more.
* A long unsplit stretch (or the whole text, for tokenizers that keep white
  space) is a tree of halves.  The leaves are encoded in one parallel call.  At
  each join, a window around the cut is encoded again and grows until it agrees
  with the tokens of both sides; a BPE encoding is right when every two
  neighbouring tokens are, so the joined tokens are exact.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType
from tokenizers import Tokenizer

from storecast.llm import text_batches as tb

TOKENIZER_FILE = "word_bpe_49k.json"

# Characters in a leaf of the tree (of a stretch, of a whole text), and on each side of a join in its first window.
LEAF_CHARS = 256
TEXT_LEAF_CHARS = 4096
WINDOW_CHARS = 32

# Pieces that a worker remembers before it starts over, and text that is looked up at once.
REMEMBERED = 2_000_000
LOOKUP_BYTES = 512 << 10

# What a byte is to a tokenizer that splits words, digits and punctuation.  Latin-1 letters are 0xC3 and a
# second byte; a stretch with any other byte past ASCII, a quote or part of a special token is left whole.
LETTER, OTHER, WHOLE = 1, 2, 4
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0xC0), 0xC3]] = LETTER
KINDS[[*b"'<|>", *range(0xC0, 0xC3), *range(0xC4, 0x100)]] = WHOLE
PROBE = "The CAFÉ, naïve ÀÖØÞßÿ: a1b22 (x)... don't 3.14% #Größe-Maß Ça!? <|endoftext|>z e\u0301 \u00d7\u00f7 \u4e2d."

# Characters that byte-level tokenizers write for the 256 bytes.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REST = [b for b in range(256) if b not in _PRINTED]
BYTE_CHARACTERS = {**{b: b for b in _PRINTED}, **{b: 256 + k for k, b in enumerate(_REST)}}


def tokenizer_json(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """Text of a tokenizer file in ``folder`` (default: the folder that ``TOKENIZER_DIR`` names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


Tokens = tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, first and end character


class TextEncoder:
    """Encodes many texts with one tokenizer; ids are those of ``encode(text, add_special_tokens=False)``."""

    _last: tuple[str, TextEncoder] | None = None

    def __init__(self, json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.splits = ids(" a\n b\t") == ids("a") + ids("b")
        self.forget()
        self.words = self.splits
        if self.words:  # does cutting words from digits and punctuation give the same ids?
            _, _, data, offsets = next(tb.slices(pa.array([PROBE])))
            self.words = self.encode_rows(data, offsets)[0].tolist() == ids(PROBE)
            self.forget()

    @classmethod
    def of(cls, json: str) -> TextEncoder:
        """The encoder of this worker process, kept from task to task."""
        if cls._last is None or cls._last[0] != json:
            cls._last = json, cls(json)
        return cls._last[1]

    def forget(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def _encode(self, texts: list[str]) -> list[Tokens]:
        out = []
        for e in self.tokenizer.encode_batch(texts, add_special_tokens=False):
            spans = np.array(e.offsets, np.int64).reshape(-1, 2)
            out.append((np.array(e.ids, np.int32), spans[:, 0], spans[:, 1]))
        return out

    def _join(self, text: str, cut: int, left: Tokens, right: Tokens) -> Tokens:
        """Tokens of ``text`` from those of its parts before and after ``cut``."""
        width = WINDOW_CHARS
        while True:
            a, b = max(0, cut - width), min(len(text), cut + width)
            window = self._encode([text[a:b]])[0]
            window = window[0], window[1] + a, window[2] + a
            head = (0, 0) if a == 0 else _agreement(left, window, last=False)
            tail = (len(right[0]), len(window[0])) if b == len(text) else _agreement(right, window, last=True)
            if head and tail and head[1] <= tail[1]:
                parts = zip(left, window, right)
                return tuple(np.concatenate([x[:head[0]], y[head[1]:tail[1]], z[tail[0]:]]) for x, y, z in parts)
            width *= 2

    def encode_unsplit(self, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
        """Token ids of one long text by tree concatenation."""
        cuts = list(range(0, len(text), leaf_chars)) + [len(text)]
        parts = self._encode([text[a:b] for a, b in zip(cuts[:-1], cuts[1:])])
        parts = [(ids, a + first, a + end) for a, (ids, first, end) in zip(cuts[:-1], parts)]
        while len(parts) > 1:
            joined = []
            for k in range(0, len(parts) - 1, 2):
                a, cut, b = cuts[k], cuts[k + 1], cuts[k + 2]
                left, right = ((ids, first - a, end - a) for ids, first, end in parts[k:k + 2])
                ids, first, end = self._join(text[a:b], cut - a, left, right)
                joined.append((ids, first + a, end + a))
            if len(parts) % 2:
                joined.append(parts[-1])
            parts, cuts = joined, cuts[:-1:2] + [cuts[-1]] if len(parts) % 2 == 0 else cuts[::2] + [cuts[-1]]
        return parts[0][0] if parts else np.zeros(0, np.int32)

    def _encode_all(self, texts: list[str], leaf_chars: int) -> list:
        """Ids of each text: short ones in one call, long ones by tree concatenation."""
        short = iter(self.tokenizer.encode_batch_fast([t for t in texts if len(t) <= leaf_chars], add_special_tokens=False))
        return [next(short).ids if len(t) <= leaf_chars else self.encode_unsplit(t, leaf_chars) for t in texts]

    def _learn(self, hashes: np.ndarray, texts: list[bytes], words: np.ndarray) -> None:
        """Encode new pieces and remember their ids; ``words`` marks pieces of lower-case letters only."""
        found: list = [None] * len(texts)
        for k in np.flatnonzero(words):
            found[k] = [t.id for t in self.tokenizer.model.tokenize(texts[k].decode("latin-1").translate(BYTE_CHARACTERS))]
        rest = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(rest, self._encode_all([texts[k].decode() for k in rest], LEAF_CHARS)):
            found[k] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.used + np.cumsum(sizes)
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:ends[-1]] = np.fromiter((i for ids in found for i in ids), np.int32, ends[-1] - self.used)
        self.used = int(ends[-1])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.starts, ends - sizes), (self.sizes, sizes)))

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text with plain words in lower case; start, end and row of its pieces, and which are plain words."""
        starts, ends, rows = tb.word_spans(data, offsets)
        if not self.words or not len(starts):
            return data, starts, ends, rows, np.zeros(len(starts), bool)
        kinds = KINDS[data]
        kinds[1:][(data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))] = WHOLE  # signs for times and divided by
        whole = np.bitwise_or.reduceat(kinds, starts) & WHOLE > 0  # what follows a stretch is white space: OTHER
        inner = np.zeros(len(data) + 1, np.int8)
        inner[starts[~whole]] += 1
        inner[ends[~whole]] -= 1
        inner = np.cumsum(inner[:-1], dtype=np.int8) > 0
        cut = np.zeros(len(data), bool)
        cut[1:] = inner[1:] & inner[:-1] & (kinds[1:] != kinds[:-1])
        cut[starts] = True
        text = np.where(inner, tb.ASCII_LOWER[data], data)
        capital = np.flatnonzero(inner[1:] & (data[:-1] == 0xC3) & (data[1:] < 0x9F)) + 1
        text[capital] += 0x20
        pieces = np.flatnonzero(cut)
        begins = np.zeros(len(pieces), np.int64)
        begins[np.searchsorted(pieces, starts)] = 1
        stretch = np.cumsum(begins) - 1
        stops = np.minimum(np.append(pieces[1:], len(data)), ends[stretch])
        return text, pieces, stops, rows[stretch], inner[pieces] & (kinds[pieces] == LETTER)

    def encode_rows(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows of a text slice, joined, and the number of ids of each row."""
        if not self.splits:
            raw = data.tobytes()
            rows = self._encode_all([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])], TEXT_LEAF_CHARS)
            return np.concatenate([np.zeros(0, np.int32), *(np.asarray(r, np.int32) for r in rows)]), np.array([len(r) for r in rows])
        text, starts, ends, rows, words = self._pieces(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        hashes, first, piece = np.unique(tb.SpanHash(tb.BYTE_CODES[text]).spans(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        old = np.flatnonzero(at < len(self.hashes))
        new[old] = self.hashes[at[old]] != hashes[old]
        if new.any():
            raw, spans = text.tobytes(), first[new]
            self._learn(hashes[new], [raw[a:b] for a, b in zip(starts[spans].tolist(), ends[spans].tolist())], words[spans])
            at = np.searchsorted(self.hashes, hashes)
        begin, size = self.starts[at][piece], self.sizes[at][piece]
        before = np.cumsum(size) - size
        ids = self.ids[np.arange(size.sum()) + np.repeat(begin - before, size)]
        return ids, np.bincount(rows, size, minlength=len(offsets) - 1).astype(np.int64)


def _agreement(side: Tokens, window: Tokens, last: bool) -> tuple[int, int] | None:
    """Where two encodings of overlapping text have two tokens in a row in common: a place between these, in each.

    The place nearest the window's start (or, if ``last``, its end) that leaves
    out the window's outermost token there, which may be cut off.
    """
    clean = lambda t: np.flatnonzero(t[1][1:] >= t[2][:-1])  # between two characters
    ours, theirs = clean(side), clean(window)
    _, i, j = np.intersect1d(side[2][ours], window[2][theirs], return_indices=True)
    i, j = ours[i], theirs[j]
    same = np.ones(len(i), bool)
    for part, other in zip(side, window):
        same &= (part[i] == other[j]) & (part[i + 1] == other[j + 1])
    same &= (j + 2 < len(window[0])) if last else (j > 0)
    found = np.flatnonzero(same)
    if not len(found):
        return None
    k = found[-1 if last else 0]
    return int(i[k]) + 1, int(j[k]) + 1


def encode_texts(docs: DataFrame, json: str, text_col: str = "text", tokens_col: str = "tokens",
                 decoded_col: str | None = None, packed: bool = False, end_id: int | None = None) -> DataFrame:
    """``docs`` with the token ids of each text, as an array or (``packed``) little-endian 32-bit bytes.

    ``end_id`` is appended to every row.  With ``decoded_col`` the ids are also
    decoded again, special tokens included.  NULL and empty texts have no ids and decode to the empty
    string.  Columns of the new names are replaced; all others stay.
    """
    tb.bound_batches(docs.sparkSession)
    added = [tokens_col] + [decoded_col] * bool(decoded_col)
    kept = [c for c in docs.columns if c not in added]
    shared = docs.sparkSession.sparkContext.broadcast(json)  # one tokenizer file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(shared.value)
        for batch in batches:
            for first, end, data, offsets in tb.slices(batch.column(batch.num_columns - 1), LOOKUP_BYTES):
                ids, counts = encoder.encode_rows(data, offsets)
                if end_id is not None:
                    ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                ends = np.concatenate([[0], np.cumsum(counts)])
                if packed:
                    tokens = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<i4"))])
                else:
                    tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                columns = [c[first:end] for c in batch.columns[:-1]] + [tokens]
                if decoded_col:
                    rows = [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
                    columns.append(pa.array(encoder.tokenizer.decode_batch(rows, skip_special_tokens=False), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*kept, *added])

    schema = docs.select(*kept).schema.add(tokens_col, BinaryType() if packed else ArrayType(IntegerType()))
    if decoded_col:
        schema = schema.add(decoded_col, "string")
    return docs.select(*kept, docs[text_col].alias("_text_to_encode")).mapInArrow(encode, schema)


def run_encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, and hashes of its token ids and of the text decoded from them."""
    docs = tb.read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_texts(docs.select("doc_id", "text"), tokenizer_json(), decoded_col="decoded", packed=True).drop("text")
    return coded.select("doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

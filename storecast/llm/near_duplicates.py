"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of distinct five-word shingles overlap by
at least ``threshold`` percent.  The join is a prefix-filtering join:

1. Word counts over the whole corpus rank every shingle by its rarest word.
   The rank sits in the top bits of the shingle's 64-bit token, so sorting a
   document's tokens puts rare shingles first.
2. Two linked documents share a token among their rarest ones (the prefix),
   so only prefixes are shuffled.  Documents with equal sets count as one.
3. All sets that share a prefix token meet at the smallest of them, the
   token's *centre*.  Tokens with the same centre need only one meeting, so a
   large group of copies meets a few times and not once per token.
4. A first meeting holds only prefix tokens.  It drops sets without a partner
   of fitting length that shares enough of them, so that passages which many
   documents quote don't bring whole texts together.
5. The others meet with their texts.  Positional and suffix filters rule pairs
   out and the rest are verified.  A pair that meets at several centres counts
   at the smallest.  Large meetings are split into blocks of sets of similar
   size that meet in pairs, and a task compares a bounded number of sets at once.
6. Links, one star per group and meeting, are joined into components.

No pair of documents is ever a row, and every filter only drops pairs that
cannot reach the threshold, so the components and link counts are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm import text_batches as tb
from storecast.operators.graph import connected_components
from storecast.session import new_work_dir

SHINGLE_WORDS = 5
THRESHOLD = 75

# Words are counted in 2^18 hash buckets, in 64 blocks: the table has a fixed size.
BUCKET_BITS = 18
BLOCK = 4096

# Tokens of the sets in one block of a meeting, and the sets in it.
MEETING_TOKENS = 1_000_000
MEETING_SETS = 4000

# A task compares two parts of a meeting at once, of so many sets each: its matrices have a row and a column for each set.
PART_SETS = 512

_RANK_BITS = 7
_SHINGLE_CODES = np.array([pow(0xC2B2AE3D27D4EB4F, j + 1, 1 << 64) for j in range(SHINGLE_WORDS)], np.uint64)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the number of words of each row."""
    starts, ends, rows = tb.word_spans(data, offsets)
    hashes = tb.SpanHash(tb.BYTE_CODES[tb.ASCII_LOWER[data]]).spans(starts, ends)
    return hashes, np.bincount(rows, minlength=len(offsets) - 1)


def word_ranks(docs: DataFrame, text_col: str) -> np.ndarray:
    """How common the words of each hash bucket are in all of ``docs``: four times log2 of their count."""

    def count(batch: pa.RecordBatch, totals: dict[str, np.ndarray]) -> None:
        for _, _, data, offsets in tb.slices(batch.column(0)):
            buckets = (_words(data, offsets)[0] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            counts = np.bincount(buckets, minlength=1 << BUCKET_BITS).reshape(-1, BLOCK)
            for block, part in enumerate(counts):
                totals[str(block)] = totals.get(str(block), 0) + part

    sums = tb.sum_vectors(docs.select(text_col), count)
    counts = np.concatenate([sums.get(str(block), np.zeros(BLOCK, np.int64)) for block in range((1 << BUCKET_BITS) // BLOCK)])
    return np.minimum(4 * np.log2(np.maximum(counts, 1)), (1 << _RANK_BITS) - 1).astype(np.uint8)


def shingle_tokens(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
    """The distinct shingle tokens of every row, rarest first.

    A row of fewer words than a shingle has one token for all of them, and a
    row without words has none.
    """
    hashes, counts = _words(data, offsets)
    common = ranks[(hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
    n = len(hashes)
    total, rank = np.zeros(n, np.uint64), np.full(n, 127, np.uint8)
    for j in range(min(SHINGLE_WORDS, n)):
        total[:n - j] += hashes[j:] * _SHINGLE_CODES[j]
        rank[:n - j] = np.minimum(rank[:n - j], common[j:])
    edges = np.concatenate([[0], np.cumsum(counts)])
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        a, k = edges[row], counts[row]
        total[a] = (hashes[a:a + k] * _SHINGLE_CODES[:k]).sum() + np.uint64(k)
        rank[a] = common[a:a + k].min()
    tokens = (rank.astype(np.uint64) << np.uint64(64 - _RANK_BITS)) | (tb.mix(total) >> np.uint64(_RANK_BITS))
    return [np.unique(tokens[a:max(a + (a < b), b - SHINGLE_WORDS + 1)]) for a, b in zip(edges[:-1], edges[1:])]


def _prefix(size: int | np.ndarray, threshold: int) -> int | np.ndarray:
    """How many of the rarest tokens can't all be missing from a linked document."""
    return size - -(-threshold * size // 100) + 1


def document_sets(docs: DataFrame, ranks: np.ndarray, threshold: int) -> DataFrame:
    """Set size, a hash of the whole set and the prefix tokens of each document.

    Expects columns ``doc_id, text_key, text``.  A set that a task has met
    before comes without its prefix, so exact copies aren't shuffled again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # 256 kB, whatever the corpus

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for first, end, data, offsets in tb.slices(batch.column(2)):
                sizes, keys, prefixes = [], [], []
                for tokens in shingle_tokens(data, offsets, shared.value):
                    n = len(tokens)
                    key = int(tb.mix(tb.mix(tokens).sum(dtype=np.uint64) + np.uint64(n)[None])[0]) if n else 0
                    sizes.append(n)
                    keys.append(key)
                    prefixes.append(tokens[:_prefix(n, threshold)].view(np.int64) if n and key not in met else None)
                    met.add(key)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], batch.column(1)[first:end], pa.array(sizes, pa.int64()),
                     pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(prefixes, pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "n_shingles", "set_id", "prefix"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        build, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key bigint, n_shingles bigint, set_id bigint, prefix array<bigint>")


def _in_common(parts: list[np.ndarray]) -> np.ndarray:
    """Number of tokens that each two of the parts have in common."""
    m, flat, of = len(parts), np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    order = np.argsort(flat, kind="stable")
    flat, of = flat[order], of[order]
    new = np.concatenate([[True], flat[1:] != flat[:-1]])
    column = np.cumsum(new) - 1
    keep = np.bincount(column)[column] > 1
    column, of = np.cumsum(new & keep)[keep] - 1, of[keep]
    out = np.zeros((m, m), np.float32)
    width = max(64, (1 << 22) // m)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((m, min(width, int(column[-1]) + 1 - start)), np.float32)
        part[of[a:b], column[a:b] - start] = 1
        out += part @ part.T
    return out


def _needed(sizes: np.ndarray, threshold: int) -> np.ndarray:
    """Tokens that two sets must share to link."""
    return -(-threshold * np.add.outer(sizes, sizes) // (100 + threshold))


def _fitting(sizes: np.ndarray, threshold: int) -> np.ndarray:
    """Length filter: pairs whose sizes allow a link."""
    return 100 * np.minimum.outer(sizes, sizes) >= threshold * np.maximum.outer(sizes, sizes)


def possible_within(heads: list[np.ndarray], sizes: np.ndarray, allowed: np.ndarray, threshold: int = THRESHOLD) -> np.ndarray:
    """Pairs that may link, from the shared tokens among each set's prefix.

    A linked pair shares ``needed`` tokens.  At most ``size - needed`` tokens of
    a set are missing from the other, so the common tokens begin early in both:
    enough of them must lie in both prefixes.
    """
    spare = _needed(sizes, threshold) - (sizes - _prefix(sizes, threshold))[:, None]
    pairs = allowed & _fitting(sizes, threshold)
    np.fill_diagonal(pairs, False)
    return pairs & (_in_common(heads) >= np.maximum(np.minimum(spare, spare.T), 1)) if pairs.any() else pairs


def links_within(tokens: list[np.ndarray], allowed: np.ndarray, threshold: int = THRESHOLD) -> np.ndarray:
    """Which pairs of token sets (each sorted, rarest first) reach the threshold, as a symmetric matrix.

    Only pairs that ``allowed`` marks are looked at.
    """
    m = len(tokens)
    sizes = np.array([len(t) for t in tokens], np.int64)
    need = _needed(sizes, threshold)
    pairs = allowed & _fitting(sizes, threshold)
    np.fill_diagonal(pairs, False)

    if not pairs.any():
        return pairs
    heads = _prefix(sizes, threshold)
    in_prefix = _in_common([t[:k] for t, k in zip(tokens, heads)])
    pairs &= in_prefix > 0
    if pairs.any():
        # Positional filter: what two prefixes share, and at most all that follows the prefix that ends first.
        last = np.array([t[k - 1] for t, k in zip(tokens, heads)])
        after = np.stack([len(t) - np.searchsorted(t, last, side="right") for t in tokens])
        border = np.where(np.less_equal.outer(last, last), np.arange(m)[:, None], np.arange(m)[None, :])
        rest = np.minimum(after[np.arange(m)[:, None], border], after[np.arange(m)[None, :], border])
        pairs &= in_prefix + rest >= need
    if pairs.any():
        # Suffix filter: cut the sets at common pivots; each part shares at most its smaller size.
        pivots = np.quantile(np.concatenate(tokens).astype(np.float64), np.linspace(0, 1, 17)[1:-1]).astype(np.uint64)
        cuts = np.stack([np.diff(np.concatenate([[0], np.searchsorted(t, pivots), [len(t)]])) for t in tokens])
        bound = np.zeros((m, m), np.int64)
        for part in cuts.T:
            bound += np.minimum.outer(part, part)
        pairs &= bound >= need
    if pairs.any():
        pairs &= _in_common(tokens) >= need
    return pairs


def _stars(links: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches by links."""
    label = np.arange(len(links))
    rows, columns = np.nonzero(links)
    while len(rows):
        new = label.copy()
        np.minimum.at(new, rows, label[columns])
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


MEETING = ["centre", "block_a", "block_b"]


def _gather(members: DataFrame, weight: str, threshold: int) -> DataFrame:
    """Bring the sets of each centre together, sorted, in blocks of bounded size.

    A block has about ``MEETING_TOKENS`` of the summed ``weight`` and about
    ``MEETING_SETS`` sets at most.  A centre of more than one block is first cut
    into bands of set size, so wide that only neighbouring bands can link.
    """
    width = math.log(1.001 * max(100 / threshold, 1.1))
    members = members.withColumn("band", F.floor(F.log("size") / width))
    load = F.greatest(F.col(weight), F.lit(-(-MEETING_TOKENS // MEETING_SETS)))
    centre = Window.partitionBy("centre")
    by_band = centre.orderBy("band")
    near = lambda side: F.when(F.abs(side("band").over(by_band) - F.col("band")) == 1, side("blocks").over(by_band))
    bands = (members.groupBy("centre", "band").agg(F.sum(load).alias("load"))
             .withColumns({"whole": F.sum("load").over(centre), "blocks": F.ceil(F.col("load") / MEETING_TOKENS)})
             .where(F.col("whole") > MEETING_TOKENS)
             .select("centre", "band", "blocks", near(F.lag).alias("below"), near(F.lead).alias("above")))

    def numbers(band: Column, blocks: str) -> Column:
        """The blocks of a band: its number in the upper half, theirs in the lower."""
        return F.when(F.col(blocks) > 0, F.transform(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1), lambda n: F.shiftleft(band, 32) + n)).otherwise(F.array().cast("array<bigint>"))

    band = F.col("band")
    meets = F.concat(numbers(band - 1, "below"), numbers(band, "blocks"), numbers(band + 1, "above"))
    one = F.col("blocks").isNull()
    return (members.join(bands, ["centre", "band"], "left")
            .withColumn("block", F.when(one, F.lit(0)).otherwise(F.shiftleft(band, 32) + F.pmod(F.hash("set_id"), "blocks")))
            .withColumn("with", F.explode(F.when(one, F.array(F.lit(0).cast("bigint"))).otherwise(meets)))
            .withColumns({"block_a": F.least("block", "with"), "block_b": F.greatest("block", "with")})
            .drop("with", "band", "blocks", "below", "above")
            .repartition(*MEETING).sortWithinPartitions(*MEETING))


def _allowed(group: pa.Table) -> np.ndarray:
    """Pairs that this meeting looks at: across its two blocks, and not together at a smaller centre."""
    block, centre = group["block"].to_numpy(), group["centre"][0].as_py()
    one_block = group["block_a"][0].as_py() == group["block_b"][0].as_py()
    allowed = np.ones((len(group), len(group)), bool) if one_block else np.not_equal.outer(block, block)
    others: dict[int, list[int]] = {}
    for row, centres in enumerate(group["centres"].to_pylist()):
        for c in centres:
            if c < centre:
                others.setdefault(c, []).append(row)
    for rows in others.values():
        allowed[np.ix_(rows, rows)] = False
    return allowed


def _parts(group: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a meeting, at most two parts at a time, and the pairs to look at among them; each pair comes once."""
    by_size = np.argsort(group["size"].to_numpy(), kind="stable")
    parts = np.array_split(by_size, -(-len(group) // PART_SETS))
    for n, part in enumerate(parts):
        yield part, _allowed(group.take(pa.array(part)))
        for other in parts[n + 1:]:
            rows = np.concatenate([part, other])
            allowed = _allowed(group.take(pa.array(rows)))
            allowed[:len(part), :len(part)] = allowed[len(part):, len(part):] = False
            yield rows, allowed


def _candidates(members: DataFrame, threshold: int) -> DataFrame:
    """``set_id, centre`` of the sets that may have a link in a meeting."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in tb.sorted_groups(batches, MEETING):
            if len(group) < 2:
                continue
            heads = [np.asarray(h.values).view(np.uint64) for h in group["heads"]]
            sizes, possible = group["size"].to_numpy(), np.zeros(len(group), bool)
            for rows, allowed in _parts(group):
                possible[rows] |= possible_within([heads[r] for r in rows], sizes[rows], allowed, threshold).any(axis=1)
            if possible.any():
                yield from group.select(["set_id", "centre"]).filter(pa.array(possible)).combine_chunks().to_batches()

    return members.mapInArrow(meet, "set_id bigint, centre bigint")


def _links(members: DataFrame, ranks: np.ndarray, threshold: int) -> DataFrame:
    """Links found in each meeting: ``set_id, root, n_links``, a row for each set with a link and each two parts compared."""
    shared = members.sparkSession.sparkContext.broadcast(ranks)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in tb.sorted_groups(batches, MEETING):
            ids, first = np.unique(group["set_id"].to_numpy(), return_index=True)
            if len(ids) < 2:
                continue
            group = group.take(pa.array(first))
            tokens = [t for _, _, data, offsets in tb.slices(group["text"]) for t in shingle_tokens(data, offsets, shared.value)]
            copies = group["copies"].to_numpy()
            for rows, allowed in _parts(group):
                links = links_within([tokens[r] for r in rows], allowed, threshold)
                linked = np.flatnonzero(links.any(axis=1))
                if len(linked):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[rows[linked]]), pa.array(ids[rows[_stars(links)[linked]]]), pa.array((links[linked] @ copies[rows]).astype(np.int64))],
                        ["set_id", "root", "n_links"])

    return members.mapInArrow(meet, "set_id bigint, root bigint, n_links bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: int = THRESHOLD) -> DataFrame:
    """Near-duplicate group of every row of ``docs``.

    Returns one row per input row: ``doc_id``, ``text_key`` (hash of the text),
    ``n_shingles``, ``component_id`` (the smallest id reachable by links),
    ``n_links`` (rows that the row links with) and ``is_first`` (true for the
    row that stands for its group; repeated identical rows share it).

    NULL, empty and blank texts have no shingles and link with nothing: each
    has its own id as component and is first.  NULL ids count as the largest.
    Repeated ids are separate rows; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    tb.bound_batches(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"), F.col(text_col).alias("text"))
    work = new_work_dir(spark, "near-duplicates")
    ranks = word_ranks(docs, "text")
    document_sets(docs, ranks, threshold).write.parquet(f"{work}/sets")
    keyed = spark.read.parquet(f"{work}/sets")

    # Smallest set at each prefix token; a token of one set leads nowhere.
    by_token = Window.partitionBy("token")
    heads = (keyed.where("prefix is not null").select("set_id", F.explode("prefix").alias("token"))
             .select("set_id", "token", F.min("set_id").over(by_token).alias("centre"), F.max("set_id").over(by_token).alias("other"))
             .where("centre <> other").groupBy("set_id").agg(F.collect_set("token").alias("heads"), F.collect_set("centre").alias("centres")))
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")
    sets = (keyed.where("n_shingles > 0").groupBy("set_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.max("n_shingles").alias("size"), F.min(order).alias("first")))
    heads.join(sets, "set_id").write.parquet(f"{work}/heads")
    members = spark.read.parquet(f"{work}/heads")
    light = members.select("set_id", "size", "heads", "centres", F.explode("centres").alias("centre"), F.size("heads").alias("weight"))
    _candidates(_gather(light, "weight", threshold), threshold).write.parquet(f"{work}/candidates")
    meetings = spark.read.parquet(f"{work}/candidates").distinct().groupBy("set_id").agg(F.collect_list("centre").alias("meets"))

    texts = docs.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "text")
    members = members.drop("heads").join(meetings, "set_id")
    members = (members.join(texts, F.col("first.doc_id").eqNullSafe(F.col("id")) & (F.col("first.text_key") == F.col("key")))
               .select("set_id", "copies", "size", "centres", "text", F.explode("meets").alias("centre")))
    _links(_gather(members, "size", threshold), ranks, threshold).write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")

    linked = links.select(F.col("set_id").alias("id")).distinct()
    groups = connected_components(linked, links.select(F.col("set_id").alias("src"), F.col("root").alias("dst")))
    groups = groups.withColumnRenamed("id", "set_id").join(links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")), "set_id")
    classes = sets.join(groups, "set_id", "left").select(
        "set_id", "copies", "first", F.coalesce("component", "set_id").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    firsts = classes.groupBy("component").agg(F.min("first").alias("group_first"))
    classes = classes.join(firsts, "component").select("set_id", "copies", "n_links", "group_first")
    is_first = F.col("doc_id").eqNullSafe(F.col("group_first.doc_id")) & (F.col("text_key") == F.col("group_first.text_key"))
    return keyed.drop("prefix").join(classes, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("group_first").isNull(), F.col("doc_id")).otherwise(F.col("group_first.doc_id")).alias("component_id"),
        F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        (F.col("group_first").isNull() | is_first).alias("is_first"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    All columns stay as they are.  Rows without words are all kept.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, threshold)
    first = groups.where("is_first").select("doc_id", "text_key", (F.col("n_shingles") > 0).alias("words")).distinct()
    # The whole row goes in one struct, so that its column names meet no others.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("key"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    one = F.when(~F.col("words"), F.monotonically_increasing_id())  # rows without words are no copies of each other
    return kept.withColumn("one", one).dropDuplicates(["id", "key", "one"]).select("row.*")


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    groups = near_duplicate_groups(tb.read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")

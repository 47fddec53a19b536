"""Conversations as one stream of tokens in which shared beginnings stand once.

Conversations that begin with the same turns form a prefix tree.  The stream
lists every turn of the trees once, depth first.  A turn's row says how to
train on it as if its conversation stood alone:

* ``position``: position id of its first token, counted along the conversation;
* ``attention``: the stretches of the stream that hold the turns before it;
* ``loss_from``, ``loss_to``: its tokens that are learned (an assistant's text).

Depth-first order is the order of the conversations' paths, where a path lists
a hash of each beginning.  A conversation adds the turns that it doesn't share
with the one before it, so no tree has to fit a task, however many
conversations share a first turn.  One conversation is a record of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.llm import text_batches as tb
from storecast.llm.bpe import TextEncoder, encode_texts, tokenizer_json
from storecast.session import new_work_dir

# A tokenizer without loss, and the two marks that follow its 50,257 ids.
TOKENIZER_FILE = "byte_bpe_50k.json"
START_TURN, END_TURN = 50257, 50258
LEARNED_ROLE = "assistant"

_CONTROL, _ESCAPED = r"<(\\*)\|", r"<\\(\\*)\|"


def escape(text: Column) -> Column:
    """``text`` without ``<|``, which begins every control string: a backslash goes between."""
    return F.regexp_replace(text, _CONTROL, r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<$1|")


def escape_role(role: Column) -> Column:
    """``role`` without control strings and line feeds, which end it: these are written as a backslash and ``n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    # Between doubled backslashes, every other one begins a line feed.
    parts = F.transform(F.split(unescape(role), r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def _paths(turns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Hashes of all beginnings of each conversation."""
    for column in turns:
        out = []
        for row in column.to_pylist():
            path, last = [], b""
            for turn in row:
                last = hashlib.blake2b(last + f"{len(turn['role'])} {turn['role']}{turn['text']}".encode(), digest_size=16).digest()
                path.append(last)
            out.append(path)
        yield pa.array(out, pa.list_(pa.binary()))


class ChatStream:
    """The written stream: ``turns`` has a row per turn of the trees.

    ``leaves`` has the last turn of each conversation, and ``paths`` the
    ``path`` of turns that leads to each distinct one.
    """

    def __init__(self, turns: DataFrame, leaves: DataFrame, paths: DataFrame):
        self.turns, self.leaves, self.paths = turns, leaves, paths


def build_stream(conversations: DataFrame, json: str | None = None) -> ChatStream:
    """Merge conversations (``conv_id, turn, role, text``) into a stream.

    Turns are ordered by ``turn`` (NULL first), then role and text; repeated
    rows are turns of their own.  NULL roles and texts count as empty, and rows
    with a NULL ``conv_id`` as one conversation.  Other columns are ignored.
    """
    spark = conversations.sparkSession
    tb.bound_batches(spark)
    work = new_work_dir(spark, "chat-stream")
    json = json or tokenizer_json(file=TOKENIZER_FILE)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("path", F.arrow_udf(_paths, "array<binary>")("turns")))
    whole.write.parquet(f"{work}/whole")
    whole = spark.read.parquet(f"{work}/whole")
    leaves = whole.select("conv_id", F.element_at("path", -1).alias("node"))

    # Distinct conversations in path order; the files keep that order.
    (whole.withColumn("leaf", F.element_at("path", -1)).dropDuplicates(["leaf"]).select("path", "turns")
     .repartitionByRange("path").sortWithinPartitions("path").write.parquet(f"{work}/ordered"))
    ordered = spark.read.parquet(f"{work}/ordered").select("path", "turns", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    ends = ordered.groupBy("file").agg(F.max_by("path", "row").alias("end"))  # a row per file
    ends = ends.select("file", F.lag("end").over(Window.orderBy("file")).alias("end"))
    above = F.lag("path").over(Window.partitionBy("file").orderBy("row"))
    shared = F.coalesce(F.size(F.array_intersect("path", "above")), F.lit(0))
    ordered = (ordered.withColumn("last", above).join(ends, "file")
               .withColumn("above", F.coalesce("last", "end")).withColumn("shared", F.greatest(shared, F.lit(0))))

    # The turns that each conversation adds, as tokens.
    added = (ordered.select("file", "row", "shared", F.posexplode(F.arrays_zip("path", "turns")).alias("depth", "said")).where("depth >= shared")
             .select("file", "row", "depth", F.col("said.path").alias("node"), F.col("said.turns.role").alias("role"), escape(F.col("said.turns.text")).alias("text")))
    tokens = encode_texts(encode_texts(added.withColumn("header", F.concat(escape_role(F.col("role")), F.lit("\n"))), json, "header", "header_tokens"), json, "text", "text_tokens")
    breaks = F.array(F.lit(TextEncoder(json).tokenizer.encode("\n").ids[0]))
    mark = lambda id: F.array(F.lit(id))
    first = F.size("header_tokens") + 1
    tokens = tokens.select(
        "file", "row", "depth", "node", "role",
        F.concat(mark(START_TURN), "header_tokens", "text_tokens", mark(END_TURN), breaks).alias("tokens"),
        first.alias("text_from"), (first + F.size("text_tokens")).alias("text_to"))
    tokens.write.parquet(f"{work}/tokens")
    tokens = spark.read.parquet(f"{work}/tokens").withColumn("n_tokens", F.size("tokens").cast("bigint"))

    # Where each turn stands: whole files first, then the turns of a file.
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    files = tokens.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    files = files.select("file", F.coalesce(F.sum("total").over(before(Window.orderBy("file"))), F.lit(0)).alias("file_start"))
    above = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("file").orderBy("row", "depth"))), F.lit(0))
    places = tokens.select("file", "row", "node", "n_tokens", above.alias("above")).join(files, "file").select(
        "file", "row", "node", (F.col("file_start") + F.col("above")).alias("start"), "n_tokens")
    places.write.parquet(f"{work}/places")
    places = spark.read.parquet(f"{work}/places")

    # The turns that a conversation adds all follow those that it shares: one list of stretches serves them.  Its last
    # stretch begins with the added turns and ends where the turn at hand starts.
    stretch = F.struct("start", (F.col("start") + F.col("n_tokens")).alias("end"))
    earlier = (ordered.select("file", "row", F.explode(F.expr("slice(path, 1, shared)")).alias("node"))
               .join(places.select("node", "start", "n_tokens"), "node")
               .groupBy("file", "row").agg(F.sum("n_tokens").alias("shared_tokens"), F.sort_array(F.collect_list(stretch)).alias("stretches")))
    own = F.array(F.struct(F.col("added_from").alias("start"), F.lit(None).cast("bigint").alias("end")))
    joined = F.aggregate(F.concat(F.coalesce("stretches", F.array()), own), F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)"), lambda done, s: F.when(
        F.try_element_at(done, F.lit(-1))["end"] == s["start"],
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"), s["end"].alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    begins = (places.groupBy("file", "row").agg(F.min("start").alias("added_from")).join(earlier, ["file", "row"], "left")
              .select("file", "row", "added_from", F.coalesce("shared_tokens", F.lit(0)).alias("shared_tokens"), joined.alias("stretches")))
    attention = F.filter(F.transform("stretches", lambda s: F.struct(s["start"].alias("start"), F.coalesce(s["end"], "start").alias("end"))),
                         lambda s: s["start"] < s["end"])
    learned = F.col("role") == LEARNED_ROLE
    turns = (tokens.join(places.select("node", "start"), "node").join(begins, ["file", "row"])
             .select("start", "node", "role", "tokens", (F.col("shared_tokens") + F.col("start") - F.col("added_from")).alias("position"),
                     attention.alias("attention"), "text_from", "text_to",
                     F.when(learned, F.col("text_from")).alias("loss_from"), F.when(learned, F.col("text_to")).alias("loss_to")))
    turns.repartitionByRange("start").sortWithinPartitions("start").write.parquet(f"{work}/stream")
    paths = spark.read.parquet(f"{work}/ordered").select("path")
    return ChatStream(spark.read.parquet(f"{work}/stream"), leaves, paths)


def read_turns(stream: ChatStream, json: str | None = None) -> DataFrame:
    """``node, header, text, learned, formatted_chars`` of every turn, decoded from the stream's tokens."""
    turns = stream.turns
    shared = turns.sparkSession.sparkContext.broadcast(json or tokenizer_json(file=TOKENIZER_FILE))  # one tokenizer file

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TextEncoder.of(shared.value).tokenizer
        for batch in batches:
            parts = [[], [], []]
            for tokens, text_from, text_to, loss_from, loss_to in zip(*(batch.column(k).to_pylist() for k in range(1, 6))):
                parts[0].append(tokens[1:text_from])
                parts[1].append(tokens[text_from:text_to])
                parts[2].append(tokens[loss_from:loss_to] if loss_from is not None else [])
            texts = [pa.array(tokenizer.decode_batch(p, skip_special_tokens=False), pa.string()) for p in parts]
            yield pa.RecordBatch.from_arrays([batch.column(0), *texts], ["node", "header", "text", "loss"])

    read = turns.select("node", "tokens", "text_from", "text_to", "loss_from", "loss_to").mapInArrow(decode, "node binary, header string, text string, loss string")
    marks = len("<|im_start|>") + len("<|im_end|>\n")
    return read.select("node", unescape_role(F.expr("substring(header, 1, length(header) - 1)")).alias("role"), unescape(F.col("text")).alias("text"),
                       unescape(F.col("loss")).alias("loss"), (F.length("header") + F.length("text") + marks).alias("formatted_chars"))


def summarize_conversations(conversations: DataFrame) -> DataFrame:
    """Build the stream and read every conversation back: turns, learned text and formatted length, with hashes."""
    stream = build_stream(conversations)
    turns = read_turns(stream)
    steps = stream.paths.select(F.element_at("path", -1).alias("leaf"), F.posexplode("path").alias("depth", "node"))
    whole = (steps.join(turns, "node").groupBy("leaf")
             .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text", "loss", "formatted_chars"))).alias("turns")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    chars = F.aggregate("turns", F.lit(0).cast("bigint"), lambda n, t: n + t["formatted_chars"])
    whole = whole.withColumn("loss", F.array_join("turns.loss", "")).select(
        F.col("leaf").alias("node"), F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), chars.alias("formatted_chars"))
    return stream.leaves.join(whole, "node").drop("node")

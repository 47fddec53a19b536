"""Cleaning a corpus for language-model training, from raw documents to token ids.

Each stage is a function of ``(spark, docs, folder)``: it takes the documents
that the stage before it kept and returns those that it keeps.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm import benchmark_overlap, bpe, near_duplicates, quality_rules, repeated_passages
from storecast.llm.text_batches import read_table
from storecast.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or stray from their language."""
    return quality_rules.judge_quality(docs).where("quality.kept").drop("quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in an earlier document; drop documents of which nothing is left."""
    cut = repeated_passages.remove_repeated_passages(docs).withColumn("kept", F.col("passages.kept_text"))
    return (cut.where("text is null or text = '' or kept <> ''")
            .withColumn("n_chars", F.when(F.size("passages.starts") > 0, F.length("kept").cast("bigint")).otherwise(F.col("n_chars")))
            .withColumn("text", F.when(F.size("passages.starts") > 0, F.col("kept")).otherwise(F.col("text")))
            .select(*docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return benchmark_overlap.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text as the column ``tokens``."""
    return bpe.encode_texts(docs, bpe.tokenizer_json())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is written and read again by the next."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

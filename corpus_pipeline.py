"""Clean a corpus for training: each stage filters or rewrites what the last one kept.

Stages write their result as Parquet under the shared folder and the next stage
reads it back, so a lost executor never repeats an earlier stage. Only the last
result stays there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import fresh_location
from tidemark.llm.decontamination import without_benchmark
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.piece_sampling import load_pieces, with_sampled_pieces
from tidemark.llm.repeated_passages import repeated_passages, without_passages
from tidemark.llm.toxicity import REJECT_AT, training_model
from tidemark.sinks.scratch import Scratch, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the limit."""
    model = training_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) < REJECT_AT)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each near-duplicate group, the one with the smallest id.

    Rows without an id, and those whose id also stands for another text, only
    stay when their group has no other row.
    """
    numbered = _numbered(spark, docs)
    groups = near_duplicates(numbered.select(F.col("number").alias("doc_id"), "text"))
    later = groups.where("doc_id > component_id").select(F.col("doc_id").alias("number"))
    # What is left under one number are repeats of one row.
    return numbered.join(later, "number", "left_anti").dropDuplicates(["number"]).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id holds."""
    return _counted(without_passages(docs, repeated_passages(docs)))


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a sampled segmentation into vocabulary pieces to every document."""
    return with_sampled_pieces(docs, load_pieces())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark),
    ("piece_sampling", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with Scratch(spark, "corpus") as scratch:
        for name, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        name, stage = STAGES[-1]
        return stored(stage(spark, docs, sf_dir), fresh_location(spark, f"corpus-{name}"))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add a ``number`` that rows share only if both id and text are equal.

    It is the id where that names one text. Other rows get a hash of id and
    text, above 2^62 so that usual ids come first.
    """
    text = F.xxhash64("text")
    reused = (
        docs.where("doc_id is not null").groupBy("doc_id")
        .agg(F.min(text).alias("least"), F.max(text).alias("most"))
        .where("least != most").select("doc_id", F.lit(True).alias("reused"))
    )
    reused = stored(reused, fresh_location(spark, "reused-ids"))
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    number = F.when(F.col("doc_id").isNull() | F.col("reused"), hashed).otherwise(F.col("doc_id").cast("long"))
    return docs.join(reused, "doc_id", "left").withColumn("number", number).drop("reused")


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the number of characters in line with the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)

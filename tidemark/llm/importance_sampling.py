"""Documents resampled to look like good ones, by hashed n-gram importance weights.

Two generative models count hashed words and word pairs: one over labelled good
texts, one over all texts. Their number of buckets grows with the square root of the
corpus, about as its vocabulary does, so the models stay small enough for every task.
The ratio of the two likelihoods is a document's importance. Adding Gumbel noise and
keeping the largest values draws documents without replacement, in proportion to
their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import fresh_location
from tidemark.llm.words import WordNumbers, runs_of, slices
from tidemark.sinks.scratch import stored

LEAST_BUCKETS = 10_000
# Text bytes up to which the models have the least number of buckets.
SMALL_CORPUS = 160 << 20
# Good rows used for the target model, those with the smallest hash of their id.
GOOD_ROWS = 20_000
# Buckets whose counts travel together.
PART = 1 << 16
SAMPLED_SHARE = 0.5
BINS = 4_096


def importance(docs: DataFrame, good: DataFrame, seed: int = 0) -> DataFrame:
    """Importance of every row of ``docs`` (``doc_id``, ``text``) given the ids of ``good`` ones.

    Returns doc_id, log_weight (0 for texts without words) and draw, the weight
    plus Gumbel noise that depends on doc_id and seed only (on the text where there
    is no doc_id). Without good texts every weight leans on smoothing alone.
    Both models have 10,000 buckets, times the square root of the corpus size over
    160 MB where ``docs`` hold more. The target model counts at most GOOD_ROWS labelled
    rows, the other one all texts.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    buckets = bucket_count(texts)
    chosen = good.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(GOOD_ROWS)
    target = _counts(texts.join(F.broadcast(chosen), "doc_id", "left_semi"), buckets)
    raw = _counts(texts, buckets)
    ratio = np.log((target + 1) / (target.sum() + buckets)) - np.log((raw + 1) / (raw.sum() + buckets))
    shared = spark.sparkContext.broadcast(ratio)

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = WordNumbers()
        for batch in batches:
            yield pd.Series([float(shared.value[_grams(text, numbers, buckets)].sum()) for text in batch], dtype=float)

    noise = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    )
    uniform = (F.pmod(noise, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return texts.select(
        "doc_id", F.pandas_udf(weigh, "double")("text").alias("log_weight"), (-F.log(-F.log(uniform))).alias("noise")
    ).select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("draw"))


def bucket_count(texts: DataFrame) -> int:
    """Buckets for a corpus, growing with the square root of its size from SMALL_CORPUS on."""
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return int(LEAST_BUCKETS * max(1.0, size / SMALL_CORPUS) ** 0.5)


def with_largest(rows: DataFrame, column: str, count: int) -> DataFrame:
    """Mark the ``count`` rows with the largest finite values in a column ``sampled``.

    Rows that tie with the last one are all marked. Histograms narrow the limit
    down, so only a fixed number of counts reaches the driver.
    """
    value = F.col(column)
    if count <= 0:
        return rows.withColumn("sampled", F.lit(False))
    low, high, total = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    above = 0
    while total > count and low < high:
        width = (high - low) / BINS
        bin_of = F.least(F.floor((value - low) / width), F.lit(BINS - 1))
        bins = (
            rows.where((value >= low) & (value <= high))
            .groupBy(bin_of.alias("bin"))
            .agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
            .collect()
        ) if width > 0 else []
        if not bins:
            break
        for found in sorted(bins, key=lambda row: -row.bin):
            if above + found.n >= count:
                break
            above += found.n
        low, high = found.low, found.high
        if above + found.n == count:
            break
    return rows.withColumn("sampled", F.coalesce(value >= F.lit(low), F.lit(False)))


def resampled_report(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every row of ``documents`` and whether it is in the drawn half."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    good = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1")
    drawn = stored(importance(docs, good), fresh_location(spark, "importance"))
    return with_largest(drawn, "draw", int(drawn.count() * SAMPLED_SHARE))


def _grams(text: str | None, numbers: WordNumbers, buckets: int) -> np.ndarray:
    """Buckets of the words and word pairs of a text."""
    words = numbers.of([] if text is None else text.encode().lower().split())
    return (np.concatenate([words, runs_of(words, 2)]) % np.uint64(buckets)).astype(np.int64)


def _counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts.

    Tasks send their counts as packed ranges. Those of some hundred tasks are added up
    first, so that no range of a large corpus has to fit into one task at once.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, total = WordNumbers(), np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for text in batch["text"]:
                np.add.at(total, _grams(text, numbers, buckets), 1)
        parts = [(start // PART, total[start : start + PART].tobytes()) for start in range(0, buckets, PART)]
        yield pd.DataFrame(parts, columns=["part", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in rows["counts"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [total.tobytes()]})

    found = texts.select("text").mapInPandas(count, "part int, counts binary")
    tasks = F.floor(F.spark_partition_id() / 256).alias("tasks")
    summed = found.select("*", tasks).groupBy("part", "tasks").applyInPandas(add, "part int, counts binary")
    rows = summed.groupBy("part").applyInPandas(add, "part int, counts binary").collect()
    total = np.zeros(buckets)
    for row in rows:
        counts = np.frombuffer(row.counts, np.int64)
        total[row.part * PART : row.part * PART + len(counts)] = counts
    return total

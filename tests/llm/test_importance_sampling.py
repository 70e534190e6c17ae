"""Importance weights prefer texts like the good ones; draws are exact in number."""

from __future__ import annotations

from collections import Counter
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.importance_sampling import (
    LEAST_BUCKETS,
    _grams,
    bucket_count,
    importance,
    resampled_report,
    with_largest,
)
from tidemark.llm.words import WordNumbers


def test_texts_like_the_good_ones_weigh_more(spark):
    texts = [(i, ("tea and cake " if i % 2 else "coal and iron ") * 5) for i in range(40)]
    texts += [(None, "tea"), (41, None), (42, ""), (1, texts[1][1])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in range(1, 20, 2)] + [(None,)], "doc_id long")
    rows = importance(docs, good).collect()
    assert len(rows) == len(texts)
    weight = {r.doc_id: r.log_weight for r in rows}
    assert min(weight[i] for i in range(1, 40, 2)) > max(weight[i] for i in range(0, 40, 2))
    assert weight[41] == weight[42] == 0
    assert importance(docs.limit(0), good).collect() == []


def test_weights_match_directly_counted_models(spark):
    # Invented texts.
    texts = {n: " ".join(f"w{(n * k) % 23}" for k in range(n)) for n in range(1, 40)}
    good = [n for n in texts if n % 3 == 0]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.log_weight for r in importance(docs, spark.createDataFrame([(n,) for n in good], "doc_id long")).collect()}

    numbers = WordNumbers()
    grams = {n: _grams(text, numbers, LEAST_BUCKETS).tolist() for n, text in texts.items()}
    assert all(len(found_grams) == 2 * n - 1 for n, found_grams in grams.items())
    target, raw = Counter(g for n in good for g in grams[n]), Counter(g for n in texts for g in grams[n])
    for n, weight in found.items():
        expected = sum(
            log((target[g] + 1) / (target.total() + LEAST_BUCKETS)) - log((raw[g] + 1) / (raw.total() + LEAST_BUCKETS))
            for g in grams[n]
        )
        assert weight == pytest.approx(expected)


def test_buckets_follow_the_size_of_the_corpus(spark):
    texts = lambda n: spark.range(n).select(F.repeat(F.lit("a"), 1 << 20).alias("text"))
    assert bucket_count(texts(0)) == bucket_count(texts(100)) == 10_000
    assert bucket_count(texts(640)) == 20_000


def test_marks_exactly_the_largest(spark):
    values = np.random.default_rng(0).normal(size=5000).tolist()
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "value double")
    for count in (0, 1, 7, 2500, 5000, 9000):
        found = [r.value for r in with_largest(df, "value", count).where("sampled").collect()]
        assert sorted(found) == sorted(sorted(values)[::-1][:count])
    ties = spark.createDataFrame([(1.0,)] * 5 + [(2.0,)], "value double")
    assert with_largest(ties, "value", 3).where("sampled").count() == 6


def test_half_of_the_sample_table(spark, sf001):
    rows = resampled_report(spark, sf001).collect()
    assert len(rows) == 1000 and sum(r.sampled for r in rows) == 500

"""Held-out accuracy of the toxicity scores, and rows without text or labels."""

from __future__ import annotations

import os
import zlib

import pytest
from tidemark.llm import toxicity as tx


# The insults and texts below are made up for the tests.
def rows_with(word, start, count, toxic):
    texts = [f"some {word} text number {i} {'more words ' * (i % 5)}" for i in range(count)]
    return [(start + i, text, toxic) for i, text in enumerate(texts)]


def test_odd_texts_and_copies(spark):
    rows = rows_with("blockhead", 0, 30, 1) + rows_with("pleasant", 100, 90, 0)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    model = tx.fit_toxicity(docs, labels)
    odd = [(1, None), (2, ""), (None, "You BLOCKHEAD!"), (3, "blockhead " * 50_000), (4, "a pleasant day"), (4, "a pleasant day")]
    odd = spark.createDataFrame(odd, "score long, text string")
    found = [r.chance for r in odd.select(model.score(odd.text).alias("chance")).collect()]
    assert [c >= tx.REJECT_AT for c in found] == [False, False, True, True, False, False]


@pytest.mark.parametrize("label, expected", [(None, 0.0), (0, 0.0), (1, 1.0)])
def test_labels_of_one_kind_or_none(spark, label, expected):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([] if label is None else [(1, label)], "doc_id long, toxic int")
    model = tx.fit_toxicity(docs, labels)
    assert docs.select(model.score(docs.text)).first()[0] == pytest.approx(expected, abs=1e-9)

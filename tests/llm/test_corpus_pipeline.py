"""The stages of the corpus pipeline, one after the other, on a sample."""

from __future__ import annotations

import corpus_pipeline as cp


def test_one_row_of_each_group_stays(spark):
    # Invented texts; ids are missing, repeated, or stand for two texts.
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, one), (1, one), (None, one), (None, one + " end"), (2, one), (2, two), (3, three), (3, three)]
    rows += [(None, four), (None, four), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, n int")
    out = cp.remove_near_duplicates(spark, docs, "")
    assert out.schema == docs.schema
    kept = sorted(((r.doc_id, r.text) for r in out.collect()), key=str)
    assert kept == sorted([(1, one), (2, two), (3, three), (None, four), (4, ""), (5, None)], key=str)


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    out = cp.run(spark, sf001)
    assert out.columns == [*docs.columns, "piece_ids"]
    rows = out.collect()
    assert 0.6 * len(before) < len(rows) < len(before)
    assert all(r.n_chars == len(r.text) for r in rows)
    unchanged = sum(before[r.doc_id] == r.text for r in rows)
    assert unchanged > 0.8 * len(rows)

"""Shards of equal size whose rows mostly stay when a shard is added."""

from __future__ import annotations

import zlib
from collections import Counter

from tidemark.llm.hash_ring import sharded, shards_report


def test_balance_slots_and_digests(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = shards_report(spark, sf001).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    assert all(r.size == len(texts[r.doc_id].encode()) + 1 for r in rows)
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows)
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, count in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count))


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(8000).selectExpr("id as doc_id", "'text' as text")
    old = {r.doc_id: r.shard for r in sharded(docs, 8).collect()}
    new = {r.doc_id: r.shard for r in sharded(docs, 9).collect()}
    moved = sum(old[i] != new[i] for i in old) / len(old)
    # One ninth has to move; placing rows afresh would move eight ninths.
    assert moved < 0.4


def test_odd_rows(spark):
    schema = "doc_id long, text string, slot string"
    assert sharded(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a", "x"), (None, None, "x"), (1, "é", "x"), (1, "é", "x"), (2, "", None)]
    found = sharded(spark.createDataFrame(rows, schema), 2).collect()
    assert sorted(r.size for r in found) == [1, 1, 2, 3, 3]
    assert sorted(Counter(r.shard for r in found).values()) == [2, 3]

"""Repeated passages against a direct scan of all windows."""

from __future__ import annotations

import hashlib
import random
import re

from tidemark.config import session_conf
from tidemark.llm.repeated_passages import (
    _hashed,
    _passages,
    kept_words,
    repeated_passages,
    repeated_passages_report,
    without_passages,
)
from tidemark.sinks.scratch import Scratch

SCHEMA = "doc_id long, text string, text_hash string"


def brute_force(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first, out = {}, {}
    for doc_id in sorted(words):
        mine = words[doc_id]
        removed = set()
        windows = [tuple(mine[i : i + 50]) for i in range(len(mine) - 49)]
        for i, window in enumerate(windows):
            if first.setdefault(window, doc_id) < doc_id:
                removed.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(mine) if i not in removed)
        out[doc_id] = (len(mine), len(removed), hashlib.sha256(kept.encode()).hexdigest())
    return out


def result(docs):
    rows = kept_words(docs, repeated_passages(docs)).collect()
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows}


def made_up_rows():
    """Invented texts with passages just under, at and over 50 words, and loops."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(5))
    fresh = lambda n: [word() for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 74, 130)]
    texts = [fresh(rng.randrange(30)) + p + fresh(rng.randrange(40)) for p in passages for _ in range(5)]
    texts += [passages[4][10:90] + fresh(3), passages[4][:60] + passages[3], passages[4][80:] + passages[4][:80]]
    texts += [["loop"] * 60, ["loop"] * 300, ["loop"] * 49, fresh(5) + ["loop"] * 80, passages[1] * 3]
    rng.shuffle(texts)
    texts = [rng.choice([" ", "\n", " \t "]).join(t) for t in texts]
    texts += ["", None, " ", texts[4], texts[4].upper()]
    return list(enumerate(texts, start=-2))


def test_same_words_as_a_direct_scan(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(3)
    assert result(docs) == brute_force(rows)


def test_whole_sample_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    assert result(docs) == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_cut_text_keeps_everything_else(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    rows = [(1, f"a\n{passage} b", "k"), (2, f"\tc  {passage}\n d ", None), (3, "  as  it is\n", "k"), (4, None, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    cut = without_passages(docs, repeated_passages(docs))
    assert cut.schema == docs.schema
    assert {r.doc_id: r.text for r in cut.collect()} == {1: rows[0][1], 2: "\tc  d ", 3: rows[2][1], 4: None}


def test_empty_table_missing_ids_and_repeated_rows(spark):
    assert result(spark.createDataFrame([], SCHEMA)) == {}
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(7, text, "")] * 2 + [(None, text, ""), (8, text, "")], SCHEMA)
    rows = kept_words(docs, repeated_passages(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (7, 0), (7, 0), (8, 60)]


def test_report_shuffles_stored_texts_no_more(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    before = {table.name for table in spark.catalog.listTables()}
    found = repeated_passages_report(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == brute_force(rows)
    assert {table.name for table in spark.catalog.listTables()} == before
    with Scratch(spark, "test") as scratch, session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        texts = scratch.store_by(spark.createDataFrame([(1, 2, "x")], "doc_id long, text_hash long, text string"), "texts", ["doc_id", "text_hash"], 3)
        hits = spark.createDataFrame([(1, 2, 3)], "doc_id long, text_hash long, hits int")
        joined = texts.join(hits, ["doc_id", "text_hash"])
        assert joined.count() == 1
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def shuffled_bytes(df):
    """Bytes that the shuffles of ``df`` write when it runs."""
    df.collect()
    waiting, total = [df._jdf.queryExecution().executedPlan()], 0
    while waiting:
        node = waiting.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            waiting.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            waiting.append(node.plan())
        if kind == "ShuffleExchangeExec":
            total += node.metrics().apply("dataSize").value()
        waiting += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_texts_without_repeats_are_not_shuffled(spark, tmp_path):
    # Made-up texts of which only the first and the last share a passage.
    rows = [(n, " ".join(f"w{n}x{i}" for i in range(400))) for n in range(300)]
    rows.append((300, rows[0][1][:900]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    size = sum(len(text) for _, text in rows)
    with Scratch(spark, "test") as scratch, session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        passages = _passages(_hashed(docs), scratch)
        assert shuffled_bytes(passages) < size / 10
        passages = scratch.store(passages, "passages")
        assert [r.doc_id for r in passages.collect()] == [300]
        cut = without_passages(docs, passages)
        assert shuffled_bytes(cut) < size / 10
        assert {r.doc_id: r.text for r in cut.collect()}.keys() == dict(rows).keys()

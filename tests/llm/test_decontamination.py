"""Benchmark phrases in documents against a direct scan."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tidemark.llm import decontamination as dc
from tidemark.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, benchmark):
    owners = {}
    for item_id, text in benchmark:
        mine = words(text)
        width = min(13, len(mine))
        for i in range(len(mine) - width + 1 if mine else 0):
            owners.setdefault(tuple(mine[i : i + width]), set()).add(str(item_id))
    out = {}
    for doc_id, text in docs:
        mine, hit, items = words(text), set(), set()
        for width in {len(p) for p in owners}:
            for i in range(len(mine) - width + 1):
                found = owners.get(tuple(mine[i : i + width]))
                if found:
                    hit.update(range(i, i + width))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        flagged = bool(hit) and 20 * len(hit) >= len(mine)
        out[doc_id] = (len(mine), len(hit), len(items), digest, flagged)
    return out


def write(spark, folder, docs, benchmark):
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def result(spark, root):
    return {r[0]: tuple(r[1:]) for r in dc.contamination_report(spark, root).collect()}


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 4, 400)
    index = FMIndex(text)
    phrases = np.array([[a, b, c] for a in range(1, 5) for b in range(1, 5) for c in range(1, 5)])
    found, places = index.find(phrases)
    expected = {
        (n, i) for n, p in enumerate(phrases) for i in range(398) if (text[i : i + 3] == p).all()
    }
    assert set(zip(found.tolist(), places.tolist())) == expected
    assert len(found) == len(expected)


@pytest.mark.parametrize("block_bytes", [4 << 20, 400])
def test_same_hits_as_a_direct_scan(spark, tmp_path, monkeypatch, block_bytes):
    # Invented texts; the small block size searches the benchmark in several passes.
    monkeypatch.setattr(dc, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    word = lambda: rng.choice(["A1", "été", "c", "Dd", "e", "f-g", "H2O"])
    fresh = lambda n: " ".join(word() for _ in range(n))
    tests = [fresh(n) for n in (12, 13, 14, 40, 60, 3)] + ["", None, "!!"]
    tests += [tests[3]]
    docs = [fresh(rng.randrange(200)) + ", " + (rng.choice(tests) or "") + "." + fresh(30) for _ in range(60)]
    docs += ["", None, tests[3], "; ".join(t for t in tests if t), fresh(5000)]
    docs, tests = list(enumerate(docs)), list(enumerate(tests, start=8))
    assert result(spark, write(spark, tmp_path / "t", docs, tests)) == brute_force(docs, tests)


def test_repeated_items_do_not_fill_a_block(spark, monkeypatch):
    # Invented benchmark in which one item makes up a third of the rows.
    monkeypatch.setattr(dc, "BLOCK_BYTES", 2000)
    sizes, build = [], dc._Phrases.__init__

    def measured(self, rows):
        sizes.append(sum(len(text) for _, text in rows))
        build(self, rows)

    monkeypatch.setattr(dc._Phrases, "__init__", measured)
    phrase = lambda n: " ".join(f"w{n}x{i}" for i in range(13))
    tests = [(n, phrase(n)) for n in range(100)] + [(7, phrase(7))] * 50
    docs = spark.createDataFrame([(1, phrase(7)), (2, phrase(100))], "doc_id long, text string")
    rows = dc.benchmark_overlap(docs, spark.createDataFrame(tests, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_hit, r.items) for r in rows} == {1: (13, ["7"]), 2: (0, [])}
    assert sum(sizes) == sum(len(phrase(n)) for n in range(100))


def test_whole_sample_table(spark, sf001):
    read = lambda name, key: [
        tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(key, "text").collect()
    ]
    expected = brute_force(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert any(row[4] for row in expected.values())
    assert result(spark, sf001) == expected


def test_empty_tables_and_clean_documents_stay(spark, tmp_path):
    phrase = " ".join(f"w{i}" for i in range(13))
    root = write(spark, tmp_path / "a", [(1, phrase), (1, phrase)], [])
    assert result(spark, root)[1][:3] == (13, 0, 0)
    assert result(spark, write(spark, tmp_path / "b", [], [(1, phrase)])) == {}
    docs = spark.createDataFrame(
        [(1, phrase, 5), (2, "Clean  text\n", None), (None, None, 3), (3, phrase + " x" * 300, 1)],
        "doc_id long, text string, items long",
    )
    tests = spark.createDataFrame([(None, phrase)], "item_id long, text string")
    kept = dc.without_benchmark(docs, tests)
    assert kept.schema == docs.schema
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in docs.collect()[1:]}

"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tidemark.llm import near_duplicates as nd
from tidemark.sinks.scratch import Scratch

SCHEMA = "doc_id long, text string, source string"


def brute_force(rows):
    """doc_id -> (set size, smallest id reachable) by comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        width = min(5, len(words)) or 5
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[:n]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small < 75 * large or find(a) == find(b):
                continue
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                one, two = find(a), find(b)
                parent[max(one, two)] = min(one, two)
    return {i: (len(sets[i]), find(i)) for i in sets}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(df).collect()}


def made_up_corpus(seed):
    """Invented texts: copies with edits, chains of small edits, shared passages."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(4))
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 12, 40, 120]))]
        current = base
        for _ in range(rng.choice([1, 4, 12])):
            # Each text edits the one before, so the ends of a chain differ widely.
            current = list(current)
            for _ in range(rng.choice([0, 1, 2])):
                current[rng.randrange(len(current))] = word()
            texts.append(current)
    for size in (2, 8, 10, 12, 60):
        texts += [passage + [word() for _ in range(size)] for _ in range(6)]
    texts = [" ".join(t) for t in texts]
    texts += ["", " \t\n", "one", "ONE", "one two", "one  two\n", None, texts[3].upper(), "é É", "É é"]
    rng.shuffle(texts)
    return list(enumerate(texts, start=7))


@pytest.mark.parametrize("frequent", [16, 3])
def test_same_groups_as_all_pairs(spark, monkeypatch, frequent):
    # With a low limit the shared passage is frequent and indexed in pairs.
    monkeypatch.setattr(nd, "FREQUENT_CENTRES", frequent)
    rows = made_up_corpus(frequent)
    df = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA).repartition(3)
    assert result(df) == brute_force(rows)


def test_whole_sample_table(spark, sf001):
    df = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    assert result(df) == brute_force(rows)


def test_empty_table_missing_ids_and_repeated_rows(spark):
    assert result(spark.createDataFrame([], SCHEMA)) == {}
    rows = [(5, "a b c d e f", "x"), (5, "a b c d e f", "x"), (None, "a b c d e f", "x"), (9, "A b c d e f", None)]
    found = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 2, 5), (5, 2, 5), (None, 2, None), (9, 2, 5)], key=str
    )


def test_only_documents_that_may_link_outside_their_group_are_indexed(spark):
    # Invented texts: group 1 has thirty copies with one word changed, group 50 shares half a text with it.
    base = [f"w{i}" for i in range(100)]
    texts = {n: " ".join([*base[:n], f"x{n}", *base[n + 1 :]]) for n in range(1, 31)}
    texts |= {n: " ".join([*base[:50], *(f"y{i}" for i in range(50)), f"z{n}"]) for n in (50, 51)}
    # This one was not recognised as a copy of group 1 yet.
    texts[60] = " ".join([*base, "end"])
    items = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    group = lambda n: 1 if n <= 30 else min(n, 50) if n < 60 else n
    stars = lambda ids: spark.createDataFrame([(n, group(n)) for n in ids], "doc_id long, group long")
    with Scratch(spark, "test") as scratch:
        settled = [n for n in texts if n != 60]
        assert nd._indexed(items.where("doc_id != 60"), stars(settled), scratch).count() == 0
        indexed = {r.doc_id for r in nd._indexed(items, stars(texts), scratch).collect()}
    assert indexed == {*range(1, 31), 60}


def test_parities_never_bound_too_low():
    import numpy as np

    rng = np.random.default_rng(3)
    for _ in range(200):
        pool = rng.integers(0, 1 << 63, rng.integers(1, 900)).astype(np.uint64)
        one, two = (np.unique(rng.choice(pool, rng.integers(1, len(pool) + 1))) for _ in range(2))
        bound = nd.most_shared(len(one), nd.parities(one), len(two), nd.parities(two))
        assert bound >= len(np.intersect1d(one, two))


def test_key_pairs_cover_frequent_shingles():
    import numpy as np

    shingles = np.arange(10, 20, dtype=np.uint64)
    keys, pairs, frequent = nd._keys_of(shingles, np.empty(0, np.uint64))
    assert (len(keys), len(pairs), frequent) == (3, 0, 0)
    keys, pairs, frequent = nd._keys_of(shingles, shingles)
    assert (len(keys), len(pairs), frequent) == (0, 6, 10)


def test_groups_travel_with_their_shingles():
    import numpy as np

    rng = np.random.default_rng(5)
    shingles = rng.integers(0, 1 << 63, 500).astype(np.uint64)
    groups = rng.integers(-(1 << 62), 1 << 62, 500)
    found = {}
    for _, codes, steps in nd._with_groups(shingles, np.arange(500), groups, 7):
        third = len(codes) // 3
        _, _, places = nd.packed.unpack([(codes[:third], steps)])
        found |= dict(zip(places.tolist(), nd._joined(codes[third:]).tolist()))
    assert [found[place] for place in range(500)] == groups.tolist()

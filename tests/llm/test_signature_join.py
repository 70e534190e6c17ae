"""Near-duplicate groups by MinHash signatures, against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm import signature_join
from tidemark.llm.signature_join import signature_groups

SCHEMA = "doc_id long, text string, n_shingles string"


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def expected(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text, _ in rows]
    labels = [doc_id for doc_id, _, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, one in enumerate(sets):
            for j, two in enumerate(sets):
                linked = one and 100 * len(one & two) >= 80 * len(one | two)
                if linked and None not in (labels[i], labels[j]) and labels[i] < labels[j]:
                    labels[j], changed = labels[i], True
    return sorted(
        (str(row[0]), len(one), label, None if row[0] is None else label == row[0])
        for row, one, label in zip(rows, sets, labels)
    )


def collected(groups) -> list[tuple]:
    return sorted((str(r.doc_id), r.n_shingles, r.component_id, r.kept) for r in groups.collect())


def edited(text: str, chance: random.Random, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[chance.randrange(len(words))] = f"new{chance.randrange(10**6)}"
    return " ".join(words)


def made_up_rows() -> list[tuple]:
    chance = random.Random(5)
    rows = []
    for _ in range(12):
        text = " ".join(f"w{chance.randrange(3000)}" for _ in range(chance.choice([40, 90, 300])))
        rows += [edited(text, chance, chance.randrange(8)) for _ in range(chance.choice([1, 2, 12]))]
    # A group larger than a short posting list, with members at every distance.
    text = " ".join(f"v{n}" for n in range(120))
    rows += [edited(text, chance, chance.randrange(9)) for _ in range(150)]
    rows += [None, "", "  \n", "one two", "One  TWO", "two one", "word " * 5000, rows[0], rows[0].upper()]
    ids = chance.sample(range(10_000), len(rows))
    return [(doc_id, text, "x") for doc_id, text in zip(ids, rows)]


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    assert collected(signature_groups(spark.createDataFrame(rows, SCHEMA))) == expected(rows)
    # The same with clusters that must be dealt into several blocks.
    monkeypatch.setattr(signature_join, "BLOCK_BYTES", 100_000)
    assert collected(signature_groups(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{n}" for n in range(50))
    rows = [(7, text, ""), (7, text, ""), (7, "another text that has six words", ""), (3, text + " end", ""), (None, text, "")]
    found = collected(signature_groups(spark.createDataFrame(rows, SCHEMA)))
    assert found == [
        ("3", 48, 3, True),
        ("7", 3, 7, True),
        ("7", 47, 3, False),
        ("7", 47, 3, False),
        ("None", 47, None, None),
    ]
    assert signature_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(signature_join, "TABLE_CELLS", 7)
    chance = np.random.default_rng(1)
    sets = [np.unique(chance.integers(0, 30, chance.integers(1, 40)).astype(np.uint64)) for _ in range(20)]
    found = signature_join.links_between(sets)
    for i, one in enumerate(sets):
        for j, two in enumerate(sets):
            shared = len(np.intersect1d(one, two))
            assert found[i, j] == (100 * shared >= 80 * (len(one) + len(two) - shared))

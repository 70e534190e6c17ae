"""Sampled segmentations: exact round trips, path probabilities, reproducibility."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from math import exp

import numpy as np
import pandas as pd
import pytest

from tidemark.llm import piece_sampling as ps
from tidemark.llm.words import slices


@pytest.fixture(scope="module")
def pieces():
    return ps.load_pieces()


def test_whole_sample_decodes_exactly(spark, sf001):
    rows = ps.sampled_pieces_report(spark, sf001).select("lossless", "n_pieces").collect()
    assert len(rows) == 1000
    assert all(r.lossless and r.n_pieces > 0 for r in rows)


# Invented texts with characters outside the vocabulary and odd white space.
ODD = ["", " ", "  a  b ", "\n\n x\n", "▁a ▁", "\x00\t\r\n", "🙂🙂 naïve 漢字 ꙮ", "x" * 3000, " " * 999, "a▁b", None]


def test_odd_texts_and_any_partitioning(spark, pieces):
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(ODD)] + [(None, "a b", "k")] * 2, "doc_id long, text string, piece_ids string")
    one = ps.with_sampled_pieces(docs.coalesce(1), pieces).collect()
    many = ps.with_sampled_pieces(docs.repartition(7), pieces).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, many))
    for row in one:
        assert row.text == (None if row.piece_ids is None else pieces.decode(np.array(row.piece_ids, int)))
    assert ps.with_sampled_pieces(docs.limit(0), pieces).collect() == []


def test_paths_are_drawn_by_weight(pieces):
    def paths(text):
        if not text:
            yield (), 0.0
        for end in range(1, len(text) + 1):
            if text[:end] in pieces.weights:
                number, weight = pieces.weights[text[:end]]
                for rest, total in paths(text[end:]):
                    yield (number, *rest), weight + total

    expected = {path: exp(weight) for path, weight in paths(" those")}
    total = sum(expected.values())
    draws = 200_000
    sampler = ps._Sampler(pieces, seed=4)
    found = Counter(
        tuple(ids.tolist()) for ids in sampler.segment(pd.Series(range(draws)), pd.Series(["those"] * draws))
    )
    assert set(found) <= set(expected)
    for path, weight in expected.items():
        share = weight / total
        assert abs(found[path] / draws - share) < 5 * (share / draws) ** 0.5 + 1e-4


def test_memory_stays_small_for_texts_of_many_different_words(pieces):
    # Words made up for the test.
    letters = np.random.default_rng(0).choice(list("abcdefghij "), size=(256, 4096))
    docs = pd.DataFrame({"doc_id": range(256), "text": ["".join(row) for row in letters]})
    sampler = ps._Sampler(pieces, 0)
    tracemalloc.start()
    for batch in slices(iter([docs]), most=ps.SLICE_BYTES):
        sampler.segment(batch["doc_id"], batch["text"])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 150e6


def test_known_words_are_not_laid_out_again(pieces, monkeypatch):
    laid_out = []
    edges = ps._Sampler._edges

    def counted(self, codes, after):
        laid_out.append(len(codes))
        return edges(self, codes, after)

    monkeypatch.setattr(ps._Sampler, "_edges", counted)
    keys, texts = pd.Series([1, 2]), pd.Series(["the same words", "words the same"])
    sampler = ps._Sampler(pieces, 0)
    first = sampler.segment(keys, texts)
    again = sampler.segment(keys, texts)
    assert laid_out == [len(" the same words")]
    # A lattice that is full starts anew and gives the same pieces.
    monkeypatch.setattr(ps, "REMEMBERED_POSITIONS", 0)
    anew = sampler.segment(keys, texts)
    assert len(laid_out) == 2
    for one, two, three in zip(first, again, anew):
        assert one.tolist() == two.tolist() == three.tolist()

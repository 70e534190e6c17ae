"""Alignment of two tokenizers, against one that walks through every text. All texts are made up."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import token_alignment as ta

TEXTS = [
    "The ferry leaves at 10:45, doesn't it?\n\n  Überfahrt 4€ – naïve 渡し船 🚢🚢",
    "The ferry, the ferry and the    ferry.",
    "unbelievablyinterconnectedcompoundwordswithoutanyspace" * 3,
    "<|endoftext|> and <s> are plain text </s>",
    "=" * 500 + " " * 300 + "\t\t\r\n",
    "  leading and trailing  ",
    "a ▁ is changed by one of them",
    "x",
    "",
    None,
    "The ferry, the ferry and the    ferry.",
]


def walked(byte_bpe: str, pieces: str) -> list[tuple]:
    one, two = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=pieces)
    one.encode_special_tokens = True
    sizes_a, sizes_b = (tokens.lengths for tokens in (ta._byte_tokens(byte_bpe), ta._piece_tokens(pieces)))
    documents, found = Counter(), []
    for text in TEXTS:
        ids_a = one.encode(" " + text, add_special_tokens=False).ids if text and "▁" not in text else []
        ids_b = two.encode(text) if ids_a else []
        ends_a = [sum(sizes_a[i] for i in ids_a[: n + 1]) for n in range(len(ids_a))]
        ends_b = [sum(sizes_b[i] for i in ids_b[: n + 1]) for n in range(len(ids_b))]
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(
                [[i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))]
            )
            start = end
        links = Counter((a, b) for group_a, group_b in groups for a in group_a for b in group_b)
        documents.update(links.keys())
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found.append((len(ids_a), len(ids_b), len(groups), links, sha256(written.encode()).hexdigest() if ids_a else ""))
    highest = Counter()
    for (a, _), count in documents.items():
        highest[a] = max(highest[a], count)
    return [
        (n, a, b, groups, links.total(), sum(t for p, t in links.items() if documents[p] == highest[p[0]]),
         sum(t * documents[p] for p, t in links.items()), digest)
        for n, (a, b, groups, links, digest) in enumerate(found)
    ]


def test_alignment_matches_a_walk_through_each_text(spark, monkeypatch):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(n, text, "x") for n, text in enumerate(TEXTS)], "doc_id long, text string, place string")
    expected = walked(*paths)
    assert sorted(map(tuple, ta.token_alignment(docs, *paths).collect())) == expected
    # The same when windows are forgotten after every text.
    monkeypatch.setattr(ta, "SLICE_BYTES", 1)
    monkeypatch.setattr(ta, "REMEMBERED_WINDOWS", 0)
    assert sorted(map(tuple, ta.token_alignment(docs, *paths).collect())) == expected


def test_rows_without_id_and_no_rows(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(None, "one"), (5, "one"), (5, "two")], "doc_id long, text string")
    found = ta.token_alignment(docs, *paths).collect()
    assert sorted((str(r.doc_id), r.n_links, r.count_sum) for r in found) == [("5", 1, 1), ("5", 1, 2), ("None", 1, 2)]
    assert ta.token_alignment(docs.limit(0), *paths).count() == 0

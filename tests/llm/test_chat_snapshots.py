"""Collapse of logged chat snapshots; all turns here are made up for the tests."""

from __future__ import annotations

from tidemark.llm import chat_snapshots as cs

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def turns_of(conversations):
    return [
        (conv_id, turn, "user" if turn % 2 == 0 else "assistant", text, "x")
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]


def kept(spark, rows):
    return {r.conv_id: (r.n_turns, r.copies) for r in cs.maximal_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_only_the_longest_of_each_conversation_stays(spark, monkeypatch):
    monkeypatch.setattr(cs, "PART_TURNS", 2)
    long = ["hi", "hello", "how?", "so", "thanks"]
    chats = {9: long, 1: long[:1], 2: long[:3], 3: long[:4], 4: ["hi", "hello", "why?"], 5: long, 6: ["hey"], 7: long[1:]}
    rows = turns_of(chats)
    assert kept(spark, rows + rows[:4]) == {5: (5, 2), 4: (3, 1), 6: (1, 1), 7: (4, 1)}


def test_missing_values_and_empty_table(spark):
    rows = [(1, 0, None, "a", ""), (2, 0, "a", None, ""), (None, 0, "user", "a", ""), (3, None, "user", None, ""), (3, 1, "user", "b", "")]
    assert kept(spark, rows) == {1: (1, 1), 2: (1, 1), 3: (2, 1)}
    assert kept(spark, []) == {}


def test_transcript_parts_join_in_order(spark, monkeypatch):
    monkeypatch.setattr(cs, "PART_TURNS", 3)
    rows = turns_of({1: ["a", "b<|im_end|>", "c", "d"]})
    df = spark.createDataFrame(rows + rows[:1], SCHEMA)
    parts = sorted(cs.rendered(df, cs.maximal_conversations(df)).collect(), key=lambda r: r.part)
    assert "".join(r.text for r in parts) == (
        "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<| im_end |><|im_end|>\n"
        "<|im_start|>user\nc<|im_end|>\n<|im_start|>assistant\nd<|im_end|>\n"
    )
    assert len(parts) == 2


def test_sample_against_a_direct_comparison(spark, sf001):
    df = spark.read.parquet(f"{sf001}/conversations.parquet")
    chats: dict = {}
    for r in df.distinct().collect():
        chats.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    chats = {i: tuple(sorted(t)) for i, t in chats.items()}
    beginnings = {t[:n] for t in chats.values() for n in range(1, len(t))}
    expected: dict = {}
    for i, t in chats.items():
        if t not in beginnings:
            expected[t] = min(i, expected.get(t, i))
    found = {r.conv_id for r in cs.maximal_conversations(df).collect()}
    assert found == set(expected.values())

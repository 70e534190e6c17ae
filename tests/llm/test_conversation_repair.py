"""Repair of conversations. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import itertools

from tidemark.llm.conversation_repair import START, arcs, audits, repair, repaired


def cheapest(shape: str) -> tuple[int, str]:
    """Cost and first edits in alphabetical order, by trying the cheapest paths first."""
    paths, done = [(0, "", (0, START))], set()
    while True:
        cost, audit, node = heapq.heappop(paths)
        if node[0] > len(shape):
            return cost, audit
        if node not in done:
            done.add(node)
            for edit, more, after in arcs(shape, node):
                heapq.heappush(paths, (cost + more, audit + edit, after))


def test_every_short_conversation_gets_its_cheapest_repair():
    for length in range(5):
        for marks in itertools.product("suaxUA-", repeat=length):
            shape = "".join(marks)
            assert repair(shape)[:2] == cheapest(shape), shape


def test_work_grows_with_the_length():
    cost, audit, turns = repair("ua" * 20_000)
    assert (cost, set(audit), len(turns)) == (0, {"K"}, 40_000)


def test_faults_edits_and_repaired_turns(spark):
    rows = [
        # conv_id, turn, role, text
        (1, 2, "user", "How much is the ferry?"),
        (1, 1, "system", "Be brief."),
        (1, 3, "assistant", "Four euros."),
        (1, 3, "assistant", "Four euros."),
        (1, 6, "user", " \t"),
        (2, None, None, "Who said this?"),
        (2, 1, "assistant", "Nobody knows."),
        (2, 2, "user", "And when does"),
        (3, None, "user", None),
        (None, 1, "user", "Alone."),
    ]
    found = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = found.selectExpr("*", "'extra' as place")
    audited = audits(found)
    counts = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audited.collect()}
    assert counts == {
        1: (2, 1, 1, 0, 1, 4, "KKKDD"),
        2: (0, 0, 0, 1, 1, 3, "RKD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    turns = sorted((r.conv_id, r.place, r.role, r.text) for r in repaired(found, audited).collect())
    assert turns == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "How much is the ferry?"),
        (1, 2, "assistant", "Four euros."),
        (2, 0, "user", "Who said this?"),
        (2, 1, "assistant", "Nobody knows."),
    ]
    assert audits(found.limit(0)).count() == 0

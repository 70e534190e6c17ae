"""Bucketed ordered operators against direct per-group computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.operators.ordered import gap_sessions, next_in_order

GAP = 30 * 60 * 1_000_000
HOUR = 3_600_000_000


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    out = []
    for visitor in ["hot", "a", "b"]:
        t = 1_770_000_000_000_000
        for _ in range(n if visitor == "hot" else n // 10):
            t += rng.choice([1, 60_000_000, 25 * 60_000_000, 31 * 60_000_000, 3 * HOUR, 0])
            out.append((visitor, t, rng.choice(["/x", "/y", None, "/z"])))
    return out


def _direct_sessions(rows):
    starts = {}
    by_visitor = {}
    for v, t, _ in rows:
        by_visitor.setdefault(v, []).append(t)
    for v, ts in by_visitor.items():
        ts.sort()
        start, prev = None, None
        for t in ts:
            if prev is None or t - prev > GAP:
                start = t
            starts.setdefault((v, start), 0)
            starts[(v, start)] += 1
            prev = t
    return starts


def test_gap_sessions_match_direct(spark):
    for seed in range(3):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, "v string, ts long, page string")
        got = {
            (r["v"], r["session_start"]): r["n"]
            for r in gap_sessions(df, "v", "ts", GAP).groupBy("v", "session_start").agg(F.count("*").alias("n")).collect()
        }
        assert got == _direct_sessions(rows)


def nulls_last(row: tuple) -> tuple:
    return tuple((e is None, e or "") for e in row)


def test_next_in_order_matches_direct(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "v string, ts long, page string")
    order = [F.col("ts").asc(), F.col("page").asc_nulls_first()]
    struct = F.struct("ts", F.col("page").isNotNull().alias("p"), "page")
    got = sorted(
        ((r["v"], r["page"], r["next_value"])
         for r in next_in_order(df, ["v"], order, struct, "page", ts="ts").where("has_next").collect()),
        key=nulls_last,
    )
    want = []
    by_visitor = {}
    for v, t, p in rows:
        by_visitor.setdefault(v, []).append((t, p is not None, p or ""))
    for v, items in by_visitor.items():
        items.sort()
        pages = [p if present else None for _, present, p in items]
        want += [(v, a, b) for a, b in zip(pages, pages[1:])]
    assert got == sorted(want, key=nulls_last)

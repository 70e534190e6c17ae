"""Erasure of people who withdrew consent. Hand-built rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.compare import normalized
from tests.rows import event, write_exports
from tidemark.operators.erased import erased_ids
from tidemark.operators.sessions import session_facts
from tidemark.plans import refresh as R
from tidemark.plans.audience import lifetime_value
from tidemark.plans.erasure import erase_withdrawn, mart_without_withdrawn
from tidemark.plans.tables import open_table
from tidemark.sources.exports import read_exports

D = dt.date(2026, 3, 31)


def people_to_erase(rows: list[dict]) -> set[tuple[str, str]]:
    """Ids of everyone who withdrew, by walking from visitor to login and back."""
    granted, denied = {}, {}
    for row in rows:
        for times, value in ((granted, "Granted"), (denied, "Denied")):
            if (row["privacy_info"] or {}).get("analytics_storage") == value:
                visitor = row["user_pseudo_id"]
                times[visitor] = max(times.get(visitor, 0), row["event_timestamp"])
    gone = {("v", v) for v in granted if v is not None and denied.get(v, 0) > granted[v]}
    while True:
        more = set(gone)
        for row in rows:
            ids = {("v", row["user_pseudo_id"]), ("l", row["user_id"])}
            if None not in (row["user_pseudo_id"], row["user_id"]) and ids & gone:
                more |= ids
        if more == gone:
            return gone
        gone = more


def without_people(rows: list[dict]) -> list[dict]:
    gone = people_to_erase(rows)
    return [row for row in rows if not {("v", row["user_pseudo_id"]), ("l", row["user_id"])} & gone]


def built(spark, root):
    mart, sessions, values = (open_table(spark, kind) for kind in ("mart", "sessions", "lifetime_value"))
    R.rebuild_mart(spark, root, mart, D)
    sessions.overwrite(session_facts(mart.read()))
    values.overwrite(lifetime_value(mart.read()))
    return mart, sessions, values


def test_all_tables_equal_those_of_the_other_people(spark):
    rows = [
        event("20260301", 1, visitor="a", user_id="x"),
        event("20260302", 2, visitor="a", consent="Denied"),
        event("20260303", 3, visitor="b", user_id="x"),
        event("20260304", 4, "purchase", visitor="b", user_id="y"),
        event("20260305", 5, visitor="c", user_id="y", consent="Denied"),
        # The key of this row passes to the later one, which was filed under another date.
        event("20260306", 6, visitor=None, user_id="y", loaded=dt.datetime(2026, 3, 9)),
        event("20260307", 6, visitor=None, user_id="z", loaded=dt.datetime(2026, 3, 8)),
        # Denied before it was granted, never granted, or at the same moment.
        event("20260308", 7, visitor="d", consent="Denied"),
        event("20260308", 8, visitor="d", user_id="a"),
        event("20260308", 9, visitor="e", consent="Denied"),
        event("20260309", 10, visitor="f"),
        event("20260309", 10, "purchase", visitor="f", consent="Denied"),
        event("20260310", 11, visitor=None, consent="Denied"),
    ]
    for row in rows:
        row["ecommerce"] = {"transaction_id": "t", "purchase_revenue": 2.0, "total_item_quantity": 1}
    root = write_exports(spark, rows, [])
    tables = built(spark, root)
    report = erase_withdrawn(spark, root, *tables)
    assert report.visitors == 3
    assert [day.day for day in report.mart] == [1, 2, 3, 4, 5, 6, 7] and [day.day for day in report.values] == [4]
    expected = built(spark, write_exports(spark, without_people(rows), []))
    for table, other in zip(tables, expected):
        assert normalized(table.read().collect()) == normalized(other.read().collect())

    # A complete run repeated writes nothing, and no later refresh brings anyone back.
    ids = erased_ids(tables[0]).inputFiles()
    again = erase_withdrawn(spark, root, *tables)
    assert (again.visitors, again.mart, again.sessions, again.values) == (3, [], [], [])
    assert erased_ids(tables[0]).inputFiles() == ids
    R.refresh_mart(spark, root, tables[0], D, 30)
    assert normalized(tables[0].read().collect()) == normalized(expected[0].read().collect())
    R.rebuild_mart(spark, root, tables[0], D)
    assert normalized(tables[0].read().collect()) == normalized(expected[0].read().collect())


def test_sample_exports(spark, sf0001):
    daily, intraday = ([row.asDict(recursive=True) for row in rows.collect()] for rows in read_exports(spark, sf0001))
    gone = people_to_erase(daily + intraday)
    left = [[r for r in rows if not {("v", r["user_pseudo_id"]), ("l", r["user_id"])} & gone] for rows in (daily, intraday)]
    expected, _, _ = built(spark, write_exports(spark, *left))
    assert gone
    assert normalized(mart_without_withdrawn(spark, sf0001).collect()) == normalized(expected.read().collect())

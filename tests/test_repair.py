"""Repair of late dates, and refreshes that set ambiguous rows aside. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import normalized
from tests.rows import event, write_exports
from tidemark.plans import refresh as R
from tidemark.plans.quarantine import refresh_with_quarantine
from tidemark.plans.repair import Snapshot, repair_late_dates, repaired_mart
from tidemark.plans.tables import open_table

D = dt.date(2026, 3, 31)
BEFORE = Snapshot(dt.date(2026, 3, 24), dt.datetime(2026, 3, 24, 8))
EARLY, LATE = dt.datetime(2026, 3, 22), dt.datetime(2026, 3, 28)


def built(spark, root, as_of=D, seen_by=None):
    table = open_table(spark, "mart")
    R.rebuild_mart(spark, root, table, as_of, seen_by)
    return table


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_repaired_mart_equals_a_full_rebuild(spark, scale, request):
    root = request.getfixturevalue(scale)
    mart = built(spark, root, BEFORE.as_of, BEFORE.seen_by)
    report = repair_late_dates(spark, root, mart, D, since=BEFORE)
    assert normalized(mart.read().collect()) == normalized(built(spark, root).read().collect())
    assert report.dates_written and len(report.dates_written) < len(mart.partitions())
    again = repair_late_dates(spark, root, mart, D)
    assert (again.dates_written, again.dates_cleared) == ([], [])


def test_only_dates_that_new_rows_change_are_written(spark):
    daily = [
        event("20260301", 10, page="old"),
        event("20260302", 20, page="old"),
        event("20260303", 30, page="old"),
        event("20260304", 40, page="old"),
        event("20260305", None, visitor=None),
    ]
    for row in daily:
        row["loaded_at"] = EARLY
    new = [
        # Wins a key that is stored under another date: both dates change.
        event("20260306", 20, page="new", loaded=LATE),
        # Loses against the daily row, so nothing changes.
        event("20260303", 30, page="intraday", loaded=LATE),
        # A new key without a time.
        event("20260304", None, visitor=None, bundle=2, loaded=LATE),
    ]
    root = write_exports(spark, [*daily, new[0], new[2]], [new[1]])
    mart = built(spark, root, BEFORE.as_of, BEFORE.seen_by)
    report = repair_late_dates(spark, root, mart, D, since=BEFORE)
    assert report.dates_written == [dt.date(2026, 3, 4), dt.date(2026, 3, 6)]
    assert report.dates_cleared == [dt.date(2026, 3, 2)]
    assert normalized(mart.read().collect()) == normalized(built(spark, root).read().collect())


def test_a_mart_without_a_note_is_not_guessed_at(spark, odd):
    with pytest.raises(ValueError, match="no note"):
        repair_late_dates(spark, odd, open_table(spark, "mart"), D)
    assert repaired_mart(spark, odd).count() > 0


def param(key: str, text: str | None = None, number: int | None = None) -> dict:
    return {"key": key, "value": {"string_value": text, "int_value": number, "double_value": None}}


def test_ambiguous_rows_are_set_aside_and_replaced(spark):
    twice = [param("page_location", "/a"), param("page_location", "/a")]
    daily = [
        event("20260331", 1, params=twice),
        event("20260331", 1, params=twice),
        event("20260330", 2, params=[param("ga_session_id", number=1), param("ga_session_id", "1")]),
        # Repeats a key that the mart doesn't read, and another in different letters.
        event("20260331", 3, params=[param("value"), param("value"), param("page_title"), param("Page_Title")]),
        event("20260320", 4, params=twice),
        event("20260331", 5, params=None, session_id=None),
    ]
    intraday = [event("20260331", 1, page="/b")]
    root = write_exports(spark, daily, intraday)
    mart, aside = open_table(spark, "mart"), open_table(spark, "quarantine")
    with pytest.raises(R.RepeatedParameters):
        refresh_with_quarantine(spark, root, mart, aside, D, strict=True)
    assert mart.read().count() == aside.read().count() == 0
    for _ in range(2):
        report = refresh_with_quarantine(spark, root, mart, aside, D)
        assert report.rows_set_aside == 3
        assert sorted((r.event_timestamp, r.page_location) for r in mart.read().collect()) == [(1, "/b"), (3, None), (5, None)]
        kept = aside.read().collect()
        assert sorted((r.event_timestamp, r.export, len(r.event_params)) for r in kept) == [
            (1, "daily", 2), (1, "daily", 2), (2, "daily", 2)
        ]

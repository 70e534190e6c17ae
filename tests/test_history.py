"""Versions of revised events. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.compare import normalized
from tests.rows import event, write_exports
from tidemark.plans.history import as_known_at, mart_history
from tidemark.plans.refresh import build_events
from tidemark.sources.schemas import MART_COLUMNS

D = dt.date(2026, 3, 31)


def at(day: int, hour: int = 4) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def test_each_load_that_wins_its_key_makes_a_version(spark):
    def row(day: int, source: str, ts: int = 1) -> dict:
        return event("20260320", ts, source=source, loaded=at(day))

    daily = [row(21, "second"), row(25, "third"), row(25, "third"), row(23, "other", 2)]
    intraday = [row(20, "first"), row(22, "late"), row(21, "same moment"), row(20, "a", 3), row(24, "b", 3)]
    versions = mart_history(spark, write_exports(spark, daily, intraday)).collect()
    found = sorted((r.event_timestamp, r.valid_from.day, r.valid_to and r.valid_to.day, r.session_source) for r in versions)
    assert found == [
        (1, 20, 21, "first"),
        (1, 21, 25, "second"),
        (1, 25, None, "third"),
        (2, 23, None, "other"),
        (3, 20, 24, "a"),
        (3, 24, None, "b"),
    ]


def test_any_moment_equals_a_rebuild_at_that_moment(spark, sf0001):
    versions = mart_history(spark, sf0001).cache()
    assert versions.where("valid_to is not null").count() > 0
    for moment in (at(10), at(30, 20), at(31, 12), dt.datetime(2026, 5, 1)):
        rebuilt = build_events(spark, sf0001, MART_COLUMNS, None, D, moment)
        assert normalized(as_known_at(versions, moment).collect()) == normalized(rebuilt.collect())
    versions.unpersist()

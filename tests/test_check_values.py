"""Checks on both sides of their thresholds, over small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans import checks

DAY = dt.date(2026, 1, 10)


def days_before(days: int) -> dt.date:
    return DAY - dt.timedelta(days=days)


KEYED = (
    "event_date date, user_pseudo_id string, event_timestamp long, event_name string, "
    "event_bundle_sequence_id long, ga_session_id long, session_source string, session_medium string, "
    "analytics_storage_consent string"
)


def rows(day: dt.date, name: str, count: int, first: int = 0, visitor: str | None = "v") -> list[tuple]:
    return [(day, visitor, first + i, name, 1, 1, "google", "organic", "Granted") for i in range(count)]


def sessions(spark, per_day: dict[dt.date, int], direct: int = 0):
    data = [
        (day, "(direct)" if i < direct else "google", "(none)" if i < direct else "organic", True)
        for day, count in per_day.items()
        for i in range(count)
    ]
    schema = "event_date date, session_source string, session_medium string, has_registration_mid_session boolean"
    return spark.createDataFrame(data, schema)


def test_duplicates_need_three_copies_and_nulls_are_equal(spark):
    data = rows(DAY, "two", 1) * 2 + rows(DAY, "three", 1) * 3
    data += rows(days_before(3), "no visitor", 1, visitor=None) * 3 + rows(days_before(4), "old", 1) * 5
    found = checks.check_duplicates(spark.createDataFrame(data, KEYED), DAY).collect()
    assert sorted((r.event_name, r.duplicate_count) for r in found) == [("no visitor", 3), ("three", 3)]


def test_registration_flags_more_than_ten_sessions(spark):
    table = sessions(spark, {DAY: 11, days_before(1): 10, days_before(4): 20}, direct=2)
    found = checks.check_registration(table, DAY).collect()
    assert [tuple(r) for r in found] == [(DAY, 11, 2)]


def test_event_drops_come_worst_first(spark):
    data = []
    for name, today in (("edge", 3), ("bad", 2), ("worst", 1)):
        data += rows(days_before(1), name, 10) + rows(DAY, name, today)
    found = checks.check_event_drop(spark.createDataFrame(data, KEYED), DAY).collect()
    assert [(r.event_name, r.pct_change) for r in found] == [("worst", -90.0), ("bad", -80.0)]


def test_run_checks_counts_violations_and_fails_on_request(spark):
    steady = rows(DAY, "page_view", 10) + rows(days_before(1), "page_view", 10, first=100)
    mart = spark.createDataFrame(steady, KEYED)
    quiet = sessions(spark, {DAY: 1})
    assert {r.violations for r in checks.run_checks(mart, quiet, mart, DAY, fail=True).collect()} == {0}

    appended = spark.createDataFrame(rows(DAY, "page_view", 2) * 3, KEYED)
    found = {r.check_name: r.violations for r in checks.run_checks(mart, quiet, appended, DAY).collect()}
    assert found == {name: 2 if name == "duplicates" else 0 for name in checks.CHECK_NAMES}
    with pytest.raises(checks.ChecksFailed, match="duplicates"):
        checks.run_checks(mart, quiet, appended, DAY, fail=True)

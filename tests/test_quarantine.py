"""Rows set aside by the export audits, and refreshes that refuse ambiguous parameters."""

from __future__ import annotations

import pytest

from tests.rows import event, write_exports
from tidemark.plans import exports_audit, refresh
from tidemark.plans.tables import open_table
from tidemark.sources.exports import read_raw_exports

DAY = "20260110"


def session(number: int | None) -> dict:
    return {"key": "ga_session_id", "value": {"string_value": None, "int_value": number, "double_value": None}}


@pytest.fixture(scope="module")
def root(spark):
    daily = [
        event(DAY, 1),
        event(DAY, 2, params=[session(7), session(8)]),
        event(DAY, 3, visitor=None, params=[]),
    ]
    return write_exports(spark, daily, [event(DAY, 4, session_id=None, page="/a")])


def test_repeated_keys_are_listed_and_their_rows_kept_whole(spark, root, tmp_path):
    for run in ("one", "two"):
        place = str(tmp_path / run)
        found = exports_audit.repeated_param_report(spark, root, place).collect()
        assert [(r.event_timestamp, r.param_key, r.occurrences, r.first_int) for r in found] == [(2, "ga_session_id", 2, 7)]
        kept = spark.read.parquet(place).collect()
        assert [(r.export, r.event_timestamp, len(r.event_params)) for r in kept] == [("daily", 2, 2)]


def test_invalid_rows_are_set_aside_and_valid_ones_passed_on(spark, root, tmp_path):
    counts = exports_audit.validation_report(spark, root, str(tmp_path / "report")).collect()
    assert sorted((r.export, r.reason, r.rows) for r in counts) == [
        ("daily", "no_params", 1),
        ("daily", "no_session_id", 1),
        ("daily", "no_visitor", 1),
        ("intraday", "no_session_id", 1),
    ]
    valid, failing = exports_audit.split_valid(read_raw_exports(spark, root), str(tmp_path / "split"))
    assert sorted(r.event_timestamp for r in valid.collect()) == [1, 2]
    assert sorted(r.event_timestamp for r in failing.collect()) == [3, 4]


def test_strict_refresh_writes_nothing_when_a_key_repeats(spark, root):
    mart = open_table(spark, "mart")
    with pytest.raises(refresh.RepeatedParameters):
        refresh.refresh_mart(spark, root, mart, as_of="2026-01-10", strict=True)
    assert mart.read().count() == 0
    refresh.refresh_mart(spark, root, mart, as_of="2026-01-09", strict=True)
    refresh.refresh_mart(spark, root, mart, as_of="2026-01-10")
    assert mart.read().count() == 4

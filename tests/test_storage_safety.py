"""Exports in either layout, windows kept when metrics are missing, and the schedule audit."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.rows import event, write_exports
from tidemark.plans import audience, audit, marts, refresh
from tidemark.plans.tables import open_table
from tidemark.sinks import tables
from tidemark.sources.exports import export_path

DAY = "20260110"


def test_both_layouts_through_a_file_system_name(spark, sf001, tmp_path):
    root = write_exports(spark, [event(DAY, 1)], [], str(tmp_path / "exports"))
    assert export_path(spark, f"file://{root}", "daily_export") == f"file://{root}/daily_export"
    assert export_path(spark, f"file://{sf001}", "job_log") == f"file://{sf001}/job_log.parquet"
    assert refresh.mart_events(spark, f"file://{root}", as_of="2026-01-10").count() == 1


def test_rows_survive_when_the_dates_written_are_unknown(spark, tmp_path, monkeypatch):
    root = write_exports(spark, [event(DAY, 1)], [])
    mart = open_table(spark, "mart")
    refresh.refresh_mart(spark, root, mart, as_of="2026-01-10")
    monkeypatch.setattr(tables, "observed", lambda observation: {})
    with pytest.raises(RuntimeError, match="unknown"):
        refresh.refresh_mart(spark, root, mart, as_of="2026-01-10")
    assert mart.read().count() == 1


def test_schedule_audit_matches_a_real_replay(spark):
    late = dt.datetime(2026, 1, 13, 4)
    rows = [event("20260109", 1), event("20260110", 2), event("20260110", 3, loaded=late)]
    # Tied rows that differ in content only, one dated after its shard, one long before.
    rows += [event("20260110", 10 + i // 2, source=f"s{i % 2}") for i in range(20)]
    rows += [event("20260115", 50, shard="20260109"), event("20260101", 51, shard="20260111")]
    root = write_exports(spark, rows, [])
    span = {"first": dt.date(2026, 1, 8), "last": dt.date(2026, 1, 12)}
    replayed = marts.replay_schedule(spark, root, **span)
    one_pass = audit.replay_final_mart(spark, root, **span)
    assert sorted(map(repr, one_pass.collect())) == sorted(map(repr, replayed.select(*one_pass.columns).collect()))


def test_first_touch_ignores_events_without_a_time(spark):
    rows = [("v", None, "late", "x", "page_view", None), ("v", 5, "first", "y", "purchase", (2.0,))]
    schema = (
        "user_pseudo_id string, event_timestamp long, session_source string, session_medium string, "
        "event_name string, ecommerce struct<purchase_revenue double>"
    )
    found = audience.first_touch(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in found] == [("first", "y", 1, 1, 2.0)]

"""Window replacement, append and merge on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import event, write_exports
from tidemark.plans import marts
from tidemark.plans import refresh as R
from tidemark.plans.tables import open_table

D = dt.date(2026, 3, 31)
T0 = 1_774_900_000_000_000


def _dates(table):
    return sorted({r[0] for r in table.read().select("event_date").collect()})


def test_daily_row_beats_intraday_and_later_load_wins(spark):
    early = dt.datetime(2026, 3, 31, 4)
    late = dt.datetime(2026, 3, 31, 9)
    daily = [
        event("20260330", T0, bundle=7, loaded=early, page="old"),
        event("20260330", T0, bundle=7, loaded=late, page="new"),
    ]
    intraday = [event("20260330", T0, bundle=7, page="intraday"), event("20260331", T0 + 5, bundle=8)]
    root = write_exports(spark, daily, intraday)
    rows = marts.source_mart(spark, root, D, 3).orderBy("event_timestamp").collect()
    assert [r["page_location"] for r in rows] == ["new", None]
    assert [r["event_date"] for r in rows] == [dt.date(2026, 3, 30), dt.date(2026, 3, 31)]


def test_rerun_is_idempotent_and_older_dates_untouched(spark):
    daily = [event(f"202603{d:02d}", T0 + d, bundle=d) for d in range(20, 31)]
    root = write_exports(spark, daily, [])
    table = open_table(spark, "mart")
    R.rebuild_mart(spark, root, table, dt.date(2026, 3, 27))
    before = sorted(table.read().where(F.col("event_date") < "2026-03-28").collect())
    R.refresh_mart(spark, root, table, D, 3)
    first = sorted(table.read().collect())
    R.refresh_mart(spark, root, table, D, 3)
    assert sorted(table.read().collect()) == first
    assert sorted(table.read().where(F.col("event_date") < "2026-03-28").collect()) == before
    assert _dates(table)[-1] == dt.date(2026, 3, 30)


def test_vanished_shard_empties_its_date_and_stray_row_is_left_out(spark):
    daily = [event("20260329", T0, bundle=1), event("20260330", T0 + 1, bundle=2)]
    root = write_exports(spark, daily, [])
    table = open_table(spark, "mart")
    R.refresh_mart(spark, root, table, D, 3)
    assert _dates(table) == [dt.date(2026, 3, 29), dt.date(2026, 3, 30)]
    # The 03-29 shard vanishes; the 03-30 shard now also holds a row dated before the window.
    root2 = write_exports(spark, [event("20260330", T0 + 1, bundle=2), event("20260320", T0 + 2, bundle=3, shard="20260330")], [])
    report = R.refresh_mart(spark, root2, table, D, 3)
    assert _dates(table) == [dt.date(2026, 3, 30)]
    assert report.rows_left_out == 1
    assert report.dates_cleared == [dt.date(2026, 3, 29)]


def test_past_as_of_leaves_later_dates_alone(spark):
    daily = [event(f"202603{d:02d}", T0 + d, bundle=d) for d in range(25, 31)]
    root = write_exports(spark, daily, [])
    table = open_table(spark, "mart")
    R.rebuild_mart(spark, root, table, D)
    later = sorted(table.read().where(F.col("event_date") > "2026-03-27").collect())
    R.refresh_mart(spark, root, table, dt.date(2026, 3, 27), 3)
    assert sorted(table.read().where(F.col("event_date") > "2026-03-27").collect()) == later


def test_append_starts_after_high_water_mark_and_keeps_repeats(spark):
    row = event("20260102", T0, bundle=1)
    root = write_exports(spark, [row, row, event("20260103", T0 + 1, bundle=2), event("bad", T0 + 2, shard="20260103")], [])
    table = open_table(spark, "append")
    report = R.append_new_dates(spark, root, table, dt.date(2026, 1, 3))
    assert report.start == dt.date(2026, 1, 1)
    assert report.rows_left_out == 1
    assert table.read().count() == 3
    again = R.append_new_dates(spark, root, table, dt.date(2026, 1, 3))
    assert again.start == dt.date(2026, 1, 4) and table.read().count() == 3


def test_merge_keeps_unmatched_rows_in_window(spark):
    old = [event("20260329", T0, bundle=1, page="a"), event("20260330", T0 + 1, bundle=2, page="b")]
    root = write_exports(spark, old, [])
    table = open_table(spark, "mart")
    R.rebuild_mart(spark, root, table, D)
    new_root = write_exports(spark, [event("20260330", T0 + 1, bundle=2, page="b2"), event("20260330", T0 + 3, bundle=4)], [])
    source = R.build_events(spark, new_root, table.columns, dt.date(2026, 3, 28), D)
    R.merge_window(table, source)
    got = sorted((r["event_bundle_sequence_id"], r["page_location"]) for r in table.read().collect())
    assert got == [(1, "a"), (2, "b2"), (4, None)]


def test_session_facts_consent_and_registration(spark):
    rows = [
        event("20260331", T0, visitor="v", session_id=1, consent=None, engagement=500),
        event("20260331", T0 + 1, visitor="v", session_id=1, consent="Granted", user_id="C1", name="purchase"),
        event("20260331", T0 + 2, visitor="v", session_id=1, consent="Granted", source="newsletter"),
        event("20260331", T0 + 3, visitor="w", session_id=2, consent="Granted"),
    ]
    root = write_exports(spark, rows, [])
    out = {
        (r["user_pseudo_id"], r["session_source"]): r
        for r in marts.session_window(spark, root, D, 1).collect()
    }
    v = out[("v", "google")]
    assert v["has_registration_mid_session"] and v["has_source_change"]
    assert (v["page_views"], v["page_views_total"], v["purchases"]) == (0, 1, 1)
    assert v["engagement_time_sec"] == 0.0 and v["engagement_time_sec_total"] == 0.5
    assert out[("v", "newsletter")]["has_source_change"]
    w = out[("w", "google")]
    assert not w["has_source_change"] and w["engagement_time_sec"] is None

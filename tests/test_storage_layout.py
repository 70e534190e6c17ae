"""How events reach the stored tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.compare import normalized
from tests.rows import event, write_exports
from tidemark.plans import audit, marts
from tidemark.plans import refresh as R
from tidemark.plans.tables import open_table
from tidemark.plans.traffic import conversion_funnel
from tidemark.sources.schemas import EVENT_KEY, MART_COLUMNS

D = dt.date(2026, 3, 31)
DAY = 86_400_000_000



def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_funnel_joins_do_not_grow_with_its_steps(spark):
    rows = [("v", 1, D, name, time) for time, name in enumerate("abcabdcde")]
    events = spark.createDataFrame(
        rows, "user_pseudo_id string, ga_session_id long, event_date date, event_name string, event_timestamp long"
    )
    found = conversion_funnel(events, list("abcde"))
    assert [tuple(r) for r in found.orderBy("step_number").collect()] == [
        (D, number, name, 1) for number, name in enumerate("abcde", start=1)
    ]
    backwards = conversion_funnel(events, list("eda"))
    assert [r.sessions for r in backwards.orderBy("step_number").collect()] == [1, 0, 0]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_a_rebuild_moves_the_events_once(spark, sf0001):
    events = R.build_events(spark, sf0001, MART_COLUMNS, None, D, spread=True)
    assert shuffles(events) == 1
    plain = R.build_events(spark, sf0001, MART_COLUMNS, None, D)
    assert normalized(events.collect()) == normalized(plain.collect())


def test_a_refresh_counts_and_stores_every_row_once(spark):
    # Dates far from the event times, more of them than a task keeps open.
    days = [(D - dt.timedelta(days=n)).strftime("%Y%m%d") for n in range(40)]
    rows = [event(day, (n * 7 % 40) * DAY + k, page=f"/{k}") for n, day in enumerate(days) for k in range(3)]
    root = write_exports(spark, [*rows, *rows, event("20270101", 5, shard=days[0])], [])
    mart = open_table(spark, "mart")
    report = R.rebuild_mart(spark, root, mart, D)
    assert (report.rows_read, report.rows_left_out, len(report.dates_written)) == (241, 1, 40)
    assert mart.read().count() == mart.read().select(*EVENT_KEY).distinct().count() == 120


def test_audit_compares_digests_of_the_exports(spark):
    late = dt.datetime(2026, 1, 20)
    rows = [event("20260109", 1), event("20260109", 2, loaded=late), event("20260110", 3)]
    # The second version came too late for the schedule.
    rows += [event("20260110", 4, page="/a"), event("20260110", 4, page="/b", loaded=late)]
    # One key under two dates: each date's last run keeps a row of it.
    rows += [event("20260108", 5)]
    root = write_exports(spark, rows, [event("20260109", 5)])
    found = audit.incremental_vs_full(spark, root, dt.date(2026, 1, 12), dt.date(2026, 1, 8))
    assert [tuple(r)[1:] for r in found.orderBy("event_date").collect()] == [(1, 1, 0, 0, 1), (2, 2, 1, 0, 0), (2, 2, 0, 0, 1)]
    assert shuffles(audit._keys(spark, root, D)) == 1


def test_a_replay_reads_the_exports_once(spark, monkeypatch):
    root = write_exports(spark, [event("20260109", 1), event("20260110", 2)], [])
    reads = []
    read = R.read_exports
    monkeypatch.setattr(R, "read_exports", lambda *args: reads.append(args) or read(*args))
    mart = marts.replay_schedule(spark, root, dt.date(2026, 1, 8), dt.date(2026, 1, 12))
    assert mart.count() == 2
    assert len(reads) == 1

"""Lifetime values kept by date, the nightly run, conversion paths and cost alarms. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.compare import normalized
from tests.rows import event, write_exports
from tidemark.plans import refresh as R
from tidemark.plans.audience import lifetime_value
from tidemark.plans.job_log import cost_overruns
from tidemark.plans.lifetime import refresh_values, refreshed_values
from tidemark.plans.nightly import NightlyTables, run_nightly
from tidemark.plans.paths import conversion_paths
from tidemark.plans.tables import open_table
from tidemark.sources.schemas import JOB_LOG_SCHEMA

D = dt.date(2026, 3, 31)
DAY = 86_400_000_000


def bought(day: str, at: int, visitor: str | None, revenue: float | None) -> dict:
    row = event(day, at, "purchase", visitor=visitor)
    row["ecommerce"] = {"transaction_id": "t", "purchase_revenue": revenue, "total_item_quantity": 1}
    return row


def test_running_revenue_continues_from_the_last_stored_date(spark):
    rows = [
        bought("20260310", 1, "a", 5.0),
        bought("20260320", 2, "a", 7.0),
        bought("20260329", 3, "a", 1.0),
        bought("20260331", 4, "a", 2.0),
        bought("20260331", 5, "a", None),
        bought("20260330", 6, "b", None),
        bought("20260331", 7, None, 9.0),
        bought("20260301", 8, "c", 4.0),
    ]
    mart, values = open_table(spark, "mart"), open_table(spark, "lifetime_value")
    root = write_exports(spark, rows, [])
    R.rebuild_mart(spark, root, mart, dt.date(2026, 3, 30))
    values.overwrite(lifetime_value(mart.read()))
    # Purchases for older dates arrive, which the refresh leaves alone.
    root = write_exports(spark, [*rows, bought("20260315", 9, "a", 100.0)], [])
    R.rebuild_mart(spark, root, mart, D)
    for _ in range(2):
        refresh_values(mart, values, D, 3)
        found = [(r.user_pseudo_id, r.event_date.day, r.purchases, r.revenue, r.cumulative_revenue) for r in values.read().collect()]
        assert sorted(found) == [
            ("a", 10, 1, 5.0, 5.0),
            ("a", 20, 1, 7.0, 12.0),
            ("a", 29, 1, 1.0, 13.0),
            ("a", 31, 2, 2.0, 15.0),
            ("b", 30, 1, 0.0, 0.0),
            ("c", 1, 1, 4.0, 4.0),
        ]


def test_stored_totals_are_the_sum_of_stored_revenue(spark, sf001):
    totals = defaultdict(float)
    for row in sorted(refreshed_values(spark, sf001).collect(), key=lambda r: r.event_date):
        totals[row.user_pseudo_id] += row.revenue
        assert row.cumulative_revenue == pytest.approx(totals[row.user_pseudo_id])


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_nightly_run_keeps_tables_in_step_and_repeats_without_change(spark, scale, request):
    root = request.getfixturevalue(scale)
    tables = NightlyTables.open(spark)
    R.rebuild_mart(spark, root, tables.mart, D - dt.timedelta(days=1), dt.datetime(2026, 3, 30, 8))
    tables.rebuild_models()
    first = run_nightly(spark, root, tables, D)
    stored = [normalized(table.read().collect()) for table in vars(tables).values()]
    assert len(first.changes) == 16 and len(first.violations) == 7
    purchases = {(name, day): count for name, day, _, _, count in first.changes}
    assert all(purchases["mart", day] == purchases["sessions", day] for _, day in purchases)
    second = run_nightly(spark, root, tables, D)
    assert [(name, day, after, after, count) for name, day, _, after, count in first.changes] == second.changes
    assert [normalized(table.read().collect()) for table in vars(tables).values()] == stored
    # The refreshed dates of each model are those of a model built anew.
    tables.rebuild_models()
    window = (D - dt.timedelta(days=3), D)
    fresh = {name: table.read(*window).count() for name, table in vars(tables).items()}
    assert fresh == {name: sum(row[3] for row in first.changes if row[0] == name) for name in fresh}


def test_paths_match_a_walk_through_each_history(spark):
    chance = random.Random(3)
    rows = []
    for visitor, count in (("busy", 400), ("v1", 6), ("v2", 5), ("v3", 1), (None, 5)):
        for _ in range(count):
            at = chance.randrange(120) * DAY + chance.choice([0, 5, DAY - 1])
            source = chance.choice(["mail", "ads", "ads", "Ads ", "(direct)", None])
            name = chance.choice(["page_view", "purchase"])
            rows.append((visitor, at, name, source, (chance.choice([None, 2.0]),)))
    rows += [("late", None, "purchase", "mail", (1.0,)), ("edge", 0, "page_view", "mail", None), ("edge", 90 * DAY, "purchase", None, None)]
    expected = defaultdict(lambda: [0, 0.0])
    for visitor, until, name, _, revenue in rows:
        if name == "purchase" and visitor:
            seen = sorted(
                (at, source)
                for other, at, _, source, _ in rows
                if other == visitor and None not in (at, until, source) and until - 90 * DAY <= at <= until and source != "(direct)"
            )
            path = [source for n, (_, source) in enumerate(seen) if n == 0 or seen[n - 1][1] != source]
            expected[" > ".join(path) or "(direct)"][0] += 1
            expected[" > ".join(path) or "(direct)"][1] += (revenue and revenue[0]) or 0.0
    schema = "user_pseudo_id string, event_timestamp long, event_name string, session_source string, ecommerce struct<purchase_revenue:double>"
    found = conversion_paths(spark.createDataFrame(rows, schema)).collect()
    assert {r.path: [r.purchases, r.revenue] for r in found} == expected


def test_overruns_are_measured_against_earlier_runs_only(spark):
    start = dt.datetime(2026, 3, 10)
    hours = [
        # job, hours after the start, query, bytes
        ("a", 0, "q", 10),
        ("same moment", 0, "q", 5000),
        ("b", 1, "q", 0),
        ("first overrun", 30, "q", 30_000),
        ("no longer one", 31, "q", 30_000),
        ("a week later", 7 * 24, "q", 200_000),
        ("just past it", 7 * 24 + 1, "q", 10**7),
        ("free", 32, "q", None),
        ("other text", 33, "Q", 10**9),
    ]
    rows = [
        {"job_id": job, "creation_time": start + dt.timedelta(hours=after), "job_type": "QUERY", "query": query, "total_bytes_billed": billed}
        for job, after, query, billed in hours
    ]
    found = {r.job_id: r.expected_bytes for r in cost_overruns(spark.createDataFrame(rows, JOB_LOG_SCHEMA)).collect()}
    mean = (10 + 5000 + 30_000 + 30_000) / 4
    assert found == {
        "first overrun": (10 + 5000) / 2,
        "a week later": mean,
        "just past it": (30_000 + 30_000 + 200_000) / 3,
    }

"""Physical plans: bounds reach the scan, only named columns are read, no Python runs."""

from __future__ import annotations

import datetime as dt

from tidemark.plans import refresh
from tidemark.plans.traffic import hourly_traffic_report
from tidemark.sources.exports import read_daily


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shard_range_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(read_daily(spark, sf001, dt.date(2026, 3, 28), dt.date(2026, 3, 31)))
    assert "PushedFilters" in plan and "shard" in plan.split("PushedFilters")[1][:300]


def test_refresh_plan_has_one_dedup_shuffle_and_no_python(spark, sf001):
    events = refresh.build_events(
        spark, sf001, refresh.MART_COLUMNS, dt.date(2026, 3, 28), dt.date(2026, 3, 31)
    )
    plan = _plan(events)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(hourly_traffic_report(spark, sf001))
    schemas = [p.split("ReadSchema:")[1].split("\n")[0] for p in plan.split("FileScan")[1:] if "ReadSchema:" in p]
    assert schemas
    for schema in schemas:
        assert "device" not in schema and "geo" not in schema

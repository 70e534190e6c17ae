"""Repeated export rows are told apart by their whole content."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import event
from tidemark.plans.exports_audit import raw_duplicate_profile
from tidemark.sources.schemas import EXPORT_SCHEMA


def amount(value: float | None) -> list:
    return [{"key": "value", "value": {"string_value": None, "int_value": None, "double_value": value}}]


def test_rows_that_differ_in_one_value_are_distinct(spark):
    loaded = dt.datetime(2026, 3, 2, 4)
    base = event("20260301", 1, params=amount(0.0), loaded=loaded)
    rows = [
        base,
        base,
        {**base, "event_params": amount(-0.0)},  # equal to the first
        {**base, "event_params": amount(None)},
        {**base, "event_params": [{"key": "value", "value": None}]},
        {**base, "event_params": None},
        {**base, "loaded_at": loaded + dt.timedelta(microseconds=1)},
        {**base, "event_timestamp": 2},
    ]
    raw = spark.createDataFrame(rows, EXPORT_SCHEMA).withColumn("export", F.lit("daily"))
    profile = raw_duplicate_profile(raw)
    assert [tuple(r) for r in profile.collect()] == [("daily", "20260301", 8, 6, 2, 2, 4)]
    # Long parameter lists stay out of the exchange between tasks.
    plan = profile._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "HashAggregate(keys" in line or "SortAggregate(key" in line]
    assert grouped and not any("event_params" in line for line in grouped)

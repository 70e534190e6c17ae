"""The stored table of daily purchase values per visitor.

A night's refresh replaces the last dates only. Every visitor's running revenue
continues from the last date stored before them, so neither the history of the mart
nor that of the exports is read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, as_date
from tidemark.plans import refresh as R
from tidemark.plans.audience import daily_value, lifetime_value, running_revenue
from tidemark.plans.inputs import events_for
from tidemark.plans.marts import run_moment
from tidemark.plans.tables import open_table
from tidemark.sinks.scratch import Scratch
from tidemark.sinks.tables import PartitionedTable, WriteReport

EVENT_COLUMNS = ["event_date", "user_pseudo_id", "event_name", "ecommerce"]


def refresh_values(
    mart: PartitionedTable,
    values: PartitionedTable,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
) -> WriteReport:
    """Replace dates ``[D-L, D]`` of the value table from the same dates of the stored mart.

    Earlier rows stay as they are, even if purchases dated there have arrived since.
    """
    start, end = R.window_bounds(as_of, lookback_days)
    with Scratch(mart.spark, "values") as scratch:
        daily = scratch.store(daily_value(mart.read(start, end).select(*EVENT_COLUMNS)), "daily")
        earlier = (
            values.read(end=start - dt.timedelta(days=1))
            .join(daily.select("user_pseudo_id").distinct(), "user_pseudo_id", "left_semi")
            .groupBy("user_pseudo_id")
            .agg(F.max_by("cumulative_revenue", "event_date").alias("earlier"))
        )
        total = F.coalesce("earlier", F.lit(0.0)) + running_revenue()
        rows = daily.join(earlier, "user_pseudo_id", "left").withColumn("cumulative_revenue", total)
        # Stored first, since the rows are computed from the table they go to.
        return values.replace_window(scratch.store(rows.drop("earlier"), "rows"), start, end)


def stored_values(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    mart: DataFrame | None = None,
    values: PartitionedTable | None = None,
) -> DataFrame:
    """Build the value table from all dates of the mart and return it."""
    values = values or open_table(spark, "lifetime_value")
    values.overwrite(lifetime_value(events_for(spark, root, EVENT_COLUMNS, as_of, mart)))
    return values.read()


def refreshed_values(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    mart: PartitionedTable | None = None,
    values: PartitionedTable | None = None,
) -> DataFrame:
    """Refresh the last dates of the mart and of the value table; return the whole value table.

    Without stored tables, both first hold what the run of the morning before left.
    """
    if mart is None or values is None:
        day = as_date(as_of) - dt.timedelta(days=1)
        mart, values = open_table(spark, "mart"), open_table(spark, "lifetime_value")
        R.rebuild_mart(spark, root, mart, day, run_moment(day))
        values.overwrite(lifetime_value(mart.read()))
    R.refresh_mart(spark, root, mart, as_of, lookback_days)
    refresh_values(mart, values, as_of, lookback_days)
    return values.read()

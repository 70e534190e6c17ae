"""Stored-table jobs, each runnable as ``job(spark, root)``.

Every job writes real tables (external catalog tables under the shared
folder unless tables are passed in) and returns what the table holds for the
dates it maintained, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import DEFAULT_AS_OF, as_date
from tidemark.operators.erased import erased_ids
from tidemark.operators.flatten import flatten_exports, keep_window
from tidemark.plans import refresh as R
from tidemark.plans.tables import open_table
from tidemark.sinks.scratch import Scratch
from tidemark.sinks.tables import PartitionedTable
from tidemark.sources.exports import read_daily
from tidemark.sources.schemas import APPEND_COLUMNS

# The scheduled morning run sees rows loaded by 08:00 UTC of its run date.
RUN_TIME = dt.time(8, 0)


def source_mart(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int | None = 3,
    seen_by: dt.datetime | None = None,
    table: PartitionedTable | None = None,
) -> DataFrame:
    """Refresh the 24-column mart for ``[D-L, D]`` and return those stored dates.

    ``lookback_days=None`` rebuilds every date up to ``D``.
    """
    table = table or open_table(spark, "mart")
    if lookback_days is None:
        R.rebuild_mart(spark, root, table, as_of, seen_by)
    else:
        R.refresh_mart(spark, root, table, as_of, lookback_days, seen_by)
    start, end = R.window_bounds(as_of, lookback_days)
    return table.read(start, end)


def staging_window(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    seen_by: dt.datetime | None = None,
    table: PartitionedTable | None = None,
) -> DataFrame:
    """Overwrite ``[D-L, D]`` of the 18-column staging table and return that window."""
    table = table or open_table(spark, "staging")
    R.refresh_staging(spark, root, table, as_of, lookback_days, seen_by)
    start, end = R.window_bounds(as_of, lookback_days)
    return table.read(start, end)


def appended_dates(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    seen_by: dt.datetime | None = None,
    table: PartitionedTable | None = None,
) -> DataFrame:
    """Append daily shards after the table's high-water mark and return the appended rows.

    The rows are returned as the same projection of the same shards that was
    appended, so a table that already held history does not leak into them.
    """
    table = table or open_table(spark, "append")
    report = R.append_new_dates(spark, root, table, as_of, seen_by)
    if report.start > as_date(as_of):
        return spark.createDataFrame([], table.schema)
    raw = read_daily(spark, root, report.start, as_of, seen_by)
    flat = keep_window(flatten_exports(raw, None, APPEND_COLUMNS), None, None)
    return flat.select(*APPEND_COLUMNS)


def session_window(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int | None = 1,
    mart: PartitionedTable | None = None,
    sessions: PartitionedTable | None = None,
) -> DataFrame:
    """Session facts for ``[D-L, D]`` computed from a mart holding all dates.

    Without a stored mart, one is rebuilt from every shard first; the session
    step then reads only the window's partitions of it.
    """
    if mart is None:
        mart = open_table(spark, "mart")
        R.rebuild_mart(spark, root, mart, as_of)
    sessions = sessions or open_table(spark, "sessions")
    if lookback_days is None:
        parts = mart.partitions()
        lookback_days = (as_date(as_of) - parts[0]).days if parts else 0
    R.refresh_sessions(mart, sessions, as_of, lookback_days)
    start, end = R.window_bounds(as_of, lookback_days)
    return sessions.read(start, end)


def two_tier_sessions(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    seen_by: dt.datetime | None = None,
    mart: PartitionedTable | None = None,
    sessions: PartitionedTable | None = None,
) -> DataFrame:
    """Refresh the mart window, then the session window from it; return the sessions."""
    mart = mart or open_table(spark, "mart")
    sessions = sessions or open_table(spark, "sessions")
    R.refresh_two_tier(spark, root, mart, sessions, as_of, lookback_days, seen_by)
    start, end = R.window_bounds(as_of, lookback_days)
    return sessions.read(start, end)


def deep_repair(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 60,
    mart: PartitionedTable | None = None,
    sessions: PartitionedTable | None = None,
) -> DataFrame:
    """Two-tier refresh over 61 dates so backdated events reach the sessions; return the mart window."""
    mart = mart or open_table(spark, "mart")
    sessions = sessions or open_table(spark, "sessions")
    R.refresh_two_tier(spark, root, mart, sessions, as_of, lookback_days)
    start, end = R.window_bounds(as_of, lookback_days)
    return mart.read(start, end)


def backfill_window(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 60,
    seen_by: dt.datetime | None = None,
    table: PartitionedTable | None = None,
) -> DataFrame:
    """Rebuild ``[D-60, D]`` of the 19-column table with raw parameters; return that window."""
    table = table or open_table(spark, "backfill")
    R.backfill_events(spark, root, table, as_of, lookback_days, seen_by)
    start, end = R.window_bounds(as_of, lookback_days)
    return table.read(start, end)


def rebuilt_mart(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    seen_by: dt.datetime | None = None,
    table: PartitionedTable | None = None,
) -> DataFrame:
    """Overwrite the whole mart from every shard up to ``D``; return it."""
    table = table or open_table(spark, "mart")
    R.rebuild_mart(spark, root, table, as_of, seen_by)
    return table.read()


def run_moment(day: dt.date, at: dt.time = RUN_TIME) -> dt.datetime:
    return dt.datetime.combine(as_date(day), at)


def replay_schedule(
    spark: SparkSession,
    root: str,
    first: dt.date = dt.date(2026, 1, 1),
    last: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    at: dt.time = RUN_TIME,
    table: PartitionedTable | None = None,
) -> DataFrame:
    """Run the daily mart refresh for every date ``first..last`` in order; return the final mart.

    Each run sees only rows loaded by ``at`` on its run date, as the scheduled
    job would have. Runs are idempotent, so a replay stopped part-way can be
    restarted from any run date and ends with the same table. The exports are flattened
    once and filed by shard, as every shard is read by several runs.
    """
    table = table or open_table(spark, "mart")
    day, last = as_date(first), as_date(last)
    with Scratch(spark, "replay") as scratch:
        start = day - dt.timedelta(days=lookback_days)
        filed = R.file_events(spark, root, f"{scratch.location}/filed", start, last)
        while day <= last:
            R.refresh_from_filed(filed, table, day, lookback_days, run_moment(day, at))
            day += dt.timedelta(days=1)
    return table.read()


def merged_mart(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    prior_as_of: dt.date | None = None,
    table: PartitionedTable | None = None,
) -> DataFrame:
    """Upsert the refreshed window into a stored mart by event key; return the whole mart.

    Without a table, the prior mart is the full rebuild of ``D-L`` as its
    morning run saw it. Unlike window replacement, prior rows whose key is not
    in the new window stay, even when dated inside it.
    """
    if table is None:
        table = open_table(spark, "mart")
        prior = prior_as_of or as_date(as_of) - dt.timedelta(days=lookback_days)
        R.rebuild_mart(spark, root, table, prior, run_moment(prior))
    start, end = R.window_bounds(as_of, lookback_days)
    source = R.build_events(spark, root, table.columns, start, end, erased=erased_ids(table))
    R.merge_window(table, source)
    return table.read()

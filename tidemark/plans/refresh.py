"""Incremental refreshes of the event tables.

* ``refresh_mart``      replace the last L+1 dates of the 24-column mart
* ``refresh_staging``   the same for the 18-column staging table
* ``deep_backfill``     the same over 61 dates with raw parameters kept
* ``append_new_dates``  append shards after the table's high-water mark
* ``refresh_sessions``  session facts for the last L+1 dates of a stored mart
* ``refresh_two_tier``  mart, then sessions from the stored mart; raw read once
* ``rebuild_mart``      the whole mart from every shard
* ``merge_window``      upsert alternative to replacing the window

A window of L days is the L+1 dates ``[D-L, D]``. Export shards are selected by
the same bounds, so a refresh reads L+1 shards however long the history is.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.config import observed, DEFAULT_AS_OF, as_date, as_datetime
from tidemark.functions.dates import shard_of, ts_literal
from tidemark.functions.params import repeated_param_keys
from tidemark.operators.dedup import dedup_events, spread_by_time
from tidemark.operators.erased import erased_ids, without_erased
from tidemark.operators.flatten import flatten_exports, keep_window
from tidemark.operators.sessions import session_facts
from tidemark.plans.tables import open_table
from tidemark.sinks.tables import PartitionedTable, WriteReport
from tidemark.sources.exports import read_daily, read_exports
from tidemark.sources.schemas import (
    APPEND_COLUMNS,
    BACKFILL_COLUMNS,
    EVENT_KEY,
    MART_COLUMNS,
    STAGING_COLUMNS,
)

log = logging.getLogger(__name__)


def window_bounds(as_of: dt.date, lookback_days: int | None) -> tuple[dt.date | None, dt.date]:
    """Inclusive ``[D-L, D]``; an open start when ``lookback_days`` is None."""
    as_of = as_date(as_of)
    start = None if lookback_days is None else as_of - dt.timedelta(days=lookback_days)
    return start, as_of


def build_events(
    spark: SparkSession,
    root: str,
    columns: list[str],
    start: dt.date | None,
    end: dt.date,
    seen_by: dt.datetime | None = None,
    observation: Observation | None = None,
    stable_ties: bool = True,
    include_intraday: bool = True,
    keep: Column | None = None,
    erased: DataFrame | None = None,
    spread: bool = False,
) -> DataFrame:
    """Flat, deduplicated events dated in ``[start, end]`` from shards in the same range.

    Daily rows are dated by their own event_date, intraday rows by their shard;
    rows without a usable date or dated outside the window are left out and
    counted in ``observation``. One row per event key survives: daily before
    intraday, then the later load. Export rows that don't meet ``keep``, or hold one of
    the ``erased`` ids, are as if they weren't there. With ``spread``, each task holds
    a range of days and event names, ready to be stored.
    """
    daily, intraday = read_exports(spark, root, start, end, as_datetime(seen_by) if seen_by is not None else None)
    if keep is not None:
        daily, intraday = daily.where(keep), intraday.where(keep)
    daily, intraday = without_erased(daily, erased), without_erased(intraday, erased)
    needed = list(dict.fromkeys(["event_date", *EVENT_KEY, *columns]))
    flat = flatten_exports(daily, intraday if include_intraday else None, needed)
    return _one_per_key(flat, columns, start, end, observation, stable_ties, spread)


def _one_per_key(
    flat: DataFrame,
    columns: list[str],
    start: dt.date | None,
    end: dt.date,
    observation: Observation | None = None,
    stable_ties: bool = True,
    spread: bool = False,
) -> DataFrame:
    """The rows of ``flat`` dated in ``[start, end]`` that win their event key."""
    # Rows are counted after the shuffle, whose ranges are found by reading its input once more.
    flat = keep_window(spread_by_time(flat) if spread else flat, start, end, observation)
    return dedup_events(flat, tiebreak=columns if stable_ties else None).select(*columns)


def mart_events(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int | None = None,
    seen_by: dt.datetime | None = None,
    columns: list[str] = MART_COLUMNS,
) -> DataFrame:
    """The mart's rows as a lazy DataFrame, without storing anything.

    Analyses over the whole history use this when no stored mart is given.
    Only the columns the analysis reads are scanned.
    """
    start, end = window_bounds(as_of, lookback_days)
    return build_events(spark, root, columns, start, end, seen_by, stable_ties=False)


class RepeatedParameters(ValueError):
    """Raised by a strict refresh when a row repeats a parameter key."""


def _require_single_keys(
    spark: SparkSession, root: str, start: dt.date | None, end: dt.date, seen_by: dt.datetime | None
) -> None:
    """Raise if any export row of the window has more than one value for a parameter key."""
    for export in read_exports(spark, root, start, end, seen_by):
        if not export.where(F.size(repeated_param_keys()) > 0).isEmpty():
            raise RepeatedParameters(f"rows of [{start}, {end}] repeat a parameter key; nothing was written")


def _refresh(
    spark: SparkSession,
    root: str,
    table: PartitionedTable,
    columns: list[str],
    as_of: dt.date,
    lookback_days: int,
    seen_by: dt.datetime | None,
) -> WriteReport:
    start, end = window_bounds(as_of, lookback_days)
    counts = Observation("refresh_input")
    events = build_events(spark, root, columns, start, end, seen_by, counts, erased=erased_ids(table), spread=True)
    report = table.replace_window(events, start, end, spread=True)
    metrics = observed(counts)
    report.rows_left_out = int(metrics.get("rows_left_out") or 0)
    report.rows_read = int(metrics.get("rows_read") or 0)
    log.info("refreshed %s [%s, %s]: %s", table.name, start, end, report)
    return report


def refresh_mart(
    spark: SparkSession,
    root: str,
    table: PartitionedTable,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    seen_by: dt.datetime | None = None,
    strict: bool = False,
) -> WriteReport:
    """Replace dates ``[D-L, D]`` of the stored 24-column mart from both exports.

    A parameter lookup takes the first value of a repeated key. ``strict`` raises
    :class:`RepeatedParameters` instead, before anything is written.
    """
    if strict:
        _require_single_keys(spark, root, *window_bounds(as_of, lookback_days), seen_by)
    return _refresh(spark, root, table, MART_COLUMNS, as_of, lookback_days, seen_by)


def file_events(spark: SparkSession, root: str, location: str, start: dt.date, end: dt.date) -> DataFrame:
    """Store the flat rows of shards ``[start, end]`` in a folder per shard, for many refreshes of the mart.

    Each of them then reads its own shards only, however the exports are stored, and
    looks up no parameter again.
    """
    flat = flatten_exports(*read_exports(spark, root, start, end), ["shard", *MART_COLUMNS])
    flat.write.partitionBy("shard").parquet(location)
    return spark.read.schema(flat.schema).parquet(location)


def refresh_from_filed(
    filed: DataFrame, table: PartitionedTable, as_of: dt.date, lookback_days: int, seen_by: dt.datetime
) -> WriteReport:
    """:func:`refresh_mart` from the rows that :func:`file_events` stored."""
    start, end = window_bounds(as_of, lookback_days)
    read = F.col("shard").between(shard_of(start), shard_of(end)) & (F.col("loaded_at") <= ts_literal(as_datetime(seen_by)))
    flat = without_erased(filed.where(read), erased_ids(table)).drop("shard")
    return table.replace_window(_one_per_key(flat, MART_COLUMNS, start, end, spread=True), start, end, spread=True)


def refresh_staging(
    spark: SparkSession,
    root: str,
    table: PartitionedTable,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    seen_by: dt.datetime | None = None,
) -> WriteReport:
    """Replace dates ``[D-L, D]`` of the 18-column staging table from both exports."""
    return _refresh(spark, root, table, STAGING_COLUMNS, as_of, lookback_days, seen_by)


def backfill_events(
    spark: SparkSession,
    root: str,
    table: PartitionedTable,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 60,
    seen_by: dt.datetime | None = None,
) -> WriteReport:
    """Rebuild dates ``[D-60, D]`` of the 19-column table that keeps raw parameters."""
    return _refresh(spark, root, table, BACKFILL_COLUMNS, as_of, lookback_days, seen_by)


def rebuild_mart(
    spark: SparkSession,
    root: str,
    table: PartitionedTable,
    as_of: dt.date = DEFAULT_AS_OF,
    seen_by: dt.datetime | None = None,
) -> WriteReport:
    """Overwrite the whole mart from every shard up to ``as_of``."""
    counts = Observation("rebuild_input")
    events = build_events(
        spark, root, MART_COLUMNS, None, as_date(as_of), seen_by, counts, erased=erased_ids(table), spread=True
    )
    report = table.overwrite(events, spread=True)
    report.rows_left_out = int(observed(counts).get("rows_left_out") or 0)
    report.rows_read = int(observed(counts).get("rows_read") or 0)
    return report


@dataclasses.dataclass
class AppendReport(WriteReport):
    start: dt.date | None = None


def append_start(table: PartitionedTable, as_of: dt.date) -> dt.date:
    """The day after the table's latest date, or 1 January of ``as_of``'s year."""
    mark = table.high_water_mark()
    if mark is None:
        return dt.date(as_date(as_of).year, 1, 1)
    return mark + dt.timedelta(days=1)


def append_new_dates(
    spark: SparkSession,
    root: str,
    table: PartitionedTable,
    as_of: dt.date = DEFAULT_AS_OF,
    seen_by: dt.datetime | None = None,
) -> AppendReport:
    """Append daily shards ``[start, D]`` to the table, with no dedup.

    ``start`` comes from the table itself (its high-water mark), so a rerun for
    the same ``as_of`` appends nothing. Rows whose event_date is missing or
    unparseable are left out and counted. After a failed run, call
    ``recover_append`` with that run's start.
    """
    as_of = as_date(as_of)
    start = append_start(table, as_of)
    if start > as_of:
        return AppendReport([], [], 0, 0, start=start)
    raw = read_daily(spark, root, start, as_of, as_datetime(seen_by) if seen_by else None)
    flat = flatten_exports(without_erased(raw, erased_ids(table)), None, APPEND_COLUMNS).select(*APPEND_COLUMNS)
    report = table.append(flat, keep=F.col("event_date").isNotNull())
    return AppendReport(report.dates_written, [], report.rows_left_out, None, start=start)


def recover_append(
    spark: SparkSession,
    root: str,
    table: PartitionedTable,
    start: dt.date,
    as_of: dt.date = DEFAULT_AS_OF,
) -> WriteReport:
    """Redo a failed append: replace dates ``[start, D]`` with the shards' rows dated there."""
    start, as_of = as_date(start), as_date(as_of)
    raw = read_daily(spark, root, start, as_of)
    flat = keep_window(flatten_exports(raw, None, APPEND_COLUMNS), start, as_of)
    return table.replace_window(flat.select(*APPEND_COLUMNS), start, as_of)


def refresh_sessions(
    mart: PartitionedTable,
    sessions: PartitionedTable,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 1,
) -> WriteReport:
    """Replace dates ``[D-L, D]`` of the session table from the stored mart.

    Only the mart is read, pruned to the window's partitions and the columns
    the measures need.
    """
    start, end = window_bounds(as_of, lookback_days)
    return sessions.replace_window(session_facts(mart.read(start, end)), start, end)


def refresh_two_tier(
    spark: SparkSession,
    root: str,
    mart: PartitionedTable,
    sessions: PartitionedTable,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    seen_by: dt.datetime | None = None,
) -> tuple[WriteReport, WriteReport]:
    """Refresh the mart window, then session facts over the same window from the stored mart.

    The raw exports are scanned once; the second tier reads the mart only, so
    late corrections that reach the mart window reach the sessions too.
    """
    first = refresh_mart(spark, root, mart, as_of, lookback_days, seen_by)
    second = refresh_sessions(mart, sessions, as_of, lookback_days)
    return first, second


def merge_window(
    target: PartitionedTable, source: DataFrame, key: list[str] = EVENT_KEY
) -> WriteReport:
    """Upsert ``source`` into ``target`` by key (NULLs equal), keeping unmatched target rows.

    Only partitions that receive a source row or lose a matched row are
    rewritten. The new content is checkpointed to the shared folder before it
    replaces those partitions, because it is computed from the target itself.
    """
    src = source.select(*target.columns).checkpoint(eager=True)
    src_keys = src.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    on = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in key]
    current = target.read()
    matched_dates = current.join(src_keys, on, "left_semi").select("event_date").distinct()
    affected = [
        r[0] for r in src.select("event_date").distinct().union(matched_dates).distinct().collect()
    ]
    if not affected:
        return WriteReport([], [])
    kept = current.where(F.col("event_date").isin(affected)).join(src_keys, on, "left_anti")
    merged = kept.unionByName(src).checkpoint(eager=True)
    scope = set(affected)
    return target.replace_dates(merged, lambda d: d in scope)


# DuckDB statement of the mart over daily_export and intraday_export: the
# rows a refresh of [{start}, {end}] stores. Used as an independent check of
# the Spark plan; ``mart_sql`` fills in the window.
MART_SQL_TEMPLATE = """
WITH _raw AS (
  SELECT 0 AS _priority,
         CASE WHEN regexp_full_match(event_date, '[0-9]{{8}}')
              THEN try_strptime(event_date, '%Y%m%d')::DATE END AS _d, *
  FROM daily_export WHERE shard <= '{end_shard}' {daily_start}
  UNION ALL BY NAME
  SELECT 1 AS _priority,
         CASE WHEN regexp_full_match(shard, '[0-9]{{8}}')
              THEN try_strptime(shard, '%Y%m%d')::DATE END AS _d, *
  FROM intraday_export WHERE shard <= '{end_shard}' {intraday_start}
), _flat AS (
  SELECT _d AS event_date, user_pseudo_id, user_id, event_name, event_timestamp,
         event_bundle_sequence_id, event_previous_timestamp,
         collected_traffic_source.source AS traffic_source,
         collected_traffic_source.medium AS traffic_medium,
         collected_traffic_source.campaign AS traffic_campaign,
         session_traffic_source_last_click.source AS session_source,
         session_traffic_source_last_click.medium AS session_medium,
         session_traffic_source_last_click.campaign AS session_campaign,
         privacy_info.analytics_storage AS analytics_storage_consent,
         privacy_info.ads_storage AS ads_storage_consent,
         is_active_user,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
         list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
         list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value.string_value AS page_referrer,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_time_msec,
         ecommerce, device, geo, event_params,
         list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.string_value AS session_engaged,
         _priority, loaded_at
  FROM _raw
  WHERE _d IS NOT NULL AND _d <= DATE '{end}' {row_start}
), mart_all AS (
  SELECT * EXCLUDE (_rn, _priority, loaded_at)
  FROM (SELECT *, row_number() OVER (
          PARTITION BY user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id
          ORDER BY _priority, loaded_at DESC) AS _rn
        FROM _flat)
  WHERE _rn = 1
), mart AS (
  SELECT * EXCLUDE (event_params, session_engaged) FROM mart_all
)
"""

MART_SELECT_SQL = """
SELECT event_date, user_pseudo_id, user_id, event_name, event_timestamp, event_bundle_sequence_id,
       event_previous_timestamp, traffic_source, traffic_medium, traffic_campaign,
       session_source, session_medium, session_campaign, analytics_storage_consent,
       ads_storage_consent, is_active_user, page_location, page_title, page_referrer,
       ga_session_id, engagement_time_msec, ecommerce, device, geo
FROM mart
"""


def mart_sql(end: dt.date = DEFAULT_AS_OF, start: dt.date | None = None) -> str:
    """The mart CTE (``mart`` and ``mart_all``) for DuckDB, for dates ``[start, end]``."""
    end = as_date(end)
    fill = {"end": end.isoformat(), "end_shard": end.strftime("%Y%m%d")}
    if start is None:
        fill.update(daily_start="", intraday_start="", row_start="")
    else:
        start = as_date(start)
        shard = start.strftime("%Y%m%d")
        fill.update(
            daily_start=f"AND shard >= '{shard}'",
            intraday_start=f"AND shard >= '{shard}'",
            row_start=f"AND _d >= DATE '{start.isoformat()}'",
        )
    return MART_SQL_TEMPLATE.format(**fill)


# The 24-column mart over every shard up to the run date.
FULL_REBUILD_SQL = mart_sql() + MART_SELECT_SQL
# The mart window a 3-day refresh stores.
SOURCE_MART_SQL = mart_sql(start=DEFAULT_AS_OF - dt.timedelta(days=3)) + MART_SELECT_SQL
# The 18-column staging window.
REFRESH_WINDOW_SQL = mart_sql(start=DEFAULT_AS_OF - dt.timedelta(days=3)) + """
SELECT event_date, user_pseudo_id, user_id, event_name, event_timestamp, event_bundle_sequence_id,
       traffic_source, traffic_medium, traffic_campaign, session_source, session_medium,
       session_campaign, analytics_storage_consent, ads_storage_consent, is_active_user,
       page_location, ga_session_id, ecommerce
FROM mart
"""
# The 19-column backfill window with raw parameters.
DEEP_BACKFILL_SQL = mart_sql(start=DEFAULT_AS_OF - dt.timedelta(days=60)) + """
SELECT event_date, user_pseudo_id, user_id, event_name, event_timestamp, event_bundle_sequence_id,
       traffic_source, traffic_medium, traffic_campaign, session_source, session_medium,
       session_campaign, analytics_storage_consent, ads_storage_consent, is_active_user,
       ecommerce, device, geo, event_params
FROM mart_all
"""
# The mart window a 60-day repair stores.
MART_DEEP_REPAIR_SQL = mart_sql(start=DEFAULT_AS_OF - dt.timedelta(days=60)) + MART_SELECT_SQL

# Session facts over a mart of all dates, for dates [{start}, {end}].
SESSION_FACTS_SQL_TEMPLATE = """
, _win AS (SELECT * FROM mart WHERE event_date BETWEEN DATE '{start}' AND DATE '{end}'),
_rows AS (
  SELECT event_date, user_pseudo_id, ga_session_id, session_source, session_medium, session_campaign,
         bool_or(user_id IS NULL) AND bool_or(user_id IS NOT NULL) AS has_registration_mid_session,
         count(*) FILTER (WHERE analytics_storage_consent = 'Granted' AND event_name = 'page_view') AS page_views,
         count(*) FILTER (WHERE analytics_storage_consent = 'Granted' AND event_name = 'purchase') AS purchases,
         sum(CASE WHEN analytics_storage_consent = 'Granted' THEN engagement_time_msec ELSE 0 END)::DOUBLE / 1000 AS engagement_time_sec,
         count(*) FILTER (WHERE event_name = 'page_view') AS page_views_total,
         count(*) FILTER (WHERE event_name = 'purchase') AS purchases_total,
         sum(engagement_time_msec)::DOUBLE / 1000 AS engagement_time_sec_total,
         min(event_timestamp) AS session_start_timestamp,
         max(event_timestamp) AS session_end_timestamp,
         bool_or(is_active_user) AS is_active_session
  FROM _win GROUP BY ALL
)
SELECT event_date, user_pseudo_id, ga_session_id, session_source, session_medium, session_campaign,
       has_registration_mid_session,
       coalesce(user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
         AND count(DISTINCT session_source) OVER (PARTITION BY event_date, user_pseudo_id, ga_session_id) >= 2, false)
         AS has_source_change,
       page_views, purchases, engagement_time_sec, page_views_total, purchases_total,
       engagement_time_sec_total, session_start_timestamp, session_end_timestamp, is_active_session
FROM _rows
"""


def session_facts_sql(end: dt.date = DEFAULT_AS_OF, lookback_days: int = 1) -> str:
    end = as_date(end)
    start = end - dt.timedelta(days=lookback_days)
    return mart_sql(end) + SESSION_FACTS_SQL_TEMPLATE.format(start=start.isoformat(), end=end.isoformat())


# Session facts of the last two dates, and of the last four after a two-tier run.
SESSION_FACTS_SQL = session_facts_sql(DEFAULT_AS_OF, 1)
REFRESH_TWO_TIER_SQL = session_facts_sql(DEFAULT_AS_OF, 3)

"""Audits of the raw exports as stored: lateness, completeness, duplicates,
parameter hygiene and row validity. They read every row, repeats included,
and tag each with its export ('daily' or 'intraday')."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, DEFAULT_SNAPSHOT_TIME, as_date, as_datetime, fresh_location
from tidemark.functions.dates import parse_yyyymmdd, shard_of, ts_literal, utc_date
from tidemark.functions.digest import row_digest
from tidemark.functions.params import param_slot, repeated_param_keys
from tidemark.sinks.scratch import stored
from tidemark.sources.exports import read_daily, read_raw_exports
from tidemark.sources.schemas import EVENT_KEY, EXPORT_SCHEMA

LOOKBACKS = [0, 1, 2, 3, 7, 14, 30, 60]


def days_late() -> F.Column:
    """Whole days between a row's shard date and the UTC date it became visible."""
    return F.datediff(utc_date("loaded_at"), parse_yyyymmdd("shard"))


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Rows per export, shard date and days late."""
    return raw.groupBy(
        "export", parse_yyyymmdd("shard").alias("shard_date"), days_late().alias("days_late")
    ).agg(F.count(F.lit(1)).alias("rows"))


def lookback_coverage(daily: DataFrame, lookbacks: list[int] = LOOKBACKS) -> DataFrame:
    """Share of daily-export rows a refresh with each lookback would catch."""
    rows = daily.where(parse_yyyymmdd("shard").isNotNull()).select(days_late().alias("late"))
    stats = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("late") <= F.lit(n)).alias(f"c{n}") for n in lookbacks],
    )
    entries = F.array(
        *[
            F.struct(F.lit(n).alias("lookback_days"), F.col(f"c{n}").alias("caught_rows"))
            for n in lookbacks
        ]
    )
    return stats.select("rows", F.inline(entries)).select(
        "lookback_days",
        "rows",
        "caught_rows",
        F.round(F.lit(100.0) * F.col("caught_rows") / F.col("rows"), 2).alias("pct_caught"),
    )


def shard_inventory(raw: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every expected date of both exports with counts, load times and a missing flag."""
    spark = raw.sparkSession
    first, last = as_date(first), as_date(last)
    per_shard = raw.where(F.col("shard").between(shard_of(first), shard_of(last))).groupBy(
        "export", "shard"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct("event_date").alias("event_dates"),
    )
    grid = (
        spark.range(1)
        .select(F.explode(F.array(F.lit("daily"), F.lit("intraday"))).alias("export"))
        .select("export", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("shard_date"))
        .withColumn("shard", F.date_format("shard_date", "yyyyMMdd"))
    )
    out = grid.join(per_shard, ["export", "shard"], "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    return out.select(
        "export",
        "shard_date",
        rows.alias("rows"),
        (rows == 0).alias("missing"),
        "first_loaded_at",
        "last_loaded_at",
        F.coalesce("event_dates", F.lit(0)).cast("long").alias("event_dates"),
    )


def export_reconciliation(raw: DataFrame) -> DataFrame:
    """Per shard in both exports: keys only in daily, only in intraday, or in both."""
    keys = raw.groupBy("shard", *EVENT_KEY).agg(
        F.bool_or(F.col("export") == "daily").alias("_d"),
        F.bool_or(F.col("export") == "intraday").alias("_i"),
    )
    per = keys.groupBy("shard").agg(
        F.count_if("_d").alias("daily_keys"),
        F.count_if("_i").alias("intraday_keys"),
        F.count_if(F.col("_d") & F.col("_i")).alias("both_keys"),
    )
    return per.where((F.col("daily_keys") > 0) & (F.col("intraday_keys") > 0)).select(
        parse_yyyymmdd("shard").alias("shard_date"),
        "daily_keys",
        "intraday_keys",
        "both_keys",
        (F.col("daily_keys") - F.col("both_keys")).alias("daily_only"),
        (F.col("intraday_keys") - F.col("both_keys")).alias("intraday_only"),
    )


def raw_duplicate_profile(raw: DataFrame) -> DataFrame:
    """Per export and shard: rows, distinct whole rows, distinct keys, copies and conflicts.

    Three chained aggregates, each smaller than the last: whole rows, then
    keys, then shards. A digest stands for the whole row, so tasks hold and
    exchange narrow rows however long the parameter lists are.
    """
    digest = row_digest(EXPORT_SCHEMA)
    whole = (
        raw.select("export", "shard", *EVENT_KEY, digest.alias("_row"))
        .groupBy("export", "shard", *EVENT_KEY, "_row")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    keys = whole.groupBy("export", "shard", *EVENT_KEY).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    per = keys.groupBy("export", "shard").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_distinct").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    return per.withColumn("exact_copies", F.col("rows") - F.col("distinct_rows")).withColumn(
        "key_conflicts", F.col("distinct_rows") - F.col("distinct_keys")
    )


def shard_date_mismatch(raw: DataFrame) -> DataFrame:
    """Rows whose own event_date is NULL or differs from their shard."""
    bad = F.col("event_date").isNull() | (F.col("event_date") != F.col("shard"))
    return raw.where(bad).groupBy("export", "shard", "event_date").agg(F.count(F.lit(1)).alias("rows"))


def _pairs() -> F.Column:
    return F.transform(
        F.col("event_params"), lambda e: F.struct(e["key"].alias("key"), param_slot(e).alias("slot"))
    )


def param_key_profile(raw: DataFrame) -> DataFrame:
    """Parameter keys by value slot: elements, rows holding them, rows repeating the key."""
    rows = raw.select("export", "event_params", F.explode(F.array_distinct(_pairs())).alias("p"))
    same_pair = F.size(
        F.filter(
            "event_params",
            lambda e: e["key"].eqNullSafe(F.col("p.key")) & (param_slot(e) == F.col("p.slot")),
        )
    )
    same_key = F.size(F.filter("event_params", lambda e: e["key"].eqNullSafe(F.col("p.key"))))
    return rows.groupBy("export", F.col("p.key").alias("param_key"), F.col("p.slot").alias("slot")).agg(
        F.sum(same_pair).cast("long").alias("elements"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(same_key > 1).alias("repeated_rows"),
    )


def repeated_param_rows(raw: DataFrame) -> DataFrame:
    """One row per export row and per key it repeats, with the first element's values."""
    exploded = raw.select(
        "export", "shard", *EVENT_KEY, "event_params",
        F.explode(repeated_param_keys()).alias("param_key"),
    )
    matches = F.filter("event_params", lambda e: e["key"] == F.col("param_key"))
    return exploded.select(
        "export",
        "shard",
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        "event_bundle_sequence_id",
        "param_key",
        F.size(matches).alias("occurrences"),
        F.get(matches, 0)["value"]["int_value"].alias("first_int"),
        F.get(matches, 0)["value"]["string_value"].alias("first_string"),
    )


def quarantine_repeated_params(raw: DataFrame, location: str) -> DataFrame:
    """Write export rows that repeat a parameter key, whole, to a new quarantine folder.

    Returns the rows set aside. The folder must not exist, so a rerun never
    doubles the rows of an earlier run.
    """
    return stored(raw.where(F.size(repeated_param_keys()) > 0), location)


# Validation rules: name -> failing condition.
def _rules() -> dict[str, F.Column]:
    session_ok = F.exists(
        F.coalesce(F.col("event_params"), F.array()),
        lambda e: (e["key"] == F.lit("ga_session_id")) & e["value"]["int_value"].isNotNull(),
    )
    return {
        "bad_shard": parse_yyyymmdd("shard").isNull(),
        "bad_event_date": parse_yyyymmdd("event_date").isNull(),
        "no_timestamp": F.col("event_timestamp").isNull(),
        "no_visitor": F.col("user_pseudo_id").isNull(),
        "no_params": F.coalesce(F.size("event_params") <= 0, F.lit(True)),
        "no_session_id": ~F.coalesce(session_ok, F.lit(False)),
    }


def with_failures(raw: DataFrame) -> DataFrame:
    """Adds ``reasons``: the names of the rules a row fails (empty when valid)."""
    reasons = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in _rules().items()])
    )
    return raw.withColumn("reasons", reasons)


def failures_by_rule(failing: DataFrame) -> DataFrame:
    """Failing rows per export, shard and rule (a row counts under each rule it fails)."""
    return (
        failing.select("export", "shard", F.explode("reasons").alias("reason"))
        .groupBy("export", "shard", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def split_valid(raw: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """The rows that fail no rule, and those that fail any with their ``reasons``.

    Failing rows are written whole to ``location``, a new folder; valid rows are
    passed on without a copy.
    """
    checked = with_failures(raw)
    failing = stored(checked.where(F.size("reasons") > 0), location)
    return checked.where(F.size("reasons") == 0).drop("reasons"), failing


def export_freshness(raw: DataFrame, now: dt.datetime) -> DataFrame:
    """Latest shard, latest load, lag in hours and rows loaded in the last 24 hours."""
    now_ts = ts_literal(as_datetime(now))
    day_ago = ts_literal(as_datetime(now) - dt.timedelta(hours=24))
    per = raw.groupBy("export").agg(
        F.max(parse_yyyymmdd("shard")).alias("latest_shard"),
        F.max("loaded_at").alias("latest_loaded_at"),
        F.count_if((F.col("loaded_at") > day_ago) & (F.col("loaded_at") <= now_ts)).alias("rows_last_24h"),
    )
    lag = (F.unix_micros(now_ts) - F.unix_micros("latest_loaded_at")) / F.lit(3_600_000_000.0)
    return per.select("export", "latest_shard", "latest_loaded_at", lag.alias("lag_hours"), "rows_last_24h")


def attribution_gap(raw: DataFrame) -> DataFrame:
    """Events lacking session or collected traffic-source attribution, per export and shard."""
    per = raw.groupBy("export", "shard").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("session_traffic_source_last_click.source").isNull()).alias("missing_session_source"),
        F.count_if(F.col("collected_traffic_source.source").isNull()).alias("missing_collected_source"),
    )
    return per.withColumn(
        "pct_missing_session_source",
        F.round(F.lit(100.0) * F.col("missing_session_source") / F.col("events"), 1),
    )


def param_drift(daily: DataFrame, day: dt.date, baseline_days: int = 7) -> DataFrame:
    """Parameter (key, slot) pairs that appear on ``day`` or vanish from it against the previous days."""
    day = as_date(day)
    target = shard_of(day)
    pairs = daily.select("shard", F.explode(F.array_distinct(_pairs())).alias("p"))
    per = pairs.groupBy(F.col("p.key").alias("param_key"), F.col("p.slot").alias("slot")).agg(
        F.count_if(F.col("shard") == F.lit(target)).alias("rows_on_date"),
        F.count_if(F.col("shard") < F.lit(target)).alias("rows_before"),
    )
    status = (
        F.when((F.col("rows_on_date") > 0) & (F.col("rows_before") == 0), F.lit("appeared"))
        .when((F.col("rows_on_date") == 0) & (F.col("rows_before") > 0), F.lit("vanished"))
    )
    return per.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "param_key", "slot", "status", "rows_on_date", "rows_before"
    )


# ------------------------------------------------------------------- wrappers
def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_profile(read_raw_exports(spark, root))


def lookback_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return lookback_coverage(read_daily(spark, root))


def shard_inventory_report(spark: SparkSession, root: str, first: dt.date = dt.date(2026, 1, 1), last: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return shard_inventory(read_raw_exports(spark, root), first, last)


def export_reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    return export_reconciliation(read_raw_exports(spark, root))


def raw_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return raw_duplicate_profile(read_raw_exports(spark, root))


def shard_date_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    return shard_date_mismatch(read_raw_exports(spark, root))


def param_key_report(spark: SparkSession, root: str) -> DataFrame:
    return param_key_profile(read_raw_exports(spark, root))


def repeated_param_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Set rows with repeated parameter keys aside in ``quarantine`` and list the keys."""
    location = quarantine or fresh_location(spark, "repeated-params")
    return repeated_param_rows(quarantine_repeated_params(read_raw_exports(spark, root), location))


def validation_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Set invalid rows aside in ``quarantine`` and count them by rule."""
    location = quarantine or fresh_location(spark, "invalid-rows")
    _, failing = split_valid(read_raw_exports(spark, root), location)
    return failures_by_rule(failing)


def freshness_report(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_SNAPSHOT_TIME) -> DataFrame:
    return export_freshness(read_raw_exports(spark, root), now)


def attribution_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return attribution_gap(read_raw_exports(spark, root))


def param_drift_report(spark: SparkSession, root: str, day: dt.date = DEFAULT_AS_OF - dt.timedelta(days=1), baseline_days: int = 7) -> DataFrame:
    start = as_date(day) - dt.timedelta(days=baseline_days)
    return param_drift(read_daily(spark, root, start, day), day, baseline_days)



# DuckDB statements of the export audits, as independent references.
_RAW_SQL = """
WITH raw AS (
  SELECT 'daily' AS export, * FROM daily_export
  UNION ALL BY NAME
  SELECT 'intraday' AS export, * FROM intraday_export
)
"""
_SHARD_DATE = "CASE WHEN regexp_full_match(shard, '[0-9]{8}') THEN try_strptime(shard, '%Y%m%d')::DATE END"

LATE_ARRIVAL_PROFILE_SQL = _RAW_SQL + f"""
SELECT export, {_SHARD_DATE} AS shard_date,
       date_diff('day', {_SHARD_DATE}, (loaded_at AT TIME ZONE 'UTC')::DATE)::INT AS days_late,
       count(*) AS rows
FROM raw GROUP BY 1, 2, 3
"""

LOOKBACK_COVERAGE_SQL = f"""
WITH r AS (SELECT date_diff('day', {_SHARD_DATE}, (loaded_at AT TIME ZONE 'UTC')::DATE) AS late
           FROM daily_export WHERE {_SHARD_DATE} IS NOT NULL),
l AS (SELECT unnest([0, 1, 2, 3, 7, 14, 30, 60]) AS lookback_days)
SELECT lookback_days::INT AS lookback_days, (SELECT count(*) FROM r) AS rows,
       (SELECT count(*) FROM r WHERE late <= lookback_days) AS caught_rows,
       round(100.0 * (SELECT count(*) FROM r WHERE late <= lookback_days) / (SELECT count(*) FROM r), 2) AS pct_caught
FROM l
"""

SHARD_INVENTORY_SQL = _RAW_SQL + """
, g AS (SELECT e.export, d::DATE AS shard_date, strftime(d, '%Y%m%d') AS shard
        FROM (VALUES ('daily'), ('intraday')) e(export),
             generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY) s(d)),
a AS (SELECT export, shard, count(*) AS rows, min(loaded_at) AS first_loaded_at,
             max(loaded_at) AS last_loaded_at, count(DISTINCT event_date) AS event_dates
      FROM raw GROUP BY 1, 2)
SELECT g.export, g.shard_date, coalesce(a.rows, 0) AS rows, coalesce(a.rows, 0) = 0 AS missing,
       a.first_loaded_at, a.last_loaded_at, coalesce(a.event_dates, 0) AS event_dates
FROM g LEFT JOIN a ON g.export = a.export AND g.shard = a.shard
"""

EXPORT_RECONCILIATION_SQL = _RAW_SQL + f"""
, k AS (SELECT shard, bool_or(export = 'daily') AS d, bool_or(export = 'intraday') AS i
        FROM raw GROUP BY shard, user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id),
p AS (SELECT shard, count(*) FILTER (WHERE d) AS daily_keys, count(*) FILTER (WHERE i) AS intraday_keys,
             count(*) FILTER (WHERE d AND i) AS both_keys FROM k GROUP BY 1)
SELECT {_SHARD_DATE} AS shard_date, daily_keys, intraday_keys, both_keys,
       daily_keys - both_keys AS daily_only, intraday_keys - both_keys AS intraday_only
FROM p WHERE daily_keys > 0 AND intraday_keys > 0
"""

RAW_DUPLICATE_PROFILE_SQL = _RAW_SQL + """
, r AS (SELECT export, shard, count(*) AS rows FROM raw GROUP BY 1, 2),
dr AS (SELECT export, shard, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw) GROUP BY 1, 2),
dk AS (SELECT export, shard, count(*) AS distinct_keys
       FROM (SELECT DISTINCT export, shard, user_pseudo_id, event_timestamp, event_name,
                    event_bundle_sequence_id FROM raw) GROUP BY 1, 2)
SELECT r.export, r.shard, rows, distinct_rows, distinct_keys,
       rows - distinct_rows AS exact_copies, distinct_rows - distinct_keys AS key_conflicts
FROM r JOIN dr ON r.export = dr.export AND r.shard IS NOT DISTINCT FROM dr.shard
       JOIN dk ON r.export = dk.export AND r.shard IS NOT DISTINCT FROM dk.shard
"""

SHARD_DATE_MISMATCH_SQL = _RAW_SQL + """
SELECT export, shard, event_date, count(*) AS rows
FROM raw WHERE event_date IS NULL OR event_date <> shard GROUP BY 1, 2, 3
"""

ATTRIBUTION_GAP_SQL = _RAW_SQL + """
SELECT export, shard, count(*) AS events,
       count(*) FILTER (WHERE session_traffic_source_last_click.source IS NULL) AS missing_session_source,
       count(*) FILTER (WHERE collected_traffic_source.source IS NULL) AS missing_collected_source,
       round(100.0 * count(*) FILTER (WHERE session_traffic_source_last_click.source IS NULL) / count(*), 1)
         AS pct_missing_session_source
FROM raw GROUP BY 1, 2
"""

EXPORT_FRESHNESS_SQL = _RAW_SQL + f"""
SELECT export, max({_SHARD_DATE}) AS latest_shard, max(loaded_at) AS latest_loaded_at,
       epoch_us(TIMESTAMPTZ '2026-03-31 21:00:00+00' - max(loaded_at)) / 3600000000.0 AS lag_hours,
       count(*) FILTER (WHERE loaded_at > TIMESTAMPTZ '2026-03-30 21:00:00+00'
                          AND loaded_at <= TIMESTAMPTZ '2026-03-31 21:00:00+00') AS rows_last_24h
FROM raw GROUP BY 1
"""

PARAM_KEY_PROFILE_SQL = """
WITH exports AS (
  SELECT 'daily' AS export, event_params FROM daily_export
  UNION ALL SELECT 'intraday', event_params FROM intraday_export
), numbered AS (SELECT *, row_number() OVER () AS id FROM exports
), elements AS (SELECT export, id, unnest(event_params) AS p FROM numbered
), slots AS (
  SELECT export, id, p.key AS param_key, count(*) OVER (PARTITION BY id, p.key) AS times,
         list_filter([CASE WHEN p.value.string_value IS NOT NULL THEN 'string_value' END,
                      CASE WHEN p.value.int_value IS NOT NULL THEN 'int_value' END,
                      CASE WHEN p.value.double_value IS NOT NULL THEN 'double_value' END], lambda s: s IS NOT NULL) AS filled
  FROM elements WHERE p IS NOT NULL
)
SELECT export, param_key, CASE len(filled) WHEN 0 THEN 'none' WHEN 1 THEN filled[1] ELSE 'multiple' END AS slot,
       count(*) AS elements, count(DISTINCT id) AS rows, count(DISTINCT id) FILTER (WHERE times > 1) AS repeated_rows
FROM slots GROUP BY 1, 2, 3
"""

# Parameters of 30 March 2026 against those of the seven dates before.
PARAM_DRIFT_SQL = """
WITH numbered AS (
  SELECT row_number() OVER () AS id, shard = '20260330' AS new, event_params
  FROM daily_export WHERE shard BETWEEN '20260323' AND '20260330'
), elements AS (SELECT id, new, unnest(event_params) AS p FROM numbered
), slots AS (
  SELECT id, new, p.key AS param_key,
         list_filter([CASE WHEN p.value.string_value IS NOT NULL THEN 'string_value' END,
                      CASE WHEN p.value.int_value IS NOT NULL THEN 'int_value' END,
                      CASE WHEN p.value.double_value IS NOT NULL THEN 'double_value' END], lambda s: s IS NOT NULL) AS filled
  FROM elements WHERE p IS NOT NULL
), counts AS (
  SELECT param_key, CASE len(filled) WHEN 0 THEN 'none' WHEN 1 THEN filled[1] ELSE 'multiple' END AS slot,
         count(DISTINCT id) FILTER (WHERE new) AS rows_on_date, count(DISTINCT id) FILTER (WHERE NOT new) AS rows_before
  FROM slots GROUP BY 1, 2
)
SELECT param_key, slot, CASE WHEN rows_before = 0 THEN 'appeared' ELSE 'vanished' END AS status, rows_on_date, rows_before
FROM counts WHERE rows_on_date = 0 OR rows_before = 0
"""

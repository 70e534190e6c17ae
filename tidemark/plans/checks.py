"""Data-quality checks run after a refresh.

Each check returns the violating rows (empty when healthy). Windows end at
``as_of`` and comparisons with thresholds are strict. ``run_checks`` runs all
seven mart and session checks and reports violations per check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import (
    DEFAULT_AS_OF,
    DEFAULT_REPORT_TIME,
    PRICE_PER_TB_USD,
    as_date,
    as_datetime,
    ensure_checkpoint_dir,
)
from tidemark.functions.dates import ts_literal
from tidemark.functions.predicates import DENIED, GRANTED, is_direct_pair
from tidemark.operators.dedup import first_per_group
from tidemark.operators.flatten import flatten_exports, keep_window
from tidemark.operators.sessions import session_facts
from tidemark.plans.inputs import events_for
from tidemark.plans.refresh import build_events
from tidemark.sources.exports import read_daily, read_job_log
from tidemark.sources.schemas import APPEND_COLUMNS, MART_COLUMNS

GIB = 1024**3


def _days(as_of: dt.date, back: int) -> F.Column:
    d = as_date(as_of)
    return F.col("event_date").between(F.lit(d - dt.timedelta(days=back)), F.lit(d))


def _pct(num: F.Column, den: F.Column) -> F.Column:
    return F.round(num / den * F.lit(100.0), 1)


def check_volume(mart: DataFrame, as_of: dt.date = DEFAULT_AS_OF, include_missing: bool = False) -> DataFrame:
    """Flag ``as_of`` when its row count is below 0.5x or above 2x the mean of ``[D-8, D-1]``.

    The mean is over dates present in the baseline (absent dates are not
    zeros). One aggregate gives both the day's count and the baseline mean.
    """
    d = as_date(as_of)
    counts = mart.where(_days(d, 8)).groupBy("event_date").agg(F.count(F.lit(1)).alias("n"))
    today = F.col("event_date") == F.lit(d)
    stats = counts.agg(
        F.max(F.when(today, F.col("n"))).alias("row_count"),
        F.avg(F.when(~today, F.col("n"))).alias("avg_rows"),
    )
    if include_missing:
        stats = stats.withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("long"))
    return stats.where(
        F.col("row_count").isNotNull()
        & F.col("avg_rows").isNotNull()
        & ((F.col("row_count") < 0.5 * F.col("avg_rows")) | (F.col("row_count") > 2 * F.col("avg_rows")))
    ).select(
        F.lit(d).alias("event_date"),
        "row_count",
        "avg_rows",
        _pct(F.col("row_count") - F.col("avg_rows"), F.col("avg_rows")).alias("pct_change"),
    )


def check_null_rates(mart: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Dates of ``[D-3, D]`` whose NULL visitor, timestamp or session-id rate is too high."""
    n = F.count(F.lit(1))
    rates = mart.where(_days(as_of, 3)).groupBy("event_date").agg(
        (F.count_if(F.col("user_pseudo_id").isNull()) / n).alias("pct_null_user_pseudo_id"),
        (F.count_if(F.col("event_timestamp").isNull()) / n).alias("pct_null_timestamp"),
        (F.count_if(F.col("ga_session_id").isNull()) / n).alias("pct_null_session_id"),
        (F.count_if(F.col("session_source").isNull()) / n).alias("pct_null_session_source"),
    )
    return rates.where(
        (F.col("pct_null_user_pseudo_id") > 0.01)
        | (F.col("pct_null_timestamp") > 0)
        | (F.col("pct_null_session_id") > 0.05)
    )


def check_event_drop(mart: DataFrame, as_of: dt.date = DEFAULT_AS_OF, include_missing: bool = False) -> DataFrame:
    """Event names whose count on ``as_of`` fell below 30% of their mean over ``[D-7, D-1]``."""
    d = as_date(as_of)
    counts = mart.where(_days(d, 7)).groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    base = (
        counts.where(F.col("event_date") < F.lit(d))
        .groupBy("event_name")
        .agg(F.avg("event_count").alias("avg_count"))
    )
    today = counts.where(F.col("event_date") == F.lit(d)).drop("event_date")
    how = "right" if include_missing else "inner"
    joined = today.join(base, "event_name", how).select(
        F.lit(d).alias("event_date"),
        "event_name",
        F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"),
        "avg_count",
    )
    return (
        joined.where(F.col("event_name").isNotNull() & (F.col("event_count") < 0.3 * F.col("avg_count")))
        .withColumn("pct_change", _pct(F.col("event_count") - F.col("avg_count"), F.col("avg_count")))
        .orderBy("pct_change")
    )


def check_duplicates(events: DataFrame, as_of: dt.date = DEFAULT_AS_OF, max_copies: int = 2) -> DataFrame:
    """Dedup keys of ``[D-3, D]`` stored more than ``max_copies`` times."""
    keys = ["event_date", "user_pseudo_id", "event_timestamp", "event_name", "event_bundle_sequence_id"]
    return (
        events.where(_days(as_of, 3))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > max_copies)
    )


def check_direct_share(mart: DataFrame, as_of: dt.date = DEFAULT_AS_OF, limit_pct: float = 80.0) -> DataFrame:
    """Dates of ``[D-3, D]`` where over 80% of sessions start as direct traffic."""
    first = first_per_group(
        mart.where(_days(as_of, 3)),
        ["user_pseudo_id", "ga_session_id"],
        [
            F.col("event_timestamp").asc_nulls_first(),
            F.col("event_date").asc_nulls_first(),
            F.col("session_source").asc_nulls_first(),
            F.col("session_medium").asc_nulls_first(),
        ],
    )
    daily = first.groupBy("event_date").agg(
        F.count_if(is_direct_pair()).alias("direct_sessions"),
        F.count(F.lit(1)).alias("total_sessions"),
    )
    return daily.withColumn(
        "pct_direct", _pct(F.col("direct_sessions"), F.col("total_sessions"))
    ).where(F.col("pct_direct") > limit_pct)


def check_consent(mart: DataFrame, as_of: dt.date = DEFAULT_AS_OF, limit_pct: float = 30.0) -> DataFrame:
    """Dates of ``[D-3, D]`` where over 30% of events deny analytics consent."""
    c = F.col("analytics_storage_consent")
    daily = mart.where(_days(as_of, 3)).groupBy("event_date").agg(
        F.count_if(c == F.lit(GRANTED)).alias("granted"),
        F.count_if(c == F.lit(DENIED)).alias("denied"),
        F.count_if(c.isNull()).alias("unknown"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return (
        daily.withColumn("pct_denied", _pct(F.col("denied"), F.col("_rows")))
        .where(F.col("pct_denied") > limit_pct)
        .drop("_rows")
    )


def check_registration(sessions: DataFrame, as_of: dt.date = DEFAULT_AS_OF, limit: int = 10) -> DataFrame:
    """Dates of ``[D-3, D]`` with more than 10 session rows that registered mid-session."""
    return (
        sessions.where(_days(as_of, 3) & F.col("has_registration_mid_session"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("registration_sessions"),
            F.count_if(is_direct_pair()).alias("direct_after_registration"),
        )
        .where(F.col("registration_sessions") > limit)
    )


def job_cost_report(
    jobs: DataFrame,
    now: dt.datetime = DEFAULT_REPORT_TIME,
    pattern: str = "%mart%",
    hours: int = 1,
    limit: int = 10,
    price_per_tb: float = PRICE_PER_TB_USD,
) -> DataFrame:
    """The newest query jobs of the last ``hours`` whose SQL text matches ``pattern`` (LIKE)."""
    now = as_datetime(now)
    since = now - dt.timedelta(hours=hours)
    bytes_ = F.col("total_bytes_billed")
    return (
        jobs.where(
            (F.col("job_type") == F.lit("QUERY"))
            & F.col("creation_time").between(ts_literal(since), ts_literal(now))
            & F.col("query").like(pattern)
        )
        .orderBy(F.col("creation_time").desc(), F.col("job_id").asc())
        .limit(limit)
        .select(
            "job_id",
            "creation_time",
            "query",
            (bytes_ / F.lit(GIB)).alias("gib_billed"),
            (bytes_ / F.lit(1e12) * F.lit(price_per_tb)).alias("estimated_cost_usd"),
        )
    )


CHECK_NAMES = ["volume", "null_rates", "event_drop", "duplicates", "direct_share", "consent", "registration"]


class ChecksFailed(RuntimeError):
    """Raised by ``run_checks(fail=True)`` when any check reports violations."""


def run_checks(
    mart: DataFrame,
    sessions: DataFrame,
    appended: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    fail: bool = False,
) -> DataFrame:
    """Run all seven checks and return one (check_name, violations) row per check.

    The seven counts are computed by one Spark job (a union of per-check
    counts). With ``fail=True`` the run raises after all checks ran, naming the
    failing checks.
    """
    spark = mart.sparkSession
    results = {
        "volume": check_volume(mart, as_of),
        "null_rates": check_null_rates(mart, as_of),
        "event_drop": check_event_drop(mart, as_of),
        "duplicates": check_duplicates(appended, as_of),
        "direct_share": check_direct_share(mart, as_of),
        "consent": check_consent(mart, as_of),
        "registration": check_registration(sessions, as_of),
    }
    counted = None
    for name in CHECK_NAMES:
        part = results[name].agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )
        counted = part if counted is None else counted.unionByName(part)
    if not fail:
        return counted
    rows = counted.collect()
    failing = [r["check_name"] for r in rows if r["violations"] > 0]
    if failing:
        raise ChecksFailed(f"data-quality checks failed: {', '.join(failing)}")
    return spark.createDataFrame(rows, counted.schema)


# ------------------------------------------------------------------- wrappers
def _mart(spark: SparkSession, root: str, as_of: dt.date, mart: DataFrame | None, columns: list[str]) -> DataFrame:
    return events_for(spark, root, columns, as_of, mart)


def check_volume_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    return check_volume(_mart(spark, root, as_of, mart, ["event_date"]), as_of)


def check_null_rates_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    cols = ["event_date", "user_pseudo_id", "event_timestamp", "ga_session_id", "session_source"]
    return check_null_rates(_mart(spark, root, as_of, mart, cols), as_of)


def check_event_drop_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    return check_event_drop(_mart(spark, root, as_of, mart, ["event_date", "event_name"]), as_of)


def appended_events(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What a checkpointed append from an empty table holds: every daily row, repeats kept."""
    d = as_date(as_of)
    raw = read_daily(spark, root, dt.date(d.year, 1, 1), d)
    return keep_window(flatten_exports(raw, None, APPEND_COLUMNS), None, None).select(*APPEND_COLUMNS)


def check_duplicates_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return check_duplicates(appended_events(spark, root, as_of), as_of)


def check_direct_share_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    cols = ["event_date", "user_pseudo_id", "ga_session_id", "event_timestamp", "session_source", "session_medium"]
    return check_direct_share(_mart(spark, root, as_of, mart, cols), as_of)


def check_consent_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    return check_consent(_mart(spark, root, as_of, mart, ["event_date", "analytics_storage_consent"]), as_of)


def recent_sessions(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None, lookback_days: int = 3) -> DataFrame:
    """Session facts of ``[D-L, D]`` over a mart of all dates."""
    events = _mart(spark, root, as_of, mart, MART_COLUMNS)
    return session_facts(events.where(_days(as_of, lookback_days)))


def check_registration_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    return check_registration(recent_sessions(spark, root, as_of, mart), as_of)


def run_checks_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, fail: bool = False) -> DataFrame:
    """All seven checks over the mart built from every shard, sessions of ``[D-3, D]``.

    The checks read at most the nine dates ``[D-8, D]``; that slice of the
    deduplicated mart is computed once and checkpointed to the shared folder,
    so the seven checks do not each redo the full-history dedup.
    """
    d = as_date(as_of)
    ensure_checkpoint_dir(spark)
    full = build_events(spark, root, MART_COLUMNS, None, d, stable_ties=False)
    mart = full.where(_days(d, 8)).checkpoint()
    return run_checks(mart, session_facts(mart.where(_days(d, 3))), appended_events(spark, root, d), d, fail)


def job_cost_report_job(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_REPORT_TIME, pattern: str = "%mart%") -> DataFrame:
    return job_cost_report(read_job_log(spark, root), now, pattern)


# DuckDB statements of the checks over the exports, as independent references.
def _mart_sql() -> str:
    from tidemark.plans.refresh import mart_sql

    return mart_sql()


CHECK_VOLUME_SQL = _mart_sql() + """
, c AS (SELECT event_date, count(*) AS n FROM mart
        WHERE event_date BETWEEN DATE '2026-03-23' AND DATE '2026-03-31' GROUP BY 1),
s AS (SELECT max(n) FILTER (WHERE event_date = DATE '2026-03-31') AS row_count,
             avg(n) FILTER (WHERE event_date < DATE '2026-03-31') AS avg_rows FROM c)
SELECT DATE '2026-03-31' AS event_date, row_count::BIGINT AS row_count, avg_rows,
       round((row_count - avg_rows) / avg_rows * 100, 1) AS pct_change
FROM s WHERE row_count IS NOT NULL AND avg_rows IS NOT NULL
  AND (row_count < 0.5 * avg_rows OR row_count > 2 * avg_rows)
"""

CHECK_NULL_RATES_SQL = _mart_sql() + """
, r AS (SELECT event_date,
          (count(*) FILTER (WHERE user_pseudo_id IS NULL))::DOUBLE / count(*) AS pct_null_user_pseudo_id,
          (count(*) FILTER (WHERE event_timestamp IS NULL))::DOUBLE / count(*) AS pct_null_timestamp,
          (count(*) FILTER (WHERE ga_session_id IS NULL))::DOUBLE / count(*) AS pct_null_session_id,
          (count(*) FILTER (WHERE session_source IS NULL))::DOUBLE / count(*) AS pct_null_session_source
        FROM mart WHERE event_date BETWEEN DATE '2026-03-28' AND DATE '2026-03-31' GROUP BY 1)
SELECT * FROM r WHERE pct_null_user_pseudo_id > 0.01 OR pct_null_timestamp > 0 OR pct_null_session_id > 0.05
"""

CHECK_EVENT_DROP_SQL = _mart_sql() + """
, c AS (SELECT event_date, event_name, count(*) AS n FROM mart
        WHERE event_date BETWEEN DATE '2026-03-24' AND DATE '2026-03-31' GROUP BY 1, 2),
b AS (SELECT event_name, avg(n) AS avg_count FROM c WHERE event_date < DATE '2026-03-31' GROUP BY 1),
t AS (SELECT event_name, n FROM c WHERE event_date = DATE '2026-03-31')
SELECT DATE '2026-03-31' AS event_date, t.event_name, t.n::BIGINT AS event_count, b.avg_count,
       round((t.n - b.avg_count) / b.avg_count * 100, 1) AS pct_change
FROM t JOIN b ON t.event_name = b.event_name
WHERE t.n < 0.3 * b.avg_count
"""

CHECK_CONSENT_SQL = _mart_sql() + """
, d AS (SELECT event_date,
          count(*) FILTER (WHERE analytics_storage_consent = 'Granted') AS granted,
          count(*) FILTER (WHERE analytics_storage_consent = 'Denied') AS denied,
          count(*) FILTER (WHERE analytics_storage_consent IS NULL) AS unknown,
          count(*) AS n
        FROM mart WHERE event_date BETWEEN DATE '2026-03-28' AND DATE '2026-03-31' GROUP BY 1)
SELECT event_date, granted, denied, unknown, round(denied / n * 100, 1) AS pct_denied
FROM d WHERE round(denied / n * 100, 1) > 30
"""

CHECK_DIRECT_SHARE_SQL = _mart_sql() + """
, f AS (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id
            ORDER BY event_timestamp NULLS FIRST, event_date NULLS FIRST,
                     session_source NULLS FIRST, session_medium NULLS FIRST) AS rn
          FROM mart WHERE event_date BETWEEN DATE '2026-03-28' AND DATE '2026-03-31')
        WHERE rn = 1),
d AS (SELECT event_date,
        count(*) FILTER (WHERE session_source = '(direct)' AND session_medium = '(none)') AS direct_sessions,
        count(*) AS total_sessions FROM f GROUP BY 1)
SELECT event_date, direct_sessions, total_sessions,
       round(direct_sessions / total_sessions * 100, 1) AS pct_direct
FROM d WHERE round(direct_sessions / total_sessions * 100, 1) > 80
"""

JOB_COST_REPORT_SQL = """
SELECT job_id, creation_time, query,
       total_bytes_billed / 1073741824.0 AS gib_billed,
       total_bytes_billed / 1e12 * 6.25 AS estimated_cost_usd
FROM job_log
WHERE job_type = 'QUERY'
  AND creation_time BETWEEN TIMESTAMPTZ '2026-03-31 05:00:00+00' AND TIMESTAMPTZ '2026-03-31 06:00:00+00'
  AND query LIKE '%mart%'
ORDER BY creation_time DESC, job_id
LIMIT 10
"""

"""Visitor-level models: attribution, identity, activity, cohorts and value.

Every function here takes mart rows (``events``) and returns a DataFrame; the
``*_report(spark, root)`` wrappers read the mart's columns they need, from a
stored mart when given one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, fresh_location
from tidemark.functions.dates import MICROS_PER_DAY
from tidemark.functions.predicates import DIRECT_MEDIUM, DIRECT_SOURCE, is_granted
from tidemark.operators.components import connected_components
from tidemark.plans.inputs import events_for
from tidemark.sinks.scratch import Scratch, stored


def _purchase() -> F.Column:
    return F.col("event_name") == F.lit("purchase")


def _page_view() -> F.Column:
    return F.col("event_name") == F.lit("page_view")


def _rev() -> F.Column:
    return F.col("ecommerce.purchase_revenue")


def _both_ids() -> F.Column:
    return F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()




def _purchase_revenue() -> F.Column:
    return F.coalesce(F.sum(F.when(_purchase(), _rev())), F.lit(0.0))


# ---------------------------------------------------------------- attribution
def first_touch(events: DataFrame) -> DataFrame:
    """Visitors, purchasers and revenue by the source/medium of each visitor's first event."""
    visitors = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(
            F.min(
                F.struct(
                    F.col("event_timestamp").isNull().alias("_null_last"),
                    "event_timestamp",
                    "session_source",
                    "session_medium",
                )
            ).alias("first"),
            F.bool_or(_purchase()).alias("purchased"),
            F.sum(F.when(_purchase(), _rev())).alias("revenue"),
        )
    )
    return visitors.groupBy(
        F.col("first.session_source").alias("first_source"),
        F.col("first.session_medium").alias("first_medium"),
    ).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if("purchased").alias("purchasers"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def last_non_direct(events: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Credit each purchase to its session source, or when direct to the latest earlier
    non-direct source of the visitor within ``lookback_days``.

    An as-of lookup per visitor done in two levels so that a hot visitor is
    never one task: first inside (visitor, UTC day), then across days through a
    one-row-per-day summary of the visitor's latest non-direct touch.
    """
    limit = lookback_days * MICROS_PER_DAY
    rows = events.where(F.col("user_pseudo_id").isNotNull()).withColumn(
        "_day", F.floor(F.col("event_timestamp") / F.lit(MICROS_PER_DAY))
    )
    direct = F.col("session_source").isNull() | (F.col("session_source") == F.lit(DIRECT_SOURCE))
    # One touch per (visitor, time): the smallest (source, medium) among ties.
    touches = (
        rows.where(~direct & F.col("event_timestamp").isNotNull())
        .groupBy("user_pseudo_id", "_day", "event_timestamp")
        .agg(F.min(F.struct("session_source", "session_medium")).alias("_t"))
    )
    touch_type = touches.schema["_t"].dataType
    purchases = rows.where(_purchase()).select(
        "user_pseudo_id",
        "_day",
        "event_timestamp",
        F.lit(None).cast(touch_type).alias("_t"),
        F.lit(True).alias("_is_purchase"),
        "event_date",
        "session_source",
        "session_medium",
        _rev().alias("_revenue"),
        direct.alias("_direct"),
    )
    stacked = purchases.unionByName(
        touches.withColumn("_is_purchase", F.lit(False)), allowMissingColumns=True
    )
    same_day = (
        Window.partitionBy("user_pseudo_id", "_day")
        .orderBy("event_timestamp")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    latest_touch = F.max(F.when(F.col("_t").isNotNull(), F.struct("event_timestamp", "_t")))
    credited = stacked.withColumn("_same_day", latest_touch.over(same_day)).where("_is_purchase")

    per_day = touches.groupBy("user_pseudo_id", "_day").agg(
        F.max(F.struct("event_timestamp", "_t")).alias("_day_last")
    )
    purchase_days = purchases.select("user_pseudo_id", "_day").distinct()
    earlier_days = (
        Window.partitionBy("user_pseudo_id")
        .orderBy("_day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    before = (
        per_day.unionByName(purchase_days, allowMissingColumns=True)
        .withColumn("_before", F.max("_day_last").over(earlier_days))
        .groupBy("user_pseudo_id", "_day")
        .agg(F.max("_before").alias("_before"))
    )
    credited = credited.join(before, ["user_pseudo_id", "_day"], "left")
    candidate = F.coalesce(F.col("_same_day"), F.col("_before"))
    within = candidate.isNotNull() & (
        F.col("event_timestamp") - candidate["event_timestamp"] <= F.lit(limit)
    )
    source = (
        F.when(~F.col("_direct"), F.col("session_source"))
        .when(within, candidate["_t"]["session_source"])
        .otherwise(F.lit(DIRECT_SOURCE))
    )
    medium = (
        F.when(~F.col("_direct"), F.col("session_medium"))
        .when(within, candidate["_t"]["session_medium"])
        .otherwise(F.lit(DIRECT_MEDIUM))
    )
    return (
        credited.select("event_date", source.alias("source"), medium.alias("medium"), "_revenue")
        .groupBy("event_date", "source", "medium")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def registration_attribution(events: DataFrame) -> DataFrame:
    """Attribution before and after the first identified event of sessions that signed in."""
    keyed = events.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    key = ["user_pseudo_id", "ga_session_id"]
    anon = F.col("user_id").isNull()
    sessions = keyed.groupBy(*key).agg(
        F.min(F.when(anon, F.col("event_timestamp"))).alias("_first_anon"),
        F.max(F.when(~anon, F.col("event_timestamp"))).alias("_last_known"),
        F.min(F.when(~anon, F.col("event_timestamp"))).alias("registered_at"),
        F.min("user_id").alias("user_id"),
        F.min(
            F.struct(
                F.col("event_timestamp").isNull().alias("_n"),
                "event_timestamp",
                "event_name",
                "session_source",
                "session_medium",
            )
        ).alias("_before"),
    ).where(F.col("_first_anon") < F.col("_last_known"))
    after = (
        keyed.join(sessions.select(*key, "registered_at"), key)
        .where(F.col("event_timestamp") >= F.col("registered_at"))
        .groupBy(*key)
        .agg(
            F.min(
                F.struct("event_timestamp", "event_name", "session_source", "session_medium")
            ).alias("_after")
        )
    )
    out = sessions.join(after, key, "left")
    sb, mb = F.col("_before.session_source"), F.col("_before.session_medium")
    sa, ma = F.col("_after.session_source"), F.col("_after.session_medium")
    return out.select(
        *key,
        "user_id",
        "registered_at",
        sb.alias("source_before"),
        mb.alias("medium_before"),
        sa.alias("source_after"),
        ma.alias("medium_after"),
        (~(sb.eqNullSafe(sa) & mb.eqNullSafe(ma))).alias("changed"),
    )


# ------------------------------------------------------------------- identity
def identity_components(events: DataFrame) -> DataFrame:
    """Connected components of visitor ids linked through shared login ids.

    Visitors and logins are the two kinds of nodes of one graph; a one-letter
    prefix keeps equal ids apart and sorts visitors first, so a component's
    smallest node is always a visitor. The result is stored under the shared
    folder, because the tables it comes from are dropped on return.
    """
    spark = events.sparkSession
    known = events.where(F.col("user_pseudo_id").isNotNull())
    visitor, login = F.concat(F.lit("a"), "user_pseudo_id"), F.concat(F.lit("b"), "user_id")
    # A visitor who never signed in is linked to itself only.
    links = known.select(visitor.alias("u"), F.coalesce(login, visitor).alias("v")).distinct()
    with Scratch(spark, "identity") as scratch:
        labels = connected_components(scratch.store(links, "links"), scratch)
        is_visitor = F.col("node").startswith("a")
        sizes = labels.groupBy("label").agg(
            F.count_if(~is_visitor).alias("user_ids"), F.count_if(is_visitor).alias("visitors")
        )
        people = (
            labels.where(is_visitor)
            .join(sizes, "label")
            .select(
                F.expr("substring(node, 2)").alias("user_pseudo_id"),
                F.expr("substring(label, 2)").alias("person_id"),
                "user_ids",
                "visitors",
            )
        )
        return stored(people, fresh_location(spark, "identity"))


# ------------------------------------------------------------------- activity
def rolling_active(events: DataFrame) -> DataFrame:
    """Daily, 7-day and 28-day active visitors for every date of the mart.

    Each (visitor, active date) covers the following dates up to the visitor's
    next active date or 27 days on, so every (visitor, date) pair is produced
    once and counted without a distinct over windows.
    """
    active = (
        events.where(F.col("user_pseudo_id").isNotNull() & (F.col("is_active_user") == F.lit(True)))
        .select("user_pseudo_id", "event_date")
        .distinct()
    )
    nxt = F.lead("event_date").over(Window.partitionBy("user_pseudo_id").orderBy("event_date"))
    spans = active.withColumn("_next", nxt).select(
        "event_date",
        F.explode(
            F.sequence(
                F.col("event_date"),
                F.least(F.date_add("event_date", 27), F.date_sub(F.coalesce("_next", F.date_add("event_date", 28)), 1)),
            )
        ).alias("_day"),
    )
    lag_days = F.datediff("_day", "event_date")
    counts = spans.groupBy(F.col("_day").alias("event_date")).agg(
        F.count_if(lag_days == 0).alias("dau"),
        F.count_if(lag_days < 7).alias("wau"),
        F.count(F.lit(1)).alias("mau"),
    )
    bounds = events.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    return spine.join(counts, "event_date", "left").select(
        "event_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("dau", "wau", "mau")],
    )


def new_vs_returning(events: DataFrame) -> DataFrame:
    """Daily visitors split into first-seen and returning."""
    days = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", "event_date")
        .distinct()
    )
    first = F.min("event_date").over(Window.partitionBy("user_pseudo_id"))
    return (
        days.withColumn("_first", first)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count_if(F.col("event_date") == F.col("_first")).alias("new_visitors"),
        )
        .withColumn("returning_visitors", F.col("visitors") - F.col("new_visitors"))
    )


def visitor_summary(events: DataFrame) -> DataFrame:
    """One profile row per visitor."""
    return (
        events.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("ga_session_id").alias("sessions"),
            F.count_if(_purchase()).alias("purchases"),
            _purchase_revenue().alias("revenue"),
            F.count_distinct("user_id").alias("user_ids"),
            (F.count_if(is_granted()) / F.count(F.lit(1))).alias("granted_share"),
        )
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Distinct active visitors by first-seen ISO week and weeks since."""
    day = F.col("event_date")
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, 7))
    weeks = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", monday.alias("week"))
        .distinct()
    )
    w = Window.partitionBy("user_pseudo_id")
    weeks = weeks.withColumn("cohort_week", F.min("week").over(w))
    active = weeks.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    ).agg(F.count(F.lit(1)).alias("active_visitors"))
    sizes = active.where("weeks_since = 0").select(
        "cohort_week", F.col("active_visitors").alias("cohort_size")
    )
    return active.join(sizes, "cohort_week")


def daily_value(events: DataFrame) -> DataFrame:
    """Purchases and revenue per visitor and date having purchases."""
    return (
        events.where(_purchase() & F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum(_rev()), F.lit(0.0)).alias("revenue"),
        )
    )


def running_revenue() -> F.Column:
    """A visitor's revenue up to and including each of its dates."""
    dates = Window.partitionBy("user_pseudo_id").orderBy("event_date")
    return F.sum("revenue").over(dates.rowsBetween(Window.unboundedPreceding, 0))


def lifetime_value(events: DataFrame) -> DataFrame:
    """Per visitor and purchase date: purchases, revenue and running lifetime revenue."""
    return daily_value(events).withColumn("cumulative_revenue", running_revenue())


def approx_daily_visitors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per date (1% relative standard error)."""
    return events.groupBy("event_date").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("visitors_estimate")
    )


# ------------------------------------------------------------------- wrappers
def first_touch_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    cols = ["user_pseudo_id", "event_timestamp", "session_source", "session_medium", "event_name", "ecommerce"]
    return first_touch(events_for(spark, root, cols, as_of, mart))


def last_non_direct_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    cols = ["event_date", "user_pseudo_id", "event_timestamp", "event_name", "session_source", "session_medium", "ecommerce"]
    return last_non_direct(events_for(spark, root, cols, as_of, mart, reused=True))


def registration_attribution_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    cols = ["user_pseudo_id", "ga_session_id", "user_id", "event_timestamp", "event_name", "session_source", "session_medium"]
    return registration_attribution(events_for(spark, root, cols, as_of, mart, reused=True))


def identity_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    return identity_components(events_for(spark, root, ["user_pseudo_id", "user_id"], as_of, mart))


def rolling_active_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    return rolling_active(events_for(spark, root, ["event_date", "user_pseudo_id", "is_active_user"], as_of, mart, reused=True))


def new_vs_returning_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    return new_vs_returning(events_for(spark, root, ["event_date", "user_pseudo_id"], as_of, mart))


def visitor_summary_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    cols = ["event_date", "user_pseudo_id", "user_id", "ga_session_id", "event_name", "ecommerce", "analytics_storage_consent"]
    return visitor_summary(events_for(spark, root, cols, as_of, mart))


def cohort_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    return cohort_retention(events_for(spark, root, ["event_date", "user_pseudo_id"], as_of, mart))


def approx_visitors_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
    return approx_daily_visitors(events_for(spark, root, ["event_date", "user_pseudo_id"], as_of, mart))


# DuckDB statements of some visitor reports over the exports, as independent references.
def _mart_sql() -> str:
    from tidemark.plans.refresh import mart_sql

    return mart_sql()


VISITOR_SUMMARY_SQL = _mart_sql() + """
SELECT user_pseudo_id, min(event_date) AS first_date, max(event_date) AS last_date, count(*) AS events,
       count(DISTINCT ga_session_id) AS sessions, count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       coalesce(sum(CASE WHEN event_name = 'purchase' THEN ecommerce.purchase_revenue END), 0.0) AS revenue,
       count(DISTINCT user_id) AS user_ids,
       (count(*) FILTER (WHERE analytics_storage_consent = 'Granted'))::DOUBLE / count(*) AS granted_share
FROM mart WHERE user_pseudo_id IS NOT NULL GROUP BY 1
"""

NEW_VS_RETURNING_SQL = _mart_sql() + """
, d AS (SELECT DISTINCT user_pseudo_id, event_date FROM mart WHERE user_pseudo_id IS NOT NULL),
f AS (SELECT user_pseudo_id, min(event_date) AS first_date FROM d GROUP BY 1)
SELECT event_date, count(*) AS visitors, count(*) FILTER (WHERE event_date = first_date) AS new_visitors,
       count(*) - count(*) FILTER (WHERE event_date = first_date) AS returning_visitors
FROM d JOIN f USING (user_pseudo_id) GROUP BY 1
"""

ROLLING_ACTIVE_USERS_SQL = _mart_sql() + """
, days AS (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day FROM mart),
active AS (SELECT DISTINCT event_date, user_pseudo_id FROM mart WHERE user_pseudo_id IS NOT NULL AND is_active_user)
SELECT day AS event_date, count(DISTINCT user_pseudo_id) FILTER (WHERE event_date = day) AS dau,
       count(DISTINCT user_pseudo_id) FILTER (WHERE event_date > day - 7) AS wau,
       count(DISTINCT user_pseudo_id) AS mau
FROM days LEFT JOIN active ON event_date BETWEEN day - 27 AND day GROUP BY 1
"""

COHORT_RETENTION_SQL = _mart_sql() + """
, weeks AS (SELECT DISTINCT user_pseudo_id, date_trunc('week', event_date)::DATE AS week FROM mart WHERE user_pseudo_id IS NOT NULL),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY user_pseudo_id) AS cohort_week FROM weeks),
counts AS (SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since, count(*) AS active_visitors FROM cohorts GROUP BY 1, 2)
SELECT *, first_value(active_visitors) OVER (PARTITION BY cohort_week ORDER BY weeks_since) AS cohort_size FROM counts
"""

LIFETIME_VALUE_SQL = _mart_sql() + """
, daily AS (
  SELECT user_pseudo_id, event_date, count(*) AS purchases, coalesce(sum(ecommerce.purchase_revenue), 0.0) AS revenue
  FROM mart WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(revenue) OVER (PARTITION BY user_pseudo_id ORDER BY event_date) AS cumulative_revenue FROM daily
"""

REGISTRATION_ATTRIBUTION_SQL = _mart_sql() + """
, sessions AS (
  SELECT user_pseudo_id, ga_session_id, min(user_id) AS user_id,
         min(event_timestamp) FILTER (WHERE user_id IS NOT NULL) AS registered_at
  FROM mart WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL GROUP BY 1, 2
  HAVING min(event_timestamp) FILTER (WHERE user_id IS NULL) < max(event_timestamp) FILTER (WHERE user_id IS NOT NULL)
), sources AS (
  SELECT user_pseudo_id, ga_session_id, s.user_id, registered_at,
         first({'s': session_source, 'm': session_medium} ORDER BY event_timestamp, event_name) AS b,
         first({'s': session_source, 'm': session_medium} ORDER BY event_timestamp, event_name)
           FILTER (WHERE event_timestamp >= registered_at) AS a
  FROM sessions s JOIN mart USING (user_pseudo_id, ga_session_id) GROUP BY 1, 2, 3, 4
)
SELECT user_pseudo_id, ga_session_id, user_id, registered_at, b.s AS source_before, b.m AS medium_before,
       a.s AS source_after, a.m AS medium_after, b.s IS DISTINCT FROM a.s OR b.m IS DISTINCT FROM a.m AS changed
FROM sources
"""

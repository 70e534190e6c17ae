"""Consent-aware session facts.

A session row is one (date, visitor, session id, attribution triple) group, so
a session that crosses midnight or changes attribution yields several rows.
Measures without a ``_total`` suffix only count events whose analytics consent
is granted. The aggregate combines map-side; the source-change flag is a
second, much smaller shuffle over the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.predicates import is_granted
from tidemark.sources.schemas import SESSION_COLUMNS, SESSION_KEY


def session_facts(events: DataFrame, granted_value: str = "Granted") -> DataFrame:
    """Aggregate flat events into session rows with the 11 session measures."""
    granted = is_granted("analytics_storage_consent", granted_value)
    page_view = F.col("event_name") == F.lit("page_view")
    purchase = F.col("event_name") == F.lit("purchase")
    msec = F.col("engagement_time_msec")
    rows = events.groupBy(*SESSION_KEY).agg(
        (F.bool_or(F.col("user_id").isNull()) & F.bool_or(F.col("user_id").isNotNull())).alias(
            "has_registration_mid_session"
        ),
        F.count_if(granted & page_view).alias("page_views"),
        F.count_if(granted & purchase).alias("purchases"),
        (F.sum(F.when(granted, msec).otherwise(F.lit(0))) / F.lit(1000)).alias(
            "engagement_time_sec"
        ),
        F.count_if(page_view).alias("page_views_total"),
        F.count_if(purchase).alias("purchases_total"),
        (F.sum(msec) / F.lit(1000)).alias("engagement_time_sec_total"),
        F.min("event_timestamp").alias("session_start_timestamp"),
        F.max("event_timestamp").alias("session_end_timestamp"),
        F.bool_or("is_active_user").alias("is_active_session"),
    )
    return with_source_change(rows).select(*SESSION_COLUMNS)


def with_source_change(rows: DataFrame) -> DataFrame:
    """Flag session rows whose (date, visitor, session id) shows two non-NULL sources.

    False whenever either id is NULL. The window spans the attribution rows of
    one session and date, a handful of rows per partition key.
    """
    w = Window.partitionBy("event_date", "user_pseudo_id", "ga_session_id")
    sources = F.size(F.collect_set("session_source").over(w))
    both_ids = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    return rows.withColumn("has_source_change", both_ids & (sources >= 2))

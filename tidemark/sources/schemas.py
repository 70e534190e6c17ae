"""Schemas of the raw inputs and of the stored tables.

Inputs are always read with an explicit schema: a missing top-level or nested
field becomes NULL instead of failing or drifting, and partition columns keep
their string type even when the folder names look numeric.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRAFFIC = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
    ]
)
PRIVACY = T.StructType(
    [
        T.StructField("analytics_storage", T.StringType()),
        T.StructField("ads_storage", T.StringType()),
    ]
)
PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)
EVENT_PARAMS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])
)
ECOMMERCE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("purchase_revenue", T.DoubleType()),
        T.StructField("total_item_quantity", T.LongType()),
    ]
)
DEVICE = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("browser", T.StringType()),
    ]
)
GEO = T.StructType([T.StructField("country", T.StringType()), T.StructField("city", T.StringType())])

# One collected event (hit) as the daily and intraday exports deliver it.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", EVENT_PARAMS),
        T.StructField("event_previous_timestamp", T.LongType()),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("privacy_info", PRIVACY),
        T.StructField("collected_traffic_source", TRAFFIC),
        T.StructField("session_traffic_source_last_click", TRAFFIC),
        T.StructField("is_active_user", T.BooleanType()),
        T.StructField("ecommerce", ECOMMERCE),
        T.StructField("device", DEVICE),
        T.StructField("geo", GEO),
        T.StructField("platform", T.StringType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# One warehouse job, as the job log records it.
JOB_LOG_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("creation_time", T.TimestampType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("statement_type", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("total_bytes_billed", T.LongType()),
        T.StructField("total_slot_ms", T.LongType()),
        T.StructField("cache_hit", T.BooleanType()),
    ]
)

# Dedup key of an event: the exports have no unique id.
EVENT_KEY = ["user_pseudo_id", "event_timestamp", "event_name", "event_bundle_sequence_id"]

# The 13 columns every event table shares, in stored order.
SHARED_COLUMNS = [
    "event_date",
    "user_pseudo_id",
    "user_id",
    "event_name",
    "event_timestamp",
    "event_bundle_sequence_id",
    "traffic_source",
    "traffic_medium",
    "traffic_campaign",
    "session_source",
    "session_medium",
    "session_campaign",
    "analytics_storage_consent",
]

# Column sets of the four event tables.
MART_COLUMNS = [
    "event_date",
    "user_pseudo_id",
    "user_id",
    "event_name",
    "event_timestamp",
    "event_bundle_sequence_id",
    "event_previous_timestamp",
    "traffic_source",
    "traffic_medium",
    "traffic_campaign",
    "session_source",
    "session_medium",
    "session_campaign",
    "analytics_storage_consent",
    "ads_storage_consent",
    "is_active_user",
    "page_location",
    "page_title",
    "page_referrer",
    "ga_session_id",
    "engagement_time_msec",
    "ecommerce",
    "device",
    "geo",
]
STAGING_COLUMNS = [
    c
    for c in MART_COLUMNS
    if c
    not in {
        "event_previous_timestamp",
        "page_title",
        "page_referrer",
        "engagement_time_msec",
        "device",
        "geo",
    }
]
APPEND_COLUMNS = SHARED_COLUMNS + ["is_active_user", "page_location", "ga_session_id"]
BACKFILL_COLUMNS = SHARED_COLUMNS + [
    "ads_storage_consent",
    "is_active_user",
    "ecommerce",
    "device",
    "geo",
    "event_params",
]

SESSION_KEY = [
    "event_date",
    "user_pseudo_id",
    "ga_session_id",
    "session_source",
    "session_medium",
    "session_campaign",
]
SESSION_COLUMNS = SESSION_KEY + [
    "has_registration_mid_session",
    "has_source_change",
    "page_views",
    "purchases",
    "engagement_time_sec",
    "page_views_total",
    "purchases_total",
    "engagement_time_sec_total",
    "session_start_timestamp",
    "session_end_timestamp",
    "is_active_session",
]

VALUE_COLUMNS = ["user_pseudo_id", "event_date", "purchases", "revenue", "cumulative_revenue"]
FUNNEL_COLUMNS = ["event_date", "step_number", "event_name", "sessions"]

# Types of the flat event columns and the measures of the stored models.
COLUMN_TYPES: dict[str, T.DataType] = {
    "event_date": T.DateType(),
    "user_pseudo_id": T.StringType(),
    "user_id": T.StringType(),
    "event_name": T.StringType(),
    "event_timestamp": T.LongType(),
    "event_bundle_sequence_id": T.LongType(),
    "event_previous_timestamp": T.LongType(),
    "traffic_source": T.StringType(),
    "traffic_medium": T.StringType(),
    "traffic_campaign": T.StringType(),
    "session_source": T.StringType(),
    "session_medium": T.StringType(),
    "session_campaign": T.StringType(),
    "analytics_storage_consent": T.StringType(),
    "ads_storage_consent": T.StringType(),
    "is_active_user": T.BooleanType(),
    "page_location": T.StringType(),
    "page_title": T.StringType(),
    "page_referrer": T.StringType(),
    "ga_session_id": T.LongType(),
    "engagement_time_msec": T.LongType(),
    "ecommerce": ECOMMERCE,
    "device": DEVICE,
    "geo": GEO,
    "event_params": EVENT_PARAMS,
    "has_registration_mid_session": T.BooleanType(),
    "has_source_change": T.BooleanType(),
    "page_views": T.LongType(),
    "purchases": T.LongType(),
    "engagement_time_sec": T.DoubleType(),
    "page_views_total": T.LongType(),
    "purchases_total": T.LongType(),
    "engagement_time_sec_total": T.DoubleType(),
    "session_start_timestamp": T.LongType(),
    "session_end_timestamp": T.LongType(),
    "is_active_session": T.BooleanType(),
    "revenue": T.DoubleType(),
    "cumulative_revenue": T.DoubleType(),
    "step_number": T.IntegerType(),
    "sessions": T.LongType(),
}

# Export rows set aside whole, filed by the date of their shard.
QUARANTINE_SCHEMA = T.StructType(
    [*EXPORT_SCHEMA.fields, T.StructField("export", T.StringType()), T.StructField("shard_date", T.DateType())]
)


def struct_of(columns: list[str]) -> T.StructType:
    """StructType for a list of known flat column names."""
    return T.StructType([T.StructField(c, COLUMN_TYPES[c]) for c in columns])

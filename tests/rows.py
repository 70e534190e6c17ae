"""Hand-built export rows for the semantics tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tidemark.sources.schemas import EXPORT_SCHEMA


def event(
    day: str,
    ts: int,
    name: str = "page_view",
    visitor: str | None = "v1",
    bundle: int = 1,
    shard: str | None = None,
    loaded: dt.datetime | None = None,
    session_id: int | None = 100,
    source: str | None = "google",
    medium: str | None = "organic",
    consent: str | None = "Granted",
    user_id: str | None = None,
    page: str | None = None,
    engagement: int | None = None,
    params: list | None = None,
) -> dict:
    """One export row; ``day`` is yyyyMMdd and also the shard unless given."""
    if params is None:
        params = []
        if session_id is not None:
            params.append({"key": "ga_session_id", "value": {"string_value": None, "int_value": session_id, "double_value": None}})
        if page is not None:
            params.append({"key": "page_location", "value": {"string_value": page, "int_value": None, "double_value": None}})
        if engagement is not None:
            params.append({"key": "engagement_time_msec", "value": {"string_value": None, "int_value": engagement, "double_value": None}})
    shard = shard or day
    loaded = loaded or dt.datetime.strptime(shard, "%Y%m%d") + dt.timedelta(days=1, hours=4)
    return {
        "event_date": day,
        "event_timestamp": ts,
        "event_name": name,
        "event_params": params,
        "event_previous_timestamp": None,
        "event_bundle_sequence_id": bundle,
        "user_id": user_id,
        "user_pseudo_id": visitor,
        "privacy_info": {"analytics_storage": consent, "ads_storage": consent},
        "collected_traffic_source": None,
        "session_traffic_source_last_click": {"source": source, "medium": medium, "campaign": None},
        "is_active_user": True,
        "ecommerce": None,
        "device": None,
        "geo": None,
        "platform": "WEB",
        "stream_id": "s1",
        "shard": shard,
        "loaded_at": loaded,
    }


def write_exports(spark, daily: list[dict], intraday: list[dict], root: str | None = None) -> str:
    """Write both exports under a new folder and return it."""
    root = root or tempfile.mkdtemp(prefix="tidemark-rows-")
    for name, rows in (("daily_export", daily), ("intraday_export", intraday)):
        df = spark.createDataFrame(rows, EXPORT_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, name))
    return root

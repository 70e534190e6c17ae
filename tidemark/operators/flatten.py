"""Flattening of raw export rows into the flat event columns.

The nested traffic-source and consent structs are lifted into plain columns,
the five parameters the models use are looked up in ``event_params``, and each
row is dated: daily rows by their own ``event_date`` string, intraday rows by
the shard they were filed in (their ``event_date`` is not reliable).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_yyyymmdd
from tidemark.functions.params import event_param
from tidemark.sources.exports import DAILY, INTRADAY

# Priority of an export when the same event arrives in both: lower wins.
EXPORT_PRIORITY = {DAILY: 0, INTRADAY: 1}


def flat_expressions() -> dict[str, Column]:
    """Derived column -> expression over a raw export row."""
    return {
        "traffic_source": F.col("collected_traffic_source.source"),
        "traffic_medium": F.col("collected_traffic_source.medium"),
        "traffic_campaign": F.col("collected_traffic_source.campaign"),
        "session_source": F.col("session_traffic_source_last_click.source"),
        "session_medium": F.col("session_traffic_source_last_click.medium"),
        "session_campaign": F.col("session_traffic_source_last_click.campaign"),
        "analytics_storage_consent": F.col("privacy_info.analytics_storage"),
        "ads_storage_consent": F.col("privacy_info.ads_storage"),
        "page_location": event_param("page_location", "string_value"),
        "page_title": event_param("page_title", "string_value"),
        "page_referrer": event_param("page_referrer", "string_value"),
        "ga_session_id": event_param("ga_session_id", "int_value"),
        "engagement_time_msec": event_param("engagement_time_msec", "int_value"),
        "session_engaged": event_param("session_engaged", "string_value"),
    }


def row_date(export: str) -> Column:
    """The date a row belongs to: its own event_date for daily rows, its shard otherwise."""
    return parse_yyyymmdd("shard" if export == INTRADAY else "event_date")


def flatten_export(raw: DataFrame, export: str, columns: list[str]) -> DataFrame:
    """Project one export to ``columns`` plus the dedup helpers ``_priority`` and ``loaded_at``."""
    derived = flat_expressions()
    exprs = []
    for name in columns:
        if name == "event_date":
            exprs.append(row_date(export).alias("event_date"))
        elif name in derived:
            exprs.append(derived[name].alias(name))
        else:
            exprs.append(F.col(name))
    exprs.append(F.lit(EXPORT_PRIORITY[export]).alias("_priority"))
    exprs.append(F.col("loaded_at"))
    return raw.select(*exprs)


def flatten_exports(
    daily: DataFrame | None, intraday: DataFrame | None, columns: list[str]
) -> DataFrame:
    """Flatten both exports and stack them by name (either may be left out)."""
    parts = []
    if daily is not None:
        parts.append(flatten_export(daily, DAILY, columns))
    if intraday is not None:
        parts.append(flatten_export(intraday, INTRADAY, columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def keep_window(
    flat: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    observation: Observation | None = None,
) -> DataFrame:
    """Keep rows dated inside ``[start, end]``; count the others in ``observation``.

    Rows with no usable date, or dated outside the window although their shard
    is inside it, are left out: writing them would replace a whole partition
    outside the window. Their count is reported as the ``rows_left_out`` metric.
    """
    cond = F.col("event_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("event_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("event_date") <= F.lit(end))
    if observation is not None:
        flat = flat.observe(
            observation,
            F.count_if(~cond).alias("rows_left_out"),
            F.count(F.lit(1)).alias("rows_read"),
        )
    return flat.where(cond)

"""Factories for the stored tables the jobs maintain."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.config import fresh_location, fresh_table_name
from tidemark.sinks.tables import PartitionedTable
from tidemark.sources.schemas import (
    APPEND_COLUMNS,
    BACKFILL_COLUMNS,
    FUNNEL_COLUMNS,
    MART_COLUMNS,
    QUARANTINE_SCHEMA,
    SESSION_COLUMNS,
    STAGING_COLUMNS,
    VALUE_COLUMNS,
    struct_of,
)

# Table kind -> (schema, cluster column, column that spreads a large cluster value).
KINDS = {
    "mart": (struct_of(MART_COLUMNS), "event_name", "event_timestamp"),
    "staging": (struct_of(STAGING_COLUMNS), "event_name", "event_timestamp"),
    "append": (struct_of(APPEND_COLUMNS), "event_name", "event_timestamp"),
    "backfill": (struct_of(BACKFILL_COLUMNS), "event_name", "event_timestamp"),
    "sessions": (struct_of(SESSION_COLUMNS), "session_source", "session_start_timestamp"),
    "lifetime_value": (struct_of(VALUE_COLUMNS), "user_pseudo_id", None),
    "funnel": (struct_of(FUNNEL_COLUMNS), "step_number", None),
    "quarantine": (QUARANTINE_SCHEMA, "event_name", "event_timestamp"),
}
# Other tables are partitioned by event_date.
PARTITIONS = {"quarantine": "shard_date"}


def open_table(
    spark: SparkSession, kind: str, name: str | None = None, location: str | None = None
) -> PartitionedTable:
    """Open (creating if needed) a stored table of one kind.

    Without a location, a new table is made under the shared folder; with one,
    partitions already stored there are registered.
    """
    schema, cluster, tiebreak = KINDS[kind]
    existing = location is not None
    name = name or fresh_table_name(f"tidemark_{kind}")
    location = location or fresh_location(spark, kind)
    return PartitionedTable(
        spark,
        name,
        location,
        schema,
        partition_col=PARTITIONS.get(kind, "event_date"),
        cluster_by=cluster,
        range_tiebreak=tiebreak,
        recover=existing,
    )

"""Ordered work inside large groups without sending a whole group to one task.

A visitor or session can be hot (one robot may hold a large share of all
rows). Ordered logic is therefore done in two levels: rows are partitioned by
(group, time bucket) so a hot group is spread over many tasks, and only a
one-row-per-bucket summary is ordered per group to stitch bucket edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import MICROS_PER_HOUR


def time_bucket(ts: str = "event_timestamp", width_micros: int = MICROS_PER_HOUR) -> Column:
    return F.floor(F.col(ts) / F.lit(width_micros))


def gap_sessions(
    df: DataFrame,
    group: str,
    ts: str,
    gap_micros: int,
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Assign each row the start time of its inactivity-gap session.

    A session starts at a group's first row and wherever the gap to the
    previous row exceeds ``gap_micros``. Returns ``df`` plus ``session_start``.
    """
    b = df.withColumn("_bucket", time_bucket(ts, bucket_micros))
    in_bucket = Window.partitionBy(group, "_bucket").orderBy(ts)
    b = b.withColumn("_prev", F.lag(ts).over(in_bucket))
    b = b.withColumn(
        "_new", F.col("_prev").isNull() | ((F.col(ts) - F.col("_prev")) > F.lit(gap_micros))
    )
    # Local start: latest row of the bucket at or before this one that opens a session.
    b = b.withColumn(
        "_local_start",
        F.max(F.when(F.col("_new"), F.col(ts))).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    summary = b.groupBy(group, "_bucket").agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.max(F.when(F.col("_new"), F.col(ts))).alias("_tail_local"),
    )
    by_bucket = Window.partitionBy(group).orderBy("_bucket")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(by_bucket))
    head_new = F.col("_prev_last").isNull() | (
        (F.col("_first") - F.col("_prev_last")) > F.lit(gap_micros)
    )
    single = F.col("_tail_local") == F.col("_first")
    # The tail session's true start is settled locally unless the bucket holds one
    # session that continues the previous bucket; then it is inherited.
    anchor = F.when(~single, F.col("_tail_local")).when(head_new, F.col("_first"))
    summary = summary.withColumn(
        "_tail_start",
        F.last(anchor, ignorenulls=True).over(
            by_bucket.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    summary = summary.withColumn(
        "_head_start",
        F.when(head_new, F.col("_first")).otherwise(F.lag("_tail_start").over(by_bucket)),
    ).select(group, "_bucket", "_first", "_head_start")
    out = b.join(summary, [group, "_bucket"])
    start = F.when(F.col("_local_start") == F.col("_first"), F.col("_head_start")).otherwise(
        F.col("_local_start")
    )
    return out.withColumn("session_start", start).drop(
        "_bucket", "_prev", "_new", "_local_start", "_first", "_head_start"
    )


def next_in_order(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    order_struct: Column,
    value: str,
    ts: str = "event_timestamp",
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Pair every row with the ``value`` of the next row of its group.

    ``order`` sorts rows inside a group and must start with ``ts``;
    ``order_struct`` is the same order as one struct so the first row of a
    bucket can be found by ``min``. Adds ``next_value`` and ``has_next``.
    """
    b = df.withColumn("_bucket", time_bucket(ts, bucket_micros))
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(*order)
    b = b.withColumn("_lead_exists", F.lead(F.lit(True)).over(in_bucket)).withColumn(
        "_lead_value", F.lead(F.col(value)).over(in_bucket)
    )
    heads = b.groupBy(*group, "_bucket").agg(
        F.min(F.struct(order_struct.alias("o"), F.col(value).alias("v"))).alias("_head")
    )
    by_bucket = Window.partitionBy(*group).orderBy("_bucket")
    heads = heads.select(
        *group,
        "_bucket",
        F.lead(F.col("_head.v")).over(by_bucket).alias("_next_head_value"),
        F.lead(F.lit(True)).over(by_bucket).alias("_next_head_exists"),
    )
    out = b.join(heads, [*group, "_bucket"])
    has_next = F.coalesce(F.col("_lead_exists"), F.col("_next_head_exists"), F.lit(False))
    next_value = F.when(F.col("_lead_exists"), F.col("_lead_value")).otherwise(
        F.col("_next_head_value")
    )
    return out.withColumn("has_next", has_next).withColumn("next_value", next_value).drop(
        "_bucket", "_lead_exists", "_lead_value", "_next_head_value", "_next_head_exists"
    )

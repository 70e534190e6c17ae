"""One row per key, chosen by priority.

``row_number() == 1`` over the key is planned by Spark as a group limit on both
sides of a single shuffle, so repeated rows are collapsed before they cross the
network. The key includes the event timestamp, so no key is hot even when one
visitor produces a large share of all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import MICROS_PER_DAY
from tidemark.sources.schemas import EVENT_KEY


def first_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key group under ``order`` (NULL keys group together)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


TIME_RANGE = ["_day", "event_name", "event_timestamp"]


def spread_by_time(flat: DataFrame) -> DataFrame:
    """Deal events to tasks by ranges of day, event name and time, the order tables are stored in.

    The rows of one event key share all three, so they meet in one task, and what is
    left of them can be stored without another shuffle. The day stays as ``_day``.
    """
    time = F.col("event_timestamp")
    dated = flat.withColumn("_day", time - F.pmod(time, F.lit(MICROS_PER_DAY)))
    return dated.repartitionByRange(*TIME_RANGE)


def dedup_events(flat: DataFrame, tiebreak: list[str] | None = None) -> DataFrame:
    """Keep one row per event key: daily before intraday, then the later load.

    Rows still tied are interchangeable by definition; ``tiebreak`` names
    columns whose hash settles them deterministically, so a rerun picks the same
    row. Stored refreshes pass their output columns; analyses that only need a
    few columns pass nothing so that the scan stays pruned. Rows from
    :func:`spread_by_time` stay where they are and leave in the order of its ranges.
    """
    order = [F.col("_priority").asc(), F.col("loaded_at").desc_nulls_last()]
    if tiebreak:
        order.append(F.xxhash64(*[F.col(c) for c in tiebreak]).asc())
    # Equal keys have equal days; naming the day shows that its ranges part no key.
    keys = list(dict.fromkeys([*TIME_RANGE, *EVENT_KEY])) if "_day" in flat.columns else EVENT_KEY
    return first_per_group(flat, keys, order).drop("_day", "_priority", "loaded_at")

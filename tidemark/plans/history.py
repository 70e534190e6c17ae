"""Every version the mart ever held of an event, so that any past report can be repeated.

Exports are revised: a later load may replace a row, and the daily export replaces
the intraday one. Each version carries the time from which it was the one to keep
and the time at which the next took its place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, as_date, as_datetime
from tidemark.functions.dates import ts_literal
from tidemark.operators.dedup import first_per_group
from tidemark.operators.flatten import flatten_exports, keep_window
from tidemark.sources.exports import read_exports
from tidemark.sources.schemas import EVENT_KEY, MART_COLUMNS


def event_versions(flat: DataFrame) -> DataFrame:
    """Versions of each event of ``flat`` (mart columns, ``_priority`` and ``loaded_at``).

    A daily row replaces whatever came before it, an intraday row only other
    intraday rows. Rows of one key loaded at the same moment make one version.
    """
    settled = [F.col("_priority"), F.xxhash64(*MART_COLUMNS)]
    loads = first_per_group(flat, [*EVENT_KEY, "loaded_at"], settled)
    in_order = Window.partitionBy(*EVENT_KEY).orderBy("loaded_at")
    best_so_far = F.min("_priority").over(in_order)
    return (
        loads.withColumn("best", best_so_far)
        .where(F.col("_priority") == F.col("best"))
        .select(*MART_COLUMNS, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to"))
    )


def as_known_at(versions: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The mart as a full rebuild at ``moment`` (UTC) would have made it."""
    at = ts_literal(as_datetime(moment))
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(current).select(*MART_COLUMNS)


def mart_history(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Versions of all events dated up to ``as_of``, from every shard of both exports."""
    end = as_date(as_of)
    daily, intraday = read_exports(spark, root, None, end, None)
    return event_versions(keep_window(flatten_exports(daily, intraday, MART_COLUMNS), None, end))

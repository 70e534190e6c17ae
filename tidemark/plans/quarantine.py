"""A mart refresh that sets ambiguous export rows aside instead of guessing.

A parameter lookup takes the first value of a repeated key, and the order of the list
means nothing. Rows that repeat a parameter the mart reads go to a quarantine table,
whole and as often as they were exported, and the mart does without them.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF
from tidemark.functions.dates import parse_yyyymmdd
from tidemark.functions.params import repeats_any
from tidemark.operators.erased import erased_ids, without_erased
from tidemark.plans import refresh as R
from tidemark.plans.tables import open_table
from tidemark.sinks.tables import PartitionedTable, WriteReport
from tidemark.sources.exports import DAILY, INTRADAY, read_exports
from tidemark.sources.schemas import MART_COLUMNS

MART_PARAMETERS = ["page_location", "page_title", "page_referrer", "ga_session_id", "engagement_time_msec"]


@dataclasses.dataclass
class QuarantineReport(WriteReport):
    """The mart's write and the number of export rows set aside by the same run."""

    rows_set_aside: int = 0


def refresh_with_quarantine(
    spark: SparkSession,
    root: str,
    mart: PartitionedTable,
    quarantine: PartitionedTable,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    seen_by: dt.datetime | None = None,
    strict: bool = False,
) -> QuarantineReport:
    """Replace dates ``[D-L, D]`` of the mart from unambiguous rows, and set the others aside.

    Another row of the same event key takes the place of an ambiguous one. Both tables
    are replaced by date (the quarantine by that of the shard), so a rerun doubles
    nothing. ``strict`` raises :class:`~tidemark.plans.refresh.RepeatedParameters` if
    any row is ambiguous, before either table is changed.
    """
    start, end = R.window_bounds(as_of, lookback_days)
    ambiguous = repeats_any(MART_PARAMETERS)
    exports = zip((DAILY, INTRADAY), read_exports(spark, root, start, end, seen_by))
    one, two = (rows.where(ambiguous).withColumn("export", F.lit(name)) for name, rows in exports)
    erased = erased_ids(mart)
    found = without_erased(one.unionByName(two), erased)
    if strict and not found.isEmpty():
        raise R.RepeatedParameters(f"rows of [{start}, {end}] repeat a parameter; nothing was written")
    # A shard name that is no date is filed under the last date, and moves on with each run.
    filed = F.coalesce(parse_yyyymmdd("shard"), F.lit(end))
    quarantine.replace_window(found.withColumn("shard_date", filed), start, end)
    events = R.build_events(spark, root, MART_COLUMNS, start, end, seen_by, keep=~ambiguous, erased=erased)
    written = mart.replace_window(events, start, end)
    return QuarantineReport(
        written.dates_written, written.dates_cleared, rows_set_aside=quarantine.read(start, end).count()
    )


def quarantined_mart(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    strict: bool = False,
    mart: PartitionedTable | None = None,
    quarantine: PartitionedTable | None = None,
) -> DataFrame:
    """Refresh the mart without ambiguous rows and return the window's dates."""
    mart, quarantine = mart or open_table(spark, "mart"), quarantine or open_table(spark, "quarantine")
    refresh_with_quarantine(spark, root, mart, quarantine, as_of, lookback_days, strict=strict)
    return mart.read(*R.window_bounds(as_of, lookback_days))

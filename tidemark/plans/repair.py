"""Bring a stored mart up to date by rebuilding only the dates that new rows change.

Events may arrive weeks after they happened. Instead of rebuilding a long window every
night in case some did, the repair looks for export rows that the mart has not seen
and finds out which dates they change. That is the date of a new row that wins its
event key, and the date under which the row that lost the key is stored.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, as_date, as_datetime
from tidemark.functions.dates import shard_of, ts_literal
from tidemark.operators.erased import erased_ids, without_erased
from tidemark.operators.flatten import flatten_exports
from tidemark.plans import refresh as R
from tidemark.plans.marts import run_moment
from tidemark.plans.tables import open_table
from tidemark.sinks.tables import PartitionedTable, WriteReport
from tidemark.sources.exports import read_exports
from tidemark.sources.schemas import EVENT_KEY, MART_COLUMNS

TIME = "event_timestamp"


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """The export rows a table was built from: shards and dates up to ``as_of``, loaded by ``seen_by``."""

    as_of: dt.date
    seen_by: dt.datetime

    @classmethod
    def of(cls, table: PartitionedTable) -> Snapshot | None:
        """The snapshot kept with a stored table."""
        notes = table.notes()
        if "tidemark.as_of" not in notes:
            return None
        return cls(as_date(notes["tidemark.as_of"]), as_datetime(notes["tidemark.seen_by"]))

    def keep(self, table: PartitionedTable) -> None:
        table.note(**{"tidemark.as_of": self.as_of.isoformat(), "tidemark.seen_by": self.seen_by.isoformat()})

    def holds(self) -> Column:
        """Whether a dated export row belongs to the snapshot."""
        known = (
            (F.col("shard") <= F.lit(shard_of(self.as_of)))
            & (F.col("event_date") <= F.lit(self.as_of))
            & (F.col("loaded_at") <= ts_literal(self.seen_by))
        )
        return F.coalesce(known, F.lit(False))


def repair_late_dates(
    spark: SparkSession,
    root: str,
    mart: PartitionedTable,
    as_of: dt.date = DEFAULT_AS_OF,
    seen_by: dt.datetime | None = None,
    since: Snapshot | None = None,
) -> WriteReport:
    """Rebuild the dates of the stored mart that rows new since its last run change.

    Afterwards the mart equals a full rebuild of ``as_of``. ``since`` tells what the
    mart was built from; without it, the note that the last repair left with the table
    is used. ``seen_by`` defaults to the latest load in the exports. The report lists
    the rebuilt dates; dates that nothing changes are neither read nor written.
    """
    before = since or Snapshot.of(mart)
    if before is None:
        raise ValueError(f"{mart.name} has no note of what it was built from; pass since")
    now = Snapshot(as_date(as_of), as_datetime(seen_by) if seen_by else _latest_load(spark, root, as_of, before.seen_by))
    erased = erased_ids(mart)
    dates = changed_dates(spark, root, before, now, erased)
    report = WriteReport([], [])
    if dates:
        near = _times(_dated(spark, root, now, erased).where(F.col("event_date").isin(dates)))
        events = R.build_events(spark, root, MART_COLUMNS, None, now.as_of, now.seen_by, keep=near, erased=erased, spread=True)
        changed = events.where(F.col("event_date").isin(dates))
        report = mart.replace_dates(changed, set(dates).__contains__, spread=True)
    now.keep(mart)
    return report


def changed_dates(
    spark: SparkSession, root: str, before: Snapshot, now: Snapshot, erased: DataFrame | None = None
) -> list[dt.date]:
    """Dates whose rows differ between marts built from the two snapshots."""
    rows = _dated(spark, root, now, erased).withColumn("known", before.holds())
    near = _times(rows.where(~F.col("known")))
    if near is None:
        return []
    # The export that wins a key comes first, then the later load.
    rank = F.struct("_priority", (-F.unix_micros("loaded_at")).alias("load"))
    keys = (
        rows.where(near)
        .withColumn("rank", rank)
        .groupBy(*EVENT_KEY)
        .agg(
            F.min(F.when(F.col("known"), F.col("rank"))).alias("old"),
            F.min(F.when(~F.col("known"), F.col("rank"))).alias("new"),
            F.collect_set(F.struct("known", "rank", "event_date")).alias("rows"),
        )
        # Of equal ranks either may win, also a row of another date.
        .where("new is not null and (old is null or new <= old)")
    )
    # The new winner's date, and the date where the old one is stored.
    touched = F.filter("rows", lambda row: row["rank"] == F.when(row["known"], F.col("old")).otherwise(F.col("new")))
    dates = keys.select(F.explode(touched).alias("row")).select("row.event_date").distinct()
    return sorted(row.event_date for row in dates.collect())


def _dated(spark: SparkSession, root: str, snapshot: Snapshot, erased: DataFrame | None) -> DataFrame:
    """Keys, dates and load times of the export rows in a snapshot."""
    exports = (without_erased(rows, erased) for rows in read_exports(spark, root, None, snapshot.as_of, snapshot.seen_by))
    rows = flatten_exports(*exports, ["event_date", "shard", *EVENT_KEY])
    return rows.where(F.col("event_date") <= F.lit(snapshot.as_of))


def _times(rows: DataFrame) -> Column | None:
    """A condition that holds for every row with an event time like those of ``rows``.

    Rows of one key share their event time, so this prunes the scan for rivals of
    ``rows`` to the hours around their dates. NULL if there are no rows.
    """
    spans = rows.groupBy("event_date").agg(
        F.min(TIME).alias("first"), F.max(TIME).alias("last"), F.bool_or(F.col(TIME).isNull()).alias("untimed")
    ).collect()
    if not spans:
        return None
    condition = F.col(TIME).isNull() if any(span.untimed for span in spans) else F.lit(False)
    joined: list[list[int]] = []
    for first, last in sorted((span.first, span.last) for span in spans if span.first is not None):
        if joined and first <= joined[-1][1]:
            joined[-1][1] = max(last, joined[-1][1])
        else:
            joined.append([first, last])
    for first, last in joined:
        condition = condition | F.col(TIME).between(first, last)
    return condition


def _latest_load(spark: SparkSession, root: str, as_of: dt.date, at_least: dt.datetime) -> dt.datetime:
    daily, intraday = read_exports(spark, root, None, as_of)
    loads = daily.select("loaded_at").unionByName(intraday.select("loaded_at"))
    latest = loads.agg(F.unix_micros(F.max("loaded_at")).alias("latest")).first().latest
    if latest is None:
        return at_least
    return max(at_least, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=latest))


def repaired_mart(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    days_behind: int = 7,
    mart: PartitionedTable | None = None,
) -> DataFrame:
    """Repair the stored mart and return it.

    Without a table, the mart is first built as the morning run of ``days_behind`` days
    earlier would have left it.
    """
    if mart is None:
        mart = open_table(spark, "mart")
        day = as_date(as_of) - dt.timedelta(days=days_behind)
        R.rebuild_mart(spark, root, mart, day, run_moment(day))
        Snapshot(day, run_moment(day)).keep(mart)
    repair_late_dates(spark, root, mart, as_of)
    return mart.read()

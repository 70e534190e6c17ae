"""Streaming ingest of the intraday export into a deduplicated "today" table.

The intraday export is read as a stream of append-only Parquet files with an
explicit schema. Each micro-batch is flattened and dated as the mart does for
intraday rows (date = shard), deduplicated within itself, and appended after
an anti-join with the keys already stored. The stored table is the dedup
state, so nothing grows in executor memory, no row is dropped for being late,
and a batch replayed after a failure adds nothing twice. The checkpoint keeps
the file offsets, so a restart resumes where the last committed batch ended.

Views served from the table: the flat rows themselves and consent-aware session
facts. Hourly counts per event name are stored beside it, one folder for each hour;
a batch renews the hours that its rows fall in and leaves the others alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, as_date, file_system, fresh_location
from tidemark.functions.dates import MICROS_PER_HOUR, hour_start
from tidemark.operators.dedup import dedup_events
from tidemark.operators.flatten import flatten_export, keep_window
from tidemark.operators.sessions import session_facts
from tidemark.plans.refresh import rebuild_mart
from tidemark.plans.tables import open_table
from tidemark.sinks.tables import PartitionedTable
from tidemark.sources.exports import INTRADAY, export_path
from tidemark.sources.schemas import EVENT_KEY, EXPORT_SCHEMA, MART_COLUMNS


def intraday_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The intraday export as a file stream (a folder, or one file named directly)."""
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files, path = file_system(spark, source)
    if files.exists(path) and files.getFileStatus(path).isFile():
        folder, name = source.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _append_new(table: PartitionedTable, done: list[int], afterwards: Callable[[DataFrame], None] | None):
    """Append the events of a batch that the table lacks and note the batch in ``done``.

    The event time is part of the key, so only stored rows within the batch's
    range of times can hold one of its keys.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flat = keep_window(flatten_export(batch, INTRADAY, MART_COLUMNS), None, None)
        fresh = dedup_events(flat, tiebreak=MART_COLUMNS).select(*MART_COLUMNS)
        first, last = fresh.agg(F.min("event_timestamp"), F.max("event_timestamp")).first()
        in_range = F.col("event_timestamp").between(first, last) | F.col("event_timestamp").isNull()
        stored = table.read().where(in_range).select(*[F.col(k).alias(f"_s_{k}") for k in EVENT_KEY])
        on = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in EVENT_KEY]
        table.append(fresh.join(stored, on, "left_anti"))
        if afterwards is not None:
            afterwards(flat)
        done.append(batch_id)

    return write_batch


def ingest_intraday(
    spark: SparkSession,
    source: str,
    table: PartitionedTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
    afterwards: Callable[[DataFrame], None] | None = None,
) -> int:
    """Run the ingest until the files present now are processed; return batches run.

    ``afterwards`` gets the flat rows of each batch once the table holds them. A batch
    that fails in it is run again, so it must be safe to repeat.

    ``max_batches`` stops early (the rest is picked up by the next start from
    the same checkpoint), which is how a stop at any point is exercised.
    """
    stream = intraday_stream(spark, source, max_files_per_trigger)
    done: list[int] = []
    writer = (
        stream.writeStream.foreachBatch(_append_new(table, done, afterwards))
        .option("checkpointLocation", checkpoint)
        .queryName(f"intraday_{table.name}")
    )
    if max_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return len(done)
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while len(done) < max_batches:
            if query.exception() is not None:
                raise query.exception()
            if not query.isActive:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()
    return max_batches


def today_table(spark: SparkSession, root: str, table: PartitionedTable | None = None, checkpoint: str | None = None) -> PartitionedTable:
    """Ingest the intraday export of ``root`` into a today table (new unless given)."""
    table = table or open_table(spark, "mart")
    checkpoint = checkpoint or fresh_location(spark, "intraday-checkpoint")
    ingest_intraday(spark, export_path(spark, root, "intraday_export"), table, checkpoint)
    return table


def hourly_counts(today: DataFrame) -> DataFrame:
    """Deduplicated events per UTC hour and event name."""
    return (
        today.where(F.col("event_timestamp").isNotNull())
        .groupBy(hour_start("event_timestamp").alias("window_start"), "event_name")
        .agg(F.count(F.lit(1)).alias("events"))
    )


class HourlyCounts:
    """Stored event counts of a today table, renewed hour by hour.

    The hours a batch touches are counted again from the stored rows rather than
    added to, so a batch that is run twice, even after a crash between the two
    writes, leaves the right counts.
    """

    def __init__(self, spark: SparkSession, table: PartitionedTable, location: str | None = None):
        self.spark = spark
        self.table = table
        self.location = location or fresh_location(spark, "hourly-counts")
        files, path = file_system(spark, self.location)
        files.mkdirs(path)

    def renew(self, rows: DataFrame) -> None:
        """Count the hours in which ``rows`` fall again."""
        time = F.col("event_timestamp")
        hour = F.floor(time / F.lit(MICROS_PER_HOUR)).alias("hour")
        hours = rows.where(time.isNotNull()).select(hour).distinct()
        first, last = hours.agg(F.min("hour"), F.max("hour")).first()
        if first is None:
            return
        # The range reaches the scan as a pushed filter; the join picks the hours in it.
        near = time.between(first * MICROS_PER_HOUR, (last + 1) * MICROS_PER_HOUR - 1)
        counts = (
            self.table.read().where(near).select("event_name", hour)
            .groupBy("hour", "event_name").agg(F.count(F.lit(1)).alias("events"))
            .join(hours, "hour", "left_semi")
        )
        (
            counts.repartition("hour").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(self.location)
        )

    def read(self) -> DataFrame:
        stored = self.spark.read.schema("event_name string, events long, hour long").parquet(self.location)
        start = F.timestamp_micros(F.col("hour") * F.lit(MICROS_PER_HOUR))
        return stored.select(start.alias("window_start"), "event_name", "events")


def stream_today_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the intraday export into a new today table and return its rows."""
    return today_table(spark, root).read()


def stream_hourly_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the intraday export and keep counts of deduplicated events per hour and name."""
    counts = HourlyCounts(spark, open_table(spark, "mart"))
    source, checkpoint = export_path(spark, root, "intraday_export"), fresh_location(spark, "intraday-checkpoint")
    ingest_intraday(spark, source, counts.table, checkpoint, afterwards=counts.renew)
    return counts.read()


def stream_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the intraday export, then build session facts of the days it holds."""
    return session_facts(today_table(spark, root).read())


def mart_with_today(
    spark: SparkSession,
    root: str,
    today: dt.date = DEFAULT_AS_OF,
    history: DataFrame | None = None,
    today_rows: DataFrame | None = None,
) -> DataFrame:
    """History mart before ``today`` plus the streamed today table's rows of ``today``.

    The two stay separate stored tables; this is the union readers query. Without
    them, the history is built and the intraday export ingested first.
    """
    day = as_date(today)
    if history is None:
        stored = open_table(spark, "mart")
        rebuild_mart(spark, root, stored, day)
        history = stored.read()
    if today_rows is None:
        today_rows = today_table(spark, root).read()
    return history.where(F.col("event_date") < F.lit(day)).unionByName(
        today_rows.where(F.col("event_date") == F.lit(day)).select(*MART_COLUMNS)
    )

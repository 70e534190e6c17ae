"""Intraday ingest: restart from the checkpoint gives the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.rows import event
from tidemark.operators.dedup import dedup_events
from tidemark.operators.flatten import flatten_export, keep_window
from tidemark.plans.tables import open_table
from tidemark.sources.exports import INTRADAY, export_path
from tidemark.sources.schemas import EVENT_KEY, EXPORT_SCHEMA, MART_COLUMNS
from tidemark.streaming.today import HourlyCounts, hourly_counts, ingest_intraday


def test_restart_gives_the_batch_result(spark, sf001):
    raw = spark.read.schema(EXPORT_SCHEMA).parquet(export_path(spark, sf001, "intraday_export"))
    folder = tempfile.mkdtemp(prefix="tidemark-stream-")
    # Several append-only files, as hourly exports arrive, with overlapping repeats.
    for part, (lo, hi) in enumerate([(0, 4), (3, 8), (8, 16), (15, 24)]):
        hour = F.hour(F.col("loaded_at"))
        raw.where((hour >= lo) & (hour < hi)).coalesce(1).write.parquet(os.path.join(folder, f"part={part}"))
    files = tempfile.mkdtemp(prefix="tidemark-stream-files-")

    def arrive(part: int) -> None:
        src = os.path.join(folder, f"part={part}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(files, f"{part}-{name}"))

    table = open_table(spark, "mart")
    checkpoint = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    arrive(0)
    arrive(1)
    ingest_intraday(spark, files, table, checkpoint, max_files_per_trigger=1)
    partial = table.read().count()
    arrive(2)
    arrive(3)
    ingest_intraday(spark, files, table, checkpoint, max_files_per_trigger=1)
    final = table.read().count()
    ingest_intraday(spark, files, table, checkpoint)
    stored = table.read()
    batch = dedup_events(keep_window(flatten_export(raw, INTRADAY, MART_COLUMNS), None, None)).select(*MART_COLUMNS)
    assert 0 < partial < final == stored.count()
    assert stored.count() == batch.count()
    assert stored.select(*EVENT_KEY).distinct().count() == stored.count()
    got = sorted(hourly_counts(stored).collect())
    want = sorted(hourly_counts(batch).collect())
    assert got == want


def test_a_batch_renews_only_its_hours_and_may_run_twice(spark):
    """All rows are made up for the test."""
    hour = 3_600_000_000
    files, checkpoint = tempfile.mkdtemp(prefix="tidemark-hours-"), tempfile.mkdtemp(prefix="tidemark-ckpt-")
    counts = HourlyCounts(spark, open_table(spark, "mart"))
    assert counts.read().count() == 0

    def arrive(*times: int) -> None:
        rows = [event("20260331", time, visitor=None) for time in times]
        spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(files)
        seen = []
        ingest_intraday(spark, files, counts.table, checkpoint, afterwards=lambda rows: (counts.renew(rows), counts.renew(rows), seen.append(1)))
        assert seen

    def stored() -> dict[int, int]:
        return {r.window_start.hour: r.events for r in counts.read().collect()}

    def written() -> dict[str, set[str]]:
        return {name: set(os.listdir(os.path.join(counts.location, name))) for name in os.listdir(counts.location) if name.startswith("hour=")}

    arrive(1, 2, hour, hour, 3 * hour - 1)
    assert stored() == {0: 2, 1: 1, 2: 1}
    before = written()
    # Hours 0 and 2 get rows, one of them known already; hour 1 lies between them.
    arrive(1, 5, 2 * hour)
    assert stored() == {0: 3, 1: 1, 2: 2}
    after = written()
    assert after["hour=1"] == before["hour=1"] and after["hour=0"] != before["hour=0"]

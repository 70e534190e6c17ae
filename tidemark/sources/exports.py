"""Readers for the raw event exports and the job log.

Every reader takes the dataset root (a folder holding ``daily_export``,
``intraday_export`` and ``job_log`` as Parquet, either one file or a folder of
files, optionally Hive-partitioned by ``shard``). Shard bounds are compared on
the ``shard`` string so that Parquet row-group statistics, or the partition
listing when the export is partitioned by shard, skip everything outside them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import as_date, as_datetime, file_system
from tidemark.functions.dates import shard_of, ts_literal
from tidemark.sources.schemas import EXPORT_SCHEMA, JOB_LOG_SCHEMA

DAILY = "daily"
INTRADAY = "intraday"


def export_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of one input table under a dataset root, on any file system Spark reads.

    ``name.parquet`` if it exists, otherwise the folder ``name``.
    """
    single = f"{root.rstrip('/')}/{name}.parquet"
    files, path = file_system(spark, single)
    return single if files.exists(path) else f"{root.rstrip('/')}/{name}"


def _shard_filter(start: dt.date | None, end: dt.date | None) -> Column | None:
    cond = None
    if start is not None:
        cond = F.col("shard") >= F.lit(shard_of(as_date(start)))
    if end is not None:
        upper = F.col("shard") <= F.lit(shard_of(as_date(end)))
        cond = upper if cond is None else cond & upper
    return cond


def _read(
    spark: SparkSession,
    root: str,
    name: str,
    start: dt.date | None,
    end: dt.date | None,
    seen_by: dt.datetime | None,
) -> DataFrame:
    df = spark.read.schema(EXPORT_SCHEMA).parquet(export_path(spark, root, name))
    cond = _shard_filter(start, end)
    if cond is not None:
        # Shard strings are fixed-width digits, so string bounds are date bounds;
        # the rows of an unparseable shard simply fall outside them.
        df = df.where(cond)
    if seen_by is not None:
        df = df.where(F.col("loaded_at") <= ts_literal(as_datetime(seen_by)))
    return df


def read_daily(
    spark: SparkSession,
    root: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    seen_by: dt.datetime | None = None,
) -> DataFrame:
    """Daily-export rows whose shard lies in ``[start, end]`` (open bounds when None).

    ``seen_by`` keeps only rows visible by then (``loaded_at <= seen_by``), which
    replays what a run at that moment would have read.
    """
    return _read(spark, root, "daily_export", start, end, seen_by)


def read_intraday(
    spark: SparkSession,
    root: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    seen_by: dt.datetime | None = None,
) -> DataFrame:
    """Intraday-export rows whose shard lies in ``[start, end]``."""
    return _read(spark, root, "intraday_export", start, end, seen_by)


def read_exports(
    spark: SparkSession,
    root: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    seen_by: dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Both exports over the same shard range."""
    return (
        read_daily(spark, root, start, end, seen_by),
        read_intraday(spark, root, start, end, seen_by),
    )


def read_raw_exports(spark: SparkSession, root: str) -> DataFrame:
    """Both exports as stored, every row, tagged with ``export`` = daily/intraday."""
    daily, intraday = read_exports(spark, root)
    return daily.withColumn("export", F.lit(DAILY)).unionByName(
        intraday.withColumn("export", F.lit(INTRADAY))
    )


def read_job_log(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse job log (one row per job)."""
    return spark.read.schema(JOB_LOG_SCHEMA).parquet(export_path(spark, root, "job_log"))

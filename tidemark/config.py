"""Session-level helpers shared by the jobs.

Jobs never pick a machine-local folder for intermediate or stored tables: the
shared folder comes from the cluster's ``spark.checkpoint.dir`` setting.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Run clock of the event snapshot the jobs are documented against: the exports
# end on this date and the snapshot was taken at 21:00 UTC that evening. Every
# job takes these as parameters; they are only defaults.
DEFAULT_AS_OF = dt.date(2026, 3, 31)
DEFAULT_SNAPSHOT_TIME = dt.datetime(2026, 3, 31, 21, 0, 0)
DEFAULT_REPORT_TIME = dt.datetime(2026, 3, 31, 6, 0, 0)

# Price of on-demand scanning, in USD per 10^12 bytes billed.
PRICE_PER_TB_USD = 6.25


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when it is unset on a cluster: stored tables and lineage cuts must
    live on storage every executor can reach, never on one machine's disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session often names no checkpoint folder; its
        # warehouse is where it keeps tables anyway.
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(HDFS, object store or a mounted volume) before running tidemark jobs"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path`` and the path as that system knows it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one job's table."""
    return f"{shared_dir(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(name: str) -> str:
    """A catalog name that no other run in this session uses."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore them."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    """Accept a naive UTC datetime or an ISO string (read as UTC)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    parsed = dt.datetime.fromisoformat(value)
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def observed(observation) -> dict:
    """Metrics of an ``Observation`` after its action ran; empty when no task ran.

    Spark collects observed metrics from the tasks of the action; a plan over
    no input partitions runs none, and asking for its metrics then fails.
    """
    from py4j.protocol import Py4JJavaError

    try:
        return dict(observation.get)
    except Py4JJavaError:
        return {}

"""Date-partitioned Parquet tables registered in the session catalog.

The stored tables are external catalog tables partitioned by ``event_date``.
Going through the catalog lets Spark itself clear a partition (a static
``INSERT OVERWRITE ... PARTITION`` from an empty source) so that a window date
whose shards vanished ends up empty, and lets the high-water mark come from
partition metadata instead of a scan.

Writes are range-partitioned by (date, cluster column, event time) and sorted
within tasks by (date, cluster column): every date is spread over as many
tasks as its size needs, the heaviest cluster value included, and each file
holds a narrow range of the cluster column so Parquet statistics can skip it. Rows that
come in such ranges already are stored as they are.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.config import observed, as_date, session_conf

MAX_RECORDS_PER_FILE = "2000000"
OPEN_DATES = "16"


@dataclasses.dataclass
class WriteReport:
    """What one write did: dates written and cleared, rows left out upstream."""

    dates_written: list[dt.date]
    dates_cleared: list[dt.date]
    rows_left_out: int = 0
    rows_read: int | None = None

    def as_dict(self) -> dict:
        return dataclasses.asdict(self)


def _ddl(schema: T.StructType, partition_col: str) -> str:
    cols = [f for f in schema.fields if f.name != partition_col]
    part = schema[partition_col]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols + [part])


class PartitionedTable:
    """A catalog table partitioned by a date column, at a chosen location.

    ``schema`` lists the columns in the order readers get them back; the
    partition column is stored last, as Spark requires.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: T.StructType,
        partition_col: str = "event_date",
        cluster_by: str | None = None,
        range_tiebreak: str | None = None,
        recover: bool = False,
    ) -> None:
        self.spark = spark
        self.name = name
        self.location = location
        self.schema = schema
        self.partition_col = partition_col
        self.cluster_by = cluster_by
        self.range_tiebreak = range_tiebreak
        self.columns = [f.name for f in schema.fields]
        self.stored_columns = [c for c in self.columns if c != partition_col] + [partition_col]
        self._create(recover)

    # -- catalog -----------------------------------------------------------
    def _create(self, recover: bool) -> None:
        if self.spark.catalog.tableExists(self.name):
            return
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl(self.schema, self.partition_col)}) "
            f"USING parquet PARTITIONED BY ({self.partition_col}) LOCATION '{self.location}'"
        )
        if recover:
            # A location written by an earlier session already holds partitions.
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def partitions(self) -> list[dt.date]:
        """Dates that have a partition, from catalog metadata (no data scan)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        out = []
        for row in rows:
            _, _, value = row[0].partition("=")
            out.append(dt.date.fromisoformat(value))
        return sorted(out)

    def high_water_mark(self) -> dt.date | None:
        parts = self.partitions()
        return parts[-1] if parts else None

    def notes(self) -> dict[str, str]:
        """Properties kept with the table in the catalog."""
        return {row[0]: row[1] for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    def note(self, **properties: str) -> None:
        """Keep or replace properties of the table."""
        written = ", ".join(f"'{name}' = '{value}'" for name, value in properties.items())
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({written})")

    # -- reads -------------------------------------------------------------
    def read(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """The stored rows, optionally only dates in ``[start, end]`` (pruned by partition).

        The table is refreshed first: writers in other sessions (a streaming
        query runs in its own) leave this session's cached file listing stale.
        """
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if start is not None:
            df = df.where(F.col(self.partition_col) >= F.lit(as_date(start)))
        if end is not None:
            df = df.where(F.col(self.partition_col) <= F.lit(as_date(end)))
        return df.select(*self.columns)

    # -- writes ------------------------------------------------------------
    def _layout(self, df: DataFrame, spread: bool) -> DataFrame:
        extra = [c for c in df.columns if c == "_keep"]
        df = df.select(*self.stored_columns, *extra)
        if spread:
            return df
        keys: list[Column] = [F.col(self.partition_col)]
        sort: list[Column] = [F.col(self.partition_col)]
        if self.cluster_by:
            keys.append(F.col(self.cluster_by))
            sort.append(F.col(self.cluster_by))
        if self.range_tiebreak:
            keys.append(F.col(self.range_tiebreak))
        return df.repartitionByRange(*keys).sortWithinPartitions(*sort)

    def _insert(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str,
        observation: Observation | None = None,
        keep: Column | None = None,
        spread: bool = False,
    ) -> None:
        """Lay out and write ``df``; ``spread`` tells that it has the layout already.

        ``observation`` collects, after the layout shuffle (so exactly once even
        though range partitioning samples its input first), the dates written
        and the count of rows dropped by ``keep``.
        """
        rows = self._layout(df if keep is None else df.withColumn("_keep", keep), spread)
        if observation is not None:
            dropped = F.count_if(~F.col("_keep")) if keep is not None else F.lit(0)
            rows = rows.observe(
                observation,
                F.collect_set(F.when(F.col("_keep"), F.col(self.partition_col)) if keep is not None else F.col(self.partition_col)).alias("dates"),
                dropped.alias("rows_dropped"),
            )
        if keep is not None:
            rows = rows.where("_keep").drop("_keep")
        with session_conf(
            self.spark,
            {
                "spark.sql.sources.partitionOverwriteMode": overwrite_mode,
                "spark.sql.files.maxRecordsPerFile": MAX_RECORDS_PER_FILE,
                # A task that goes through the days in order has few dates open at a time,
                # so its rows need not be sorted by date once more.
                "spark.sql.maxConcurrentOutputFileWriters": OPEN_DATES if spread else "0",
            },
        ):
            rows.write.mode(mode).insertInto(self.name)

    def _clear(self, day: dt.date) -> None:
        """Empty one partition through Spark, then drop it from the catalog."""
        empty = self.spark.createDataFrame(
            [], T.StructType([self.schema[c] for c in self.stored_columns[:-1]])
        )
        view = f"_empty_{self.name}"
        empty.createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in self.stored_columns[:-1])
        with session_conf(self.spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name} "
                f"PARTITION ({self.partition_col} = DATE'{day.isoformat()}') SELECT {cols} FROM {view}"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS "
            f"PARTITION ({self.partition_col} = DATE'{day.isoformat()}')"
        )
        self.spark.catalog.dropTempView(view)

    def replace_dates(self, df: DataFrame, in_scope, spread: bool = False) -> WriteReport:
        """Make every date accepted by ``in_scope`` hold exactly ``df``'s rows for it.

        Dates with new rows are overwritten; dates in scope that get no row are
        emptied; dates outside the scope are untouched. ``df`` must only hold
        rows of dates in scope. With ``spread``, its tasks hold ranges of date and
        cluster column in order, and it is stored as it is.
        """
        written = Observation(f"written_{self.name}")
        self._insert(df, "overwrite", "dynamic", written, spread=spread)
        metrics = observed(written)
        if "dates" not in metrics and not df.isEmpty():
            # Clearing now would take the rows just written for stale ones.
            raise RuntimeError(f"{self.name}: the dates written are unknown, so none were cleared")
        dates = sorted(metrics.get("dates") or [])
        got = set(dates)
        stale = [d for d in self.partitions() if in_scope(d) and d not in got]
        for day in stale:
            self._clear(day)
        return WriteReport(dates_written=dates, dates_cleared=stale)

    def replace_window(self, df: DataFrame, start: dt.date, end: dt.date, spread: bool = False) -> WriteReport:
        """Make dates ``[start, end]`` hold exactly ``df``'s rows; other dates are untouched.

        Rows of ``df`` dated outside the window must have been removed upstream
        (they are dropped here as a guard). Dates of the window that get no
        rows end up empty. Rerunning with the same input changes nothing.
        """
        start, end = as_date(start), as_date(end)
        in_window = F.col(self.partition_col).between(F.lit(start), F.lit(end))
        return self.replace_dates(df.where(in_window), lambda d: start <= d <= end, spread)

    def append(self, df: DataFrame, keep: Column | None = None) -> WriteReport:
        """Add rows without touching existing ones (creates partitions as needed).

        Rows failing ``keep`` are not written; their count is ``rows_left_out``.
        """
        written = Observation(f"appended_{self.name}")
        self._insert(df, "append", "static", written, keep)
        metrics = observed(written)
        return WriteReport(
            dates_written=sorted(metrics.get("dates") or []),
            dates_cleared=[],
            rows_left_out=int(metrics.get("rows_dropped") or 0),
        )

    def overwrite(self, df: DataFrame, spread: bool = False) -> WriteReport:
        """Replace the whole table with ``df`` (``spread`` as in :meth:`replace_dates`)."""
        before = self.partitions()
        written = Observation(f"overwritten_{self.name}")
        self._insert(df, "overwrite", "static", written, spread=spread)
        dates = sorted(observed(written).get("dates") or [])
        gone = [d for d in before if d not in set(dates)]
        for day in gone:
            # The data is gone already; only the catalog entry remains.
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS "
                f"PARTITION ({self.partition_col} = DATE'{day.isoformat()}')"
            )
        return WriteReport(dates_written=dates, dates_cleared=gone)

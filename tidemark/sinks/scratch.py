"""Intermediate tables of one run, kept on shared storage and dropped afterwards.

Multi-step jobs cut their lineage by writing a step and reading it back. The
files live under the shared folder every executor reaches, so a lost executor
costs a task, not the steps before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import file_system, fresh_location, fresh_table_name


class Scratch:
    """A folder of intermediate Parquet tables, removed when the block ends.

    Only the folder this object made is ever removed. A result that outlives
    the block belongs in :func:`stored`.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.location = fresh_location(spark, f"scratch-{name}")
        self._tables = 0
        self._named: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write one step and return it as read back from storage."""
        self._tables += 1
        return stored(df, f"{self.location}/{self._tables:03d}-{name}")

    def store_by(self, df: DataFrame, name: str, keys: list[str], parts: int) -> DataFrame:
        """Write one step in ``parts`` buckets of ``keys``, for several joins on these keys.

        The rows are shuffled here once; later joins on exactly these columns only
        move their other side. Spark's limit on buckets holds.
        """
        self._tables += 1
        table = fresh_table_name("tidemark_scratch")
        self._named.append(table)
        parts = min(parts, int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
        (
            df.repartition(parts, *keys).write.bucketBy(parts, *keys)
            .option("path", f"{self.location}/{self._tables:03d}-{name}").saveAsTable(table)
        )
        return self.spark.table(table)

    def __exit__(self, *exc: object) -> None:
        for table in self._named:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        files, path = file_system(self.spark, self.location)
        files.delete(path, True)


def stored(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored rows."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)

"""Ids that a stored table must never hold again.

The list is kept as Parquet; a property of each table names its folder, so every
refresh of the table finds it without being told.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.tables import PartitionedTable

ID_COLUMNS = ["user_pseudo_id", "user_id"]
NOTE = "tidemark.erased_ids"


def erased_ids(table: PartitionedTable) -> DataFrame | None:
    """The list (``kind`` names the id's column, ``id``) that holds for ``table``, if any."""
    location = table.notes().get(NOTE)
    return None if location is None else table.spark.read.schema("kind string, id string").parquet(location)


def _ids(erased: DataFrame, column: str) -> DataFrame:
    return erased.where(F.col("kind") == column).select(F.col("id").alias(column))


def without_erased(rows: DataFrame, erased: DataFrame | None) -> DataFrame:
    """Rows that hold no erased id in either column."""
    if erased is not None:
        for column in ID_COLUMNS:
            rows = rows.join(_ids(erased, column), column, "left_anti").select(*rows.columns)
    return rows


def only_erased(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """Rows that hold an erased id; those with two of them come twice."""
    visitors, logins = (rows.join(_ids(erased, column), column, "left_semi").select(*rows.columns) for column in ID_COLUMNS)
    return visitors.unionByName(logins)

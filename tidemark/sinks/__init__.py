"""Date-partitioned catalog tables and the ways jobs write them."""

from tidemark.sinks.tables import PartitionedTable, WriteReport

__all__ = ["PartitionedTable", "WriteReport"]

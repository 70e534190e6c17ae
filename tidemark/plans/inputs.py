"""Where the analyses get their events from.

Analyses take a mart DataFrame when one is stored; otherwise they derive it
lazily from the exports (every shard up to ``as_of``, deduplicated) and read
only the columns they need. Those that go through the events more than once have
the derived rows checkpointed first, so the exports are read once and all parts of
the report see the same row of every event key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import DEFAULT_AS_OF, ensure_checkpoint_dir
from tidemark.plans.refresh import mart_events


def events_for(
    spark: SparkSession,
    root: str,
    columns: list[str],
    as_of: dt.date = DEFAULT_AS_OF,
    mart: DataFrame | None = None,
    reused: bool = False,
) -> DataFrame:
    """Mart columns needed by an analysis, from a stored mart or from the exports."""
    if mart is not None:
        return mart.select(*columns)
    events = mart_events(spark, root, as_of, None, columns=columns)
    if reused:
        ensure_checkpoint_dir(spark)
        events = events.checkpoint()
    return events

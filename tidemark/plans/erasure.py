"""Erasure of people who withdrew their consent to analytics.

A person is everything linked by logins: whoever withdraws on one device is erased
with all devices and logins. The erased ids are noted with each stored table, and
later refreshes leave out export rows that hold one.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, as_date, ensure_checkpoint_dir, fresh_location
from tidemark.operators.components import connected_components
from tidemark.operators.erased import NOTE, erased_ids, only_erased, without_erased
from tidemark.operators.sessions import session_facts
from tidemark.plans import refresh as R
from tidemark.plans.audience import lifetime_value
from tidemark.plans.tables import open_table
from tidemark.sinks.scratch import Scratch
from tidemark.sinks.tables import PartitionedTable
from tidemark.sources.exports import read_raw_exports
from tidemark.sources.schemas import EVENT_KEY, MART_COLUMNS


@dataclasses.dataclass
class ErasureReport:
    """How many visitors are erased in all, and the dates rewritten per table."""

    visitors: int
    mart: list[dt.date]
    sessions: list[dt.date]
    values: list[dt.date]


def withdrawn_visitors(exports: DataFrame) -> DataFrame:
    """Visitors who denied analytics consent after the last time they had granted it."""
    consent, time = F.col("privacy_info.analytics_storage"), F.col("event_timestamp")
    return (
        exports.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(F.max(F.when(consent == "Granted", time)).alias("granted"), F.max(F.when(consent == "Denied", time)).alias("denied"))
        .where("denied > granted")
        .select("user_pseudo_id")
    )


def withdrawn_people(exports: DataFrame, scratch: Scratch) -> DataFrame:
    """All ids (``kind``, ``id``) of everyone with a withdrawn visitor id."""
    # A letter in front keeps equal ids of the two kinds apart.
    visitor, login = F.concat(F.lit("v"), "user_pseudo_id"), F.concat(F.lit("l"), "user_id")
    withdrawn = scratch.store(withdrawn_visitors(exports).select(visitor.alias("node")), "withdrawn")
    links = exports.select(visitor.alias("u"), login.alias("v")).where("u is not null and v is not null").distinct()
    people = connected_components(scratch.store(links, "links"), scratch)
    gone = people.join(withdrawn, "node", "left_semi").select("label").distinct()
    nodes = people.join(gone, "label", "left_semi").select("node").union(withdrawn).distinct()
    kind = F.when(F.col("node").startswith("v"), "user_pseudo_id").otherwise("user_id")
    return nodes.select(kind.alias("kind"), F.expr("substring(node, 2)").alias("id"))


def erase_withdrawn(
    spark: SparkSession,
    root: str,
    mart: PartitionedTable,
    sessions: PartitionedTable,
    values: PartitionedTable,
    as_of: dt.date = DEFAULT_AS_OF,
) -> ErasureReport:
    """Erase everyone who withdrew consent from the three tables and keep them out.

    Afterwards the mart equals a rebuild of ``as_of`` from export rows without erased
    ids. Only dates that hold such ids are rewritten. The mart comes last: until it is
    done, a repeated run finds the same dates again. Repeating a complete run writes
    nothing.
    """
    ensure_checkpoint_dir(spark)
    with Scratch(spark, "erasure") as scratch:
        found = scratch.store(withdrawn_people(read_raw_exports(spark, root), scratch), "people")
        erased = _noted(found, [mart, sessions, values])
    visitors = erased.where("kind = 'user_pseudo_id'").count()

    value_dates = _dates(only_erased(values.read().withColumn("user_id", F.lit(None).cast("string")), erased))
    if value_dates:
        kept = values.read().where(F.col("event_date").isin(value_dates)).withColumn("user_id", F.lit(None).cast("string"))
        values.replace_dates(without_erased(kept, erased).drop("user_id").checkpoint(), set(value_dates).__contains__)

    removed = only_erased(mart.read(), erased)
    dates = _dates(removed)
    if not dates:
        return ErasureReport(visitors, [], [], value_dates)
    # Only rows without a visitor id share their key with rows of other people, one of
    # which now takes the key.
    freed = removed.where("user_pseudo_id is null").select(*[F.col(name).alias(f"freed_{name}") for name in EVENT_KEY])
    same_key = [F.col(name).eqNullSafe(F.col(f"freed_{name}")) for name in EVENT_KEY]
    unnamed = R.build_events(
        spark, root, MART_COLUMNS, None, as_date(as_of), keep=F.col("user_pseudo_id").isNull(), erased=erased
    )
    heirs = unnamed.join(freed, same_key, "left_semi").checkpoint()
    dates = sorted({*dates, *_dates(heirs)})
    kept = without_erased(mart.read().where(F.col("event_date").isin(dates)), erased)
    content = kept.unionByName(heirs).checkpoint()
    held = sessions.partitions()
    session_dates = [day for day in dates if held and held[0] <= day <= held[-1]]
    facts = session_facts(content.where(F.col("event_date").isin(session_dates)))
    sessions.replace_dates(facts, set(session_dates).__contains__)
    mart.replace_dates(content, set(dates).__contains__)
    return ErasureReport(visitors, dates, session_dates, value_dates)


def _dates(rows: DataFrame) -> list[dt.date]:
    return sorted(row.event_date for row in rows.select("event_date").distinct().collect())


def _noted(found: DataFrame, tables: list[PartitionedTable]) -> DataFrame:
    """Add ``found`` to the erased ids of all ``tables`` and return the whole list."""
    notes = {table.notes().get(NOTE) for table in tables}
    known = [ids for ids in map(erased_ids, tables) if ids is not None]
    whole = found
    for ids in known:
        whole = whole.union(ids)
    if len(notes) > 1 or not known or not found.join(known[0], ["kind", "id"], "left_anti").isEmpty():
        location = fresh_location(found.sparkSession, "erased-ids")
        whole.distinct().write.parquet(location)
        for table in tables:
            table.note(**{NOTE: location})
    return erased_ids(tables[0])


def mart_without_withdrawn(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Build mart, session facts and lifetime values, erase who withdrew, and return the mart."""
    mart, sessions, values = (open_table(spark, kind) for kind in ("mart", "sessions", "lifetime_value"))
    R.rebuild_mart(spark, root, mart, as_of)
    sessions.overwrite(session_facts(mart.read()))
    values.overwrite(lifetime_value(mart.read()))
    erase_withdrawn(spark, root, mart, sessions, values, as_of)
    return mart.read()

"""The whole nightly run: the event mart, the models built from it, then the checks."""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, as_date
from tidemark.operators.sessions import session_facts
from tidemark.plans import refresh as R
from tidemark.plans.audience import lifetime_value
from tidemark.plans.checks import appended_events, run_checks
from tidemark.plans.lifetime import refresh_values
from tidemark.plans.marts import run_moment
from tidemark.plans.tables import open_table
from tidemark.plans.traffic import FUNNEL_STEPS, SESSION, conversion_funnel
from tidemark.sinks.tables import PartitionedTable, WriteReport

log = logging.getLogger(__name__)

FUNNEL_EVENTS = ["event_date", *SESSION, "event_name", "event_timestamp"]


@dataclasses.dataclass
class NightlyTables:
    """The event mart and the three models that are refreshed from it."""

    mart: PartitionedTable
    sessions: PartitionedTable
    funnel: PartitionedTable
    lifetime_value: PartitionedTable

    @classmethod
    def open(cls, spark: SparkSession) -> NightlyTables:
        return cls(*(open_table(spark, field.name) for field in dataclasses.fields(cls)))

    def rebuild_models(self) -> None:
        """Build the three models from all dates of the stored mart."""
        mart = self.mart.read()
        self.sessions.overwrite(session_facts(mart))
        self.funnel.overwrite(conversion_funnel(mart.select(*FUNNEL_EVENTS)))
        self.lifetime_value.overwrite(lifetime_value(mart))

    def rows(self, start: dt.date, end: dt.date) -> dict[tuple[str, dt.date], int]:
        """Stored rows per table and date; dates without rows are missing."""
        counted = None
        for field in dataclasses.fields(self):
            table = getattr(self, field.name).read(start, end)
            part = table.groupBy("event_date").count().withColumn("table_name", F.lit(field.name))
            counted = part if counted is None else counted.unionByName(part)
        return {(row["table_name"], row["event_date"]): row["count"] for row in counted.collect()}

    def purchases(self, start: dt.date, end: dt.date) -> dict[tuple[str, dt.date], int]:
        """Purchases per table and date, which the tables should agree on."""
        measures = {
            "mart": F.count_if(F.col("event_name") == "purchase"),
            "sessions": F.sum("purchases_total"),
            "funnel": F.sum(F.when(F.col("step_number") == len(FUNNEL_STEPS), F.col("sessions"))),
            "lifetime_value": F.sum("purchases"),
        }
        summed = None
        for name, measure in measures.items():
            table = getattr(self, name).read(start, end)
            part = table.groupBy("event_date").agg(measure.alias("purchases")).withColumn("table_name", F.lit(name))
            summed = part if summed is None else summed.unionByName(part)
        return {(row["table_name"], row["event_date"]): row["purchases"] for row in summed.collect()}


@dataclasses.dataclass
class NightlyReport:
    """What a run changed, and the violations each check found afterwards."""

    changes: list[tuple[str, dt.date, int, int, int]]
    violations: dict[str, int]


def refresh_funnel(
    mart: PartitionedTable, funnel: PartitionedTable, as_of: dt.date = DEFAULT_AS_OF, lookback_days: int = 3
) -> WriteReport:
    """Replace dates ``[D-L, D]`` of the funnel from the stored mart.

    A session counts on the date of its first row, so only sessions with a row in the
    window can change there; they are followed through the whole mart.
    """
    start, end = R.window_bounds(as_of, lookback_days)
    recent = mart.read(start, end).select(*SESSION).distinct()
    rows = mart.read().select(*FUNNEL_EVENTS).join(recent, SESSION, "left_semi")
    return funnel.replace_window(conversion_funnel(rows), start, end)


def run_nightly(
    spark: SparkSession,
    root: str,
    tables: NightlyTables,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    seen_by: dt.datetime | None = None,
) -> NightlyReport:
    """Refresh dates ``[D-L, D]`` of the mart from the exports and of each model from the mart.

    Then the seven data checks run; violations are reported and logged, and stop
    nothing. Every step replaces whole dates, so a run that failed half-way is simply
    repeated, and repeating a complete one changes nothing.
    """
    start, end = R.window_bounds(as_of, lookback_days)
    before = tables.rows(start, end)
    R.refresh_mart(spark, root, tables.mart, as_of, lookback_days, seen_by)
    R.refresh_sessions(tables.mart, tables.sessions, as_of, lookback_days)
    refresh_funnel(tables.mart, tables.funnel, as_of, lookback_days)
    refresh_values(tables.mart, tables.lifetime_value, as_of, lookback_days)
    after, purchases = tables.rows(start, end), tables.purchases(start, end)

    checks = run_checks(tables.mart.read(), tables.sessions.read(), appended_events(spark, root, as_of), as_of)
    violations = {row["check_name"]: row["violations"] for row in checks.collect()}
    for name, count in violations.items():
        if count:
            log.warning("check %s found %d violations on %s", name, count, end)
    dates = [start + dt.timedelta(days=n) for n in range(lookback_days + 1)]
    changes = [
        (field.name, day, *(found.get((field.name, day)) or 0 for found in (before, after, purchases)))
        for field in dataclasses.fields(tables)
        for day in dates
    ]
    return NightlyReport(changes, violations)


def nightly_changes(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    tables: NightlyTables | None = None,
) -> DataFrame:
    """Run the nightly job and return its log: rows before and after, and purchases, per table and date.

    Without tables, they first hold what the morning before left.
    """
    if tables is None:
        tables = NightlyTables.open(spark)
        day = as_date(as_of) - dt.timedelta(days=1)
        R.rebuild_mart(spark, root, tables.mart, day, run_moment(day))
        tables.rebuild_models()
    report = run_nightly(spark, root, tables, as_of, lookback_days)
    schema = "table_name string, event_date date, rows_before long, rows_after long, purchases long"
    return spark.createDataFrame(report.changes, schema)

"""Event volumes against a forecast that knows the week.

Traffic differs by weekday, so a Sunday is compared with earlier Sundays. How far a
count may lie from its forecast follows from how well earlier forecasts of the same
event name did: a steady event is flagged sooner than an erratic one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, as_date
from tidemark.plans.inputs import events_for

# Earlier weeks that a forecast looks at, and how many of them it needs.
WEEKS = 6
LEAST_WEEKS = 3
# Days whose forecast errors set the width of the band.
ERROR_DAYS = 42
# The band reaches this many spreads to either side.
SPREADS = 4.0


def daily_event_counts(events: DataFrame, last: dt.date) -> DataFrame:
    """Rows per event name and date up to ``last``, with zeros after a name's first date."""
    counts = events.where(F.col("event_date") <= F.lit(last)).groupBy("event_name", "event_date").agg(F.count(F.lit(1)).alias("events"))
    following = F.lead("event_date").over(Window.partitionBy("event_name").orderBy("event_date"))
    # Each date also stands for the days without rows that follow it.
    until = F.coalesce(F.date_sub(following, 1), F.lit(last))
    return (
        counts.select("event_name", F.col("event_date").alias("counted"), "events", until.alias("until"))
        .withColumn("event_date", F.explode(F.sequence("counted", "until")))
        .select(
            "event_name",
            "event_date",
            F.when(F.col("event_date") == F.col("counted"), F.col("events")).otherwise(F.lit(0)).alias("events"),
        )
    )


def traffic_anomalies(counts: DataFrame) -> DataFrame:
    """Forecast, band and verdict for every event name and date of ``counts``.

    The forecast is the median of the same weekday in the six weeks before. The
    spread is the larger of the square root of the forecast, which chance alone
    explains, and the usual error (a scaled median) of the 42 days before. Medians
    keep one odd day from distorting the forecasts after it. ``verdict`` is ``drop``,
    ``peak`` or ``normal``; it is NULL, as the forecast is, where fewer than three
    earlier weeks are known.
    """
    day = F.unix_date("event_date")
    same_weekday = (
        Window.partitionBy("event_name", F.pmod(day, F.lit(7))).orderBy("event_date").rowsBetween(-WEEKS, -1)
    )
    before = Window.partitionBy("event_name").orderBy("event_date").rowsBetween(-ERROR_DAYS, -1)
    known = F.count("events").over(same_weekday) >= LEAST_WEEKS
    usual_error = 1.4826 * _median("error").over(before)
    return (
        counts.withColumn("forecast", F.when(known, _median("events").over(same_weekday)))
        .withColumn("error", F.abs(F.col("events") - F.col("forecast")))
        .withColumn("spread", F.greatest(F.sqrt("forecast"), usual_error, F.lit(1.0)))
        .withColumn("low", F.greatest(F.col("forecast") - SPREADS * F.col("spread"), F.lit(0.0)))
        .withColumn("high", F.col("forecast") + SPREADS * F.col("spread"))
        .withColumn(
            "verdict",
            F.when(F.col("forecast").isNull(), None)
            .when(F.col("error") <= SPREADS * F.col("spread"), "normal")
            .when(F.col("events") < F.col("forecast"), "drop")
            .otherwise("peak"),
        )
        .select("event_name", "event_date", "events", "forecast", "low", "high", "verdict")
    )


def _median(column: str) -> Column:
    return F.percentile(column, F.lit(0.5))


def traffic_anomalies_report(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None
) -> DataFrame:
    """Daily rows per event name of the whole mart, each held against its forecast."""
    events = events_for(spark, root, ["event_name", "event_date"], as_of, mart)
    return traffic_anomalies(daily_event_counts(events, as_date(as_of)))

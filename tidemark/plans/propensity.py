"""How likely each recent visitor is to buy within a week, learned from past weeks.

The history is looked at from several days in the past. Seen from such a day, the
four weeks up to it describe a visitor and the week after it tells whether they
bought. A logistic regression learned from those views then scores the visitors of
the last four weeks, whose next week isn't known yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, as_date, ensure_checkpoint_dir
from tidemark.plans.inputs import events_for

VISITOR = "user_pseudo_id"
HISTORY_DAYS = 28
HORIZON_DAYS = 7
# Past days, a week apart, from which the model learns.
VIEWS = 4
MEASURES = ["sessions", "page_views", "items_viewed", "carts", "checkouts", "purchases", "engagement_sec"]
FEATURES = [*MEASURES, "active_days", "days_since_last"]


def daily_activity(events: DataFrame) -> DataFrame:
    """What each visitor did on each date; a session over midnight counts on both."""

    def times(name: str) -> F.Column:
        return F.count_if(F.col("event_name") == name)

    sessions = events.where(F.col(VISITOR).isNotNull()).groupBy(VISITOR, "event_date", "ga_session_id").agg(
        times("page_view").alias("page_views"),
        times("view_item").alias("items_viewed"),
        times("add_to_cart").alias("carts"),
        times("begin_checkout").alias("checkouts"),
        times("purchase").alias("purchases"),
        (F.coalesce(F.sum("engagement_time_msec"), F.lit(0)) / 1000).alias("engagement_sec"),
    )
    return sessions.groupBy(VISITOR, "event_date").agg(
        F.count("ga_session_id").alias("sessions"), *[F.sum(name).alias(name) for name in MEASURES[1:]]
    )


def views_from(days: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Each visitor as seen from each of ``dates``: the FEATURES, and ``buys`` for the week after.

    Only visitors active in the four weeks up to a date are seen from it. Nothing
    after the date enters the features.
    """
    age = F.date_diff("seen_from", "event_date")
    past = F.col("age") >= 0
    return (
        days.withColumn("seen_from", F.explode(F.array(*[F.lit(date) for date in dates])))
        .withColumn("age", age)
        .where(F.col("age").between(-HORIZON_DAYS, HISTORY_DAYS - 1))
        .groupBy(VISITOR, "seen_from")
        .agg(
            *[F.sum(F.when(past, F.col(name))).alias(name) for name in MEASURES],
            F.count_if(past).alias("active_days"),
            F.min(F.when(past, F.col("age"))).alias("days_since_last"),
            F.max((~past & (F.col("purchases") > 0)).cast("int")).alias("buys"),
        )
        .where("active_days > 0")
    )


def purchase_propensity(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Chance of a purchase in the seven days after ``as_of`` for each visitor of the last 28.

    ``days`` comes from :func:`daily_activity`; it is read several times. Dates after
    ``as_of`` are ignored. If the past weeks hold no buyers, or nobody else, the
    chance is the share of buyers among them, 0 without any visitors.
    """
    as_of = as_date(as_of)
    days = days.where(F.col("event_date") <= F.lit(as_of))
    past = [as_of - dt.timedelta(days=HORIZON_DAYS * back) for back in range(1, VIEWS + 1)]
    known, current = views_from(days, past), views_from(days, [as_of])
    seen, buyers = known.agg(F.count("buys"), F.coalesce(F.sum("buys"), F.lit(0))).first()
    shown = [VISITOR, "days_since_last", "sessions", "purchases"]
    if buyers in (0, seen):
        return current.select(*shown, F.lit(buyers / max(seen, 1)).alias("probability"))
    # Logarithms keep very busy visitors, such as robots, from ruling the fit.
    features = VectorAssembler(inputCols=[f"log_{name}" for name in FEATURES], outputCol="features")
    logs = {f"log_{name}": F.log1p(F.greatest(F.col(name), F.lit(0))) for name in FEATURES}
    model = LogisticRegression(labelCol="buys", regParam=0.001).fit(features.transform(known.withColumns(logs)))
    # The fitted formula as a plain expression: scoring then ships no model to the tasks.
    margin = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray()):
        margin = margin + F.lit(float(weight)) * logs[f"log_{name}"]
    return current.select(*shown, (1 / (1 + F.exp(-margin))).alias("probability"))


def purchase_propensity_report(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None
) -> DataFrame:
    """Purchase chances of the mart's recent visitors for the week after ``as_of``."""
    columns = [VISITOR, "event_date", "ga_session_id", "event_name", "engagement_time_msec"]
    days = daily_activity(events_for(spark, root, columns, as_of, mart))
    ensure_checkpoint_dir(spark)
    return purchase_propensity(days.checkpoint(), as_of)

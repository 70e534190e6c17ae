"""Which traffic sources led visitors to their purchases, in order.

One visitor, such as a robot, may hold a large share of all rows. A path is therefore
pieced together from short lists, one for each visitor and day, and no task ever holds
a visitor's whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF
from tidemark.functions.dates import MICROS_PER_DAY
from tidemark.functions.predicates import DIRECT_SOURCE
from tidemark.plans.inputs import events_for
from tidemark.plans.refresh import mart_sql

VISITOR = "user_pseudo_id"


def _day(moment: Column) -> Column:
    return F.floor(moment / F.lit(MICROS_PER_DAY))


def daily_touches(events: DataFrame) -> DataFrame:
    """Per visitor and UTC day, the non-direct sources in order of time.

    ``touches`` lists each stretch of one source: its first and last time and the
    source. Rows of the same moment are ordered by source.
    """
    source = F.col("session_source")
    day = [VISITOR, "day"]
    rows = (
        events.where(F.col(VISITOR).isNotNull() & F.col("event_timestamp").isNotNull() & (source != F.lit(DIRECT_SOURCE)))
        .select(VISITOR, _day(F.col("event_timestamp")).alias("day"), F.col("event_timestamp").alias("at"), source.alias("source"))
        .distinct()
    )
    in_order = Window.partitionBy(*day).orderBy("at", "source")
    continues = F.lag("source").over(in_order).eqNullSafe(F.col("source"))
    stretches = rows.withColumn("begins", (~continues).cast("int")).withColumn("number", F.sum("begins").over(in_order))
    return (
        stretches.groupBy(*day, "number", "source")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .groupBy(*day)
        .agg(F.array_sort(F.collect_list(F.struct("number", "first", "last", "source"))).alias("touches"))
    )


def conversion_paths(events: DataFrame, days: int = 90) -> DataFrame:
    """Purchases and revenue by the sources seen in the ``days`` before each purchase.

    A path names the sources in order, without repeating one next to itself, joined
    by `` > ``; it is ``(direct)`` if there were none. Purchases without a visitor id
    are left out.
    """
    purchases = (
        events.where((F.col("event_name") == "purchase") & F.col(VISITOR).isNotNull())
        .groupBy(VISITOR, F.col("event_timestamp").alias("until"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("ecommerce.purchase_revenue").alias("revenue"))
        .withColumn("since", F.col("until") - F.lit(days * MICROS_PER_DAY))
    )
    within = F.filter("touches", lambda t: (t["last"] >= F.col("since")) & (t["first"] <= F.col("until")))
    # Without a time there are no days to look at, but the purchase counts.
    each_day = F.explode_outer(F.sequence(_day(F.col("since")), _day(F.col("until"))))
    pieces = (
        purchases.withColumn("day", each_day)
        .join(daily_touches(events), [VISITOR, "day"], "left")
        .groupBy(VISITOR, "until")
        .agg(
            F.any_value("purchases").alias("purchases"),
            F.any_value("revenue").alias("revenue"),
            F.array_sort(F.collect_list(F.when(F.col("touches").isNotNull(), F.struct("day", within.alias("touches"))))).alias("pieces"),
        )
    )
    sources = F.flatten(F.transform("pieces", lambda piece: piece["touches"]["source"]))
    changes = F.filter("sources", lambda source, n: (n == 0) | (source != F.get("sources", n - 1)))
    path = F.when(F.size("sources") == 0, DIRECT_SOURCE).otherwise(F.array_join(changes, " > "))
    return (
        pieces.withColumn("sources", sources)
        .groupBy(path.alias("path"))
        .agg(F.sum("purchases").alias("purchases"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    )


def conversion_paths_report(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None
) -> DataFrame:
    """Conversion paths of all purchases in the mart."""
    columns = [VISITOR, "event_timestamp", "event_name", "session_source", "ecommerce"]
    return conversion_paths(events_for(spark, root, columns, as_of, mart, reused=True))


# The same counts by a join of each purchase with all earlier rows of its visitor.
CONVERSION_PATHS_SQL = mart_sql() + """
, bought AS (
  SELECT row_number() OVER () AS id, user_pseudo_id AS visitor, event_timestamp AS until,
         ecommerce.purchase_revenue AS revenue
  FROM mart WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
), seen AS (
  SELECT id, session_source AS source, event_timestamp AS moment,
         lag(session_source) OVER (PARTITION BY id ORDER BY event_timestamp, session_source) AS before
  FROM bought JOIN mart ON user_pseudo_id = visitor
   AND event_timestamp BETWEEN until - 7776000000000 AND until
   AND session_source <> '(direct)'
), named AS (
  SELECT id, string_agg(source, ' > ' ORDER BY moment, source) AS path
  FROM seen WHERE before IS DISTINCT FROM source GROUP BY id
)
SELECT coalesce(path, '(direct)') AS path, count(*) AS purchases, coalesce(sum(revenue), 0.0) AS revenue
FROM bought LEFT JOIN named USING (id) GROUP BY 1
"""

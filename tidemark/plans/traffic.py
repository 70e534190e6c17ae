"""Daily traffic, page, commerce and session reports over mart rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF
from tidemark.functions.dates import hour_start
from tidemark.functions.predicates import page_path
from tidemark.operators.ordered import gap_sessions, next_in_order
from tidemark.operators.sessions import session_facts
from tidemark.plans.inputs import events_for
from tidemark.sources.schemas import MART_COLUMNS


def _purchase() -> F.Column:
    return F.col("event_name") == F.lit("purchase")


def _page_view() -> F.Column:
    return F.col("event_name") == F.lit("page_view")


def _rev() -> F.Column:
    return F.col("ecommerce.purchase_revenue")


def _both_ids() -> F.Column:
    return F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()


SESSION = ["user_pseudo_id", "ga_session_id"]

# Ordered steps of the shop funnel.
FUNNEL_STEPS = ["page_view", "view_item", "add_to_cart", "begin_checkout", "purchase"]


def _sessions_distinct() -> F.Column:
    return F.count_distinct(F.when(_both_ids(), F.struct(*SESSION)))


def _revenue() -> F.Column:
    return F.coalesce(F.sum(F.when(_purchase(), _rev())), F.lit(0.0))


def consent_breakdown(events: DataFrame) -> DataFrame:
    """Events and visitors per date, country and raw consent value."""
    return events.groupBy(
        "event_date",
        F.col("geo.country").alias("country"),
        F.col("analytics_storage_consent").alias("consent"),
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("visitors"))


def device_geo_daily(events: DataFrame) -> DataFrame:
    """Sessions, events, purchases and revenue per date, device category and country."""
    return events.groupBy(
        "event_date",
        F.col("device.category").alias("device_category"),
        F.col("geo.country").alias("country"),
    ).agg(
        _sessions_distinct().alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_purchase()).alias("purchases"),
        _revenue().alias("revenue"),
    )


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Events, visitors and purchases per UTC hour of the event time."""
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .groupBy(hour_start("event_timestamp").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_pseudo_id").alias("visitors"),
            F.count_if(_purchase()).alias("purchases"),
        )
    )


def channel_daily(events: DataFrame) -> DataFrame:
    """Traffic and revenue per date, session source and medium."""
    return events.groupBy("event_date", "session_source", "session_medium").agg(
        _sessions_distinct().alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_purchase()).alias("purchases"),
        _revenue().alias("revenue"),
    )


def landing_pages(events: DataFrame) -> DataFrame:
    """Sessions and purchasing sessions per date and landing page (first page view)."""
    landing = F.struct(
        F.col("event_timestamp").isNull().alias("_n"),
        "event_timestamp",
        F.col("page_location").isNull().alias("_loc_null"),
        "page_location",
        "event_date",
    )
    sessions = (
        events.where(_both_ids())
        .groupBy(*SESSION)
        .agg(
            F.min(F.when(_page_view(), landing)).alias("_landing"),
            F.bool_or(_purchase()).alias("_purchased"),
        )
        .where(F.col("_landing").isNotNull())
    )
    return sessions.groupBy(
        F.col("_landing.event_date").alias("event_date"),
        page_path("_landing.page_location").alias("landing_page"),
    ).agg(F.count(F.lit(1)).alias("sessions"), F.count_if("_purchased").alias("purchasing_sessions"))


def page_daily(events: DataFrame) -> DataFrame:
    """Page views, visitors and sessions per date and page path."""
    return (
        events.where(_page_view())
        .groupBy("event_date", page_path().alias("page_path"))
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("user_pseudo_id").alias("visitors"),
            _sessions_distinct().alias("sessions"),
        )
    )


def top_pages_daily(events: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most viewed page paths of each date (ties by path)."""
    views = (
        events.where(_page_view() & F.col("page_location").isNotNull())
        .groupBy("event_date", page_path().alias("page_path"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("views").desc(), F.col("page_path").asc())
    return (
        views.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("event_date", "rank", "page_path", "views")
    )


def top_visitors_daily(events: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest visitors of each date with their share of the date's rows."""
    per_visitor = events.groupBy("event_date", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    totals = per_visitor.groupBy("event_date").agg(F.sum("events").alias("_total"))
    w = Window.partitionBy("event_date").orderBy(
        F.col("events").desc(), F.col("user_pseudo_id").asc()
    )
    top_rows = (
        per_visitor.where(F.col("user_pseudo_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
    )
    return top_rows.join(totals, "event_date").select(
        "event_date",
        "rank",
        "user_pseudo_id",
        "events",
        (F.col("events") / F.col("_total")).alias("share"),
    )


def engaged_sessions(events: DataFrame) -> DataFrame:
    """Sessions, engaged sessions, engagement rate and engagement time per date."""
    per_session = events.groupBy("event_date", *SESSION).agg(
        F.bool_or(F.coalesce(F.col("session_engaged") == F.lit("1"), F.lit(False))).alias("_engaged"),
        F.sum("engagement_time_msec").alias("_msec"),
    )
    both = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    daily = per_session.groupBy("event_date").agg(
        F.count_if(both).alias("sessions"),
        F.count_if(both & F.col("_engaged")).alias("engaged_sessions"),
        (F.sum("_msec") / F.lit(1000)).alias("engagement_time_sec"),
    )
    return daily.select(
        "event_date",
        "sessions",
        "engaged_sessions",
        F.when(F.col("sessions") > 0, F.col("engaged_sessions") / F.col("sessions")).alias(
            "engagement_rate"
        ),
        "engagement_time_sec",
    )


def ecommerce_daily(events: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per date, each transaction id once."""
    purchases = events.where(_purchase())
    tid = F.col("ecommerce.transaction_id")
    first_row = F.struct(
        F.col("event_timestamp").isNull().alias("_n"),
        "event_timestamp",
        _rev().isNull().alias("_rn"),
        (-_rev()).alias("_neg_revenue"),
        "event_date",
        _rev().alias("revenue"),
    )
    orders = (
        purchases.where(tid.isNotNull())
        .groupBy(tid.alias("_tid"))
        .agg(F.min(first_row).alias("_first"))
        .select(
            F.col("_first.event_date").alias("event_date"),
            F.lit(1).alias("_order"),
            F.col("_first.revenue").alias("_revenue"),
            F.lit(0).alias("_event"),
        )
    )
    untracked = purchases.where(tid.isNull()).select(
        "event_date", F.lit(0).alias("_order"), _rev().alias("_revenue"), F.lit(0).alias("_event")
    )
    counted = purchases.select(
        "event_date",
        F.lit(0).alias("_order"),
        F.lit(None).cast("double").alias("_revenue"),
        F.lit(1).alias("_event"),
    )
    daily = (
        orders.unionByName(untracked)
        .unionByName(counted)
        .groupBy("event_date")
        .agg(
            F.sum("_event").cast("long").alias("purchase_events"),
            F.sum("_order").cast("long").alias("orders"),
            F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"),
        )
    )
    return daily.withColumn(
        "avg_order_value",
        F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders")),
    )


def duplicate_transactions(events: DataFrame) -> DataFrame:
    """Transaction ids recorded by more than one purchase event."""
    tid = F.col("ecommerce.transaction_id")
    return (
        events.where(_purchase() & tid.isNotNull())
        .groupBy(tid.alias("transaction_id"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_pseudo_id").alias("visitors"),
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
            F.count_distinct(_rev()).alias("revenue_values"),
        )
        .where(F.col("events") > 1)
    )


def conversion_funnel(events: DataFrame, steps: list[str] = FUNNEL_STEPS) -> DataFrame:
    """Sessions per date reaching each ordered step, each strictly after the previous one.

    The rows of the steps are read once in order of time, which carries along when
    their session reached each step so far. A task sorts a few inputs, however many
    steps there are.
    """
    keyed = events.where(_both_ids())
    sessions = keyed.groupBy(*SESSION).agg(
        F.min(F.struct(F.col("event_timestamp").isNull().alias("_n"), "event_timestamp", "event_date")).alias("_first")
    ).select(*SESSION, F.col("_first.event_date").alias("event_date"))
    time = F.col("event_timestamp")
    so_far = Window.partitionBy(*SESSION).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = keyed.where(F.col("event_name").isin(steps) & time.isNotNull()).select(*SESSION, "event_name", time)
    for number, name in enumerate(steps, start=1):
        here = F.col("event_name") == F.lit(name)
        if number > 1:
            here = here & (time > F.col(f"_t{number - 1}"))
        rows = rows.withColumn(f"_t{number}", F.min(F.when(here, time)).over(so_far))
    reached = sum(F.col(f"_t{number}").isNotNull().cast("int") for number in range(1, len(steps) + 1))
    furthest = rows.groupBy(*SESSION).agg(F.max(reached).alias("reached"))
    numbers = range(1, len(steps) + 1)
    per_date = sessions.join(furthest, SESSION, "left").groupBy("event_date").agg(
        *[F.count_if(F.col("reached") >= number).alias(f"_s{number}") for number in numbers]
    )
    found = F.array(
        *[
            F.struct(F.lit(number).alias("step_number"), F.lit(name).alias("event_name"), F.col(f"_s{number}").alias("sessions"))
            for number, name in zip(numbers, steps)
        ]
    )
    return per_date.select("event_date", F.inline(found))


def session_rollup(events: DataFrame) -> DataFrame:
    """One row per visitor session over full history, merging date and attribution splits."""
    return (
        events.where(_both_ids())
        .groupBy(*SESSION)
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.min("event_timestamp").alias("session_start_timestamp"),
            F.max("event_timestamp").alias("session_end_timestamp"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(_page_view()).alias("page_views"),
            F.count_if(_purchase()).alias("purchases"),
            F.sum(F.when(_purchase(), _rev())).alias("revenue"),
            F.count_distinct("session_source").alias("sources"),
            F.bool_or(F.col("user_id").isNotNull()).alias("registered"),
        )
    )


def gap_sessionization(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions rebuilt from inactivity gaps per visitor, against upstream session ids."""
    rows = events.where(F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull())
    tagged = gap_sessions(rows, "user_pseudo_id", "event_timestamp", gap_minutes * 60_000_000)
    return tagged.groupBy("user_pseudo_id", "session_start").agg(
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("ga_session_id").alias("ga_session_ids"),
    ).select("user_pseudo_id", "session_start", "session_end", "events", "ga_session_ids")


def page_transitions(events: DataFrame) -> DataFrame:
    """Counts of page-to-next-page transitions inside sessions."""
    views = events.where(
        _page_view() & _both_ids() & F.col("event_timestamp").isNotNull()
    ).select(*SESSION, "event_timestamp", page_path().alias("page"), "page_location")
    order = [F.col("event_timestamp").asc(), F.col("page_location").asc_nulls_first()]
    order_struct = F.struct(
        "event_timestamp", F.col("page_location").isNotNull().alias("_present"), "page_location"
    )
    paired = next_in_order(views, SESSION, order, order_struct, "page")
    return (
        paired.where("has_next")
        .groupBy(F.col("page").alias("from_page"), F.col("next_value").alias("to_page"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def engagement_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of session engagement time per date.

    ``percentile_approx`` returns input values whose rank error is at most
    1/accuracy of the date's sessions.
    """
    q = F.percentile_approx("engagement_time_sec_total", [0.5, 0.9], accuracy)
    return (
        sessions.where(F.col("engagement_time_sec_total").isNotNull())
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select("event_date", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# ------------------------------------------------------------------- wrappers
def _run(fn, columns, reused=False):
    def job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None) -> DataFrame:
        return fn(events_for(spark, root, columns, as_of, mart, reused))

    job.__name__ = f"{fn.__name__}_report"
    job.__doc__ = fn.__doc__
    return job


consent_breakdown_report = _run(consent_breakdown, ["event_date", "geo", "analytics_storage_consent", "user_pseudo_id"])
device_geo_report = _run(device_geo_daily, ["event_date", "device", "geo", "user_pseudo_id", "ga_session_id", "event_name", "ecommerce"])
hourly_traffic_report = _run(hourly_traffic, ["event_timestamp", "user_pseudo_id", "event_name"])
channel_daily_report = _run(channel_daily, ["event_date", "session_source", "session_medium", "user_pseudo_id", "ga_session_id", "event_name", "ecommerce"])
landing_pages_report = _run(landing_pages, ["event_date", "user_pseudo_id", "ga_session_id", "event_name", "event_timestamp", "page_location"])
page_daily_report = _run(page_daily, ["event_date", "user_pseudo_id", "ga_session_id", "event_name", "page_location"])
top_pages_report = _run(top_pages_daily, ["event_date", "event_name", "page_location"])
top_visitors_report = _run(top_visitors_daily, ["event_date", "user_pseudo_id"], reused=True)
engaged_sessions_report = _run(engaged_sessions, ["event_date", "user_pseudo_id", "ga_session_id", "session_engaged", "engagement_time_msec"])
ecommerce_daily_report = _run(ecommerce_daily, ["event_date", "event_name", "event_timestamp", "ecommerce"], reused=True)
duplicate_transactions_report = _run(duplicate_transactions, ["event_name", "event_timestamp", "user_pseudo_id", "ecommerce"])
conversion_funnel_report = _run(conversion_funnel, ["event_date", "user_pseudo_id", "ga_session_id", "event_name", "event_timestamp"], reused=True)
session_rollup_report = _run(session_rollup, ["event_date", "user_pseudo_id", "ga_session_id", "user_id", "event_name", "event_timestamp", "session_source", "ecommerce"])
gap_sessionization_report = _run(gap_sessionization, ["user_pseudo_id", "event_timestamp", "ga_session_id"], reused=True)
page_transitions_report = _run(page_transitions, ["user_pseudo_id", "ga_session_id", "event_name", "event_timestamp", "page_location"], reused=True)


def engagement_quantiles_report(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, mart: DataFrame | None = None
) -> DataFrame:
    """Quantiles over session facts of every date of the mart."""
    return engagement_quantiles(session_facts(events_for(spark, root, MART_COLUMNS, as_of, mart)))


# DuckDB statements of some reports over the exports, as independent references.
def _mart_sql() -> str:
    from tidemark.plans.refresh import mart_sql

    return mart_sql()


_SESSIONS = (
    "count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL "
    "THEN struct_pack(v := user_pseudo_id, s := ga_session_id) END)"
)
_REVENUE = "coalesce(sum(CASE WHEN event_name = 'purchase' THEN ecommerce.purchase_revenue END), 0.0)"

CONSENT_BREAKDOWN_SQL = _mart_sql() + """
SELECT event_date, geo.country AS country, analytics_storage_consent AS consent,
       count(*) AS events, count(DISTINCT user_pseudo_id) AS visitors
FROM mart GROUP BY 1, 2, 3
"""

HOURLY_TRAFFIC_SQL = _mart_sql() + """
SELECT make_timestamp(event_timestamp - event_timestamp % 3600000000) AS hour_start,
       count(*) AS events, count(DISTINCT user_pseudo_id) AS visitors,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases
FROM mart WHERE event_timestamp IS NOT NULL GROUP BY 1
"""

CHANNEL_DAILY_SQL = _mart_sql() + f"""
SELECT event_date, session_source, session_medium, {_SESSIONS} AS sessions, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases, {_REVENUE} AS revenue
FROM mart GROUP BY 1, 2, 3
"""

PAGE_DAILY_SQL = _mart_sql() + f"""
SELECT event_date, split_part(page_location, '?', 1) AS page_path, count(*) AS views,
       count(DISTINCT user_pseudo_id) AS visitors, {_SESSIONS} AS sessions
FROM mart WHERE event_name = 'page_view' GROUP BY 1, 2
"""

SESSION_ROLLUP_SQL = _mart_sql() + """
SELECT user_pseudo_id, ga_session_id, min(event_date) AS first_date, max(event_date) AS last_date,
       min(event_timestamp) AS session_start_timestamp, max(event_timestamp) AS session_end_timestamp,
       count(*) AS events, count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       sum(CASE WHEN event_name = 'purchase' THEN ecommerce.purchase_revenue END) AS revenue,
       count(DISTINCT session_source) AS sources, bool_or(user_id IS NOT NULL) AS registered
FROM mart WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_TRANSACTIONS_SQL = _mart_sql() + """
SELECT ecommerce.transaction_id AS transaction_id, count(*) AS events,
       count(DISTINCT user_pseudo_id) AS visitors, min(event_timestamp) AS first_timestamp,
       max(event_timestamp) AS last_timestamp, count(DISTINCT ecommerce.purchase_revenue) AS revenue_values
FROM mart WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

DEVICE_GEO_DAILY_SQL = _mart_sql() + f"""
SELECT event_date, device.category AS device_category, geo.country AS country, {_SESSIONS} AS sessions,
       count(*) AS events, count(*) FILTER (WHERE event_name = 'purchase') AS purchases, {_REVENUE} AS revenue
FROM mart GROUP BY 1, 2, 3
"""

LANDING_PAGES_SQL = _mart_sql() + """
, views AS (
  SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id
                               ORDER BY event_timestamp, page_location NULLS LAST) AS n
  FROM mart WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
), bought AS (SELECT DISTINCT user_pseudo_id, ga_session_id, true AS buys FROM mart WHERE event_name = 'purchase')
SELECT event_date, split_part(page_location, '?', 1) AS landing_page, count(*) AS sessions, count(buys) AS purchasing_sessions
FROM views LEFT JOIN bought USING (user_pseudo_id, ga_session_id) WHERE n = 1 GROUP BY 1, 2
"""

ECOMMERCE_DAILY_SQL = _mart_sql() + """
, bought AS (
  SELECT event_date, ecommerce.transaction_id AS id, ecommerce.purchase_revenue AS revenue,
         ecommerce.transaction_id IS NULL OR row_number() OVER (
           PARTITION BY ecommerce.transaction_id
           ORDER BY event_timestamp, ecommerce.purchase_revenue DESC NULLS LAST) = 1 AS counts
  FROM mart WHERE event_name = 'purchase'
), daily AS (
  SELECT event_date, count(*) AS purchase_events, count(id) FILTER (WHERE counts) AS orders,
         coalesce(sum(revenue) FILTER (WHERE counts), 0.0) AS revenue
  FROM bought GROUP BY 1
)
SELECT *, revenue / nullif(orders, 0) AS avg_order_value FROM daily
"""

ENGAGED_SESSIONS_SQL = _mart_sql() + """
, sessions AS (
  SELECT event_date, user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AS known,
         coalesce(bool_or(session_engaged = '1'), false) AS engaged, sum(engagement_time_msec) AS msec
  FROM mart_all GROUP BY event_date, user_pseudo_id, ga_session_id
)
SELECT event_date, count(*) FILTER (WHERE known) AS sessions, count(*) FILTER (WHERE known AND engaged) AS engaged_sessions,
       count(*) FILTER (WHERE known AND engaged) / nullif(count(*) FILTER (WHERE known), 0) AS engagement_rate,
       sum(msec) / 1000 AS engagement_time_sec
FROM sessions GROUP BY 1
"""

TOP_PAGES_DAILY_SQL = _mart_sql() + """
, pages AS (
  SELECT event_date, split_part(page_location, '?', 1) AS page_path, count(*) AS views
  FROM mart WHERE event_name = 'page_view' AND page_location IS NOT NULL GROUP BY 1, 2
)
SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY views DESC, page_path) AS rank, page_path, views
FROM pages QUALIFY rank <= 10
"""

TOP_VISITORS_DAILY_SQL = _mart_sql() + """
, visitors AS (
  SELECT event_date, user_pseudo_id, count(*) AS events, sum(count(*)) OVER (PARTITION BY event_date) AS all_events
  FROM mart GROUP BY 1, 2
)
SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY events DESC, user_pseudo_id) AS rank,
       user_pseudo_id, events, events / all_events AS share
FROM visitors WHERE user_pseudo_id IS NOT NULL QUALIFY rank <= 10
"""

CONVERSION_FUNNEL_SQL = _mart_sql() + """
, steps AS (SELECT * FROM (VALUES (1, 'page_view'), (2, 'view_item'), (3, 'add_to_cart'), (4, 'begin_checkout'), (5, 'purchase')) AS s(step_number, event_name)),
seen AS (SELECT user_pseudo_id AS v, ga_session_id AS s, event_name AS e, event_timestamp AS t, event_date AS d
         FROM mart WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL),
dated AS (SELECT v, s, first(d ORDER BY t, d) AS event_date FROM seen GROUP BY 1, 2),
one AS (SELECT v, s, min(t) AS since FROM seen WHERE e = 'page_view' GROUP BY 1, 2),
two AS (SELECT v, s, min(t) AS since FROM seen JOIN one USING (v, s) WHERE e = 'view_item' AND t > since GROUP BY 1, 2),
three AS (SELECT v, s, min(t) AS since FROM seen JOIN two USING (v, s) WHERE e = 'add_to_cart' AND t > since GROUP BY 1, 2),
four AS (SELECT v, s, min(t) AS since FROM seen JOIN three USING (v, s) WHERE e = 'begin_checkout' AND t > since GROUP BY 1, 2),
five AS (SELECT v, s, min(t) AS since FROM seen JOIN four USING (v, s) WHERE e = 'purchase' AND t > since GROUP BY 1, 2),
reached AS (SELECT 1 AS step_number, v, s FROM one UNION ALL SELECT 2, v, s FROM two UNION ALL SELECT 3, v, s FROM three
            UNION ALL SELECT 4, v, s FROM four UNION ALL SELECT 5, v, s FROM five)
SELECT event_date, step_number, event_name, count(reached.v) AS sessions
FROM dated CROSS JOIN steps LEFT JOIN reached USING (v, s, step_number) GROUP BY 1, 2, 3
"""

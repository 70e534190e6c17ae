"""What the daily schedule lost to late data, without replaying it run by run.

Replaying the schedule stores a mart once per run date. The final state of
that mart has a closed form: each date keeps what the last run covering it
(``R = min(d + L, last)``) produced. ``replay_final_mart`` computes it in one
Spark job by giving every export row to each run that would have read it
(at most L+1 runs), deduplicating per (run, key), and keeping rows of dates
whose last covering run is that run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.config import DEFAULT_AS_OF, as_date
from tidemark.functions.dates import MICROS_PER_DAY, parse_yyyymmdd
from tidemark.functions.digest import row_digest
from tidemark.operators.dedup import first_per_group
from tidemark.operators.flatten import flatten_exports
from tidemark.sources.exports import read_exports
from tidemark.sources.schemas import EVENT_KEY, MART_COLUMNS

RUN_TIME = dt.time(8, 0)
# Sorts rows without a load time behind all others.
NEVER = (1 << 63) - 1


def replay_final_mart(
    spark: SparkSession,
    root: str,
    first: dt.date = dt.date(2026, 1, 1),
    last: dt.date = DEFAULT_AS_OF,
    lookback_days: int = 3,
    at: dt.time = RUN_TIME,
) -> DataFrame:
    """The mart a daily refresh schedule ``first..last`` leaves behind, in one pass."""
    first, last = as_date(first), as_date(last)
    daily, intraday = read_exports(spark, root, first - dt.timedelta(days=lookback_days), last)
    flat = flatten_exports(
        daily.withColumn("_sd", parse_yyyymmdd("shard")),
        intraday.withColumn("_sd", parse_yyyymmdd("shard")),
        MART_COLUMNS + ["_sd"],
    ).where(F.col("event_date").isNotNull() & F.col("_sd").isNotNull())
    # Run R reads shards and dates in [R-L, R]; rows go to every such run.
    lo_run = F.greatest(F.col("_sd"), F.col("event_date"), F.lit(first))
    hi_run = F.least(
        F.date_add("_sd", lookback_days), F.date_add("event_date", lookback_days), F.lit(last)
    )
    # A row dated far from its shard is in no run's window; a sequence would run backwards.
    runs = flat.where(lo_run <= hi_run).withColumn("_run", F.explode(F.sequence(lo_run, hi_run)))
    # Run R sees rows loaded by ``at`` on its run date (UTC).
    at_micros = (at.hour * 3600 + at.minute * 60 + at.second) * 1_000_000
    run_micros = F.unix_date("_run").cast("long") * F.lit(MICROS_PER_DAY) + F.lit(at_micros)
    runs = runs.where(F.unix_micros("loaded_at") <= run_micros)
    kept = first_per_group(
        runs,
        ["_run", *EVENT_KEY],
        [
            F.col("_priority").asc(),
            F.col("loaded_at").desc_nulls_last(),
            F.xxhash64(*MART_COLUMNS).asc(),
        ],
    )
    last_cover = F.least(F.date_add("event_date", lookback_days), F.lit(last))
    return kept.where(F.col("_run") == last_cover).select(*MART_COLUMNS)


def _keys(spark: SparkSession, root: str, last: dt.date) -> DataFrame:
    """Every event key with its export rows up to ``last``, in the order in which they win it.

    A digest stands for the content of a row, so only keys, times and digests move.
    """
    daily, intraday = read_exports(spark, root, None, last)
    filed = parse_yyyymmdd("shard").alias("filed")
    flat = flatten_exports(daily.select("*", filed), intraday.select("*", filed), MART_COLUMNS + ["filed"])
    content = T.StructType([flat.schema[name] for name in MART_COLUMNS if name not in EVENT_KEY])
    row = F.struct(
        "_priority",
        F.coalesce(-F.unix_micros("loaded_at"), F.lit(NEVER)).alias("load"),
        F.xxhash64(*MART_COLUMNS).alias("tie"),
        "event_date",
        "filed",
        row_digest(content).alias("content"),
    )
    rows = flat.where(F.col("event_date") <= F.lit(last)).select(*EVENT_KEY, row.alias("row"))
    return rows.groupBy(*EVENT_KEY).agg(F.sort_array(F.collect_set("row")).alias("rows"))


def _left_by_schedule(first: dt.date, last: dt.date, lookback_days: int, at: dt.time = RUN_TIME) -> F.Column:
    """Those of a key's ``rows`` that daily runs ``first..last`` leave in the mart.

    Each date keeps what the last run covering it chose, so a key whose rows differ in
    their date may stay under several.
    """
    at_micros = (at.hour * 3600 + at.minute * 60 + at.second) * 1_000_000

    def chosen(day: F.Column) -> F.Column:
        run = F.least(F.date_add(day, lookback_days), F.lit(last))
        start = F.date_sub(run, lookback_days)
        seen_by = F.unix_date(run).cast("long") * F.lit(MICROS_PER_DAY) + F.lit(at_micros)

        def read(row: F.Column) -> F.Column:
            loaded = (row["load"] < F.lit(NEVER)) & (-row["load"] <= seen_by)
            return row["event_date"].between(start, run) & row["filed"].between(start, run) & loaded

        winner = F.get(F.filter("rows", read), F.lit(0))
        return F.when((winner["event_date"] == day) & (run >= F.lit(first)), winner)

    days = F.array_distinct(F.col("rows.event_date"))
    return F.filter(F.transform(days, chosen), lambda row: row.isNotNull())


def incremental_vs_full(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    first: dt.date = dt.date(2026, 1, 1),
    lookback_days: int = 3,
) -> DataFrame:
    """Compare what the daily schedule kept with a full rebuild, per date.

    Row counts, keys missing from or extra in the incremental mart, and changed rows: keys
    in both whose other columns differ (the date included), counted under the rebuild's
    date. Both marts choose among the same rows of a key, so one grouping serves both.
    """
    first, last = as_date(first), as_date(as_of)
    keys = _keys(spark, root, last).select(
        F.get("rows", F.lit(0)).alias("full"), _left_by_schedule(first, last, lookback_days).alias("kept")
    )
    differs = F.exists("kept", lambda row: row["content"] != F.col("full.content"))

    def counted(day: F.Column, **counts: F.Column) -> F.Column:
        names = ("incremental_rows", "full_rows", "missing_keys", "extra_keys", "changed_rows")
        return F.struct(day.alias("event_date"), *[counts.get(name, F.lit(False)).cast("long").alias(name) for name in names])

    rebuilt = counted(
        F.col("full.event_date"), full_rows=F.lit(True), missing_keys=F.size("kept") == 0, changed_rows=differs
    )
    # The rebuild reads all that the runs read, so it lacks none of their keys.
    kept = F.transform("kept", lambda row: counted(row["event_date"], incremental_rows=F.lit(True)))
    parts = keys.select(F.inline(F.concat(F.array(rebuilt), kept)))
    return parts.groupBy("event_date").agg(*[F.sum(name).alias(name) for name in parts.columns[1:]])

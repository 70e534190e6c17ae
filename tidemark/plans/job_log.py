"""Warehouse spend reports over the job log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import PRICE_PER_TB_USD
from tidemark.functions.dates import MICROS_PER_DAY, utc_date
from tidemark.sources.exports import read_job_log

GIB = 1024**3


def job_cost_daily(jobs: DataFrame, price_per_tb: float = PRICE_PER_TB_USD) -> DataFrame:
    """Jobs, billed bytes, cache hits and estimated cost per UTC date and job type."""
    per = jobs.groupBy(utc_date("creation_time").alias("job_date"), "job_type").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("total_bytes_billed").alias("billed_jobs"),
        F.count_if(F.col("cache_hit") == F.lit(True)).alias("cache_hits"),
        F.coalesce(F.sum("total_bytes_billed"), F.lit(0)).cast("long").alias("bytes_billed"),
    )
    return per.withColumn("gib_billed", F.col("bytes_billed") / F.lit(GIB)).withColumn(
        "estimated_cost_usd", F.col("bytes_billed") / F.lit(1e12) * F.lit(price_per_tb)
    )


def scan_budget_breaches(
    jobs: DataFrame, cap_gib: float = 500.0, price_per_tb: float = PRICE_PER_TB_USD
) -> DataFrame:
    """Jobs that billed more than the scan cap (strict)."""
    gib = F.col("total_bytes_billed") / F.lit(GIB)
    return jobs.where(F.col("total_bytes_billed") > F.lit(cap_gib * GIB)).select(
        "job_id",
        "creation_time",
        "job_type",
        "statement_type",
        gib.alias("gib_billed"),
        (F.col("total_bytes_billed") / F.lit(1e12) * F.lit(price_per_tb)).alias("estimated_cost_usd"),
        (gib - F.lit(cap_gib)).alias("over_cap_gib"),
    )


def cost_overruns(
    jobs: DataFrame, days: int = 7, factor: int = 10, price_per_tb: float = PRICE_PER_TB_USD
) -> DataFrame:
    """Query jobs that billed more than ``factor`` times the mean of the same query's earlier runs.

    Earlier runs have exactly the same text, billed something and were submitted in the
    ``days`` before, at that very moment excluded. An overrun counts as an earlier run
    for later jobs.

    One query may make up much of the log. What it billed until a moment is therefore
    summed up within that moment's day, and only daily totals are ordered per query.
    """
    runs = jobs.where((F.col("job_type") == "QUERY") & F.col("query").isNotNull()).select(
        "job_id", "creation_time", "query", "total_bytes_billed", F.unix_micros("creation_time").alias("moment")
    )
    span = days * MICROS_PER_DAY
    billed = F.when(F.col("total_bytes_billed") > 0, F.col("total_bytes_billed")).cast("decimal(38,0)")
    day = F.floor(F.col("moment") / MICROS_PER_DAY)
    # Each run asks twice for the sum of all before: at its own moment, and at the start of its span.
    moments = runs.select("query", "moment", F.lit(0).alias("asks"), "job_id", billed.alias("billed"))
    for sign, back in ((1, 0), (-1, span)):
        asked = runs.where("total_bytes_billed is not null").select(
            "query", (F.col("moment") - back).alias("moment"), F.lit(sign).alias("asks"), "job_id", F.lit(None).alias("billed")
        )
        moments = moments.unionByName(asked)
    moments = moments.withColumn("day", day)
    earlier_today = Window.partitionBy("query", "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("query").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = moments.groupBy("query", "day").agg(F.sum("billed").alias("sum"), F.count("billed").alias("count")).select(
        "query", "day", F.sum("sum").over(earlier_days).alias("sum_before"), F.sum("count").over(earlier_days).alias("count_before")
    )
    zero = F.lit(0)
    expected = (
        moments.withColumn("sum", F.sum("billed").over(earlier_today))
        .withColumn("count", F.count("billed").over(earlier_today))
        .where("asks != 0")
        .join(daily, ["query", "day"])
        .groupBy("job_id")
        .agg(
            F.sum(F.col("asks") * (F.coalesce("sum", zero) + F.coalesce("sum_before", zero))).alias("sum"),
            F.sum(F.col("asks") * (F.col("count") + F.coalesce("count_before", zero))).alias("count"),
        )
        .where("count > 0")
        .select("job_id", (F.col("sum").cast("double") / F.col("count")).alias("expected_bytes"))
    )
    total = F.col("total_bytes_billed")
    return (
        runs.join(expected, "job_id")
        .where(total > F.lit(factor) * F.col("expected_bytes"))
        .select(
            "job_id",
            "creation_time",
            "query",
            "total_bytes_billed",
            "expected_bytes",
            (total / F.col("expected_bytes")).alias("times_expected"),
            (total / F.lit(1e12) * F.lit(price_per_tb)).alias("estimated_cost_usd"),
        )
    )


def cost_overruns_report(spark: SparkSession, root: str) -> DataFrame:
    return cost_overruns(read_job_log(spark, root))


def job_cost_daily_report(spark: SparkSession, root: str) -> DataFrame:
    return job_cost_daily(read_job_log(spark, root))


def scan_budget_report(spark: SparkSession, root: str, cap_gib: float = 500.0) -> DataFrame:
    return scan_budget_breaches(read_job_log(spark, root), cap_gib)


# DuckDB statements of the job-log reports, as independent references.
JOB_COST_DAILY_SQL = """
SELECT (creation_time AT TIME ZONE 'UTC')::DATE AS job_date, job_type,
       count(*) AS jobs, count(total_bytes_billed) AS billed_jobs,
       count(*) FILTER (WHERE cache_hit) AS cache_hits,
       coalesce(sum(total_bytes_billed), 0)::BIGINT AS bytes_billed,
       coalesce(sum(total_bytes_billed), 0) / 1073741824.0 AS gib_billed,
       coalesce(sum(total_bytes_billed), 0) / 1e12 * 6.25 AS estimated_cost_usd
FROM job_log GROUP BY 1, 2
"""

SCAN_BUDGET_BREACHES_SQL = """
SELECT job_id, creation_time, job_type, statement_type,
       total_bytes_billed / 1073741824.0 AS gib_billed,
       total_bytes_billed / 1e12 * 6.25 AS estimated_cost_usd,
       total_bytes_billed / 1073741824.0 - 500 AS over_cap_gib
FROM job_log WHERE total_bytes_billed > 500 * 1073741824::BIGINT
"""

COST_OVERRUNS_SQL = """
WITH runs AS (SELECT * FROM job_log WHERE job_type = 'QUERY' AND query IS NOT NULL),
expected AS (
  SELECT j.job_id, avg(e.total_bytes_billed) AS expected_bytes
  FROM runs j JOIN runs e ON e.query = j.query AND e.total_bytes_billed > 0
   AND e.creation_time >= j.creation_time - INTERVAL 7 DAY AND e.creation_time < j.creation_time
  GROUP BY 1
)
SELECT job_id, creation_time, query, total_bytes_billed, expected_bytes,
       total_bytes_billed / expected_bytes AS times_expected,
       total_bytes_billed / 1e12 * 6.25 AS estimated_cost_usd
FROM runs JOIN expected USING (job_id) WHERE total_bytes_billed > 10 * expected_bytes
"""

"""Load-stage timing statistics from the timing log.

Rows with the same timing_id are copies of one measurement and count once; NULL seconds are
left out of sums and means. Copies are dropped with one shuffle on timing_id; every statistic
after that is an aggregation that combines map-side, so a stage or entry holding most rows
does not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifload.operators.composition import top_n


def measurements(timings: DataFrame) -> DataFrame:
    return timings.dropDuplicates(["timing_id"])


def utc_month_start(ts: Column) -> Column:
    """First instant of ts's calendar month in UTC, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 1000000)).cast("int"))
    return F.make_timestamp(F.year(day), F.month(day), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def stage_means(m: DataFrame) -> DataFrame:
    return m.groupBy("stage").agg(F.count(F.lit(1)).alias("measurements"), F.count("seconds").alias("timed"),
                                  F.avg("seconds").alias("mean_seconds"))


def stage_table_means(m: DataFrame) -> DataFrame:
    return m.groupBy("stage", "table_name").agg(
        F.count(F.lit(1)).alias("measurements"), F.sum("seconds").alias("total_seconds"),
        F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds"))


def run_summaries(m: DataFrame) -> DataFrame:
    return m.groupBy("run_id").agg(
        F.countDistinct("experiment_id").alias("entries"), F.count(F.lit(1)).alias("measurements"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("total_seconds"),
        F.min("started_at").alias("first_started"), F.max("started_at").alias("last_started"),
        F.max("logged_at").alias("last_logged"))


def slowest_loads(m: DataFrame, n: int = 20) -> DataFrame:
    loads = m.groupBy("run_id", "experiment_id").agg(
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("load_seconds"), F.count(F.lit(1)).alias("measurements"))
    return top_n(loads, n, [F.desc("load_seconds"), F.asc("run_id"), F.asc("experiment_id")])


def reload_frequency(m: DataFrame) -> DataFrame:
    per = m.groupBy("experiment_id").agg(
        F.countDistinct("run_id").alias("runs"), F.count(F.lit(1)).alias("n"),
        F.min("started_at").alias("first_started"), F.max("started_at").alias("last_started"))
    total = m.count()
    return per.select("experiment_id", "runs", (F.col("n") / F.lit(total)).alias("share_of_rows"),
                      "first_started", "last_started")


def stage_quantiles(m: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Median, 90th and 99th percentile per stage from a mergeable sketch, rank error well inside `rank_error`."""
    accuracy = int(10 / rank_error)
    q = m.where(F.col("seconds").isNotNull()).groupBy("stage").agg(
        F.count(F.lit(1)).alias("timed"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return q.select("stage", "timed", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def approx_entries_per_month(m: DataFrame, relative_error: float = 0.05) -> DataFrame:
    """Exact measurement count and a HyperLogLog++ estimate of distinct entries per UTC month."""
    rsd = min(relative_error / 3.0, 0.05)
    return m.groupBy(utc_month_start(F.col("started_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("experiment_id", rsd).alias("approx_entries"))

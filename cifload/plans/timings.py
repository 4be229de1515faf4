"""Reports over the load-timing log, and a model of parse time against file size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifload.functions.ids import shard_path
from cifload.operators import timings as tm
from cifload.plans.ingest import TIMINGS
from cifload.sinks.store import Store
from cifload.sources import tables


def _m(spark: SparkSession, folder: str) -> DataFrame:
    return tm.measurements(tables.timings(spark, folder))


def stage_timing_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean seconds of each load stage over all logged runs."""
    return tm.stage_means(_m(spark, folder))


#: The stages that a load's report always lists; one that is done together with another has no timings.
REPORTED_STAGES = ("is_present_check", "dict_read", "adding_rows", "register_tv", "deleting", "inserting", "insert_updated")


def own_stage_means(store: Store) -> DataFrame:
    """Mean seconds per stage of each run on a store, from the timings that the runs themselves kept:
    run_ts, stage, measurements, mean_seconds."""
    timings = store.read(TIMINGS)
    stages = F.explode(F.array(*[F.lit(s) for s in REPORTED_STAGES]))
    grid = timings.select("run_ts").distinct().select("run_ts", stages.alias("stage"))
    means = timings.groupBy("run_ts", "stage").agg(F.count("seconds").alias("measurements"), F.avg("seconds").alias("mean_seconds"))
    return grid.join(means, ["run_ts", "stage"], "left").select(
        "run_ts", "stage", F.coalesce("measurements", F.lit(0)).cast("long").alias("measurements"), "mean_seconds")


def stage_table_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per-stage timing means broken down by target table."""
    return tm.stage_table_means(_m(spark, folder))


def run_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: entries, measurements, measured seconds, first and last start, last arrival."""
    return tm.run_summaries(_m(spark, folder))


def slowest_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 slowest single-entry loads by total measured seconds."""
    return tm.slowest_loads(_m(spark, folder), 20)


def reload_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each entry was loaded, and its share of all measurements."""
    return tm.reload_frequency(_m(spark, folder))


def stage_seconds_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile seconds per stage (rank error under 1%)."""
    return tm.stage_quantiles(_m(spark, folder), 0.01)


def approx_distinct_entries_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and estimated distinct entries per UTC month (relative error under 5%)."""
    return tm.approx_entries_per_month(_m(spark, folder), 0.05)


def predict_parse_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Predict parse seconds from file size: a linear model of log seconds on log bytes.

    Examples are distinct `dict_read` measurements with positive seconds whose entry has a file;
    even run ids train, odd run ids are predicted.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    m = _m(spark, folder).where((F.col("stage") == "dict_read") & (F.col("seconds") > 0))
    files = tables.read(spark, folder, tables.ENTRY_FILES).select(
        "path", F.octet_length("content").cast("double").alias("n_bytes"))
    ex = m.withColumn("path", shard_path(F.col("experiment_id"))).join(files, "path").select(
        "timing_id", "run_id", "experiment_id", F.col("seconds").alias("actual"),
        F.log1p("n_bytes").alias("log_bytes"), F.log("seconds").alias("label"))
    ex = VectorAssembler(inputCols=["log_bytes"], outputCol="features").transform(ex)
    train, test = ex.where(F.col("run_id") % 2 == 0), ex.where(F.col("run_id") % 2 == 1)
    model = LinearRegression(loss="huber", regParam=0.0).fit(train)
    return model.transform(test).select("timing_id", "experiment_id", "actual", F.exp("prediction").alias("predicted"))


# ---- reference SQL (DuckDB, input tables registered as views under their names) ------------------
_MEASUREMENTS = "WITH m AS (SELECT DISTINCT * FROM load_timings)\n"

STAGE_TIMING_MEANS_SQL = _MEASUREMENTS + """
SELECT stage, count(*) AS measurements, count(seconds) AS timed, avg(seconds) AS mean_seconds
FROM m GROUP BY stage
"""

STAGE_TABLE_MEANS_SQL = _MEASUREMENTS + """
SELECT stage, table_name, count(*) AS measurements, sum(seconds) AS total_seconds,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM m GROUP BY stage, table_name
"""

RUN_SUMMARIES_SQL = _MEASUREMENTS + """
SELECT run_id, count(DISTINCT experiment_id) AS entries, count(*) AS measurements,
       coalesce(sum(seconds), 0.0) AS total_seconds, min(started_at) AS first_started,
       max(started_at) AS last_started, max(logged_at) AS last_logged
FROM m GROUP BY run_id
"""

SLOWEST_LOADS_SQL = _MEASUREMENTS + """,
loads AS (SELECT run_id, experiment_id, coalesce(sum(seconds), 0.0) AS load_seconds, count(*) AS measurements
          FROM m GROUP BY run_id, experiment_id)
SELECT CAST(row_number() OVER (ORDER BY load_seconds DESC, run_id, experiment_id) AS INTEGER) AS position,
       run_id, experiment_id, load_seconds, measurements
FROM loads QUALIFY position <= 20
"""

RELOAD_FREQUENCY_SQL = _MEASUREMENTS + """
SELECT experiment_id, count(DISTINCT run_id) AS runs,
       count(*) / (SELECT count(*) FROM m)::DOUBLE AS share_of_rows,
       min(started_at) AS first_started, max(started_at) AS last_started
FROM m GROUP BY experiment_id
"""

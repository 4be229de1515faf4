"""Timing reports kept up to date while the timing log streams in.

The log is read with the Parquet file source, all files that have arrived at once, up to a limit: each micro-batch
passes over the state kept so far, which many small ones would do again and again. Every sink writes through
`foreachBatch` into tables keyed by the micro-batch id, so a micro-batch that is run again after a
failure rewrites its own output instead of adding to it. Progress and state live under the
checkpoint location, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifload.functions.ordering import prefix_max
from cifload.sinks.store import new_store_root
from cifload.sources import tables

TIMING_COLUMNS = ("timing_id", "run_id", "stage", "experiment_id", "table_name", "seconds", "started_at", "logged_at")


def timing_stream(spark: SparkSession, source_dir: str, schema, file_glob: str = "*.parquet", files_per_trigger: int = 1000) -> DataFrame:
    """The timing log as a stream: Parquet files of `source_dir` matching `file_glob`."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir).select(*TIMING_COLUMNS)


def _folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's timing log, whether it is one file or a folder of part files."""
    log, name = tables.timings(spark, folder), f"{tables.LOAD_TIMINGS}.parquet"
    if any(f"/{name}/" in f for f in log.inputFiles()):
        return timing_stream(spark, f"{folder}/{name}", log.schema)
    return timing_stream(spark, folder, log.schema, name)


def hourly_stage_means(stream: DataFrame) -> DataFrame:
    """Per one-hour window of started_at (epoch aligned, so UTC hours) and stage: distinct
    measurements and the mean of non-null seconds. Repeated timing ids count once however late
    they arrive, and late rows still update their window: no row is dropped for lateness."""
    once = stream.dropDuplicates(["timing_id"])
    g = once.groupBy(F.window("started_at", "1 hour"), "stage").agg(
        F.count(F.lit(1)).alias("measurements"), F.avg("seconds").alias("mean_seconds"))
    return g.select(F.col("window.start").alias("window_start"), "stage", "measurements", "mean_seconds")


def run_hourly_stage_means(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Maintain the hourly means in `out_dir/means` until the stream has no more input; returns them."""
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/means")

    q = (hourly_stage_means(stream).writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).start())
    q.processAllAvailable()
    q.stop()
    return spark.read.parquet(f"{out_dir}/means")


def streaming_stage_means_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-stage timing means maintained while the folder's timing log is streamed."""
    root = new_store_root(spark, "stage_means_hourly")
    return run_hourly_stage_means(_folder_stream(spark, folder), root, f"{root}/_checkpoint")


def flag_late(batch: DataFrame, seen: DataFrame | None, carried_max, tolerance: timedelta) -> tuple[DataFrame, DataFrame]:
    """Late rows of one micro-batch and its first arrivals.

    Rows are taken in arrival order (logged_at, then timing_id); a timing id already seen, in
    this or an earlier batch, is ignored. The watermark before a row is the largest started_at
    of all rows before it minus `tolerance`; a row is late if it started before that watermark.
    """
    first = batch.dropDuplicates(["timing_id"])
    if seen is not None:
        # Joined by shuffle: all ids seen so far would otherwise pass through the driver in every micro-batch.
        first = first.join(seen.hint("shuffle_hash"), "timing_id", "left_anti")
    ordered = prefix_max(first, [F.col("logged_at"), F.col("timing_id")], "started_at", "_before")
    before = F.col("_before") if carried_max is None else F.greatest(F.col("_before"), F.lit(carried_max))
    mark = before - F.make_interval(secs=F.lit(tolerance.total_seconds()))
    late = ordered.where(F.col("started_at") < mark).select(
        "timing_id", "run_id", "stage", "experiment_id", "started_at", "logged_at",
        ((F.unix_micros(mark) - F.unix_micros("started_at")) / F.lit(1e6)).alias("lateness_seconds"))
    return late, first


def run_late_rows(stream: DataFrame, out_dir: str, checkpoint: str, tolerance: timedelta = timedelta(hours=1)) -> DataFrame:
    """Flag late timing rows batch by batch; per-batch outputs are keyed by batch id."""
    spark = stream.sparkSession

    def read_or_none(path: str):
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            return None

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = read_or_none(f"{out_dir}/seen")
        if seen is not None:
            seen = seen.where(F.col("batch_id") < batch_id).select("timing_id")
        state = read_or_none(f"{out_dir}/max_started")
        carried = None
        if state is not None:
            row = state.where(F.col("batch_id") < batch_id).agg(F.max("max_started")).first()
            carried = row[0] if row else None
        late, first = flag_late(batch, seen, carried, tolerance)
        late.write.mode("overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}")
        first.select("timing_id").write.mode("overwrite").parquet(f"{out_dir}/seen/batch_id={batch_id}")
        top = first.agg(F.max("started_at").alias("max_started"))
        top.write.mode("overwrite").parquet(f"{out_dir}/max_started/batch_id={batch_id}")

    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()
    q.processAllAvailable()
    q.stop()
    return spark.read.parquet(f"{out_dir}/late").drop("batch_id")


def late_timing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Timing rows arriving behind a one-hour event-time watermark while the log streams in."""
    root = new_store_root(spark, "late_timing_rows")
    return run_late_rows(_folder_stream(spark, folder), root, f"{root}/_checkpoint")


# ---- reference SQL (DuckDB, input tables registered as views under their names) ------------------
HOURLY_STAGE_MEANS_SQL = """
WITH m AS (SELECT DISTINCT * FROM load_timings)
SELECT to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS window_start, stage,
       count(*) AS measurements, avg(seconds) AS mean_seconds
FROM m GROUP BY 1, 2
"""

LATE_TIMING_ROWS_SQL = """
WITH m AS (SELECT DISTINCT * FROM load_timings),
o AS (SELECT *, max(started_at) OVER (ORDER BY logged_at, timing_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
      FROM m)
SELECT timing_id, run_id, stage, experiment_id, started_at, logged_at,
       (epoch_us(before_max - INTERVAL 1 HOUR) - epoch_us(started_at)) / 1e6 AS lateness_seconds
FROM o WHERE started_at < before_max - INTERVAL 1 HOUR
"""

"""Timing reports over a log that arrives in many files; all rows are made up for the test."""

from __future__ import annotations

import os
from datetime import timedelta

from cifload.streaming import timing_stream

ROWS = ("id AS timing_id, id AS run_id, 'parse' AS stage, 'E' AS experiment_id, 't' AS table_name, 1.0D AS seconds, "
        "timestamp_seconds(id * 600) AS started_at, timestamp_seconds(id * 600) AS logged_at").split(", ")


def test_files_that_have_arrived_are_read_together(spark, tmp_path):
    log = spark.range(60).selectExpr(*ROWS)
    log.repartition(6).write.parquet(f"{tmp_path}/log")
    stream = timing_stream.timing_stream(spark, f"{tmp_path}/log", log.schema)
    means = timing_stream.run_hourly_stage_means(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert sorted(r.measurements for r in means.collect()) == [6] * 10
    assert len([f for f in os.listdir(f"{tmp_path}/checkpoint/commits") if f.isdigit()]) == 1


def test_ids_seen_before_stay_out_of_the_driver(spark, tmp_path):
    log = spark.range(60).selectExpr(*ROWS)
    log.where("timing_id < 30").select("timing_id").write.parquet(f"{tmp_path}/seen")
    first = timing_stream.flag_late(log, spark.read.parquet(f"{tmp_path}/seen"), None, timedelta(hours=1))[1]
    assert sorted(r.timing_id for r in first.collect()) == list(range(30, 60))
    assert "Broadcast" not in first._jdf.queryExecution().toString()

"""How many Spark jobs a piece of work starts, and how long it takes."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

_GROUP, _TEXT = "spark.jobGroup.id", "spark.job.description"


def measured(spark: SparkSession, work: Callable[[], Any]) -> tuple[Any, int, float]:
    """Do the work; returns its result, the Spark jobs it started in this thread and threads that inherit its
    properties, and its elapsed seconds. The session keeps the last `spark.ui.retainedJobs` jobs."""
    sc, name = spark.sparkContext, f"measured-{uuid.uuid4().hex}"
    before = {p: sc.getLocalProperty(p) for p in (_GROUP, _TEXT)}
    sc.setJobGroup(name, "measured work")
    start = time.perf_counter()
    try:
        result = work()
    finally:
        seconds = time.perf_counter() - start
        for name_of, value in before.items():
            sc.setLocalProperty(name_of, value)
    return result, len(sc.statusTracker().getJobIdsForGroup(name)), seconds

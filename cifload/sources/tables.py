"""Readers for the input tables of a load: the archive files, the worklist, the id file, the
register, the spec and the timing log. Each is one Parquet table `<folder>/<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifload.functions.ids import id_from_path
from cifload.spec import Spec

ENTRY_FILES = "entry_files"
WORKLIST = "worklist"
ID_LIST = "id_list"
LOAD_REGISTER = "load_register"
TAG_SPEC = "tag_spec"
LOAD_TIMINGS = "load_timings"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """The archive as a table: experiment_id (from the file name), path, modified, content."""
    return read(spark, folder, ENTRY_FILES).select(
        id_from_path(F.col("path")).alias("experiment_id"), "path", "modified", "content")


def archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Just the file paths (the content column is pruned at the scan)."""
    return read(spark, folder, ENTRY_FILES).select("path")


def worklist(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, WORKLIST).select("experiment_id", "is_forced")


def id_list(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, ID_LIST).select("line_no", "raw_line")


def register(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, LOAD_REGISTER).select("experiment_id", "run_ts", "hash_sum")


def spec(spark: SparkSession, folder: str) -> Spec:
    return Spec.from_frame(read(spark, folder, TAG_SPEC))


def tag_spec(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, TAG_SPEC)


def timings(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, LOAD_TIMINGS)

"""A kept manifest of the archive, so that a rescan opens only files that are new or were written since.

The manifest holds each file's length, time and content hash. A rescan lists the archive folder by folder in the
executors and opens a file only if its length or time differs from the manifest. Times count in milliseconds, the
finest that all file systems keep. Paths are written as entries' paths are (see `functions.ids`), wherever the root lies.

Defined cases: files that have left the archive leave the manifest; a file that cannot be read has a null hash and is
opened again once it is written anew; a file that is rewritten while it is scanned is opened by the next rescan too.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cifload.functions.ids import ARCHIVE_SUFFIX, DEFAULT_ARCHIVE_ROOT
from cifload.functions.values import content_hash
from cifload.sinks.store import Store, arrow_location, arrow_uri
from cifload.sources import archive

MANIFEST = "archive_manifest"
SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("length", T.LongType()),
                       T.StructField("modified", T.TimestampType()), T.StructField("hash_sum", T.StringType())])
NEW, CHANGED, TOUCHED, UNCHANGED = "new", "changed", "touched", "unchanged"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path relative to the root, length, modified) of every archive file. Only the names of the root's own folders
    pass through Spark's driver."""
    filesystem, base = arrow_location(root)
    folders = [i.base_name for i in filesystem.get_file_info(pafs.FileSelector(base)) if i.type == pafs.FileType.Directory]
    uri, suffix = arrow_uri(root), ARCHIVE_SUFFIX

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        from pyarrow import fs
        filesystem, base = fs.FileSystem.from_uri(uri)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                # The empty name stands for the files that lie in the root itself.
                selector = fs.FileSelector(f"{base}/{folder}" if folder else base, recursive=bool(folder))
                found = [i for i in filesystem.get_file_info(selector) if i.type == fs.FileType.File and i.path.endswith(suffix)]
                yield pa.record_batch([pa.array([i.path[len(base):].lstrip("/") for i in found], pa.string()), pa.array([i.size for i in found], pa.int64()),
                                       pa.array([i.mtime_ns // 1_000_000 for i in found], pa.int64())], ["path", "length", "ms"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = spark.createDataFrame([(f,) for f in ["", *folders]], "folder string").repartition(parts, "folder")
    return names.mapInArrow(look, "path string, length long, ms long").select("path", "length", F.timestamp_millis("ms").alias("modified"))


def rescan(store: Store, root: str) -> DataFrame:
    """Bring the store's manifest up to date; returns path, modified, hash_sum and state of every file: new, changed
    (another hash than before), touched (opened, same hash) or unchanged (not opened)."""
    store.create(MANIFEST, SCHEMA)
    change = store.begin()
    listed = change.keep("listed", list_files(store.spark, root))
    full = F.concat(F.lit(f"{DEFAULT_ARCHIVE_ROOT}/"), "file")
    known = store.read(MANIFEST).select("path", F.col("length").alias("old_length"), F.col("modified").alias("old_modified"),
                                        F.col("hash_sum").alias("old_hash"), F.lit(True).alias("known"))
    files = listed.withColumnRenamed("path", "file").withColumn("path", full).join(known, "path", "left")
    same = F.coalesce((F.col("length") == F.col("old_length")) & (F.col("modified") == F.col("old_modified")), F.lit(False))
    due = files.where(~same).select(F.col("file").alias("path"))
    # Dealt out anew, as changed files may all lie in the folders of a few tasks.
    due = due.repartition(int(store.spark.conf.get("spark.sql.shuffle.partitions")), "path")
    opened = change.keep("opened", archive.texts(due, root, "path").select(F.col("path").alias("file"), content_hash(F.col("content")).alias("new_hash")))
    state = (F.when(same, UNCHANGED).when(F.col("known").isNull(), NEW)
             .when(F.col("new_hash").eqNullSafe(F.col("old_hash")), TOUCHED).otherwise(CHANGED))
    found = change.keep("found", files.join(opened, "file", "left").select(
        "path", "length", "modified", F.when(same, F.col("old_hash")).otherwise(F.col("new_hash")).alias("hash_sum"), state.alias("state")))
    if not opened.isEmpty() or found.count() != known.count():
        change.overwrite(MANIFEST, found)
        change.commit()
    return found.select("path", "modified", "hash_sum", "state")

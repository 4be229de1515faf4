"""Continuous loading: archive files are loaded as they arrive.

Each micro-batch runs the same load as a batch run over its own files: entries not on the worklist
are ignored, unforced entries whose current version is registered are skipped, and broken files are
set aside while the stream goes on. Rows, register and load log of a micro-batch become visible in
one commit that carries the micro-batch's key. So a micro-batch that stopped before its commit is
repeated in full, and one that stopped after it is not loaded twice.

Files arrive in one of two ways: as Parquet files in a landing folder (`archive_stream`, `run_stream_load`), or
as notices, one line each, that name a complete folder of them (`run_notice_load`). Notices keep together what
belongs together, such as a month of any size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifload.functions.ids import DEFAULT_ARCHIVE_ROOT, shard_path
from cifload.operators.changes import latest_versions
from cifload.plans.ingest import LOG, REGISTER, now_utc, run_load
from cifload.sinks.store import Store
from cifload.spec import Spec

FILE_SCHEMA = "path string, modified timestamp, version long, content string"


def archive_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """File versions from a landing folder; `version` tells copies of one time apart and may be missing."""
    return spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)


def load_batch(store: Store, spec: Spec, entries: DataFrame, batch: DataFrame, key: str,
               archive_root: str = DEFAULT_ARCHIVE_ROOT) -> None:
    """Load the listed entries whose files are in this micro-batch, in their latest version there."""
    arrived = entries.withColumn("path", shard_path(F.col("experiment_id"), archive_root)) \
        .join(batch.select("path"), "path", "left_semi")
    run_load(store, spec, arrived, latest_versions(batch), now_utc(), archive_root, quarantine_broken=True, key=key)


def _run(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_stream_load(store: Store, spec: Spec, entries: DataFrame, stream: DataFrame, checkpoint: str) -> DataFrame:
    """Load everything the stream has, then stop; returns the register."""
    entries = entries.select("experiment_id", "is_forced").cache()
    _run(stream, lambda batch, batch_id: load_batch(store, spec, entries, batch, f"stream-{batch_id:012d}"), checkpoint)
    return store.read(REGISTER)


def run_notice_load(store: Store, spec: Spec, entries: DataFrame, notices: str, checkpoint: str) -> DataFrame:
    """Load the folder of file versions that each notice names, one notice a micro-batch in order of arrival, then
    stop; returns the load log, in which `run_key` is the folder's own name."""
    spark = store.spark
    entries = entries.select("experiment_id", "is_forced").cache()

    def write(batch: DataFrame, _: int) -> None:
        for row in batch.collect():  # one short line
            folder = row.value.rstrip("/")
            load_batch(store, spec, entries, spark.read.schema(FILE_SCHEMA).parquet(folder), folder.rsplit("/", 1)[-1])

    _run(spark.readStream.option("maxFilesPerTrigger", 1).text(notices), write, checkpoint)
    return store.read(LOG)

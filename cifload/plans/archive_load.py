"""Loading straight from a folder of compressed archive files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifload.operators import changes, parse
from cifload.plans.ingest import REGISTER, LoadError, RunResult, evolve_tables, run_load
from cifload.sinks.store import Store, new_store_root
from cifload.sources import archive, manifest, tables
from cifload.sources import worklist as wl
from cifload.spec import Spec


def load_archive(store: Store, spec: Spec, entries: DataFrame, root: str, run_ts: datetime | None = None) -> RunResult:
    """Load `entries` (experiment_id, is_forced) from the `.cif.gz` files under `root`.

    Only listed entries' files are opened, once each. Raises LoadError naming every entry whose file is
    missing, does not decompress, is not UTF-8 or is broken; then no bronze or register row is written."""
    landing = new_store_root(store.spark, "landing")
    archive.read(entries.select("experiment_id"), root).write.parquet(landing)
    landed = changes.with_paths(store.spark.read.parquet(landing))
    unusable = [(r[0], r[1]) for r in landed.where("problem is not null").select("experiment_id", "problem").collect()]
    texts = landed.where("problem is null").select("path", "content")
    if unusable:
        # The run fails anyway; the error also names the files that open but are broken.
        broken = parse.parse_files(texts, spec).where("problem is not null").select("path", F.col("problem").alias("fault"))
        unusable += [(r[0], r[1]) for r in landed.select("experiment_id", "path").join(broken, "path")
                     .select("experiment_id", "fault").collect()]
        raise LoadError(sorted(unusable))
    return run_load(store, spec, entries, texts, run_ts)


def load_rescanned(store: Store, spec: Spec, entries: DataFrame, root: str, run_ts: datetime | None = None) -> RunResult:
    """Load `entries` as `load_archive` does, but find their versions by the store's manifest of the archive: files
    that were not written since the last rescan are opened only if their entry is to be loaded.

    The result covers the entries to load; the others are as registered."""
    evolve_tables(store, spec)
    versions = manifest.rescan(store, root).select("path", "hash_sum")
    states = changes.register_state(changes.with_paths(entries).join(versions, "path", "left"), store.read(REGISTER))
    # Entries whose file is missing or unreadable go along, as the load names them in its error.
    due = states.where((F.col("state") != changes.UNCHANGED) | F.col("is_forced"))
    return load_archive(store, spec, due.select("experiment_id", "is_forced"), root, run_ts)


def rows_held(store: Store, spec: Spec, entries: DataFrame) -> DataFrame:
    """How many rows each registered entry of `entries` holds in each bronze table, with its version:
    experiment_id, table_name, hash_sum, row_count."""
    counts = None
    for table in spec.table_names:
        one = store.read(table).groupBy("experiment_id").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(table))
        counts = one if counts is None else counts.unionByName(one)
    names = F.explode(F.array(*[F.lit(t) for t in spec.table_names]))
    registered = store.read(REGISTER).join(entries.select("experiment_id").distinct(), "experiment_id", "left_semi")
    return (registered.select("experiment_id", "hash_sum", names.alias("table_name"))
            .join(counts, ["experiment_id", "table_name"], "left")
            .select("experiment_id", "table_name", "hash_sum", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def ingest_gzip_archive(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the folder's worklist from the compressed files under `root` into a fresh store; returns
    the rows that each loaded entry holds per table."""
    store, spec = Store(spark, new_store_root(spark, "ingest_gzip_archive")), tables.spec(spark, folder)
    entries = wl.normalise(tables.worklist(spark, folder)).select("experiment_id", "is_forced")
    return rows_held(store, spec, load_archive(store, spec, entries, root).loaded)

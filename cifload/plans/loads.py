"""Load runs over the given tables: incremental, capped, from an id file, and a full rebuild.

Each job loads into a fresh store in the session's shared folder, starting from the given
register where the run depends on earlier loads, and returns what the run produced.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifload.functions.ids import id_from_path
from cifload.plans.archive import preflight_ids
from cifload.plans.control import WORKLIST, seed_worklist
from cifload.plans.ingest import REGISTER, LoadError, evolve_tables, run_load, seed_register
from cifload.sinks.store import Store, new_store_root
from cifload.sources import tables
from cifload.sources import worklist as wl
from cifload.spec import Spec

QUARANTINE = "quarantine"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, tables.ENTRY_FILES).select("path", "content")


def incremental_load(spark: SparkSession, folder: str, store: Store, run_ts: datetime | None = None,
                     limit: int | None = None):
    """Run one load of the folder's worklist into `store` (whose register is the starting point)."""
    spec = tables.spec(spark, folder)
    entries = wl.normalise(tables.worklist(spark, folder)).select("experiment_id", "is_forced")
    if limit is not None:
        entries = wl.first_n(entries, limit).drop("position")
    return run_load(store, spec, entries, _files(spark, folder), run_ts)


def _seeded_store(spark: SparkSession, folder: str, label: str) -> Store:
    store = Store(spark, new_store_root(spark, label))
    seed_register(store, tables.register(spark, folder))
    return store


def incremental_ingest(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """One full load run; returns the register afterwards."""
    store = _seeded_store(spark, folder, "incremental_ingest")
    incremental_load(spark, folder, store, run_ts)
    return store.read(REGISTER)


def ingest_first_twenty(spark: SparkSession, folder: str, run_ts: datetime | None = None, n: int = 20) -> DataFrame:
    """Load only the first n worklist entries by id; report which of them were loaded."""
    store = _seeded_store(spark, folder, "ingest_first_twenty")
    result = incremental_load(spark, folder, store, run_ts, limit=n)
    loaded = result.loaded.select("experiment_id", F.lit(True).alias("loaded"))
    return result.considered.select("experiment_id", "is_forced").join(loaded, "experiment_id", "left") \
        .select("experiment_id", "is_forced", F.coalesce("loaded", F.lit(False)).alias("loaded"))


def ingest_from_id_file(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Seed the worklist from the id file (all forced), then load it; on unusable ids, load
    nothing and return one row per failing id (experiment_id, problem)."""
    store = _seeded_store(spark, folder, "ingest_from_id_file")
    id_lines = tables.id_list(spark, folder)
    seed_worklist(store, id_lines)
    failing = preflight_ids(spark, folder, id_lines).select("experiment_id", "problem").cache()
    if failing.limit(1).count() > 0:
        return failing
    entries = wl.normalise(store.read(WORKLIST))
    run_load(store, tables.spec(spark, folder), entries, _files(spark, folder), run_ts)
    return failing


def rebuild_bronze_from_archive(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Rebuild the bronze tables and the register from every archive file into a fresh store,
    setting broken files aside in a quarantine table; returns the quarantine."""
    store = Store(spark, new_store_root(spark, "rebuild"))
    spec = tables.spec(spark, folder)
    files = _files(spark, folder)
    entries = files.select(id_from_path(F.col("path")).alias("experiment_id"), F.lit(True).alias("is_forced"), "path")
    result = run_load(store, spec, entries, files, run_ts, quarantine_broken=True)
    return store.overwrite(QUARANTINE, result.quarantine)


def evolve_report(store: Store, spec: Spec) -> DataFrame:
    """Evolve the store's bronze tables to the spec and list every column afterwards:
    table_name, column_name, data_type, ordinal, added (true if this run added it)."""
    added = evolve_tables(store, spec)
    rows = []
    for table in spec.tables:
        for i, f in enumerate(store.schema(table.name).fields, start=1):
            rows.append((table.name, f.name, f.dataType.simpleString(), i, f.name in added.get(table.name, [])))
    schema = "table_name string, column_name string, data_type string, ordinal int, added boolean"
    return store.spark.createDataFrame(rows, schema)


__all__ = ["LoadError", "incremental_ingest", "ingest_first_twenty", "ingest_from_id_file",
           "rebuild_bronze_from_archive", "evolve_report", "incremental_load"]

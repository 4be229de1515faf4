"""Jobs on the control tables: the worklist and the load register."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifload.functions.ids import shard_path
from cifload.functions.ordering import with_position
from cifload.operators import changes
from cifload.plans.ingest import REGISTER, STAGING, WORKLIST, LoadError, now_utc, seed_register
from cifload.sinks.store import Store, new_store_root
from cifload.sources import tables
from cifload.sources import worklist as wl



# ---- worklist --------------------------------------------------------------------------------
def normalize_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """One upper-case entry per id with one forced flag and the number of rows merged."""
    return wl.normalise(tables.worklist(spark, folder))


def limit_worklist(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n smallest normalised ids: a per-run cap taken before change detection."""
    return wl.first_n(wl.normalise(tables.worklist(spark, folder)).select("experiment_id", "is_forced"), n)


def seed_worklist(store: Store, id_lines: DataFrame) -> DataFrame:
    """Overwrite the store's worklist with one forced row per id line; returns (line_no, experiment_id, is_forced)."""
    seeded = wl.from_id_lines(id_lines)
    store.overwrite(WORKLIST, seeded.select("experiment_id", "is_forced"))
    return seeded


def seed_worklist_from_id_file(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the worklist with the ids of the id file, one per line, each forced."""
    store = Store(spark, new_store_root(spark, "seed_worklist"))
    return seed_worklist(store, tables.id_list(spark, folder))


def replace_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the worklist with the supplied rows exactly as given (here: the input worklist)."""
    store = Store(spark, new_store_root(spark, "replace_worklist"))
    store.overwrite(WORKLIST, spark.createDataFrame([], "experiment_id string, is_forced boolean"))
    return store.overwrite(WORKLIST, tables.worklist(spark, folder).select("experiment_id", "is_forced"))


# ---- change detection ----------------------------------------------------------------------------
def _states(spark: SparkSession, folder: str) -> DataFrame:
    entries = wl.normalise(tables.worklist(spark, folder)).select("experiment_id", "is_forced")
    files = tables.read(spark, folder, tables.ENTRY_FILES).select("path", "content")
    return changes.register_state(changes.with_versions(entries, files), tables.register(spark, folder))


def register_presence(spark: SparkSession, folder: str) -> DataFrame:
    """For each worklist entry with a file: its current hash and whether the register holds it."""
    s = _states(spark, folder).where(F.col("state") != changes.MISSING)
    return s.select("experiment_id", "hash_sum", (F.col("state") == changes.UNCHANGED).alias("is_registered"))


def _require_files(states: DataFrame) -> None:
    missing = [(r[0], changes.MISSING) for r in states.where(F.col("state") == changes.MISSING)
               .select("experiment_id").orderBy("experiment_id").collect()]
    if missing:
        raise LoadError(missing)


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The entries a run must load (new, changed or forced); fails naming entries without a file."""
    s = _states(spark, folder).cache()
    _require_files(s)
    return changes.to_load(s).select("experiment_id", "hash_sum", "is_forced", "reason")


def change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Entries by version state and forced flag, and how many a run would load."""
    s = _states(spark, folder)
    loads = (F.col("state") != changes.MISSING) & ((F.col("state") != changes.UNCHANGED) | F.col("is_forced"))
    return s.groupBy("state", "is_forced").agg(F.count(F.lit(1)).alias("entries"),
                                               F.count(F.when(loads, 1)).alias("to_load"))


def stage_loaded(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Write this run's staging table: one row per entry to load with the run time and its hash."""
    run_ts = run_ts or now_utc()
    store = Store(spark, new_store_root(spark, "stage_loaded"))
    store.overwrite(STAGING, spark.createDataFrame([], "experiment_id string, run_ts timestamp, hash_sum string"))
    s = _states(spark, folder).cache()
    _require_files(s)
    return store.overwrite(STAGING, changes.staged_rows(changes.to_load(s), run_ts))


def upsert_register(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Merge every worklist entry that has a file into the register with run time T and its hash."""
    run_ts = run_ts or now_utc()
    store = Store(spark, new_store_root(spark, "upsert_register"))
    seed_register(store, tables.register(spark, folder))
    s = _states(spark, folder).where(F.col("state") != changes.MISSING)
    staged = changes.staged_rows(s, run_ts)
    store.replace(REGISTER, staged, staged)
    return store.read(REGISTER)


# ---- register reports ------------------------------------------------------------------------------
def register_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    """The register newest load first (ties by id, then hash), numbered from 1."""
    r = tables.register(spark, folder)
    ordered = with_position(r, [F.col("run_ts").desc(), F.col("experiment_id").asc(), F.col("hash_sum").asc()])
    return ordered.select("position", "experiment_id", "run_ts", "hash_sum")


def _latest(register: DataFrame) -> DataFrame:
    """Per id: row count, distinct hashes, latest run_ts and its hash (ties by the smallest hash)."""
    return register.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("hash_sum").alias("distinct_hashes"),
        F.max("run_ts").alias("latest_run_ts"),
        F.min(F.struct((-F.unix_micros("run_ts")).alias("k"), F.col("hash_sum"))).alias("_b")) \
        .withColumn("latest_hash", F.col("_b")["hash_sum"]).drop("_b")


def register_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids holding more than one register row, with their latest recorded version."""
    return _latest(tables.register(spark, folder)).where(F.col("row_count") >= 2)


def orphaned_register_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Registered ids no longer on the worklist, with their last load and whether their file exists."""
    entries = wl.normalise(tables.worklist(spark, folder)).select("experiment_id")
    reg = tables.register(spark, folder).groupBy("experiment_id").agg(F.max("run_ts").alias("last_run_ts"))
    orphans = reg.join(entries, "experiment_id", "left_anti").withColumn("path", shard_path(F.col("experiment_id")))
    have = tables.archive_paths(spark, folder).withColumn("has_file", F.lit(True))
    return orphans.join(have, "path", "left").select(
        "experiment_id", "last_run_ts", F.coalesce("has_file", F.lit(False)).alias("has_file"))


def stale_registered_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Registered ids, listed or not, whose archive file changed since their latest load."""
    latest = _latest(tables.register(spark, folder)).select("experiment_id", F.col("latest_hash").alias("registered_hash"))
    files = tables.read(spark, folder, tables.ENTRY_FILES).select("path", "content")
    cur = changes.with_versions(latest, files).where(F.col("hash_sum").isNotNull()) \
        .select("experiment_id", "registered_hash", F.col("hash_sum").alias("current_hash"))
    listed = wl.normalise(tables.worklist(spark, folder)).select("experiment_id", F.lit(True).alias("listed"))
    return cur.where(F.col("registered_hash") != F.col("current_hash")).join(listed, "experiment_id", "left") \
        .select("experiment_id", "registered_hash", "current_hash", F.coalesce("listed", F.lit(False)).alias("listed"))


# ---- reference SQL (DuckDB, input tables registered as views under their names) ------------------
_NORMALISED = """
WITH nw AS (
  SELECT upper(experiment_id) AS experiment_id, bool_or(coalesce(is_forced, true)) AS is_forced,
         count(*) AS copies
  FROM worklist WHERE experiment_id IS NOT NULL AND length(experiment_id) > 0 GROUP BY 1),
files AS (
  SELECT path, md5(replace(replace(content, chr(13) || chr(10), chr(10)), chr(13), chr(10))) AS hash_sum
  FROM entry_files),
cur AS (
  SELECT nw.experiment_id, nw.is_forced, files.hash_sum
  FROM nw JOIN files ON files.path = '/archive/mmCIF/' || substr(lower(nw.experiment_id), 2, 2) || '/'
                                     || lower(nw.experiment_id) || '.cif.gz'),
st AS (
  SELECT cur.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM load_register r WHERE r.experiment_id = cur.experiment_id) THEN 'new'
              WHEN EXISTS (SELECT 1 FROM load_register r WHERE r.experiment_id = cur.experiment_id
                           AND r.hash_sum = cur.hash_sum) THEN 'unchanged'
              ELSE 'changed' END AS state
  FROM cur)
"""

NORMALIZED_WORKLIST_SQL = """
SELECT upper(experiment_id) AS experiment_id, bool_or(coalesce(is_forced, true)) AS is_forced,
       count(*) AS copies
FROM worklist WHERE experiment_id IS NOT NULL AND length(experiment_id) > 0 GROUP BY 1
"""

FIRST_TWENTY_WORKLIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY experiment_id) AS INTEGER) AS position, experiment_id, is_forced
FROM (SELECT upper(experiment_id) AS experiment_id, bool_or(coalesce(is_forced, true)) AS is_forced
      FROM worklist WHERE experiment_id IS NOT NULL AND length(experiment_id) > 0 GROUP BY 1)
QUALIFY position <= 20
"""

SEEDED_WORKLIST_SQL = """
SELECT line_no, regexp_replace(raw_line, '[\\s\\x{0B}\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '') AS experiment_id,
       true AS is_forced
FROM id_list
WHERE length(regexp_replace(raw_line, '[\\s\\x{0B}\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '')) > 0
"""

REPLACED_WORKLIST_SQL = "SELECT experiment_id, is_forced FROM worklist"

REGISTER_PRESENCE_SQL = _NORMALISED + """
SELECT experiment_id, hash_sum, state = 'unchanged' AS is_registered FROM st
"""

ENTRIES_TO_LOAD_SQL = _NORMALISED + """
SELECT experiment_id, hash_sum, is_forced, CASE WHEN state = 'unchanged' THEN 'forced' ELSE state END AS reason
FROM st WHERE state <> 'unchanged' OR is_forced
"""

CHANGE_SUMMARY_SQL = _NORMALISED + """,
allst AS (
  SELECT nw.experiment_id, nw.is_forced, coalesce(st.state, 'missing_file') AS state
  FROM nw LEFT JOIN st USING (experiment_id))
SELECT state, is_forced, count(*) AS entries,
       count(*) FILTER (WHERE state <> 'missing_file' AND (state <> 'unchanged' OR is_forced)) AS to_load
FROM allst GROUP BY state, is_forced
"""

REGISTER_BY_RECENCY_SQL = """
SELECT row_number() OVER (ORDER BY run_ts DESC, experiment_id, hash_sum) AS position, experiment_id, run_ts, hash_sum
FROM load_register
"""

REGISTER_DUPLICATE_IDS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY run_ts DESC, hash_sum) AS rk,
         count(*) OVER (PARTITION BY experiment_id) AS row_count,
         max(run_ts) OVER (PARTITION BY experiment_id) AS latest_run_ts
  FROM load_register)
SELECT r.experiment_id, r.row_count,
       (SELECT count(DISTINCT hash_sum) FROM load_register x WHERE x.experiment_id = r.experiment_id) AS distinct_hashes,
       r.latest_run_ts, r.hash_sum AS latest_hash
FROM ranked r WHERE rk = 1 AND row_count >= 2
"""

ORPHANED_REGISTER_ENTRIES_SQL = """
SELECT r.experiment_id, max(r.run_ts) AS last_run_ts,
       bool_or(f.path IS NOT NULL) AS has_file
FROM load_register r
LEFT JOIN entry_files f ON f.path = '/archive/mmCIF/' || substr(lower(r.experiment_id), 2, 2) || '/'
                                   || lower(r.experiment_id) || '.cif.gz'
WHERE r.experiment_id NOT IN (SELECT upper(experiment_id) FROM worklist
                              WHERE experiment_id IS NOT NULL AND length(experiment_id) > 0)
GROUP BY r.experiment_id
"""

STALE_REGISTERED_ENTRIES_SQL = """
WITH latest AS (
  SELECT experiment_id, hash_sum AS registered_hash FROM load_register
  QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY run_ts DESC, hash_sum) = 1),
cur AS (
  SELECT l.experiment_id, l.registered_hash,
         md5(replace(replace(f.content, chr(13) || chr(10), chr(10)), chr(13), chr(10))) AS current_hash
  FROM latest l JOIN entry_files f
    ON f.path = '/archive/mmCIF/' || substr(lower(l.experiment_id), 2, 2) || '/' || lower(l.experiment_id) || '.cif.gz')
SELECT experiment_id, registered_hash, current_hash,
       experiment_id IN (SELECT upper(experiment_id) FROM worklist
                         WHERE experiment_id IS NOT NULL AND length(experiment_id) > 0) AS listed
FROM cur WHERE registered_hash <> current_hash
"""

STAGED_LOADS_SQL = _NORMALISED + """
SELECT experiment_id, TIMESTAMPTZ '{run_ts}+00' AS run_ts, hash_sum
FROM st WHERE state <> 'unchanged' OR is_forced
"""

MERGED_REGISTER_SQL = _NORMALISED + """
SELECT experiment_id, run_ts, hash_sum FROM load_register WHERE experiment_id NOT IN (SELECT experiment_id FROM st)
UNION ALL
SELECT experiment_id, TIMESTAMPTZ '{run_ts}+00', hash_sum FROM st
"""

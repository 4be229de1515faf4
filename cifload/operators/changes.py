"""Which entries a run loads, and how the register records them.

An entry is skipped only when it is not forced and the register already holds its id with its
current content hash. The register keeps one row per loaded id: a merge replaces the rows of the
staged ids and keeps every other row as it is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifload.functions.ids import DEFAULT_ARCHIVE_ROOT, shard_path
from cifload.functions.values import content_hash

NEW, CHANGED, FORCED, UNCHANGED, MISSING = "new", "changed", "forced", "unchanged", "missing_file"


def as_utc(moment: datetime) -> datetime:
    """A time with its zone; one without is taken as UTC, whatever zone this machine is in."""
    return moment.replace(tzinfo=timezone.utc) if moment.tzinfo is None else moment.astimezone(timezone.utc)


#: Lists of up to this many paths (some 100 MB) are broadcast to the archive scan.
BROADCAST_PATHS = 1_000_000


def with_paths(entries: DataFrame, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Entries with the path of their archive file (their own `path` column if they have one)."""
    return entries if "path" in entries.columns else entries.withColumn("path", shard_path(F.col("experiment_id"), root))


def latest_versions(files: DataFrame) -> DataFrame:
    """Per path the (path, content) of its latest version: the largest (modified, version), null versions first.

    Versions are compared by their times; texts stay in the tasks that read them unless the list of
    versions is too long to broadcast."""
    same = ["path", "modified", "version"]
    last = (files.groupBy(*same).agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("path").agg(F.max(F.struct("modified", "version", "copies")).alias("last")).select("path", "last.*"))
    paths, copies = last.agg(F.count(F.lit(1)), F.max("copies")).first()
    match = [F.col(f"f.{c}").eqNullSafe(F.col(f"l.{c}")) for c in same]
    found = files.alias("f").join((F.broadcast(last) if paths <= BROADCAST_PATHS else last).alias("l"), match, "left_semi").select("path", "content")
    return found if (copies or 1) == 1 else found.dropDuplicates(["path"])


def listed_files(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """The files (path, content) to read for the wanted paths, without shuffling their content.

    A list of checked size is broadcast, so that other files are neither hashed nor parsed. Beyond
    that size all files pass; what is computed from them is joined to the list by the caller."""
    texts = files.select("path", "content")
    if wanted.select("path").limit(BROADCAST_PATHS + 1).count() > BROADCAST_PATHS:
        return texts
    return texts.join(F.broadcast(wanted.select("path").distinct()), "path", "left_semi")


def with_versions(entries: DataFrame, files: DataFrame, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Attach each entry's file path and current hash (NULL if the file is missing).

    The hash is computed where the file is read, so only (path, hash) pairs reach the join and
    file contents are never shuffled or broadcast for change detection.
    """
    wanted = with_paths(entries, root)
    versions = listed_files(files, wanted).select("path", content_hash(F.col("content")).alias("hash_sum"))
    return wanted.join(versions, "path", "left")


def register_state(entries: DataFrame, register: DataFrame) -> DataFrame:
    """entries (experiment_id, hash_sum, ...) + state: new, changed, unchanged or missing_file.

    The register is reduced to distinct ids and distinct (id, hash) pairs before the joins
    (partial aggregation collapses repeated rows map-side), so repeated register rows never
    repeat entries and no id's rows are gathered in one place.
    """
    ids = register.select("experiment_id").distinct().withColumn("_has_row", F.lit(True))
    versions = register.select("experiment_id", "hash_sum").distinct().withColumn("_same", F.lit(True))
    joined = entries.join(ids, "experiment_id", "left").join(versions, ["experiment_id", "hash_sum"], "left")
    state = (F.when(F.col("hash_sum").isNull(), F.lit(MISSING))
             .when(F.col("_has_row").isNull(), F.lit(NEW))
             .when(F.col("_same").isNotNull(), F.lit(UNCHANGED))
             .otherwise(F.lit(CHANGED)))
    return joined.withColumn("state", state).drop("_has_row", "_same")


def to_load(states: DataFrame) -> DataFrame:
    """Entries a run loads, with the reason: new, changed, or forced for a registered version."""
    picked = states.where((F.col("state") != MISSING) & ((F.col("state") != UNCHANGED) | F.col("is_forced")))
    return picked.withColumn("reason", F.when(F.col("state") == UNCHANGED, F.lit(FORCED)).otherwise(F.col("state")))


def staged_rows(loaded: DataFrame, run_ts) -> DataFrame:
    """Staging rows (experiment_id, run_ts, hash_sum); a NULL in any column fails the job."""
    ts = F.lit(as_utc(run_ts)).cast("timestamp")
    checked = [F.when(F.col(c).isNull(), F.raise_error(F.lit(f"staging row with NULL {c}"))).otherwise(F.col(c)).alias(c)
               for c in ("experiment_id",)]
    out = loaded.select(*checked, ts.alias("run_ts"), "hash_sum")
    return out.select("experiment_id", "run_ts",
                      F.when(F.col("hash_sum").isNull(), F.raise_error(F.lit("staging row with NULL hash_sum")))
                      .otherwise(F.col("hash_sum")).alias("hash_sum"))

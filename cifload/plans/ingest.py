"""One load run: worklist -> change detection -> parse -> validate -> replace bronze rows -> register.

The run is set-based: every entry is handled by the same Spark jobs, and the number of jobs
depends on the number of tables, not on the number of entries. Nothing is written before every
entry to load has been found and validated.

Restartability. A run writes its rows beside the present ones and makes them visible in all bronze tables and the
register by a single commit. A run that stops before it has changed nothing and is simply started again, also
after a newer run. Bronze rows get seq_id values above the table's high-water mark, which the same commit advances.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cifload.functions.ids import DEFAULT_ARCHIVE_ROOT
from cifload.operators import changes, extract, loops, parse
from cifload.sinks.store import Change, Store, shared_folder
from cifload.spec import Spec

REGISTER = "load_register"
STAGING = "staging_loaded"
WORKLIST = "worklist"
TIMINGS = "run_timings"
LOG = "load_log"


def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in types.items()])


_TEXT = T.StringType()
REGISTER_SCHEMA = _columns(experiment_id=_TEXT, run_ts=T.TimestampType(), hash_sum=_TEXT)
TIMING_SCHEMA = _columns(run_key=_TEXT, run_ts=T.TimestampType(), stage=_TEXT, seconds=T.DoubleType())
WORKLIST_SCHEMA = _columns(experiment_id=_TEXT, is_forced=T.BooleanType())
#: What became of each entry of a keyed run: loaded, skipped (its version is registered) or quarantined (its
#: file is broken), with the reason of a load or a quarantine.
LOG_SCHEMA = _columns(run_key=_TEXT, path=_TEXT, experiment_id=_TEXT, hash_sum=_TEXT, outcome=_TEXT, reason=_TEXT)
LOADED, SKIPPED, QUARANTINED = "loaded", "skipped", "quarantined"


class LoadError(RuntimeError):
    """Entries that make a run fail: files missing or broken. Nothing has been written."""

    def __init__(self, problems: list[tuple[str, str]]):
        self.problems = problems
        listing = ", ".join(f"{i} ({p})" for i, p in problems)
        super().__init__(f"{len(problems)} entries cannot be loaded: {listing}")


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


def run_key(run_ts: datetime) -> str:
    return changes.as_utc(run_ts).strftime("%Y%m%dT%H%M%S%f")


@dataclass
class RunResult:
    run_ts: datetime
    loaded: DataFrame          # experiment_id, is_forced, hash_sum, reason
    considered: DataFrame      # experiment_id, is_forced, state (every entry of the run)
    quarantine: DataFrame      # path, experiment_id, reason (broken files; empty unless they are set aside)
    seconds: dict[str, float] = field(default_factory=dict)


class _Clock:
    def __init__(self):
        self.seconds: dict[str, float] = {}
        self._t = time.perf_counter()

    def lap(self, stage: str) -> None:
        t = time.perf_counter()
        self.seconds[stage] = self.seconds.get(stage, 0.0) + (t - self._t)
        self._t = t

    def store(self, change: Change, key: str, run_ts: datetime) -> None:
        """Keep the run's timings, one row per stage, for the means reported after it."""
        rows = [(key, run_ts, stage, seconds) for stage, seconds in self.seconds.items()]
        change.append(TIMINGS, change.store.spark.createDataFrame(rows, TIMING_SCHEMA).coalesce(1))


def evolve_tables(store: Store, spec: Spec) -> dict[str, list[str]]:
    """Create missing tables and append the spec's missing columns; returns the columns added."""
    controls = {REGISTER: REGISTER_SCHEMA, STAGING: REGISTER_SCHEMA, TIMINGS: TIMING_SCHEMA, LOG: LOG_SCHEMA}
    added = store.evolve({t.name: t.schema() for t in spec.tables} | controls)
    return {t.name: added[t.name] for t in spec.tables}


def run_load(store: Store, spec: Spec, entries: DataFrame, files: DataFrame, run_ts: datetime | None = None,
             archive_root: str = DEFAULT_ARCHIVE_ROOT, quarantine_broken: bool = False,
             key: str | None = None, only_tables: list[str] | None = None) -> RunResult:
    """Load `entries` (experiment_id, is_forced; one row per id) from `files` (path, content).

    Raises LoadError naming every entry without a file and, unless `quarantine_broken`, every
    entry whose file is broken; in that case nothing changes.
    `key` names a run that may be started again after it finished, such as a stream's micro-batch: the
    last finished run is then not repeated but gives its results again. Keyed runs also log what
    became of every entry (see LOG_SCHEMA).
    `only_tables` limits the bronze tables written (all spec tables by default); files are validated
    by the whole spec all the same.
    """
    spark = store.spark
    shared_folder(spark)
    run_ts = changes.as_utc(run_ts or now_utc())
    clock = _Clock()
    finished = key and store.finished_run(key)
    if finished:
        return RunResult(run_ts, *(spark.read.parquet(f"{finished}/{part}") for part in ("loaded", "considered", "quarantine")))

    written = spec if only_tables is None else Spec(tuple(t for t in spec.tables if t.name in only_tables))
    evolve_tables(store, written)
    change = store.begin()
    clock.lap("evolve_schema")

    keep = [c for c in ("experiment_id", "is_forced", "path") if c in entries.columns]
    found = changes.with_versions(entries.select(*keep), files, archive_root)
    states = change.keep("considered", changes.register_state(found, store.read(REGISTER)))
    # Only failing ids come back to the driver, and only to name them in the error.
    missing = [(r[0], changes.MISSING) for r in
               states.where(F.col("state") == changes.MISSING).select("experiment_id").orderBy("experiment_id").collect()]
    if missing:
        raise LoadError(missing)
    clock.lap("is_present_check")

    loading = changes.to_load(states).select("experiment_id", "path", "is_forced", "hash_sum", "reason")
    if loading.isEmpty():
        parsed, loaded = None, loading
        quarantine = change.keep("quarantine", loading.select("path", "experiment_id", "reason"))
    else:
        # Texts are parsed where they are read; only their configured tags reach the join.
        listed = changes.listed_files(files, loading)
        texts = parse.parse_files(listed, Spec(tuple(t for t in spec.tables if not t.large))).drop("content", "hash_sum")
        parsed = change.keep("parsed", texts.join(loading, "path"))
        pieces = {t.name: change.keep(f"pieces-{t.name}", loops.pieces(listed, t)) for t in spec.tables if t.large}
        if pieces:
            for name, cut in pieces.items():
                parsed = loops.with_counts(parsed, cut, spec.table(name))
            parsed = change.keep("counted", parsed)
        clock.lap("dict_read")
        broken = parsed.where(F.col("problem").isNotNull())
        if not quarantine_broken:
            bad = [(r[0], r[1]) for r in broken.select("experiment_id", "problem").orderBy("experiment_id").collect()]
            if bad:
                raise LoadError(bad)
        quarantine = change.keep("quarantine", broken.select("path", "experiment_id", F.col("problem").alias("reason")))
        parsed = parsed.where(F.col("problem").isNull())
        loaded = parsed
        clock.lap("validate")
    loaded = change.keep("loaded", loaded.select("experiment_id", "is_forced", "hash_sum", "reason"))

    if parsed is not None:
        offsets = change.keep("offsets", extract.entry_offsets(parsed, written))
        totals = offsets.agg(*[F.coalesce(F.sum(f"{t}__rows"), F.lit(0)).alias(t) for t in written.table_names]).first()

        def add_rows(table: str) -> None:
            mark = store.high_water_mark(table)
            if table in pieces:
                at = parsed.select("path", "experiment_id").join(offsets.select("experiment_id", F.col(f"{table}__offset").alias("offset")), "experiment_id")
                change.append(table, loops.keyed_rows(pieces[table], at, spec.table(table), mark).hint("rebalance"))
            elif totals[table]:
                # Balanced, so that a small table is not written in as many files as the texts take tasks.
                change.append(table, extract.keyed_rows(parsed, offsets, written, table, mark).hint("rebalance"))
            change.advance(table, mark + int(totals[table]))

        # The tables are written side by side, so that small ones do not wait for each other's last task.
        with ThreadPoolExecutor(len(written.table_names)) as pool:
            list(pool.map(inheritable_thread_target(spark)(add_rows), written.table_names))
        clock.lap("adding_rows")
        staged = changes.staged_rows(loaded, run_ts)
        change.overwrite(STAGING, staged)
        change.append(REGISTER, staged)
        clock.lap("insert_updated")
        change.replace(written.table_names + [REGISTER], loaded)
        clock.lap("inserting")
    else:
        change.clear(STAGING)
    if key:
        outcome = F.when(F.col("broken").isNotNull(), QUARANTINED).when(F.col("taken").isNotNull(), LOADED).otherwise(SKIPPED)
        change.append(LOG, changes.with_paths(states, archive_root)
                      .join(loaded.select("experiment_id", F.col("reason").alias("taken")), "experiment_id", "left")
                      .join(quarantine.select("experiment_id", F.col("reason").alias("broken")), "experiment_id", "left")
                      .select(F.lit(key).alias("run_key"), "path", "experiment_id", "hash_sum", outcome.alias("outcome"),
                              F.coalesce("broken", "taken").alias("reason")))
    clock.store(change, key or run_key(run_ts), run_ts)
    change.commit(key)
    return RunResult(run_ts, loaded, states, quarantine, clock.seconds)


def key_new_rows(store: Store, spec: Spec, parsed: DataFrame, table: str) -> DataFrame:
    """Key a table's new rows above its high-water mark, advancing the stored mark first.

    Returns the keyed rows (seq_id, experiment_id, spec columns, row_idx) in entry then file order.
    """
    offsets = extract.entry_offsets(parsed, spec)
    mark = store.high_water_mark(table)
    total = offsets.agg(F.coalesce(F.sum(f"{table}__rows"), F.lit(0))).first()[0]
    change = store.begin()
    change.advance(table, mark + int(total))
    change.commit()
    return extract.keyed_rows(parsed, offsets, spec, table, mark)


def seed_register(store: Store, register: DataFrame) -> None:
    """Start a store's register from an existing register table."""
    store.create(REGISTER, REGISTER_SCHEMA)
    store.overwrite(REGISTER, register.select("experiment_id", F.col("run_ts").cast("timestamp"), "hash_sum"))


def deploy_tables(store: Store, spec: Spec, reset: bool = False) -> list[str]:
    """Create the empty tables of a store: the spec's bronze tables, the register, the worklist and the
    staging table. Existing tables are kept, unless `reset` asks to start again without any."""
    if reset:
        store.reset()
    evolve_tables(store, spec)
    store.create(WORKLIST, WORKLIST_SCHEMA)
    return spec.table_names + [REGISTER, WORKLIST, STAGING]


def all_forced(entries: DataFrame) -> DataFrame:
    return entries.select("experiment_id", F.lit(True).alias("is_forced"))

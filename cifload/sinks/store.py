"""Bronze, register and control tables as plain Parquet under one root folder, changed in whole commits.

Layout of a root:

    <root>/_commits/<number>.json        all tables after that commit; the largest number counts
    <root>/<table>/run=<run>/*.parquet   the rows that one run wrote
    <root>/_replaced/run=<run>/*.parquet the entries whose earlier rows that run replaced

A run writes its rows beside all others and becomes visible, in every table at once, by one small commit. A run
that stops before it leaves nothing to undo. Replacing entries rewrites no file of any other entry: reads leave out
rows whose entry a later run replaced, and `compact` merges runs when they have become many. Nothing here deletes
files; `unused_runs` lists the folders that no table needs any more.

Every call reads the present commit, so any number of Store objects can use one root in turn. A change that was begun
before another one was committed fails with StoreChanged and can simply be started again.

Schemas only grow: columns are appended, never dropped, renamed, retyped or moved, and files written before a column
existed read NULL in it.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable

from pyarrow import fs as pafs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "run"
REPLACED = "_replaced"
ROWS = "__rows"  # ends the names of the tables under the views in SQL
ENTRY = "experiment_id"


class SchemaConflict(ValueError):
    """An existing column has another type than the spec asks for."""


class StoreChanged(RuntimeError):
    """Another change was committed since this one began; nothing of this one is visible."""


def arrow_uri(uri: str) -> str:
    """A location as Arrow names it: Spark's `s3a://` is Arrow's `s3://`."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def arrow_location(uri: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system and path for a location as Spark names it."""
    return pafs.FileSystem.from_uri(arrow_uri(uri))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: the session's checkpoint directory.

    Taken from the context, else from the `spark.checkpoint.dir` setting. Only a local-mode
    session without either gets a fresh temporary folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="cifload-"))
        else:
            raise RuntimeError("no checkpoint directory is set on this session (spark.checkpoint.dir)")
        folder = sc.getCheckpointDir()
    return folder


def new_store_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's tables inside the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def _empty_table(schema: T.StructType, mark: int = 0) -> dict:
    return {"schema_json": schema.json(), "high_water_mark": mark, "runs": [], "replaced": []}


class Change:
    """Rows written for a commit that is still to come."""

    def __init__(self, store: Store, number: int):
        self.store, self.number = store, number
        self.run = f"{number + 1:012d}-{uuid.uuid4().hex[:8]}"
        self.folder = f"{store.root}/_runs/{self.run}"  # for the run's own intermediate tables
        self._steps: list[Callable[[dict], None]] = []

    def _table_step(self, name: str, step: Callable[[dict], None]) -> None:
        self._steps.append(lambda state: step(state["tables"][name]))

    def append(self, name: str, rows: DataFrame) -> None:
        self.store.write_rows(self.run, name, rows)
        self._table_step(name, lambda table: table["runs"].append(self.run))

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write an intermediate table of this run and read it back."""
        rows.write.parquet(f"{self.folder}/{name}")
        return self.store.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")

    def clear(self, name: str) -> None:
        """Leave the table without rows."""
        self._table_step(name, lambda table: table.update(runs=[], replaced=[]))

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """All rows of the table, which `rows` may be read from."""
        self.store.write_rows(self.run, name, rows)
        self._table_step(name, lambda table: table.update(runs=[self.run], replaced=[]))

    def replace(self, names: list[str], entries: DataFrame) -> None:
        """Drop what the named tables hold of the entries so far; rows written by this change stay."""
        ids = entries.select(ENTRY).distinct()
        ids.write.parquet(f"{self.store.root}/{REPLACED}/{RUN}={self.run}")
        for name in names:
            self._table_step(name, lambda table: table["replaced"].append(self.run))

    def advance(self, name: str, mark: int) -> None:
        """Set the table's high-water mark, which never goes down."""
        def step(table: dict) -> None:
            if table["high_water_mark"] > mark:
                raise ValueError(f"{name}: the high-water mark never goes down")
            table["high_water_mark"] = int(mark)

        self._table_step(name, step)

    def commit(self, key: str | None = None) -> None:
        """Make everything visible at once; `key` names the run for `Store.finished_run`."""
        def steps(state: dict) -> None:
            for step in self._steps:
                step(state)
            if key:
                state["finished"] = {"key": key, "folder": self.folder}

        self.store._commit(steps, self.number)


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ---- commits --------------------------------------------------------------------------
    def _state(self) -> tuple[int, dict]:
        """The number of the last commit and the tables after it."""
        filesystem, base = arrow_location(f"{self.root}/_commits")
        found = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        last = max((i.base_name for i in found if i.base_name.endswith(".json")), default=None)
        if last is None:
            return 0, {"tables": {}}
        with filesystem.open_input_stream(f"{base}/{last}") as f:
            return int(last.removesuffix(".json")), json.loads(f.read().decode("utf-8"))

    def _commit(self, step: Callable[[dict], None], begun: int | None = None) -> None:
        """Apply a change to the present state, which must still be commit `begun` if given."""
        number, state = self._state()
        if begun is not None and number != begun:
            raise StoreChanged(f"{self.root} is at commit {number}; this change began at {begun}")
        step(state)
        filesystem, base = arrow_location(f"{self.root}/_commits")
        filesystem.create_dir(base, recursive=True)
        # Written under another name first, so that a commit is either whole or not there.
        draft = f"{base}/{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(draft) as f:
            f.write(json.dumps(state, sort_keys=True).encode("utf-8"))
        target = f"{base}/{number + 1:012d}.json"
        if filesystem.get_file_info(target).type != pafs.FileType.NotFound:
            raise StoreChanged(f"{self.root}: commit {number + 1} was made meanwhile")
        filesystem.move(draft, target)
        if "database" in state:
            self.refresh_names()

    def begin(self) -> Change:
        return Change(self, self._state()[0])

    def finished_run(self, key: str) -> str | None:
        """The folder of the run with this key, if it was the last keyed one to be committed."""
        finished = self._state()[1].get("finished", {})
        return finished.get("folder") if finished.get("key") == key else None

    # ---- tables ---------------------------------------------------------------------------
    def _table(self, name: str) -> dict:
        table = self._state()[1]["tables"].get(name)
        if table is None:
            raise KeyError(f"no table {name} in {self.root}")
        return table

    def has_table(self, name: str) -> bool:
        return name in self._state()[1]["tables"]

    def schema(self, name: str) -> T.StructType:
        return T.StructType.fromJson(json.loads(self._table(name)["schema_json"]))

    def high_water_mark(self, name: str) -> int:
        return self._table(name)["high_water_mark"] if self.has_table(name) else 0

    def create(self, name: str, schema: T.StructType, mark: int = 0) -> None:
        """Create an empty table (no-op if it exists)."""
        if not self.has_table(name):
            self._commit(lambda state: state["tables"].setdefault(name, _empty_table(schema, mark)))

    def evolve(self, schemas: dict[str, T.StructType]) -> dict[str, list[str]]:
        """Create missing tables and append missing columns (names compared ignoring case) in one commit;
        returns the columns added per table."""
        tables, added = self._state()[1]["tables"], {}
        for name, wanted in schemas.items():
            schema = T.StructType.fromJson(json.loads(tables[name]["schema_json"])) if name in tables else T.StructType()
            current = {f.name.lower(): f for f in schema.fields}
            added[name] = []
            for f in wanted.fields:
                have = current.get(f.name.lower())
                if have is None:
                    schema = schema.add(f.name, f.dataType, True)
                    current[f.name.lower()] = f
                    added[name].append(f.name)
                elif have.dataType != f.dataType:
                    raise SchemaConflict(f"{name}.{have.name} is {have.dataType.simpleString()}, the spec asks for {f.dataType.simpleString()}")
            tables.setdefault(name, _empty_table(schema))["schema_json"] = schema.json()
        grown = {name: tables[name] for name in schemas if added[name]}
        if grown:
            self._commit(lambda state: [state["tables"].setdefault(n, t).update(schema_json=t["schema_json"]) for n, t in grown.items()])
        return added

    def reset(self) -> None:
        """Start again without tables. Files stay where they are; names in SQL go with their tables."""
        named = self._state()[1].get("database")
        if named:
            self.spark.sql(f"DROP DATABASE IF EXISTS `{named}` CASCADE")
        self._commit(lambda state: (state.clear(), state.update(tables={})))

    # ---- rows -----------------------------------------------------------------------------
    def _read_runs(self, folder: str, schema: T.StructType, runs: list[str]) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField(RUN, T.StringType())])
        if not runs:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", folder).parquet(*[f"{folder}/{RUN}={r}" for r in runs])

    def read(self, name: str) -> DataFrame:
        """The table's rows: those of every run, but for entries that a later run replaced."""
        table = self._table(name)
        rows = self._read_runs(self.path(name), self.schema(name), table["runs"])
        later = [r for r in table["replaced"] if table["runs"] and r > table["runs"][0]]
        if later:
            ids = self._read_runs(f"{self.root}/{REPLACED}", T.StructType([T.StructField(ENTRY, T.StringType())]), later)
            last = ids.groupBy(F.col(ENTRY).alias("_entry")).agg(F.max(RUN).alias("_last"))
            rows = rows.join(last, (F.col(ENTRY) == F.col("_entry")) & (F.col(RUN) < F.col("_last")), "left_anti")
        return rows.drop(RUN)

    def write_rows(self, run: str, name: str, rows: DataFrame) -> None:
        """Write a run's rows of one table."""
        rows.select(*self.schema(name).fieldNames()).write.parquet(f"{self.path(name)}/{RUN}={run}")

    def overwrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace all rows of a table, created with the rows' schema if it is new; returns it as read back."""
        self.create(name, rows.schema)
        change = self.begin()
        change.overwrite(name, rows)
        change.commit()
        return self.read(name)

    def replace(self, name: str, entries: DataFrame, new_rows: DataFrame) -> None:
        """Replace the entries' rows by `new_rows`; an entry without new rows ends with none."""
        change = self.begin()
        change.append(name, new_rows)
        change.replace([name], entries)
        change.commit()

    def compact(self, runs: int = 20) -> list[str]:
        """Merge the runs of every table that has more than `runs`; returns the tables' names."""
        change = self.begin()
        many = [n for n, t in self._state()[1]["tables"].items() if len(set(t["runs"] + t["replaced"])) > runs]
        for name in many:
            change.overwrite(name, self.read(name).hint("rebalance"))
        if many:
            change.commit()
        return many

    def unused_runs(self) -> list[str]:
        """Folders of rows and lists that no table needs: left by stopped runs, or merged or replaced since."""
        tables = self._state()[1]["tables"]
        used = {f"{n}/{RUN}={r}" for n, t in tables.items() for r in t["runs"]}
        used |= {f"{REPLACED}/{RUN}={r}" for t in tables.values() for r in t["replaced"]}
        filesystem, base = arrow_location(self.root)
        found = []
        for folder in filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
            for inner in filesystem.get_file_info(pafs.FileSelector(folder.path)) if folder.type == pafs.FileType.Directory else []:
                name = f"{folder.base_name}/{inner.base_name}"
                if inner.base_name.startswith(f"{RUN}=") and name not in used:
                    found.append(f"{self.root}/{name}")
        return sorted(found)

    # ---- names in SQL ----------------------------------------------------------------------
    def name_tables(self, database: str) -> None:
        """Make all tables readable in SQL as `database`.`table`, and keep them up to date after every commit.

        Each is a view over the store's files. A table of one of these names fails the call and is left alone."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_database'")
        self._commit(lambda state: state.update(database=database))

    def refresh_names(self) -> None:
        """Declare the views anew, as a new session must."""
        state = self._state()[1]
        database = state["database"]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_database'")

        def rows_of(name: str, folder: str, schema: T.StructType, runs: list[str]) -> str:
            """An external table over the runs, and the condition that picks the committed ones."""
            rows = f"`{database}`.`{name}{ROWS}`"
            if self.spark.catalog.tableExists(rows) and self.spark.catalog.getTable(rows).tableType != "EXTERNAL":
                raise ValueError(f"{rows} exists and owns its data")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"DROP TABLE IF EXISTS {rows}")
            self.spark.sql(f"CREATE TABLE {rows} ({columns}, `{RUN}` string) USING parquet PARTITIONED BY (`{RUN}`) LOCATION '{folder}'")
            for run in runs:
                self.spark.sql(f"ALTER TABLE {rows} ADD PARTITION (`{RUN}` = '{run}') LOCATION '{folder}/{RUN}={run}'")
            return rows

        lists = sorted({r for t in state["tables"].values() for r in t["replaced"]})
        replaced = rows_of("replaced", f"{self.root}/{REPLACED}", T.StructType([T.StructField(ENTRY, T.StringType())]), lists)
        for name, table in state["tables"].items():
            schema = self.schema(name)
            rows = rows_of(name, self.path(name), schema, table["runs"])
            columns = ", ".join(f"r.`{c}`" for c in schema.fieldNames())
            later = ", ".join(f"'{r}'" for r in table["replaced"])
            live = f" WHERE NOT EXISTS (SELECT 1 FROM {replaced} x WHERE x.{ENTRY} = r.{ENTRY} AND x.{RUN} > r.{RUN} AND x.{RUN} IN ({later}))"
            self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM {rows} r{live if later else ''}")

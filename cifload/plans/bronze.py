"""The bronze tables of a worklist, written or viewed, and the read-backs after a load.

`BronzeView` computes what a full load of every worklist entry into empty tables produces,
without writing: it fails like a load on missing or broken files and gives each table's typed
rows. The `bronze_*` jobs run the real load into a fresh store and return the written table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifload.functions.ordering import with_position
from cifload.operators import changes, extract, parse
from cifload.plans.ingest import LoadError, all_forced, run_load
from cifload.sinks.store import Store, new_store_root
from cifload.sources import tables
from cifload.sources import worklist as wl
from cifload.spec import Spec

ENTITY = "bronze_entity"
OBS_SPR = "bronze_pdbx_database_PDB_obs_spr"
POLY_SEQ = "bronze_entity_poly_seq"
CHEM_COMP = "bronze_chem_comp"
EXPTL = "bronze_exptl"
ATOM_SITE = "bronze_atom_site"


class BronzeView:
    """Bronze rows of every normalised worklist entry, as a load into empty tables makes them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.spec: Spec = tables.spec(spark, folder)
        self.entries = wl.normalise(tables.worklist(spark, folder))
        files = tables.read(spark, folder, tables.ENTRY_FILES).select("path", "content")
        wanted = changes.with_paths(self.entries.select("experiment_id", "is_forced"))
        texts = parse.parse_files(changes.listed_files(files, wanted), self.spec).drop("content")
        self.parsed = wanted.join(texts, "path").persist(StorageLevel.MEMORY_AND_DISK)
        missing = [(r[0], changes.MISSING) for r in
                   wanted.join(files.select("path"), "path", "left_anti").select("experiment_id").orderBy("experiment_id").collect()]
        broken = [(r[0], r[1]) for r in
                  self.parsed.where(F.col("problem").isNotNull()).select("experiment_id", "problem")
                  .orderBy("experiment_id").collect()]
        if missing or broken:
            raise LoadError(sorted(missing + broken))
        self._offsets = None

    def rows(self, table: str) -> DataFrame:
        """experiment_id, row_idx, typed spec columns (no seq_id)."""
        return extract.typed_rows(self.parsed, self.spec, table)

    def keyed(self, table: str) -> DataFrame:
        """The full table: seq_id, experiment_id, spec columns; row_idx kept for file order."""
        if self._offsets is None:
            self._offsets = extract.entry_offsets(self.parsed, self.spec)
        return extract.keyed_rows(self.parsed, self._offsets, self.spec, table)

    def row_counts(self) -> DataFrame:
        """experiment_id, table_name, rows: how many rows each entry has in each table."""
        return self.parsed.select("experiment_id", F.explode("table_counts").alias("table_name", "c")) \
            .select("experiment_id", "table_name", F.col("c")["max_values"].cast("long").alias("rows"))


class StoredBronze:
    """The interface of `BronzeView` over a loaded store: reports read the written tables
    instead of parsing the archive again. Within an entry, seq_id follows file order, so it
    stands in for the row position."""

    def __init__(self, store: Store, spec: Spec, entries: DataFrame):
        self.spark = store.spark
        self.store = store
        self.spec = spec
        self.entries = entries

    def rows(self, table: str) -> DataFrame:
        return self.store.read(table).withColumn("row_idx", F.col("seq_id"))

    def keyed(self, table: str) -> DataFrame:
        return self.rows(table)

    def row_counts(self) -> DataFrame:
        names = F.array(*[F.lit(t) for t in self.spec.table_names])
        per = None
        for t in self.spec.table_names:
            c = self.store.read(t).groupBy("experiment_id").agg(F.count(F.lit(1)).alias("rows")) \
                .withColumn("table_name", F.lit(t))
            per = c if per is None else per.unionByName(c)
        grid = self.entries.select("experiment_id", F.explode(names).alias("table_name"))
        return grid.join(per, ["experiment_id", "table_name"], "left") \
            .select("experiment_id", "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


#: The atom coordinates, most of every file's text: tag behind `_atom_site.` and type.
ATOM_COLUMNS = {"group_PDB": "STRING", "id": "BIGINT", "type_symbol": "STRING", "label_atom_id": "STRING", "label_comp_id": "STRING",
                "label_asym_id": "STRING", "label_seq_id": "INT", "Cartn_x": "DOUBLE", "Cartn_y": "DOUBLE", "Cartn_z": "DOUBLE",
                "occupancy": "DOUBLE", "B_iso_or_equiv": "DOUBLE"}


def with_atoms(spec: Spec) -> Spec:
    """The spec with a further table for the atom coordinates."""
    rows = [(f"_atom_site.{name}", ATOM_SITE, kind, i) for i, (name, kind) in enumerate(ATOM_COLUMNS.items(), 1)]
    return Spec(spec.tables + Spec.from_rows(rows, large=(ATOM_SITE,)).tables)


def load_all(spark: SparkSession, folder: str, label: str, only_tables: list[str] | None = None, spec: Spec | None = None) -> Store:
    """Load every normalised worklist entry, forced, into a fresh store; returns the store."""
    spec = spec or tables.spec(spark, folder)
    store = Store(spark, new_store_root(spark, label))
    entries = all_forced(wl.normalise(tables.worklist(spark, folder)))
    files = tables.read(spark, folder, tables.ENTRY_FILES).select("path", "content")
    run_load(store, spec, entries, files, only_tables=only_tables)
    return store


def _written(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return load_all(spark, folder, table, [table]).read(table)


def bronze_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Typed entity rows (one per molecule of an entry) of every worklist entry, written to bronze_entity."""
    return _written(spark, folder, ENTITY)


def bronze_obs_spr(spark: SparkSession, folder: str) -> DataFrame:
    """Obsolete/superseded records of every worklist entry, written to bronze_pdbx_database_PDB_obs_spr."""
    return _written(spark, folder, OBS_SPR)


def bronze_entity_poly_seq(spark: SparkSession, folder: str) -> DataFrame:
    """Polymer sequence rows (one per monomer position and alternative), written to bronze_entity_poly_seq."""
    return _written(spark, folder, POLY_SEQ)


def bronze_chem_comp(spark: SparkSession, folder: str) -> DataFrame:
    """Chemical component rows, once per declaring entry, written to bronze_chem_comp."""
    return _written(spark, folder, CHEM_COMP)


def bronze_exptl(spark: SparkSession, folder: str) -> DataFrame:
    """Experimental method rows of every worklist entry, written to bronze_exptl."""
    return _written(spark, folder, EXPTL)


def bronze_atom_site(spark: SparkSession, folder: str) -> DataFrame:
    """One row per atom of every worklist entry, written to bronze_atom_site."""
    spec = with_atoms(tables.spec(spark, folder))
    return load_all(spark, folder, ATOM_SITE, [ATOM_SITE], spec).read(ATOM_SITE)


def chem_comp_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The component table in id order (NULL ids first, ties by seq_id), numbered from 1."""
    table = load_all(spark, folder, "chem_comp_by_id", [CHEM_COMP]).read(CHEM_COMP)
    ordered = with_position(table, [F.col("id").asc_nulls_first(), F.col("seq_id").asc()])
    return ordered.select("position", *table.columns)


def bronze_source(spark: SparkSession, folder: str, source=None):
    """The bronze rows a report reads: `source` if given (a `StoredBronze` over a loaded store),
    else a `BronzeView` that parses the folder's worklist entries."""
    return source if source is not None else BronzeView(spark, folder)


def entries_without_category(spark: SparkSession, folder: str, source=None) -> DataFrame:
    """Worklist entries with no rows in a bronze table (a load still deletes their old rows there)."""
    view = bronze_source(spark, folder, source)
    return view.row_counts().where(F.col("rows") == 0).select("experiment_id", "table_name")

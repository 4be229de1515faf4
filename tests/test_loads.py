"""Load runs on small invented archives: change detection, replacement, keys, restarts, failures."""

from __future__ import annotations

import datetime as dt
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cifload.plans.ingest import LOG, REGISTER, LoadError, run_load
from cifload.sinks.store import Store, StoreChanged
from cifload.sources import tables
from cifload.sources import worklist as wl
from cifload.spec import Spec
from conftest import data_dir
from test_parse import F1, F3

# Invented revision of F1 that keeps only the experimental method.
F2 = """data_0AB1
_exptl.entry_id 0AB1
_exptl.method 'SOLUTION NMR'
"""

T1, T2, T3 = dt.datetime(2027, 1, 1), dt.datetime(2027, 1, 2), dt.datetime(2027, 1, 3)
BRONZE = ["bronze_entity", "bronze_pdbx_database_PDB_obs_spr", "bronze_entity_poly_seq", "bronze_chem_comp", "bronze_exptl"]


class _Stop(RuntimeError):
    pass


def path(eid: str) -> str:
    low = eid.lower()
    return f"/archive/mmCIF/{low[1:3]}/{low}.cif.gz"


@pytest.fixture
def spec(spark):
    return tables.spec(spark, data_dir("sf0.001"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def files(spark, docs: dict[str, str]):
    return spark.createDataFrame([(path(k), v) for k, v in docs.items()], "path string, content string")


def worklist(spark, rows):
    return wl.normalise(spark.createDataFrame(rows, "experiment_id string, is_forced boolean")).drop("copies")


def counts(store):
    return {t: store.read(t).count() for t in BRONZE}


def test_first_load_then_unforced_rerun_changes_nothing(spark, store, spec):
    f = files(spark, {"0AB1": F1})
    run_load(store, spec, worklist(spark, [("0ab1", False)]), f, T1)
    assert counts(store) == {"bronze_entity": 2, "bronze_pdbx_database_PDB_obs_spr": 1,
                             "bronze_entity_poly_seq": 2, "bronze_chem_comp": 2, "bronze_exptl": 1}
    before = {t: sorted(map(tuple, store.read(t).collect())) for t in BRONZE + [REGISTER]}
    r = run_load(store, spec, worklist(spark, [("0ab1", False)]), f, T2)
    assert r.loaded.count() == 0
    assert {t: sorted(map(tuple, store.read(t).collect())) for t in BRONZE + [REGISTER]} == before


def test_forced_rerun_gives_fresh_keys_and_time(spark, store, spec):
    f = files(spark, {"0AB1": F1})
    run_load(store, spec, worklist(spark, [("0AB1", True)]), f, T1)
    old = {r["seq_id"] for r in store.read("bronze_entity").collect()}
    run_load(store, spec, worklist(spark, [("0AB1", None)]), f, T2)
    new = store.read("bronze_entity").collect()
    assert len(new) == 2 and min(r["seq_id"] for r in new) > max(old)
    assert [r["run_ts"] for r in store.read(REGISTER).collect()] == [T2]


def test_revision_replaces_rows_and_empties_tables(spark, store, spec):
    run_load(store, spec, worklist(spark, [("0AB1", False)]), files(spark, {"0AB1": F1}), T1)
    run_load(store, spec, worklist(spark, [("0AB1", False)]), files(spark, {"0AB1": F2}), T2)
    assert counts(store) == {"bronze_entity": 0, "bronze_pdbx_database_PDB_obs_spr": 0,
                             "bronze_entity_poly_seq": 0, "bronze_chem_comp": 0, "bronze_exptl": 1}
    assert store.read("bronze_exptl").first()["method"] == "SOLUTION NMR"
    reg = store.read(REGISTER).collect()
    assert len(reg) == 1 and reg[0]["run_ts"] == T2


def test_crlf_copy_is_unchanged(spark, store, spec):
    run_load(store, spec, worklist(spark, [("0AB1", False)]), files(spark, {"0AB1": F1}), T1)
    r = run_load(store, spec, worklist(spark, [("0AB1", False)]), files(spark, {"0AB1": F1.replace("\n", "\r\n")}), T2)
    assert r.loaded.count() == 0


def test_case_variants_load_once(spark, store, spec):
    r = run_load(store, spec, worklist(spark, [("0ab1", False), ("0AB1", False), ("0Ab1", None)]),
                 files(spark, {"0AB1": F1}), T1)
    assert r.loaded.count() == 1 and store.read(REGISTER).count() == 1


def test_missing_or_broken_file_fails_before_writing(spark, store, spec):
    f = files(spark, {"0AB1": F1, "0BAD": F3})
    with pytest.raises(LoadError, match="0NONE"):
        run_load(store, spec, worklist(spark, [("0AB1", True), ("0NONE", True)]), f, T1)
    with pytest.raises(LoadError, match="0BAD"):
        run_load(store, spec, worklist(spark, [("0AB1", True), ("0BAD", True)]), f, T2)
    assert sum(counts(store).values()) == 0 and store.read(REGISTER).count() == 0


def test_unlisted_entries_keep_their_rows(spark, store, spec):
    other = F2.replace("0AB1", "0CD2")
    f = files(spark, {"0AB1": F1, "0CD2": other})
    run_load(store, spec, worklist(spark, [("0AB1", False), ("0CD2", False)]), f, T1)
    run_load(store, spec, worklist(spark, [("0CD2", True)]), f, T2)
    assert store.read("bronze_entity").count() == 2
    assert store.read(REGISTER).count() == 2


def test_spec_growth_appends_columns(spark, store, spec):
    f = files(spark, {"0AB1": F1})
    small = Spec(tuple(t if t.name != "bronze_exptl" else type(t)(t.name, t.columns[:1]) for t in spec.tables))
    run_load(store, small, worklist(spark, [("0AB1", False)]), f, T1)
    assert store.read("bronze_exptl").columns == ["seq_id", "experiment_id", "entry_id"]
    run_load(store, spec, worklist(spark, [("0AB1", False)]), f, T2)
    rows = store.read("bronze_exptl").collect()
    assert store.read("bronze_exptl").columns == ["seq_id", "experiment_id", "entry_id", "method"]
    assert [r["method"] for r in rows] == [None]


def _stop_at(store, table):
    """Make the store's next runs stop when they come to write a table."""
    write_rows = store.write_rows

    def write(run, name, rows):
        if name == table:
            raise _Stop
        write_rows(run, name, rows)

    store.write_rows = write


def test_a_stopped_run_leaves_no_trace(spark, store, spec, tmp_path):
    other = F2.replace("0AB1", "0CD2")
    f = files(spark, {"0AB1": F1, "0CD2": other})
    entries = worklist(spark, [("0AB1", True), ("0CD2", True)])
    stopped = Store(spark, store.root)
    _stop_at(stopped, REGISTER)
    with pytest.raises(_Stop):
        run_load(stopped, spec, entries, f, T1)
    assert sum(counts(store).values()) == store.read(REGISTER).count() == 0 and store.unused_runs()
    run_load(store, spec, entries, f, T1)
    clean = Store(spark, str(tmp_path / "clean"))
    run_load(clean, spec, entries, f, T1)
    for t in BRONZE + [REGISTER]:
        assert sorted(map(tuple, store.read(t).collect())) == sorted(map(tuple, clean.read(t).collect())), t


def test_stores_on_one_root_take_turns(spark, tmp_path, spec):
    """Keys are never repeated, columns never lost, and a change that was overtaken fails as a whole."""
    a, b = Store(spark, str(tmp_path / "store")), Store(spark, str(tmp_path / "store"))
    f = files(spark, {"0AB1": F1, "0CD2": F1.replace("0AB1", "0CD2")})
    given = set()
    for store, entry, when in ((a, "0AB1", T1), (b, "0CD2", T2), (a, "0AB1", T3)):
        run_load(store, spec, worklist(spark, [(entry, True)]), f, when)
        keys = {r.seq_id for r in b.read("bronze_entity").where(F.col("experiment_id") == entry).collect()}
        assert len(keys) == 2 and not keys & given
        given |= keys
    a.evolve({"bronze_exptl": StructType.fromDDL("added_by_a int")})
    b.evolve({"bronze_exptl": StructType.fromDDL("added_by_b int")})
    assert a.schema("bronze_exptl").fieldNames()[-2:] == ["added_by_a", "added_by_b"]
    late = a.begin()
    b.replace("bronze_exptl", worklist(spark, [("0AB1", True)]), b.read("bronze_exptl").limit(0))
    late.overwrite("bronze_exptl", a.read("bronze_exptl"))
    with pytest.raises(StoreChanged):
        late.commit()
    assert [r.experiment_id for r in a.read("bronze_exptl").collect()] == ["0CD2"]


def _parts(store, table):
    return {p: p.stat().st_mtime_ns for p in Path(store.path(table)).rglob("*.parquet")}


def test_replacing_entries_rewrites_no_other_file(spark, store, spec):
    docs = {f"0AB{i}": F1.replace("0AB1", f"0AB{i}") for i in range(6)}
    run_load(store, spec, worklist(spark, [(e, True) for e in docs]), files(spark, docs), T1)
    before = {t: _parts(store, t) for t in BRONZE}
    kept = sorted(store.read("bronze_entity").where("experiment_id != '0AB3'").collect())
    run_load(store, spec, worklist(spark, [("0AB3", True)]), files(spark, {"0AB3": F2}), T2)
    run_load(store, spec, worklist(spark, [("0AB4", True)]), files(spark, docs), T3)
    for t in BRONZE:
        after = _parts(store, t)
        assert {p: after.get(p) for p in before[t]} == before[t]
    assert sorted(r for r in store.read("bronze_entity").collect() if r.experiment_id != "0AB4") == [r for r in kept if r.experiment_id != "0AB4"]
    rows = {t: sorted(map(tuple, store.read(t).collect())) for t in BRONZE + [REGISTER]}
    assert set(BRONZE) <= set(store.compact(runs=1))
    assert {t: sorted(map(tuple, store.read(t).collect())) for t in BRONZE + [REGISTER]} == rows
    assert store.compact(runs=1) == [] and any("bronze_entity" in p for p in store.unused_runs())


def test_seq_ids_follow_entry_then_file_order(spark, store, spec):
    docs = {"0AB1": F1, "0AA9": F1.replace("0AB1", "0AA9")}
    run_load(store, spec, worklist(spark, [("0AB1", True), ("0AA9", True)]), files(spark, docs), T1)
    rows = store.read("bronze_entity_poly_seq").orderBy("seq_id").collect()
    assert [(r["seq_id"], r["experiment_id"], r["mon_id"]) for r in rows] == [
        (1, "0AA9", "DC"), (2, "0AA9", "DG"), (3, "0AB1", "DC"), (4, "0AB1", "DG")]
    assert store.high_water_mark("bronze_entity_poly_seq") == 4


def test_quarantine_keeps_loading(spark, store, spec):
    f = files(spark, {"0AB1": F1, "0BAD": F3})
    r = run_load(store, spec, worklist(spark, [("0AB1", True), ("0BAD", True)]), f, T1, quarantine_broken=True)
    assert [tuple(x) for x in r.quarantine.select("experiment_id", "reason").collect()] == [("0BAD", "ragged_loop")]
    assert [x["experiment_id"] for x in store.read(REGISTER).collect()] == ["0AB1"]


def test_empty_run_succeeds(spark, store, spec):
    r = run_load(store, spec, worklist(spark, []), files(spark, {"0AB1": F1}), T3)
    assert r.loaded.count() == 0 and store.read(REGISTER).count() == 0


def test_deploy_creates_empty_tables(spark, store, spec):
    from cifload.plans.ingest import deploy_tables
    names = deploy_tables(store, spec)
    assert len(names) == 8
    for t in BRONZE:
        assert store.read(t).count() == 0 and store.read(t).columns[:2] == ["seq_id", "experiment_id"]
    assert store.read("worklist").count() == 0 and store.read(REGISTER).count() == 0
    assert deploy_tables(store, spec) == names


def _tiny_load(store, spec, files, ids, when, **more):
    spark = store.spark
    entries = spark.createDataFrame([(i, True) for i in ids], "experiment_id string, is_forced boolean")
    texts = spark.createDataFrame([(path(i), t) for i, t in files.items()], "path string, content string")
    return run_load(store, spec, entries, texts, when, **more)


def test_a_stopped_run_started_again_keeps_what_a_newer_one_wrote(spark, tmp_path):
    spec = tables.spec(spark, data_dir("sf0.001"))
    old = {i: f"data_{i}\n_exptl.entry_id {i}\n_exptl.method loop_region\n" for i in ("0AAAA1", "0AAAA2")}  # made-up entries
    new = {i: t.replace("region", "newer") for i, t in old.items()}
    new["0AAAA3"] = old["0AAAA1"].replace("0AAAA1", "0AAAA3")
    first, later = dt.datetime(2027, 1, 1), dt.datetime(2027, 1, 2)
    store = Store(spark, str(tmp_path / "store"))
    _stop_at(store, REGISTER)
    with pytest.raises(_Stop):
        _tiny_load(store, spec, old, ["0AAAA1", "0AAAA2"], first)
    _tiny_load(Store(spark, store.root), spec, new, list(new), later)
    _tiny_load(Store(spark, store.root), spec, new, ["0AAAA1", "0AAAA2"], first)
    rows = Store(spark, store.root).read("bronze_exptl").collect()
    assert {(r.experiment_id, r.method) for r in rows} == {("0AAAA1", "loop_newer"), ("0AAAA2", "loop_newer"), ("0AAAA3", "loop_region")}
    assert len({r.seq_id for r in rows}) == len(rows) == 3


def test_a_finished_keyed_run_is_not_repeated(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        spec = tables.spec(spark, data_dir("sf0.001"))
        files = {"0AAAA1": "data_0AAAA1\n_exptl.method x\n", "0AAAA3": "data_a\ndata_b\n"}  # made-up entries, one broken
        store = Store(spark, str(tmp_path / "store"))
        for _ in range(2):
            result = _tiny_load(store, spec, files, list(files), dt.datetime(2027, 1, 1), quarantine_broken=True, key="batch 7")
            assert [r.experiment_id for r in result.quarantine.collect()] == ["0AAAA3"]
            assert [r.experiment_id for r in result.loaded.collect()] == ["0AAAA1"]
            assert store.read(LOG).count() == 2 and store.high_water_mark("bronze_exptl") == 1
        assert [str(r[0]) for r in store.read(REGISTER).select(F.col("run_ts").cast("string")).collect()] == ["2027-01-01 00:00:00"]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_one_table_load_validates_the_whole_file(spark, tmp_path):
    spec = tables.spec(spark, data_dir("sf0.001"))
    files = {"0AAAA1": "data_x\n_exptl.method x\nloop_\n_entity.id\n_entity.type\n1\n"}  # a loop cut short
    with pytest.raises(LoadError):
        _tiny_load(Store(spark, str(tmp_path / "store")), spec, files, list(files), dt.datetime(2027, 1, 1), only_tables=["bronze_exptl"])

"""Stores beyond the plain load: compressed archives, SQL names, open types, purges, revisions, timings."""

from __future__ import annotations

import gzip

import pytest
from cifload.plans.archive_load import load_archive, rows_held
from cifload.plans.ingest import REGISTER, LoadError, run_load
from cifload.plans.purge import purge_unlisted
from cifload.plans.revisions import row_changes
from cifload.plans.timings import own_stage_means
from cifload.sinks.store import Store, arrow_location
from cifload.sources import tables
from cifload.spec import Spec, SpecError
from conftest import data_dir
from test_loads import F2, T1, T2, files, worklist
from test_parse import F1


@pytest.fixture
def spec(spark):
    return tables.spec(spark, data_dir("sf0.001"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def put(root, eid: str, raw: bytes) -> None:
    folder = root / eid[1:3]
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{eid}.cif.gz").write_bytes(raw)


def test_load_from_compressed_files(spark, store, spec, tmp_path):
    root = tmp_path / "archive"
    put(root, "0ab1", gzip.compress(F1.encode()))
    put(root, "9zz9", b"never opened: not on the worklist")
    result = load_archive(store, spec, worklist(spark, [("0ab1", False)]), str(root), T1)
    held = {r.table_name: r.row_count for r in rows_held(store, spec, result.loaded).collect()}
    assert held == {"bronze_entity": 2, "bronze_pdbx_database_PDB_obs_spr": 1, "bronze_entity_poly_seq": 2,
                    "bronze_chem_comp": 2, "bronze_exptl": 1}


def test_every_unusable_file_is_named_before_any_write(spark, store, spec, tmp_path):
    root = tmp_path / "archive"
    put(root, "0ab1", gzip.compress(F1.encode()))
    # Files corrupted on purpose for this test.
    put(root, "0ab2", b"not gzip")
    put(root, "0ab3", gzip.compress(b"data_0AB3\n_exptl.method \xff\n"))
    put(root, "0ab4", gzip.compress(b"data_0AB4\nloop_\n_exptl.entry_id\n_exptl.method\n0AB4 'X-RAY' 0AB4\n"))
    with pytest.raises(LoadError) as failure:
        load_archive(store, spec, worklist(spark, [(f"0ab{i}", True) for i in range(1, 6)]), str(root), T1)
    assert [i for i, _ in failure.value.problems] == ["0AB2", "0AB3", "0AB4", "0AB5"]
    assert not store.has_table(REGISTER)


def test_tables_are_read_by_name(spark, store, spec):
    run_load(store, spec, worklist(spark, [("0ab1", False)]), files(spark, {"0AB1": F1}), T1)
    store.name_tables("named_tables_test")
    query = "SELECT * FROM named_tables_test.bronze_entity"
    assert spark.sql(query).columns == store.schema("bronze_entity").fieldNames()
    assert spark.sql(query).count() == 2
    run_load(store, spec, worklist(spark, [("0ab1", False)]), files(spark, {"0AB1": F2}), T2)
    assert spark.sql(query).count() == 0
    assert spark.sql("SELECT method FROM named_tables_test.bronze_exptl").collect()[0][0] == "SOLUTION NMR"


def test_open_types(spark, store):
    tags = {"big": "bigint", "flag": "Boolean", "day": "DATE", "price": "decimal(6,2)"}
    open_spec = Spec.from_rows([(f"_kinds.{c}", "bronze_kinds", t, i) for i, (c, t) in enumerate(tags.items())])
    text = ("data_0AB1\nloop_\n_kinds.big\n_kinds.flag\n_kinds.day\n_kinds.price\n"
            "9223372036854775807 Yes 2024-2 1.25\n9223372036854775808 maybe 2023-02-29 x\n-5 0 '2024-02-29 10:11' ?\n")
    run_load(store, open_spec, worklist(spark, [("0ab1", False)]), files(spark, {"0AB1": text}), T1)
    rows = store.read("bronze_kinds").orderBy("seq_id").selectExpr("big", "flag", "string(day)", "string(price)").collect()
    assert [tuple(r) for r in rows] == [(9223372036854775807, True, "2024-02-01", "1.25"), (None, None, None, None),
                                        (-5, False, "2024-02-29", None)]
    with pytest.raises(SpecError):
        Spec.from_rows([("_a.b", "t", "nonsense", 1)])


def test_purge_removes_unlisted_entries_once(spark, store, spec):
    run_load(store, spec, worklist(spark, [("0ab1", False), ("0ab2", False)]), files(spark, {"0AB1": F1, "0AB2": "data_0AB2\n"}), T1)
    before = sorted(store.read("bronze_entity").collect())
    first = purge_unlisted(store, spec, worklist(spark, [("0ab1", False)]))
    assert {(r.experiment_id, r.rows_removed) for r in first.collect()} == {("0AB2", 0)}
    assert first.count() == len(spec.tables)
    assert sorted(store.read("bronze_entity").collect()) == before
    nothing = spark.createDataFrame([], "experiment_id string, is_forced boolean")
    assert {r.table_name: r.rows_removed for r in purge_unlisted(store, spec, nothing).collect()}["bronze_entity"] == 2
    assert store.read("bronze_entity").count() == store.read(REGISTER).count() == 0
    assert purge_unlisted(store, spec, nothing).count() == 0


def test_row_changes_of_a_revision(spark, spec):
    old, new = files(spark, {"0AB1": F1, "0AB2": F1}), files(spark, {"0AB1": F2, "0AB9": F1})
    found = {r.table_name: (r.kept, r.removed, r.added) for r in row_changes(old, new, spec).collect()}
    assert found["bronze_entity"] == (0, 2, 0) and found["bronze_chem_comp"] == (0, 2, 0)
    same = row_changes(old, old, spec).where("removed + added > 0 or table_name = 'bronze_entity'").collect()
    assert {(r.experiment_id, r.kept, r.removed, r.added) for r in same} == {("0AB1", 2, 0, 0), ("0AB2", 2, 0, 0)}


def test_every_run_keeps_its_timings(spark, store, spec):
    for when in (T1, T2):
        run_load(store, spec, worklist(spark, [("0ab1", False)]), files(spark, {"0AB1": F1}), when)
    rows = own_stage_means(store).collect()
    assert len(rows) == 14
    counts = [{r.stage: r.measurements for r in rows if r.run_ts.day == t.day} for t in (T1, T2)]
    assert counts[0]["inserting"] == counts[0]["is_present_check"] == counts[1]["is_present_check"] == 1
    assert counts[1]["inserting"] == 0


def test_spark_names_of_object_stores_reach_arrow():
    assert arrow_location("/tmp/x")[1] == "/tmp/x"
    assert arrow_location("s3a://bucket/x?region=us-east-1")[1] == "bucket/x"

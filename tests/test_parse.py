"""The regex parser agrees with a brute-force character reader on every archive file, and the
hand-written entries give the expected rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cif_reference import parse_for_spec
from cifload.operators import extract, parse
from cifload.sources import tables
from conftest import data_dir


def _spec_tables(spec):
    return {t.name: t.tags for t in spec.tables}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_parser_matches_reference_reader(spark, folder):
    d = data_dir(folder)
    spec = tables.spec(spark, d)
    files = tables.archive_files(spark, d)
    parsed = parse.parse_files(files, spec).collect()
    assert len(parsed) == files.count()
    for r in parsed:
        want = parse_for_spec(r["content"], _spec_tables(spec))
        where = r["path"]
        assert r["n_blocks"] == want["n_blocks"], where
        assert r["block_name"] == want["block_name"], where
        assert dict(r["values"]) == {k: v for k, v in want["values"].items()}, where
        got_counts = {k: tuple(v) for k, v in r["table_counts"].items()}
        assert got_counts == want["counts"], where
        assert r["problem"] == want["problem"], where
        assert r["problem_table"] == want["problem_table"], where


# Invented entry covering pairs, loops, tag order, both quote styles, an inner quote, a text field,
# comments, both sentinels, a quoted sentinel, missing tags and an unconfigured category.
F1 = """data_0AB1
# synthetic entry
_exptl.entry_id 0AB1
_exptl.method   'X-RAY DIFFRACTION'
loop_
_entity.id
_entity.type
_entity.src_method
_entity.pdbx_description
_entity.formula_weight
_entity.pdbx_number_of_molecules
_entity.details
1 polymer syn "DNA (5'-D(*CP*G)-3')" 573.43 2 ?
2 water nat water 18.015 67
;first line
# not a comment
;
loop_
_entity_poly_seq.entity_id
_entity_poly_seq.num
_entity_poly_seq.mon_id
_entity_poly_seq.hetero
1 1 DC n
1 2 DG n
loop_
_chem_comp.id
_chem_comp.type
_chem_comp.mon_nstd_flag
_chem_comp.name
_chem_comp.pdbx_synonyms
_chem_comp.formula
_chem_comp.formula_weight
HOH non-polymer . WATER '?' 'H2 O' 18.015 # trailing comment
DC 'DNA linking' y '2'-DEOXYCYTIDINE' alt#1 'C9 H14 N3 O7 P' 307.197
_pdbx_database_PDB_obs_spr.id             SPRSDE
_pdbx_database_PDB_obs_spr.date           1995-03-31
_pdbx_database_PDB_obs_spr.pdb_id         0AB1
_pdbx_database_PDB_obs_spr.replace_pdb_id '0AA1 0AA2'
loop_
_atom_site.id
_atom_site.label_atom_id
1 "O5'"
2 '_not.a_tag'
"""

# Invented entry whose loop gives its two tags different value counts.
F3 = """data_0BAD
loop_
_exptl.entry_id
_exptl.method
0BAD 'SOLUTION NMR'
0BAD
"""


def _rows(spark, text, table, experiment_id="0AB1"):
    spec = tables.spec(spark, data_dir("sf0.001"))
    files = spark.createDataFrame([(experiment_id, "p", text)], "experiment_id string, path string, content string")
    parsed = parse.parse_files(files, spec)
    rows = extract.typed_rows(parsed, spec, table).orderBy("row_idx").drop("experiment_id", "row_idx").collect()
    return [tuple(r) for r in rows]


def test_f1_rows(spark):
    assert _rows(spark, F1, "bronze_entity") == [
        ("1", None, 573.43, "DNA (5'-D(*CP*G)-3')", None, "polymer", None, None, 2, "syn"),
        ("2", "first line\n# not a comment", 18.015, "water", None, "water", None, None, 67, "nat")]
    assert _rows(spark, F1, "bronze_pdbx_database_PDB_obs_spr") == [
        ("0AB1", "0AA1 0AA2", dt.datetime(1995, 3, 31), None, "SPRSDE")]
    assert _rows(spark, F1, "bronze_entity_poly_seq") == [("1", "DC", 1, "n"), ("1", "DG", 2, "n")]
    assert _rows(spark, F1, "bronze_chem_comp") == [
        ("HOH", "H2 O", 18.015, None, "WATER", None, "non-polymer"),
        ("DC", "C9 H14 N3 O7 P", 307.197, "y", "2'-DEOXYCYTIDINE", "alt#1", "DNA linking")]
    assert _rows(spark, F1, "bronze_exptl") == [("0AB1", "X-RAY DIFFRACTION")]


def test_crlf_parses_like_lf(spark):
    assert _rows(spark, F1.replace("\n", "\r\n"), "bronze_entity") == _rows(spark, F1, "bronze_entity")


def test_ragged_loop_is_broken(spark):
    spec = tables.spec(spark, data_dir("sf0.001"))
    files = spark.createDataFrame([("0BAD", "p", F3)], "experiment_id string, path string, content string")
    r = parse.parse_files(files, spec).first()
    assert (r["problem"], r["problem_table"]) == ("ragged_loop", "bronze_exptl")


def test_second_block_is_broken_and_empty_file_is_valid(spark):
    spec = tables.spec(spark, data_dir("sf0.001"))
    files = spark.createDataFrame([("A", "a", F1 + "data_OTHER\n"), ("B", "b", ""), ("C", "c", "data_C\n#\n")],
                                  "experiment_id string, path string, content string")
    got = {r["experiment_id"]: (r["problem"], r["n_blocks"]) for r in parse.parse_files(files, spec).collect()}
    assert got == {"A": ("several_data_blocks", 2), "B": (None, 0), "C": (None, 1)}


def test_no_python_in_parse_plan(spark):
    d = data_dir("sf0.001")
    plan = parse.parse_files(tables.archive_files(spark, d), tables.spec(spark, d))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_cells_are_unique_per_tag_and_row(spark):
    d = data_dir("odd")
    spec = tables.spec(spark, d)
    p = parse.parse_files(tables.archive_files(spark, d), spec).where(F.col("problem").isNull())
    c = parse.cells(p)
    assert c.count() == c.select("experiment_id", "tag", "row_idx").distinct().count()

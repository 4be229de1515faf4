"""Report jobs without reference SQL, checked on the odd tables against plain Python computed from
the character-level reader."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cif_reference import parse_for_spec
from cifload.plans import analytics
from cifload.sources import tables
from conftest import data_dir

INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DOUBLE_RE = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
DATE_RE = re.compile(r"^\s*(\d{4})(?:-(\d{2})(?:-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?)?)?\s*$")


def cast(v, type_name):
    if v is None or v in ("?", "."):
        return None
    if type_name == "INT":
        return int(v) if INT_RE.match(v) and -2**31 <= int(v) < 2**31 else None
    if type_name == "DOUBLE":
        return float(v) if DOUBLE_RE.match(v) else None
    if type_name == "TIMESTAMP":
        m = DATE_RE.match(v)
        if not m:
            return None
        parts = [int(x) if x else d for x, d in zip(m.groups(), (1, 1, 1, 0, 0, 0))]
        try:
            return dt.datetime(*parts)
        except ValueError:
            return None
    return v


@pytest.fixture(scope="module")
def bronze(spark):
    """Per table: list of row dicts for every normalised worklist entry of the odd tables."""
    d = data_dir("odd")
    spec = tables.spec(spark, d)
    wl = {}
    for r in tables.worklist(spark, d).collect():
        if r["experiment_id"]:
            k = r["experiment_id"].upper()
            wl[k] = wl.get(k, False) or r["is_forced"] is None or r["is_forced"]
    docs = {r["path"]: r["content"] for r in tables.read(spark, d, "entry_files").collect()}
    out = {t.name: [] for t in spec.tables}
    for eid in wl:
        low = eid.lower()
        parsed = parse_for_spec(docs[f"/archive/mmCIF/{low[1:3]}/{low}.cif.gz"], {t.name: t.tags for t in spec.tables})
        for t in spec.tables:
            n = parsed["counts"][t.name][2]
            for i in range(n):
                row = {"experiment_id": eid, "row_idx": i}
                for c in t.columns:
                    vals = parsed["values"].get(c.tag)
                    row[c.name] = cast(vals[i] if vals else None, c.type_name)
                out[t.name].append(row)
    return d, spec, wl, out


def test_entry_composition(spark, bronze):
    d, spec, wl, b = bronze
    want = {}
    for eid in wl:
        ents = [r for r in b["bronze_entity"] if r["experiment_id"] == eid]
        want[eid] = (sum(r["type"] == "polymer" for r in ents), sum(r["type"] == "non-polymer" for r in ents),
                     sum(r["type"] == "water" for r in ents),
                     sum(r["pdbx_number_of_molecules"] or 0 for r in ents),
                     sum(r["experiment_id"] == eid for r in b["bronze_entity_poly_seq"]),
                     sum(r["experiment_id"] == eid for r in b["bronze_chem_comp"]),
                     sorted({r["method"] for r in b["bronze_exptl"] if r["experiment_id"] == eid and r["method"] is not None}))
    got = {r[0]: tuple(r[1:7]) + (list(r[7]),) for r in analytics.entry_composition(spark, d).collect()}
    assert got == want


def test_methods_types_and_components(spark, bronze):
    d, spec, wl, b = bronze
    methods = {}
    for r in b["bronze_exptl"]:
        m = methods.setdefault(r["method"], [set(), 0])
        m[0].add(r["experiment_id"])
        m[1] += 1
    assert {r[0]: (r[1], r[2]) for r in analytics.method_counts(spark, d).collect()} == \
        {k: (len(v[0]), v[1]) for k, v in methods.items()}

    types = {}
    for r in b["bronze_entity"]:
        t = types.setdefault(r["type"], [0, set(), [], []])
        t[0] += 1
        t[1].add(r["experiment_id"])
        if r["formula_weight"] is not None:
            t[2].append(r["formula_weight"])
        if r["pdbx_number_of_molecules"] is not None:
            t[3].append(r["pdbx_number_of_molecules"])
    got = {r[0]: tuple(r[1:]) for r in analytics.entity_type_summary(spark, d).collect()}
    for k, (n, e, w, m) in types.items():
        assert got[k][:2] == (n, len(e))
        assert got[k][2] == pytest.approx(sum(w) / len(w)) if w else got[k][2] is None
        assert got[k][3] == (sum(m) if m else None)
    assert len(got) == len(types)

    comps = {}
    for r in b["bronze_chem_comp"]:
        if r["id"] is None:
            continue
        c = comps.setdefault(r["id"], [set(), {}])
        c[0].add(r["experiment_id"])
        if r["name"] is not None:
            c[1][r["name"]] = c[1].get(r["name"], 0) + 1
    residues = {}
    for r in b["bronze_entity_poly_seq"]:
        residues[r["mon_id"]] = residues.get(r["mon_id"], 0) + 1
    want = {k: (len(v[0]), residues.get(k, 0), min(v[1], key=lambda n: (-v[1][n], n)) if v[1] else None)
            for k, v in comps.items()}
    assert {r[0]: tuple(r[1:]) for r in analytics.component_usage(spark, d).collect()} == want


def test_superseded_pairs(spark, bronze):
    d, spec, wl, b = bronze
    paths = {r["path"] for r in tables.read(spark, d, "entry_files").collect()}
    want = {}
    for r in b["bronze_pdbx_database_PDB_obs_spr"]:
        if r["replace_pdb_id"] is None:
            continue
        for old in {x.upper() for x in r["replace_pdb_id"].split()}:
            key = (r["experiment_id"], old)
            prev = want.get(key)
            if prev is None or (r["date"] is not None and (prev[0] is None or r["date"] > prev[0])):
                want[key] = (r["date"], f"/archive/mmCIF/{old.lower()[1:3]}/{old.lower()}.cif.gz" in paths)
    got = {(r[0], r[1]): (r[2], r[3]) for r in analytics.superseded_pairs(spark, d).collect()}
    assert got == want

"""Rescans of an archive folder by its manifest, and loads that follow it."""

from __future__ import annotations

import gzip
import os

import pytest

from cifload.plans.archive_load import load_rescanned
from cifload.plans.ingest import LoadError
from cifload.sinks.store import Store
from cifload.sources import manifest
from cifload.spec import Spec

DAY = 86_400 * 10**9


def put(root, name, text, day, raw=None):
    path = os.path.join(root, name[1:3], f"{name}.cif.gz")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(gzip.compress(text.encode(), mtime=0) if raw is None else raw)
    os.utime(path, ns=(day * DAY, day * DAY))
    return path


def entity(name, weight):
    return f"data_{name}\n_entity.id 1\n_entity.weight {weight}\n"


def states(found):
    return {r.path.split("/")[-1][:4]: r.state for r in found.collect()}


def test_only_rewritten_files_are_opened(spark, tmp_path):
    root, store = str(tmp_path / "archive"), Store(spark, str(tmp_path / "store"))
    for name in ("0ab1", "0ab2", "0ab3", "0xy4", "0xy5"):
        put(root, name, entity(name, 1), 1)
    first = manifest.rescan(store, root)
    assert set(states(first).values()) == {"new"} and first.count() == 5
    # Text that is no gzip file, of the same length and time: opening it would change the hash.
    hidden = put(root, "0ab1", "", 1, raw=b"x" * os.path.getsize(os.path.join(root, "ab", "0ab1.cif.gz")))
    put(root, "0ab2", entity("0ab2", 1).replace("\n", "\r\n"), 2)
    put(root, "0ab3", entity("0ab3", 2), 2)
    put(root, "0zz6", entity("0zz6", 1), 2)
    os.rename(os.path.join(root, "xy", "0xy5.cif.gz"), os.path.join(root, "xy", "0xy5.old"))
    second = manifest.rescan(store, root)
    assert states(second) == {"0ab1": "unchanged", "0ab2": "touched", "0ab3": "changed", "0xy4": "unchanged", "0zz6": "new"}
    kept = {r.path: r.hash_sum for r in store.read(manifest.MANIFEST).collect()}
    assert kept == {r.path: r.hash_sum for r in second.collect()} and None not in kept.values()
    commits = len(os.listdir(tmp_path / "store" / "_commits"))
    assert set(states(manifest.rescan(store, root)).values()) == {"unchanged"}
    assert len(os.listdir(tmp_path / "store" / "_commits")) == commits
    os.utime(hidden, ns=(3 * DAY, 3 * DAY))
    assert states(manifest.rescan(store, root))["0ab1"] == "changed"
    assert manifest.rescan(store, root).where("hash_sum is null").count() == 1


def test_loads_follow_the_manifest(spark, tmp_path):
    root, store = str(tmp_path / "archive"), Store(spark, str(tmp_path / "store"))
    spec = Spec.from_rows([("_entity.id", "entity", "STRING", 1), ("_entity.weight", "entity", "INT", 2)])
    for name in ("0ab1", "0ab2", "0ab3"):
        put(root, name, entity(name, 1), 1)
    entries = spark.createDataFrame([("0AB1", False), ("0AB2", False), ("0AB3", True)], "experiment_id string, is_forced boolean")
    loaded = lambda: {r.experiment_id for r in load_rescanned(store, spec, entries, root).loaded.collect()}
    assert loaded() == {"0AB1", "0AB2", "0AB3"}
    put(root, "0ab2", entity("0ab2", 7), 2)
    assert loaded() == {"0AB2", "0AB3"}
    assert {(r.experiment_id, r.weight) for r in store.read("entity").collect()} == {("0AB1", 1), ("0AB2", 7), ("0AB3", 1)}
    put(root, "0ab1", "", 3, raw=b"no gzip")
    with pytest.raises(LoadError, match="0AB1"):
        loaded()

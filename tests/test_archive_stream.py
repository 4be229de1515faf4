"""The gzip archive reader and the streaming loader, on small archives written here."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from cifload.plans.ingest import LOG, REGISTER, run_load
from cifload.sinks.store import Store
from cifload.sources import archive, tables
from cifload.streaming.archive_stream import archive_stream, run_notice_load, run_stream_load
from conftest import data_dir
from test_loads import F2, files, path, worklist
from test_parse import F1, F3


def write_archive(root, docs: dict[str, bytes]) -> None:
    for eid, raw in docs.items():
        low = eid.lower()
        target = os.path.join(root, low[1:3], f"{low}.cif.gz")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(gzip.compress(raw))


def test_scan_and_land(spark, tmp_path):
    root = str(tmp_path / "archive")
    crlf = F1.replace("\n", "\r\n")
    write_archive(root, {"0AB1": crlf.encode("utf-8"), "0CD2": b"", "0EF3": b"\xff\xfe broken"})
    entries = spark.createDataFrame([("0AB1",), ("0CD2",)], "experiment_id string")
    scanned = {r["experiment_id"]: r for r in archive.scan_listed(entries, root).collect()}
    assert scanned["0AB1"]["path"] == "ab/0ab1.cif.gz" and scanned["0AB1"]["compressed_bytes"] > 0
    landed = {r["experiment_id"]: (r["content"], r["n_bytes"]) for r in
              archive.land(entries, root, str(tmp_path / "landing")).collect()}
    assert landed == {"0AB1": (crlf, len(crlf.encode("utf-8"))), "0CD2": ("", 0)}
    with pytest.raises(archive.ArchiveError, match="0ZZ9"):
        archive.scan_listed(spark.createDataFrame([("0AB1",), ("0ZZ9",)], "experiment_id string"), root)
    with pytest.raises(archive.ArchiveError, match="0EF3 \\(not_utf8\\)"):
        archive.land(spark.createDataFrame([("0EF3",)], "experiment_id string"), root, str(tmp_path / "landing2"))


def test_stream_load_ends_like_batch_load(spark, tmp_path):
    spec = tables.spec(spark, data_dir("sf0.001"))
    docs = {"0AB1": F1, "0CD2": F2.replace("0AB1", "0CD2"), "0BAD": F3, "0XX1": F2.replace("0AB1", "0XX1")}
    landing = str(tmp_path / "landing")
    for i, eid in enumerate(["0CD2", "0AB1", "0BAD", "0XX1"]):
        spark.createDataFrame([(path(eid), dt.datetime(2027, 1, 1, i), docs[eid])],
                              "path string, modified timestamp, content string") \
            .coalesce(1).write.parquet(f"{landing}/arrival-{i:03d}")
    entries = worklist(spark, [("0ab1", False), ("0CD2", None), ("0BAD", True)])
    streamed = Store(spark, str(tmp_path / "streamed"))
    reg = run_stream_load(streamed, spec, entries, archive_stream(spark, f"{landing}/*"), str(tmp_path / "ck"))
    assert sorted(r["experiment_id"] for r in reg.collect()) == ["0AB1", "0CD2"]
    batch = Store(spark, str(tmp_path / "batch"))
    run_load(batch, spec, worklist(spark, [("0ab1", False), ("0CD2", None)]),
             files(spark, {k: docs[k] for k in ("0AB1", "0CD2")}), dt.datetime(2027, 1, 1))
    for t in spec.table_names:
        strip = lambda df: sorted(tuple(r) for r in df.drop("seq_id").collect())
        assert strip(streamed.read(t)) == strip(batch.read(t)), t
    log = {(r.experiment_id, r.outcome, r.reason) for r in streamed.read(LOG).collect()}
    assert log == {("0AB1", "loaded", "new"), ("0CD2", "loaded", "new"), ("0BAD", "quarantined", "ragged_loop")}
    assert sorted(r["hash_sum"] for r in reg.collect()) == sorted(r["hash_sum"] for r in batch.read(REGISTER).collect())


def test_stopped_stream_gives_the_log_of_an_unstopped_one(spark, tmp_path):
    """Made-up file versions of three months; the stream stops before and after the second month's commit."""
    spec = tables.spec(spark, data_dir("sf0.001"))
    other = F1.replace("0AB1", "0CD2")
    months = {"month=1": [("0AB1", 1, None, F1), ("0CD2", 1, None, other), ("0CD2", 1, 7, other + "# later"), ("0BAD", 2, None, F3)],
              "month=2": [("0AB1", 3, 1, F1.replace("\n", "\r\n")), ("0CD2", 3, 1, F3), ("0BAD", 3, 2, F2.replace("0AB1", "0BAD"))],
              "month=3": [("0AB1", 5, 1, F2), ("0AB1", 5, 1, F2), ("0AB1", 4, 9, F1)]}
    schema = "path string, modified timestamp, version long, content string"
    for month, rows in months.items():
        rows = [(path(e), dt.datetime(2027, 1, day), version, text) for e, day, version, text in rows]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "landing" / month))
    entries = spark.createDataFrame([("0AB1", False), ("0CD2", False), ("0BAD", False)], "experiment_id string, is_forced boolean")

    def run(name, stop=()):
        store, notices = Store(spark, str(tmp_path / name)), tmp_path / f"{name}-notices"
        notices.mkdir()
        for i, month in enumerate(months):
            (notices / month).write_text(str(tmp_path / "landing" / month))
            os.utime(notices / month, (1000 + i, 1000 + i))
        write_rows, commit, seen = store.write_rows, store._commit, []

        def write(run, table, rows):
            seen.append(table)
            if "register" in stop and table == REGISTER and seen.count(REGISTER) == 2:
                raise RuntimeError("stopped for the test")
            write_rows(run, table, rows)

        def committed(step, begun=None):
            commit(step, begun)
            if "commit" in stop and store.finished_run("month=2"):
                raise RuntimeError("stopped for the test")

        store.write_rows, store._commit = write, committed
        if stop:
            with pytest.raises(Exception, match="stopped for the test"):
                run_notice_load(store, spec, entries, str(notices), str(tmp_path / f"{name}-ck"))
            store = Store(spark, store.root)
        log = run_notice_load(store, spec, entries, str(notices), str(tmp_path / f"{name}-ck"))
        rows = {t: sorted(tuple(r)[1:] for r in store.read(t).collect()) for t in spec.table_names}
        return sorted(tuple(r) for r in log.select("run_key", "experiment_id", "outcome", "hash_sum").collect()), rows

    log, rows = run("whole")
    assert [r[:3] for r in log] == [
        ("month=1", "0AB1", "loaded"), ("month=1", "0BAD", "quarantined"), ("month=1", "0CD2", "loaded"),
        ("month=2", "0AB1", "skipped"), ("month=2", "0BAD", "loaded"), ("month=2", "0CD2", "quarantined"), ("month=3", "0AB1", "loaded")]
    assert len(rows["bronze_entity"]) == 2 and len(rows["bronze_exptl"]) == 3
    assert run("before", ["register"]) == (log, rows)
    assert run("after", ["commit"]) == (log, rows)

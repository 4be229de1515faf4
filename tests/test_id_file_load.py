"""Loading from an id file: failing ids stop the run before any write; a clean id file loads."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from cifload.plans import loads
from cifload.sources import tables
from conftest import data_dir


def test_clean_id_file_loads_every_id(spark, tmp_path):
    src = data_dir("sf0.01")
    folder = tmp_path / "tables"
    folder.mkdir()
    for t in ("entry_files", "load_register", "tag_spec", "worklist", "load_timings"):
        shutil.copy(f"{src}/{t}.parquet", folder / f"{t}.parquet")
    # An id file built here from valid worklist ids, typed with trailing blanks and in lower case.
    ids = [r[0] for r in spark.read.parquet(f"{src}/worklist.parquet").select(F.upper("experiment_id")).distinct()
           .orderBy(1).limit(4).collect()]
    lines = [(i + 1, (x.lower() if i % 2 else x) + (" \t" if i % 2 else "")) for i, x in enumerate(ids)] + [(9, "   ")]
    spark.createDataFrame(lines, "line_no bigint, raw_line string").coalesce(1) \
        .write.parquet(str(folder / "id_list.parquet"))
    out = loads.ingest_from_id_file(spark, str(folder))
    assert out.count() == 0

"""Splitting large loops gives what parsing whole files gives."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cifload.operators import extract, loops, parse
from cifload.sources import tables
from cifload.spec import Spec
from conftest import data_dir
from test_parse import F1, F3

# Made-up files: text fields with loop-like lines, comments, quoted marks, repeated tags, several statements for a table.
ODD = """data_x
loop_
_entity.id # first
_entity.type
_entity.details
1 'it''s' ; 2
; a text
loop_ _entity.id 9
# no comment
;
# a comment
3 "b # c"
'?' 4
polymer .
_exptl.method A
_exptl.method 'B C'
_exptl.entry_id X
"""
TWICE = """data_y
loop_
_entity.id
_entity.type
1 a 2 b 3 c
loop_
_entity.details
_entity.type
x 1 y 2 z 3
"""


@pytest.mark.parametrize("lines", [1, 4000])
def test_pieces_give_the_rows_of_whole_files(spark, lines):
    spec = tables.spec(spark, data_dir("sf0.001"))
    extra = Spec.from_rows([("_entity.id", "kinds", "INT", 1), ("_entity.type", "kinds", "STRING", 2), ("_entity.details", "kinds", "STRING", 3),
                            ("_entity.absent", "kinds", "STRING", 4)])
    spec = Spec(spec.tables + extra.tables)
    made = {"f1": F1, "crlf": F1.replace("\n", "\r\n"), "odd": ODD, "twice": TWICE, "ragged": F3, "none": "", "blank": "data_z\n",
            "short": "data_s\nloop_\n_entity.id\n_entity.type\n1 a 2\n"}
    rows = spark.createDataFrame(list(made.items()), "path string, content string")
    given = tables.read(spark, data_dir("odd"), tables.ENTRY_FILES).select("path", "content").where(F.length("content") < 30000)
    files = rows.unionByName(given.dropDuplicates(["path"]).limit(12)).cache()
    whole = parse.parse_files(files, spec).withColumn("experiment_id", F.col("path")).cache()
    for table in (t for t in spec.tables if t.name in ("kinds", "bronze_exptl", "bronze_entity_poly_seq")):
        cut = loops.pieces(files, table, lines).cache()
        counts = {r.path: tuple(r)[1:] for r in loops.value_counts(cut).collect()}
        want = {r.path: tuple(r.c) for r in whole.select("path", F.col("table_counts")[table.name].alias("c")).collect()}
        assert {p: counts.get(p, (0, 0, 0)) for p in want} == want, table.name
        valid = whole.where("problem is null")
        offsets = extract.entry_offsets(valid, spec)
        at = valid.select("path", "experiment_id").join(offsets.select("experiment_id", F.col(f"{table.name}__offset").alias("offset")), "experiment_id")
        got = sorted(map(str, loops.keyed_rows(cut, at, table, 5).collect()))
        assert got == sorted(map(str, extract.keyed_rows(valid, offsets, spec, table.name, 5).drop("row_idx").collect())), table.name


def test_one_large_loop_keeps_several_tasks_busy(spark):
    atoms = "data_a\nloop_\n_entity.id\n_entity.type\n" + "".join(f"{i} {'x' * 150}\n" for i in range(100_000))
    table = tables.spec(spark, data_dir("sf0.001")).table("bronze_entity")
    cut = loops.pieces(spark.createDataFrame([("a", atoms)], "path string, content string"), replace(table, large=True), 1000)
    spread = cut.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert len(spread) >= 3 and max(r["count"] for r in spread) < 60

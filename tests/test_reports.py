"""Report operators against brute-force Python versions on small inputs built here."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from cifload.functions.ordering import prefix_offsets, with_position
from cifload.plans import analytics
from conftest import data_dir


def test_position_and_offsets_match_python(spark):
    rnd = random.Random(3)
    rows = [(f"K{rnd.randint(0, 40):03d}", i, rnd.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i int, n int")
    got = {(r["k"], r["i"]): r["position"] for r in with_position(df, [F.col("k"), F.col("i")], partitions=7).collect()}
    order = sorted(rows, key=lambda r: (r[0], r[1]))
    assert got == {(r[0], r[1]): p for p, r in enumerate(order, start=1)}
    off = {(r["k"], r["i"]): r["before"] for r in
           prefix_offsets(df, [F.col("k"), F.col("i")], {"n": "before"}, partitions=5).collect()}
    running, want = 0, {}
    for r in order:
        want[(r[0], r[1])] = running
        running += r[2]
    assert off == want


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_reports_read_a_loaded_store_like_a_fresh_parse(spark):
    from cifload.plans.bronze import StoredBronze, load_all
    from cifload.sources import tables
    from cifload.sources import worklist as wl

    d = data_dir("sf0.01")
    store = load_all(spark, d, "reports")
    source = StoredBronze(store, tables.spec(spark, d), wl.normalise(tables.worklist(spark, d)))
    for job in (analytics.entry_composition, analytics.polymer_sequences, analytics.component_usage,
                analytics.method_counts, analytics.bronze_column_profile, analytics.superseded_pairs):
        fresh = sorted(tuple(r) for r in job(spark, d).collect())
        stored = sorted(tuple(r) for r in job(spark, d, source=source).collect())
        assert fresh == stored, job.__name__

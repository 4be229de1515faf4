"""Documents may have columns with the names that the operators use themselves; these keep their values."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cifload.llm import decontamination, exact_dedup, sharding, similarity_join

NAMES = ["_id", "_hash", "_digest", "text_digest", "marked_id", "Marked_Hash", "bad_id", "bad_digest", "shard", "score", "LANG_PRED", "row", "id"]
#: Made-up texts: the last two are equal, the second holds the benchmark's item.
TEXTS = ["one two three four five six", "say alpha beta gamma now", "same words here", "same words here"]


@pytest.fixture(scope="module")
def named(spark):
    rows = [(i, t, "en", *(f"{n}{i}" for n in NAMES)) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "lang string", *(f"`{n}` string" for n in NAMES)]))


def check(found, named, ids):
    assert found.columns == named.columns
    assert sorted(map(tuple, found.collect())) == sorted(tuple(r) for r in named.collect() if r.doc_id in ids)


def test_own_columns_keep_their_values(spark, named, tmp_path):
    benchmark = spark.createDataFrame([("a", "alpha beta gamma")], "item_id string, text string")
    check(exact_dedup.drop_duplicates(named), named, {0, 1, 3})
    check(similarity_join.drop_similar(named), named, {0, 1, 2})
    check(decontamination.drop_contaminated(named, benchmark), named, {0, 2, 3})
    check(corpus_pipeline.keep_identified(spark, named, ""), named, {0, 1, 2, 3})
    sharding.write_shards(named, f"{tmp_path}/shards", limit=20)
    check(spark.read.parquet(f"{tmp_path}/shards").select(named.columns), named, {0, 1, 2, 3})

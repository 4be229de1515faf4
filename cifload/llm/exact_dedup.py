"""Exact deduplication of texts that are equal once A-Z is lower-cased.

A few texts (boilerplate pages, empty documents) can make up a large share of a corpus, and an
ordinary shuffle would send each to one task. So a Misra-Gries style frequent-items sketch finds
the digests that may be frequent; their winners are computed exactly with map-side aggregation,
and being few they are broadcast. All other digests go through an ordinary shuffle.

Defined cases: a null text equals an empty one; the largest id stays, null ids last; of repeated
rows with the same id and text exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cifload.llm.staging import free_names, staged

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with A-Z lower-cased; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.sha2(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), 256)


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    frequent: int = 1000, tracked: int = 10_000) -> DataFrame:
    """One row per document: its id, keep_id (the id that stays of its group), group_size, kept and
    text_sha256. `tracked` counters find every digest that makes up over 1/tracked of the rows; the
    `frequent` most frequent are handled by broadcast."""
    rows = staged(docs.select(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("text_sha256"))
                  .withColumn("row", F.monotonically_increasing_id()), "digests")
    top = rows.agg(F.expr(f"approx_top_k(text_sha256, {frequent}, {tracked})").alias("top"))
    heavy = top.select(F.explode("top").alias("t")).where("t.count > 2").select(F.col("t.item").alias("text_sha256"))
    heavy = staged(heavy, "frequent-digests")
    best, size = F.max(F.struct("id", "row")), F.count(F.lit(1))
    winners = (rows.join(F.broadcast(heavy), "text_sha256", "left_semi")
               .groupBy("text_sha256").agg(best.alias("best"), size.alias("group_size")))
    common = rows.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    others = (rows.join(F.broadcast(heavy), "text_sha256", "left_anti")
              .select("*", best.over(group).alias("best"), size.over(group).alias("group_size")))
    return common.unionByName(others).select(
        F.col("id").alias(id_column), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    marks = staged(mark_duplicates(docs, id_column, text_column), "duplicate-marks").where("not kept")
    same_id = F.col(id_column).eqNullSafe(F.col("keep_id"))
    own, marked_id, marked = free_names(docs, "text_digest", "marked_id", "marked_digest")
    lost = marks.where(~same_id).select(F.col(id_column).alias(marked_id), F.col("text_sha256").alias(marked)).distinct()
    repeated = marks.where(same_id).select(F.col(id_column).alias(marked_id), F.col("text_sha256").alias(marked)).distinct()
    keyed = docs.withColumn(own, text_digest(F.col(text_column)))
    match = F.col(id_column).eqNullSafe(F.col(marked_id)) & (F.col(own) == F.col(marked))
    stay = keyed.join(lost, match, "left_anti")
    if not repeated.isEmpty():
        once = stay.join(repeated, match, "left_semi").dropDuplicates([id_column, own])
        stay = stay.join(repeated, match, "left_anti").unionByName(once)
    return stay.drop(own)

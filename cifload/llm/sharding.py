"""Dealing documents into shards of bounded size by extendible hashing.

A shard is named by the leading bits of its documents' hashes. Only a shard over the byte limit is split,
on the next bit, so a few large documents do not multiply the others' shards, and a document's shard
depends on its id and the directory alone. The directory is worked out on byte totals of small hash cells.

Defined cases: a null text has no bytes; a document over the limit gets a shard of its own; repeated rows
with one id can part, as the later bits come from the row; an empty table has no shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifload.llm.staging import free_names, staged


def _prefix(bits: Column | str, depth: Column | int) -> Column:
    return F.substring(bits, F.lit(1), depth if isinstance(depth, Column) else F.lit(depth))


def assign_shards(docs: DataFrame, limit: int = 256 << 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_bytes, shard (leading hash bits, empty if one shard is enough),
    shard_bytes and shard_docs."""
    return _dealt(docs, limit, id_column, text_column).withColumnRenamed("id", id_column)


def _dealt(docs: DataFrame, limit: int, id_column: str, text_column: str, whole: bool = False) -> DataFrame:
    """The rows of assign_shards, the id as `id`; if `whole`, with all columns of each document as `document`."""
    carried = ["document"] if whole else []

    def bits(value: Column, width: int) -> Column:
        return F.substring(F.lpad(F.bin(value), 64, "0"), 1, width)

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
                       F.monotonically_increasing_id().alias("row"), *([F.struct(*docs.columns).alias("document")] if whole else []))
    rows = staged(rows.withColumn("bits", F.concat(bits(F.xxhash64("id"), 40), bits(F.xxhash64("row"), 60))).drop("row"), "hashed-documents")
    done, open_rows, known = [], rows, 0
    while known < 100:
        total = open_rows.agg(F.sum("n_bytes")).first()[0]
        if total is None:
            break
        # Cells a few bits finer than an even split would need; what still overflows goes on to the next round.
        depth = min(100, known + max(0, (total // limit).bit_length()) + 4)
        cells = open_rows.groupBy(_prefix("bits", depth).alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("docs"))
        levels = F.explode(F.sequence(F.lit(known), F.lit(depth))).alias("depth")
        totals = (cells.select("cell", "bytes", "docs", levels).groupBy("depth", _prefix("cell", F.col("depth")).alias("shard"))
                  .agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs")))
        fits = totals.where((F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1))
        reached = cells.select("cell", levels).withColumn("shard", _prefix("cell", F.col("depth"))).join(fits, ["depth", "shard"])
        chosen = staged(reached.groupBy("cell").agg(F.min(F.struct("depth", "shard", "shard_bytes", "shard_docs")).alias("s"))
                        .select("cell", "s.shard", "s.shard_bytes", "s.shard_docs"), "directory")
        keyed = open_rows.withColumn("cell", _prefix("bits", depth))
        done.append(keyed.join(chosen, "cell").drop("cell"))
        open_rows = staged(keyed.join(chosen, "cell", "left_anti").drop("cell"), "unsplit-documents")
        known = depth
    out = reduce(DataFrame.unionByName, done) if done else rows.selectExpr("*", "'' shard", "0L shard_bytes", "0L shard_docs")
    return out.select("id", "n_bytes", "shard", "shard_bytes", "shard_docs", *carried)


def write_shards(docs: DataFrame, path: str, limit: int = 256 << 20, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write all documents to `path`, one folder per shard; ids may be null or repeated. The folders are named by
    the column `shard`, with underscores behind it if the documents have such a column."""
    dealt = _dealt(docs, limit, id_column, text_column, whole=True)
    folder = free_names(docs, "shard")[0]
    named = dealt.select("document.*", F.concat(F.lit("s"), "shard").alias(folder))
    named.repartition(folder).write.partitionBy(folder).parquet(path)

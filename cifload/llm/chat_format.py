"""Turning logged conversations into training text, without the earlier snapshots of longer ones.

Chat services often log a conversation again after every turn. Each turn gets a rolling hash of all turns
up to it; a conversation whose last hash is an inner hash of another one is a prefix of that one and goes.
Of equal conversations the smallest id stays. The hashes are running exclusive-ors of position-salted turn
hashes, so one very long conversation is split over tasks like any other rows.

Defined cases: turns are ordered by number, null numbers first, then by role and text; a null role or text
counts as empty; repeated rows are repeated turns; rows without a conversation id are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cifload.llm.staging import staged


def _running(turns: DataFrame, aggregate: str, name: str) -> DataFrame:
    """Add a running aggregate over each conversation: within each range of rows, then over the ranges."""
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy("conv_id", "range").agg(F.expr(aggregate).alias("total"))
    combine = "bit_xor(total)" if "xor" in aggregate else "sum(total)"
    starts = totals.select("conv_id", "range", F.coalesce(F.expr(combine).over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("range", "conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    local = turns.withColumn("local", F.expr(aggregate).over(within)).join(starts, ["conv_id", "range"])
    value = F.col("start").bitwiseXOR(F.col("local")) if "xor" in aggregate else F.col("start") + F.col("local")
    return local.withColumn(name, value).drop("start", "local")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, position from 1, role, text) of conversations that are no prefix of another."""
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ranged = staged(rows.repartitionByRange("conv_id", "turn", "role", F.xxhash64("text")).withColumn("range", F.spark_partition_id()), "turns")
    placed = _running(ranged, "count(1)", "position")
    salted = staged(placed.withColumn("h1", F.xxhash64("position", "role", "text")).withColumn("h2", F.xxhash64("text", "position", "role")), "placed-turns")
    hashed = _running(_running(salted, "bit_xor(h1)", "p1"), "bit_xor(h2)", "p2")
    hashes = staged(hashed.select("conv_id", "position", "p1", "p2"), "prefix-hashes")
    lengths = hashes.groupBy("conv_id").agg(F.max(F.struct("position", "p1", "p2")).alias("last"))
    ends = staged(lengths.select("conv_id", "last.*"), "conversation-ends")
    inner = hashes.join(ends.select("conv_id", F.col("position").alias("length")), "conv_id").where("position < length").select("position", "p1", "p2").distinct()
    whole = ends.groupBy("position", "p1", "p2").agg(F.min("conv_id").alias("conv_id"))
    kept = whole.join(inner, ["position", "p1", "p2"], "left_anti").select("conv_id")
    return salted.join(kept, "conv_id", "left_semi").select("conv_id", "position", "role", "text")


def render(turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>", turns_per_part: int = 256) -> DataFrame:
    """(conv_id, part, n_turns, text): each conversation as chat-template text, long ones in parts."""
    line = F.concat(F.lit(opening), "role", F.lit("\n"), "text", F.lit(f"{closing}\n"))
    part = F.floor((F.col("position") - 1) / turns_per_part).alias("part")
    grouped = turns.groupBy("conv_id", part).agg(F.count(F.lit(1)).alias("n_turns"), F.sort_array(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"))
    return grouped.select("conv_id", "part", "n_turns", F.array_join("lines.line", "").alias("text"))

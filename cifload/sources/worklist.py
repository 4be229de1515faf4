"""The worklist: which entries a load run considers, and whether each is forced.

Normalisation merges case variants and repeated rows into one upper-case entry per id. A NULL
flag counts as forced, as does any true flag among an id's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cifload.functions.ids import normalise_id, rtrim_space


def normalise(worklist: DataFrame) -> DataFrame:
    """(experiment_id, is_forced) rows -> one row per upper-cased non-empty id: experiment_id, is_forced, copies."""
    ids = worklist.select(normalise_id(F.col("experiment_id")).alias("experiment_id"),
                          F.coalesce(F.col("is_forced"), F.lit(True)).alias("forced"))
    return (ids.where(F.col("experiment_id").isNotNull())
               .groupBy("experiment_id")
               .agg(F.bool_or("forced").alias("is_forced"), F.count(F.lit(1)).alias("copies")))


def first_n(entries: DataFrame, n: int) -> DataFrame:
    """The n smallest ids in binary order (a top-k, not a full sort), with position 1..n."""
    top = entries.orderBy("experiment_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("experiment_id")).cast("int").alias("position"),
                      *entries.columns)


def from_id_lines(id_lines: DataFrame) -> DataFrame:
    """Raw lines of an id file (line_no, raw_line) -> (line_no, experiment_id, is_forced=true).

    Trailing white space is removed and lines left empty are dropped; leading blanks, letter case
    and repeated ids are kept, one row per line. Ids stay data: nothing is interpreted.
    """
    trimmed = id_lines.select("line_no", rtrim_space(F.col("raw_line")).alias("experiment_id"))
    return trimmed.where(F.length("experiment_id") > 0).withColumn("is_forced", F.lit(True))


def requested_ids(id_lines: DataFrame) -> DataFrame:
    """Distinct upper-cased ids of an id file with the first line giving each: experiment_id, first_line_no, lines."""
    seeded = from_id_lines(id_lines)
    return (seeded.groupBy(F.upper("experiment_id").alias("experiment_id"))
                  .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("lines")))

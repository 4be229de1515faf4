"""What a revised archive file changes in the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cifload.functions.ids import id_from_path
from cifload.operators import extract, parse
from cifload.sinks.store import new_store_root
from cifload.sources import tables
from cifload.spec import Spec


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Each path's last version (path, content): the latest `modified`, ties by the largest revision_id.

    The choice is made on the keys alone; texts are joined to it where they are read."""
    order = Window.partitionBy("path").orderBy(F.desc("modified"), F.desc("revision_id"))
    last = revisions.select("path", "modified", "revision_id").withColumn("n", F.row_number().over(order)).where("n = 1")
    return revisions.join(last.select("revision_id"), "revision_id", "left_semi").select("path", "content")


def row_changes(old: DataFrame, new: DataFrame, spec: Spec) -> DataFrame:
    """Rows kept, removed and added per file and bronze table, for the paths that both `old` and `new`
    (path, content) hold: experiment_id, table_name, kept, removed, added.

    Rows are compared on all spec columns with their types, and count as often as they occur. A broken
    version has no rows."""
    spark = old.sparkSession
    both = old.select("path").join(new.select("path"), "path").distinct()
    parts = []
    for files, sign in ((old, 1), (new, -1)):
        parsed = parse.parse_files(files.select("path", "content"), spec).drop("content")
        parts.append(parsed.withColumn("version", F.lit(sign)))
    folder = new_store_root(spark, "versions")
    parts[0].unionByName(parts[1]).join(both, "path").withColumn("experiment_id", F.concat_ws("|", "version", "path")).write.parquet(folder)
    parsed = spark.read.parquet(folder).where("problem is null")
    counts = None
    for table in spec.tables:
        rows = extract.typed_rows(parsed, spec, table.name).drop("row_idx")
        path, is_old = F.substring_index("experiment_id", "|", -1), F.col("experiment_id").startswith("1|")
        values = [c.name for c in table.columns]
        per_row = rows.select(path.alias("path"), is_old.alias("is_old"), F.struct(*values).alias("row")).groupBy("path", "row").agg(
            F.count(F.when(F.col("is_old"), 1)).alias("before"), F.count(F.when(~F.col("is_old"), 1)).alias("after"))
        one = per_row.groupBy("path").agg(
            F.sum(F.least("before", "after")).alias("kept"), F.sum(F.greatest(F.col("before") - F.col("after"), F.lit(0))).alias("removed"),
            F.sum(F.greatest(F.col("after") - F.col("before"), F.lit(0))).alias("added")).withColumn("table_name", F.lit(table.name))
        counts = one if counts is None else counts.unionByName(one)
    names = F.explode(F.array(*[F.lit(t) for t in spec.table_names]))
    return both.select("path", names.alias("table_name")).join(counts, ["path", "table_name"], "left").select(
        id_from_path(F.col("path")).alias("experiment_id"), "table_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("kept", "removed", "added")])


def revision_row_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each revised archive file changes in the bronze tables, listed or not."""
    new = latest_revisions(spark.read.parquet(f"{folder}/file_revisions.parquet"))
    return row_changes(tables.read(spark, folder, tables.ENTRY_FILES), new, tables.spec(spark, folder))

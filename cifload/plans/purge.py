"""Removing entries that left the worklist, which loads never do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifload.plans.ingest import REGISTER
from cifload.sinks.store import Store
from cifload.spec import Spec


def purge_unlisted(store: Store, spec: Spec, worklist: DataFrame) -> DataFrame:
    """Delete all bronze and register rows of entries that are not on the worklist, whatever its letter
    case; an empty worklist removes everything. Rows of listed entries stay as they are.

    Returns experiment_id, table_name and rows_removed for each removed entry and bronze table. A purge
    that is cut short has removed nothing."""
    change = store.begin()
    held = [store.read(t).groupBy("experiment_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(t))
            for t in spec.table_names + [REGISTER]]
    counts = held[0]
    for one in held[1:]:
        counts = counts.unionByName(one)
    listed = worklist.select(F.upper("experiment_id").alias("experiment_id")).distinct()
    removed = counts.join(listed, "experiment_id", "left_anti").groupBy("experiment_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("table_name") == t, F.col("rows"))), F.lit(0)).alias(t) for t in spec.table_names])
    removed = change.keep("removed", removed)
    if not removed.isEmpty():
        change.replace([*spec.table_names, REGISTER], removed)
        change.commit()
    per_table = F.explode(F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(t).alias("rows_removed")) for t in spec.table_names]))
    return removed.select("experiment_id", per_table.alias("r")).select("experiment_id", "r.table_name", "r.rows_removed")

"""Global numbering without a single-partition window.

A window with no PARTITION BY moves every row into one task. Instead the rows are range
partitioned on the order, numbered inside each range, and each range is shifted by the total of
the ranges before it. Only one number per range ever reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def _ranges(df: DataFrame, order: list[Column], partitions: int) -> DataFrame:
    """Range-partition on `order` and pin each row's range id, cutting lineage so that it is stable."""
    from cifload.sinks.store import shared_folder
    shared_folder(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order).withColumn("_range", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def prefix_offsets(df: DataFrame, order: list[Column], sizes: dict[str, str],
                   partitions: int | None = None) -> DataFrame:
    """For each `size -> out` pair, add `out`: the sum of `size` over all rows strictly before each
    row in `order`. `order` must be a total order over the rows for the result to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranges(df, order, n)
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(s).over(within), F.lit(0)).alias(f"_local_{o}")
                                 for s, o in sizes.items()])
    totals = ranged.groupBy("_range").agg(*[F.sum(s).alias(f"_total_{o}") for s, o in sizes.items()])
    # One row per range: a bounded table, safe to number in a single task and to broadcast.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", *[F.coalesce(F.sum(f"_total_{o}").over(before), F.lit(0)).alias(f"_start_{o}")
                                       for o in sizes.values()])
    out = local.join(F.broadcast(starts), "_range")
    for o in sizes.values():
        out = out.withColumn(o, (F.col(f"_start_{o}") + F.col(f"_local_{o}")).cast("long"))
    return out.drop("_range", *[f"_local_{o}" for o in sizes.values()], *[f"_start_{o}" for o in sizes.values()])


def prefix_max(df: DataFrame, order: list[Column], value: str, out: str,
               partitions: int | None = None) -> DataFrame:
    """Add `out`: the largest non-null `value` among all rows strictly before each row in `order`
    (NULL for the first row). Distributed like `prefix_offsets`."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranges(df, order, n)
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(within))
    tops = ranged.groupBy("_range").agg(F.max(value).alias("_top"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = tops.select("_range", F.max("_top").over(before).alias("_start"))
    joined = local.join(F.broadcast(starts), "_range")
    best = F.when(F.col("_start").isNull(), F.col("_local")).when(F.col("_local").isNull(), F.col("_start")) \
        .otherwise(F.greatest("_start", "_local"))
    return joined.withColumn(out, best).drop("_range", "_local", "_start")


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in `order` over the whole DataFrame."""
    sized = df.withColumn("_one", F.lit(1))
    out = prefix_offsets(sized, order, {"_one": "offset"}, partitions)
    return out.withColumn(name, F.col("offset") + 1).drop("_one", "offset")

"""Intermediate tables in the cluster's shared folder, which survive the loss of executors, and their column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cifload.sinks.store import new_store_root


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back, cutting its lineage."""
    path = new_store_root(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, each with as many underscores behind it as make it differ from the table's own
    columns, whose names Spark compares without case."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found

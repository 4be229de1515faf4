"""Typed bronze rows from parsed files, and their row keys.

Every value goes through the same rules: `?` and `.` become NULL, then the column's type is
applied, with text that is not a valid literal of the type becoming NULL. Row keys (`seq_id`)
continue a table's high-water mark in entry, then file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifload.functions.ordering import prefix_offsets
from cifload.functions.values import typed
from cifload.operators.parse import table_rows
from cifload.spec import Spec


def typed_rows(parsed: DataFrame, spec: Spec, table_name: str) -> DataFrame:
    """experiment_id, row_idx, then the spec columns with their types."""
    table = spec.table(table_name)
    raw = table_rows(parsed, spec, table_name)
    return raw.select("experiment_id", raw["row_idx"].cast("int").alias("row_idx"),
                      *[typed(F.col(c.name), c.type_name).alias(c.name) for c in table.columns])


def entry_offsets(parsed: DataFrame, spec: Spec) -> DataFrame:
    """Per entry and table: how many rows of that table come before the entry in id order.

    Output: experiment_id, one `<table>__rows` and one `<table>__offset` column per table. The
    entries are numbered with range partitioning, never in a single task.
    """
    sizes = parsed.select("experiment_id", *[
        F.col("table_counts")[t]["max_values"].cast("long").alias(f"{t}__rows") for t in spec.table_names])
    return prefix_offsets(sizes, [F.col("experiment_id")], {f"{t}__rows": f"{t}__offset" for t in spec.table_names})


def keyed_rows(parsed: DataFrame, offsets: DataFrame, spec: Spec, table_name: str, high_water_mark: int = 0) -> DataFrame:
    """Bronze rows with seq_id = mark + entry offset + row_idx + 1, in the table's column order.

    The offsets are joined to the parsed files (one row per entry) before rows are generated, so
    no key of the join is hot however many rows an entry has.
    """
    table = spec.table(table_name)
    off = offsets.select("experiment_id", F.col(f"{table_name}__offset").alias("_offset"))
    raw = table_rows(parsed.join(off, "experiment_id"), spec, table_name, keep=("_offset",))
    seq_id = F.lit(high_water_mark).cast("long") + F.col("_offset") + F.col("row_idx") + 1
    return raw.select(seq_id.alias("seq_id"), "experiment_id",
                      *[typed(F.col(c.name), c.type_name).alias(c.name) for c in table.columns],
                      raw["row_idx"].cast("int").alias("row_idx"))

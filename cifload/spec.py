"""The tag-to-column spec: which mmCIF tag feeds which typed column of which bronze table.

The spec is configuration, not data: a few dozen rows that do not grow with the archive. It is
read once on the driver to declare table schemas; all data work stays on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spec type names (compared ignoring case and surrounding blanks) and their Spark types.
TYPE_NAMES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
    "BIGINT": T.LongType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
}

# Every bronze table starts with these two columns.
KEY_FIELDS = (
    T.StructField("seq_id", T.LongType(), True),
    T.StructField("experiment_id", T.StringType(), True),
)


class SpecError(ValueError):
    """The spec is inconsistent: bad tag, unknown type or a column named twice."""


def column_name(tag: str) -> str:
    """`_cat.item` -> `item`; further dots become `_` (`_a.b.c` -> `b_c`)."""
    if "." not in tag:
        raise SpecError(f"tag {tag!r} has no dot")
    return tag.split(".", 1)[1].replace(".", "_")


def spark_type(type_name: str) -> T.DataType:
    """The type behind a spec's type name: one of TYPE_NAMES or any other SQL type that text converts to."""
    key = type_name.strip().upper()
    if key in TYPE_NAMES:
        return TYPE_NAMES[key]
    try:
        found = T.DataType.fromDDL(key)
    except PySparkException:
        found = None
    if not isinstance(found, (T.NumericType, T.StringType, T.TimestampNTZType, T.BinaryType)):
        raise SpecError(f"unknown type name {type_name!r}")
    return found


@dataclass(frozen=True)
class Column:
    tag: str
    name: str
    type_name: str  # upper-case, without surrounding blanks
    ordinal: int

    @property
    def data_type(self) -> T.DataType:
        return spark_type(self.type_name)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    large: bool = False  # its loops are split over several tasks

    @property
    def tags(self) -> list[str]:
        return [c.tag for c in self.columns]

    def schema(self) -> T.StructType:
        """Full bronze schema: seq_id, experiment_id, then spec columns in ordinal order."""
        return T.StructType(list(KEY_FIELDS) + [T.StructField(c.name, c.data_type, True) for c in self.columns])


@dataclass(frozen=True)
class Spec:
    tables: tuple[TableSpec, ...]

    @property
    def table_names(self) -> list[str]:
        return [t.name for t in self.tables]

    @property
    def tags(self) -> list[str]:
        return [c.tag for t in self.tables for c in t.columns]

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)

    @staticmethod
    def from_rows(rows, large: tuple[str, ...] = ()) -> "Spec":
        """Build from (tag, table_name, type_name, ordinal) records; `large` names tables with very large loops."""
        by_table: dict[str, list[Column]] = {}
        for r in rows:
            tag, table, type_name, ordinal = r[0], r[1], r[2], int(r[3])
            spark_type(type_name)
            by_table.setdefault(table, []).append(
                Column(tag, column_name(tag), type_name.strip().upper(), ordinal))
        tables = []
        for name in sorted(by_table):
            cols = sorted(by_table[name], key=lambda c: (c.ordinal, c.tag))
            names = [c.name for c in cols]
            if len(set(names)) != len(names):
                raise SpecError(f"table {name}: two tags give the same column")
            tables.append(TableSpec(name, tuple(cols), name in large))
        return Spec(tuple(tables))

    @staticmethod
    def from_frame(tag_spec: DataFrame) -> "Spec":
        """Read a tag_spec DataFrame (tag, table_name, type_name, ordinal); it is small by design."""
        rows = tag_spec.select("tag", "table_name", "type_name", "ordinal").collect()
        return Spec.from_rows(rows)


def spec_columns_frame(spark: SparkSession, tag_spec: DataFrame) -> DataFrame:
    """One row per spec tag: table_name, column_name, data_type (Spark simple name), ordinal."""
    spec = Spec.from_frame(tag_spec)
    rows = [(t.name, c.name, c.data_type.simpleString(), c.ordinal) for t in spec.tables for c in t.columns]
    schema = "table_name string, column_name string, data_type string, ordinal int"
    return spark.createDataFrame(rows, schema)

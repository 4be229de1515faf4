"""Reading the compressed archive: `<root>/<chars 2-3 of lower id>/<lower id>.cif.gz`.

Only the listed entries' files are touched. The list stays a DataFrame: it is spread over tasks
by path, and each task looks up and reads its own files through the Arrow file-system layer
(local, HDFS, S3 and GCS roots alike), so neither the list nor the files pass through the driver.
A task holds one file at a time. The task functions import what they use themselves, so
executors only need pandas and pyarrow, not this package.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifload.functions.ids import relative_shard_path
from cifload.sinks.store import arrow_uri

SCAN_SCHEMA = "experiment_id string, path string, compressed_bytes bigint, found boolean"
TEXT_SCHEMA = "content string, n_bytes bigint, problem string"


class ArchiveError(RuntimeError):
    def __init__(self, problems: list[tuple[str, str]]):
        self.problems = problems
        super().__init__(f"{len(problems)} archive entries are unusable: "
                         + ", ".join(f"{i} ({p})" for i, p in problems))


def _listed(entries: DataFrame) -> DataFrame:
    rel = entries.select("experiment_id", relative_shard_path(F.col("experiment_id")).alias("path"))
    n = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rel.repartition(n, "path")


def scan(entries: DataFrame, root: str) -> DataFrame:
    """Per entry: its path relative to the root, the compressed size and whether the file exists."""
    root = arrow_uri(root)

    def stat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd
        from pyarrow import fs
        filesystem, base = fs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        for b in batches:
            infos = filesystem.get_file_info([f"{base}/{p}" for p in b["path"]])
            found = [i.type == fs.FileType.File for i in infos]
            yield pd.DataFrame({"experiment_id": b["experiment_id"], "path": b["path"],
                                "compressed_bytes": [i.size if f else None for i, f in zip(infos, found)],
                                "found": found})
    return _listed(entries).mapInPandas(stat, SCAN_SCHEMA)


def read(entries: DataFrame, root: str) -> DataFrame:
    """Per entry: the decompressed UTF-8 text, its byte length, and a problem if it cannot be read."""
    return texts(_listed(entries), root, "experiment_id")


def texts(files: DataFrame, root: str, key: str) -> DataFrame:
    """The text of each file, given by its `path` relative to the root: `key`, a text column of the files, content,
    n_bytes and problem."""
    root = arrow_uri(root)

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import gzip
        import pandas as pd
        from pyarrow import fs
        filesystem, base = fs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        for b in batches:
            for name, rel in zip(b[key], b["path"]):
                text, size, problem = None, None, None
                try:
                    with filesystem.open_input_stream(f"{base}/{rel}", compression=None) as f:
                        raw = gzip.decompress(f.read())
                    text, size = raw.decode("utf-8"), len(raw)
                except FileNotFoundError:
                    problem = "missing_file"
                except (OSError, EOFError, gzip.BadGzipFile):
                    problem = "unreadable_file"
                except UnicodeDecodeError:
                    problem = "not_utf8"
                yield pd.DataFrame({key: [name], "content": [text], "n_bytes": [size],
                                    "problem": [problem]})
    return files.mapInPandas(load, f"`{key}` string, {TEXT_SCHEMA}")


def require_all(rows: DataFrame, ok_column: str, problem: Column | None = None) -> None:
    """Fail naming every entry whose row is not ok (one aggregate job, names sorted)."""
    label = problem if problem is not None else F.lit("missing_file")
    bad = rows.where(~F.col(ok_column)).select("experiment_id", label.alias("p"))
    problems = [(r[0], r[1]) for r in bad.orderBy("experiment_id").collect()]
    if problems:
        raise ArchiveError(problems)



def scan_listed(entries: DataFrame, root: str) -> DataFrame:
    """Find every listed entry's file; fail naming all entries without one, before anything is read.

    Output: experiment_id, path (relative to the root), compressed_bytes.
    """
    found = scan(entries.select("experiment_id"), root).cache()
    require_all(found, "found")
    return found.select("experiment_id", "path", "compressed_bytes")


def land(entries: DataFrame, root: str, landing: str) -> DataFrame:
    """Decompress the listed entries' files into a Parquet landing table (experiment_id, content,
    n_bytes) and return it as read back; fails naming every missing or undecodable file."""
    spark = entries.sparkSession
    read(entries.select("experiment_id"), root).write.mode("overwrite").parquet(landing)
    landed = spark.read.parquet(landing)
    require_all(landed.withColumn("ok", F.col("problem").isNull()), "ok", F.col("problem"))
    return landed.select("experiment_id", "content", "n_bytes")

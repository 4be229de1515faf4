"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB comparison helper.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("entry_files", "worklist", "id_list", "load_register", "tag_spec", "load_timings")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    os.environ["PYTHONPATH"] = repo + os.pathsep + os.environ.get("PYTHONPATH", "")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def duck(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _key(row):
    """The row without its floats: rows are matched within equal keys, floats with a tolerance."""
    return tuple(None if isinstance(x, float) else x for x in row)


def _close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float)
               else x == y for x, y in zip(a, b))


def same_rows(df, sql: str, folder: str) -> None:
    """Assert that a DataFrame and a DuckDB query give the same multiset of rows and columns."""
    names, rows = duck(sql, folder)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names]
    got = spark_rows(df)
    want = [tuple(_norm(x) for x in r) for r in rows]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    pool: dict = {}
    for r in want:
        pool.setdefault(_key(r), []).append(r)
    for r in got:
        candidates = pool.get(_key(r), [])
        match = next((i for i, c in enumerate(candidates) if _close(r, c)), None)
        assert match is not None, f"row only in Spark: {r}; SQL rows with the same key: {candidates[:3]}"
        candidates.pop(match)

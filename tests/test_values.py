"""Typed casts: strict shapes, blanks allowed, invalid text to NULL; sentinels to NULL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cifload.functions.values import typed

CASES = [
    ("7", "INT", 7), (" 7 ", "INT", 7), ("abc", "INT", None), ("", "INT", None), ("3000000000", "INT", None),
    ("1.9", "INT", None), ("1e3", "INT", None), ("1.5", "INT", None), ("-2147483648", "INT", -2147483648),
    ("1e3", "DOUBLE", 1000.0), ("12.3(4)", "DOUBLE", None), ("1234.5(6)", "DOUBLE", None), ("100d", "DOUBLE", None),
    ("NaN", "DOUBLE", None), (".5", "DOUBLE", 0.5), ("573.43", "DOUBLE", 573.43),
    ("1994-01-31", "TIMESTAMP", dt.datetime(1994, 1, 31)), ("1994", "TIMESTAMP", dt.datetime(1994, 1, 1)),
    ("1994-07", "TIMESTAMP", dt.datetime(1994, 7, 1)), ("1994-13-01", "TIMESTAMP", None),
    ("1995-02-31", "TIMESTAMP", None), ("1995-03-31 12:34:56", "TIMESTAMP", dt.datetime(1995, 3, 31, 12, 34, 56)),
    ("31/03/1995", "TIMESTAMP", None), ("?", "INT", None), (".", "DOUBLE", None), ("?", "STRING", None),
    (" x ", "STRING", " x "),
]


@pytest.mark.parametrize("text,type_name,want", CASES)
def test_typed(spark, text, type_name, want):
    got = spark.createDataFrame([(text,)], "v string").select(typed(F.col("v"), type_name).alias("x")).first()["x"]
    assert got == want

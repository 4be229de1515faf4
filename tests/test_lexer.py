"""Tokens and values of text with and without delimiters."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from cifload.functions import lexer

#: Text and its values, made up for the test.
CASES = [
    ("  A 1 \n2.5\t? \n", ["A", "1", "2.5", "?"]),
    ("\n#\n", []),
    ("a#b # it 'is\nc\n#\n", ["a#b", "c"]),
    ("'x y' \"O5'\" 'it's' '", ["x y", "O5'", "it's", "'"]),
    ("a\n;one #\n two\n; ;b", ["a", "one #\n two", ";b"]),
    ("", []),
]


@pytest.mark.parametrize("text, values", CASES)
def test_values(spark, text, values):
    column = F.col("text")
    row = spark.createDataFrame([(text,)], "text string").select(lexer.values(column), lexer.token_count(column)).first()
    assert row[0] == values and row[1] == len(values)


def test_plain_text_is_split_at_white_space(spark):
    """Also if it ends with a comment or holds names with quotes, as coordinates do."""
    texts = [("ATOM 1 \"O5'\" A\n#\n", False), ("A 'x y'", True), ("A\n;b\n;", True)]
    found = spark.createDataFrame(texts, "text string, spaced boolean").where(F.col("text").rlike(lexer.SPACED) != F.col("spaced"))
    assert found.count() == 0


#: Loops and what follows them, made up for the test.
LOOPS = [
    ("loop_\n_a.b\n_a.c\nLEU 1.5\nDA loop \n", "#\n_a.d 5"),
    ("loop_ _a.b\n x  data loopy O5' a;b c#d e_f", "loop_\n_a.c\n1 2"),
    ("loop_ _a.b\n 1 2 3\n;text\n loop_ _a.x 5\n; 'data_x y' 4", "DATA_next\n_a.c 1"),
    ("loop_\n_a.b\n1 2 # 3 _a.x\n4 dat a", "_a.c 'x y'"),
]


@pytest.mark.parametrize("loop, rest", LOOPS)
def test_a_loop_ends_before_the_next_tag_loop_or_block(spark, loop, rest):
    found = spark.createDataFrame([(f"{loop}\n{rest}",)], "text string").select(lexer.statements(F.col("text"))).first()[0]
    first = loop + "\n#" if rest.startswith("#") else loop
    assert found[0] == first.rstrip() and found[1].startswith(rest.removeprefix("#\n").split()[0])

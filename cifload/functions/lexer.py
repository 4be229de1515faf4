"""mmCIF lexical grammar as Java regular expressions, applied with Spark's built-in regex functions.

The rules follow the published CIF syntax: white space separates tokens; `#` opens a comment only at
the start of a token; a quote closes only before white space or the end of text, so inner quotes
stay; a line starting with `;` opens a text field that runs to the next line starting with `;`;
`loop_` takes n tags and then deals values out to them in turn. All patterns expect LF line ends.
Quantifiers that can run over a whole loop are possessive so that a loop of millions of values is
matched without backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT = r"#[^\n]*"
# A text field, a single-quoted or a double-quoted value.
DELIMITED = r"^;(?s:.*?)\n;|'[^\n]*?'(?=\s|\z)|" + r'"[^\n]*?"(?=\s|\z)'
# A value: delimited, or bare text that is not a tag, comment, block header or the word `loop_`.
# Most values start with a character that none of the others can start with, so that is tried first.
VALUE = r"(?:[^\s_#'\";lLdD]\S*+|" + DELIMITED + r"|(?![_#]|(?i:loop_(?!\S)|data_))\S+)"
# A run of whole values without any character that other tokens start with or that `loop_` and `data_` end in. Most of
# a large loop is such text, which is passed at once instead of value by value.
PLAIN = r"\s[^_#'\";]+(?<=\S)(?!\S)"
# Any token of a statement.
TOKEN = r"(?m)[^\s#'\";]\S*+|" + DELIMITED + "|" + COMMENT + r"|\S+"
# A statement: a comment, a whole loop, a tag with its value, or a lone token (block header, stray).
STATEMENT = (
    r"(?m)" + COMMENT
    + r"|(?i:loop_)(?:\s+(?:_\S+|" + COMMENT + r"))++(?:" + PLAIN + r"|\s++(?:" + VALUE + "|" + COMMENT + r"))*+"
    + r"|_\S++(?:\s+" + COMMENT + r")*+\s+" + VALUE
    + r"|\S+"
)
# The tag header of a loop statement, comments included.
LOOP_HEADER = r"^(?i:loop_)((?:\s+(?:_\S+|" + COMMENT + r"))++)"
# Keeps every token except comments (group 1); used to drop comments before counting tokens.
NON_COMMENT = r"(?m)(" + DELIMITED + r"|[^\s#]\S*)|" + COMMENT

# Finds a token that may hold white space: a text field, or a quote that does not close before white space.
# Text without any is split at white space once its comments are cut out, which is much faster.
SPACED = r"(?<!\S)(?:;|'(?!\S*'(?!\S))|" + r'"(?!\S*"(?!\S)))'


def normalise_line_ends(text: Column) -> Column:
    """CRLF, then any remaining lone CR, become LF."""
    return F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))


def statements(text: Column) -> Column:
    """array<string> of the statements of an LF-normalised document, in file order."""
    return F.regexp_extract_all(text, F.lit(STATEMENT), 0)


def is_loop(stmt: Column) -> Column:
    return F.lower(F.substring(stmt, 1, 5)).eqNullSafe("loop_") & stmt.rlike(r"^(?i:loop_)\s")


def is_pair(stmt: Column) -> Column:
    return stmt.rlike(r"^_\S+\s")


def is_block_header(stmt: Column) -> Column:
    return F.lower(F.substring(stmt, 1, 5)) == F.lit("data_")


def statement_tags(stmt: Column) -> Column:
    """array<string> of the tags a statement declares: a loop's header tags, or a pair's tag."""
    header_tokens = F.regexp_extract_all(F.regexp_extract(stmt, LOOP_HEADER, 1), F.lit(r"(?m)#[^\n]*|\S+"), 0)
    loop_tags = F.filter(header_tokens, lambda t: t.startswith("_"))
    return (F.when(is_loop(stmt), loop_tags)
            .when(is_pair(stmt), F.array(F.regexp_extract(stmt, r"^(_\S+)", 1)))
            .otherwise(F.array().cast("array<string>")))


def _split(stmt: Column) -> Column:
    """array<string> of the runs between white space, without comments."""
    text = F.btrim(F.regexp_replace(stmt, r"(?<!\S)" + COMMENT, ""), F.lit(" \t\n\x0b\f\r"))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"\s+"))


def tokens(stmt: Column) -> Column:
    """array<string> of a statement's tokens without comments, delimiters still on."""
    found = F.filter(F.regexp_extract_all(stmt, F.lit(TOKEN), 0), lambda t: ~t.startswith("#"))
    return F.when(stmt.rlike(SPACED), found).otherwise(_split(stmt))


def token_count(stmt: Column) -> Column:
    """Number of non-comment tokens."""
    bare = F.regexp_replace(stmt, NON_COMMENT, "$1")
    return F.when(stmt.rlike(SPACED), F.regexp_count(bare, F.lit(TOKEN))).otherwise(F.size(_split(stmt)))


def strip_delimiters(token: Column) -> Column:
    """Token text -> value: drop a text field's `;` lines or a value's enclosing quotes."""
    return F.regexp_replace(token, r"(?s)\A(?:;(.*)\n;|'(.*)'|" + r'"(.*)")\z', "$1$2$3")


def values(text: Column) -> Column:
    """array<string> of a text's tokens without comments and delimiters, which are looked for only if the text has some."""
    found = tokens(text)
    return F.when(text.rlike(r"(?<!\S)[;'\"]"), F.transform(found, strip_delimiters)).otherwise(found)

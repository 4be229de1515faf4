"""Value rules: the content hash, the `?`/`.` sentinels and the typed casts of bronze columns.

Casts are strict about shape and lenient about surrounding blanks: a value that is not a valid
literal of its column type becomes NULL instead of failing the load, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cifload.functions.lexer import normalise_line_ends

# mmCIF sentinels: `?` means unknown, `.` means not applicable; both load as NULL.
SENTINELS = ("?", ".")

INT_SHAPE = r"^\s*[+-]?[0-9]+\s*$"
DOUBLE_SHAPE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# yyyy, yyyy-MM, yyyy-MM-dd or yyyy-MM-dd HH:mm:ss.
TIMESTAMP_SHAPE = r"^\s*([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?)?)?\s*$"


# yyyy, yyyy-MM or yyyy-MM-dd, months and days of one digit too; a time may follow the day.
DATE_SHAPE = r"(?s)^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\s*$"
TRUE_WORDS, FALSE_WORDS = ("t", "true", "y", "yes", "1"), ("f", "false", "n", "no", "0")


def content_hash(content: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text with line ends as LF: the version stamp of a file."""
    return F.md5(normalise_line_ends(content))


def null_sentinels(value: Column) -> Column:
    return F.when(~value.isin(*SENTINELS), value)


def _strip(value: Column) -> Column:
    return F.btrim(value, F.lit(" \t\n\x0b\f\r"))


def cast_int(value: Column) -> Column:
    return F.when(value.rlike(INT_SHAPE), _strip(value).try_cast("int"))


def cast_bigint(value: Column) -> Column:
    return F.when(value.rlike(INT_SHAPE), _strip(value).try_cast("bigint"))


def cast_boolean(value: Column) -> Column:
    word = F.lower(_strip(value))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def cast_date(value: Column) -> Column:
    return F.when(value.rlike(DATE_SHAPE), _strip(value).try_cast("date"))


def cast_double(value: Column) -> Column:
    return F.when(value.rlike(DOUBLE_SHAPE), _strip(value).try_cast("double"))


def cast_timestamp(value: Column) -> Column:
    """A real UTC date or date-time in one of the four accepted shapes; missing parts start the period."""
    def part(i: int, default: int) -> Column:
        return F.coalesce(F.regexp_extract(value, TIMESTAMP_SHAPE, i).try_cast("int"), F.lit(default))
    ts = F.try_make_timestamp(part(1, 1), part(2, 1), part(3, 1), part(4, 0), part(5, 0),
                              part(6, 0).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(value.rlike(TIMESTAMP_SHAPE), ts)


CASTS = {"INT": cast_int, "DOUBLE": cast_double, "TIMESTAMP": cast_timestamp, "BIGINT": cast_bigint,
         "BOOLEAN": cast_boolean, "DATE": cast_date}


def _cast(value: Column, type_name: str) -> Column:
    return CASTS[type_name](value) if type_name in CASTS else _strip(value).try_cast(type_name)


def typed(value: Column, type_name: str) -> Column:
    """Sentinels to NULL, then the column's cast; STRING keeps the text exactly."""
    clean = null_sentinels(value)
    if type_name == "STRING":
        return clean
    return _cast(clean, type_name)


def is_valid(value: Column, type_name: str) -> Column:
    """True if a non-sentinel value casts to its type (used to report silent NULLs)."""
    if type_name == "STRING":
        return F.lit(True)
    return _cast(value, type_name).isNotNull()

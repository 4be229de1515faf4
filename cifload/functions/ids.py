"""Entry ids and archive paths.

An entry id is written upper case in tables and lower case in the sharded archive layout:
`<root>/<2nd and 3rd character of the lower-case id>/<lower-case id>.cif.gz`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ARCHIVE_ROOT = "/archive/mmCIF"
ARCHIVE_SUFFIX = ".cif.gz"

# Trailing white space in the Unicode sense (spaces, tabs, CR, no-break and other separators).
TRAILING_SPACE = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$"


def normalise_id(raw: Column) -> Column:
    """Upper-cased id; NULL for NULL or empty ids. Blanks are kept: they are part of the id."""
    up = F.upper(raw)
    return F.when(raw.isNotNull() & (F.length(raw) > 0), up)


def shard_path(experiment_id: Column, root: str | Column = DEFAULT_ARCHIVE_ROOT) -> Column:
    """Archive path of an entry: root/<chars 2-3 of lower id>/<lower id>.cif.gz."""
    low = F.lower(experiment_id)
    root_col = F.lit(root) if isinstance(root, str) else root
    return F.concat(root_col, F.lit("/"), F.substring(low, 2, 2), F.lit("/"), low, F.lit(ARCHIVE_SUFFIX))


def relative_shard_path(experiment_id: Column) -> Column:
    """Path relative to the archive root: <chars 2-3 of lower id>/<lower id>.cif.gz."""
    low = F.lower(experiment_id)
    return F.concat(F.substring(low, 2, 2), F.lit("/"), low, F.lit(ARCHIVE_SUFFIX))


def id_from_path(path: Column) -> Column:
    """File name without `.cif.gz`, upper-cased: the id an archive file stands for."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.upper(F.regexp_replace(name, r"\.cif\.gz$", ""))


def rtrim_space(raw: Column) -> Column:
    """Remove trailing white space of any kind; leading blanks stay."""
    return F.regexp_replace(raw, TRAILING_SPACE, "")

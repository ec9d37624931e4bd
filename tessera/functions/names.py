"""Feature-store column names: the cleaning rule and collision checks."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from names and level values: space - % / < > ( ) = , :
NAME_DELETED_CHARS = " -%/<>()=,:"
NAME_MAX_LENGTH = 64   # names this long or longer are cut ...
NAME_CUT_LENGTH = 60   # ... to their first 60 characters

_DELETED_RE = re.compile("[" + re.escape(NAME_DELETED_CHARS) + "]")
_DELETED_SQL_CLASS = r"[ \-%/<>()=,:]"


def cut_long(name: str) -> str:
    return name[:NAME_CUT_LENGTH] if len(name) >= NAME_MAX_LENGTH else name


def clean_column_name(name: str, key: str = "case_id") -> str:
    """Store name of a raw column: the key stays, others lose ``_`` and the deleted characters."""
    if name == key:
        return name
    return cut_long(_DELETED_RE.sub("", name.replace("_", "")))


def indicator_name(column: str, level: str) -> str:
    """Lower-cased store name of the one-hot indicator for ``column == level``."""
    return cut_long(column.replace("_", "") + "_" + _DELETED_RE.sub("", level)).lower()


def indicator_name_col(column: Column, level: Column) -> Column:
    """Spark expression of :func:`indicator_name` over a vocabulary table."""
    raw = F.concat(F.regexp_replace(column, "_", ""), F.lit("_"),
                   F.regexp_replace(level, _DELETED_SQL_CLASS, ""))
    return F.lower(F.when(F.char_length(raw) >= NAME_MAX_LENGTH,
                          F.substring(raw, 1, NAME_CUT_LENGTH)).otherwise(raw))


def find_collisions(names: list[str]) -> list[str]:
    """Names that occur more than once after lower-casing."""
    seen: dict[str, int] = {}
    for n in names:
        seen[n.lower()] = seen.get(n.lower(), 0) + 1
    return sorted(n for n, c in seen.items() if c > 1)

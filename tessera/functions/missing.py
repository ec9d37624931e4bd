"""Missing-value rules of the CSV exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts a CSV reader treats as missing by default (pandas' default NA values).
CSV_NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Sentinel the clinical export uses for a measurement nobody took.
NOT_COLLECTED = "Not Collected"


def is_missing(col: Column) -> Column:
    """True when the text is NULL or exactly one of the CSV null tokens."""
    return col.isNull() | col.isin(CSV_NULL_TOKENS)


def text_or_null(col: Column) -> Column:
    """The text, or NULL when it is missing."""
    return F.when(~is_missing(col), col)


def nan_to_null(col: Column) -> Column:
    """Doubles with NaN turned into NULL (Spark orders NaN above every number)."""
    return F.when(~F.isnan(col), col)

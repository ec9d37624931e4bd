"""Join helpers that keep broadcasts behind a measured size, and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import shared_dir

# Bytes a side may hold and still be broadcast; beyond it the choice is Spark's.
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint in the shared folder and continue from it.

    Used for small, much-reused intermediate tables (the header-derived study
    choice): later plans read the checkpoint instead of repeating, or
    nesting, the plan that produced it, and a lost executor does not force
    recomputation from the raw tables.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _bytes(field: T.StructField) -> F.Column:
    """About how many bytes a value takes: its text or elements, plus a word for itself."""
    c, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(c)
    elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StringType):
        size = F.octet_length(F.array_join(c, "")) + 16 * F.size(c)
    elif isinstance(kind, T.ArrayType):
        size = 8 * F.size(c)
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(0)) + 8


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                       cut_lineage: bool = True) -> DataFrame:
    """Hint a broadcast only after measuring the side's bytes; otherwise leave the choice to Spark.

    The side is materialised before it is measured, so the join reuses the
    measured rows instead of recomputing the plan that produced them; pass
    ``cut_lineage=False`` for a side that is already a cheap projection of a
    materialised table.
    """
    if cut_lineage:
        df = materialize(df)
    width = sum((_bytes(f) for f in df.schema.fields), F.lit(0)).cast("long")
    held = df.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(df) if held <= max_bytes else df

"""Versioned records: the latest record per key, as a partial aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORE_ORDER = ["eventtime", "write_time", "api_invocation_time", "is_deleted"]
STORE_METADATA = ["write_time", "api_invocation_time", "is_deleted"]


def latest_records(df: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order`` (then by all other columns).

    Expressed as ``max(struct(order..., rest...))`` grouped by key, so Spark
    combines map-side and a key holding a third of the rows never lands whole
    in one task, unlike a ``row_number`` window.  With the store order the
    deletion marker wins a full tie because ``true > false``.
    """
    order = STORE_ORDER if order is None else order
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_latest")
    return (df.groupBy(key).agg(F.max(packed).alias("_latest"))
            .select(key, *[F.col(f"_latest.{c}").alias(c) for c in order + rest])
            .select(*df.columns))


def live_records(df: DataFrame, key: str) -> DataFrame:
    """Latest record per key from a store history, dropping keys whose latest row is a deletion."""
    return latest_records(df, key).where(~F.col("is_deleted"))


def latest_status(df: DataFrame, key: str) -> DataFrame:
    """``(key, latest_is_deleted)`` without carrying the feature columns through the shuffle."""
    packed = F.struct(*[F.col(c) for c in STORE_ORDER])
    return (df.groupBy(key).agg(F.max(packed).alias("_l"))
            .select(key, F.col("_l.is_deleted").alias("latest_is_deleted")))

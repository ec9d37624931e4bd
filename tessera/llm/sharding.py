"""Shards that each hold the same mixture of sources, by proportional interleaving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.ranges import ranges_for, uniform_key, with_running_total
from tessera.llm.tables import read_table, written


def interleaved_shards(docs: DataFrame, shards: int = 16, seed: int = 1, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Deal all rows to ``shards`` shards whose row counts differ by one at most.

    Rows are shuffled by a seeded key and ranked within their source.  Sorted by that rank as a
    fraction of the source's rows, every stretch of rows holds the sources in their overall shares,
    so the sorted rows are cut into equal stretches.  Each source starts at a seeded offset, which spreads
    sources of few rows over all shards.  Takes ``doc_id, text, source``; returns one row
    per input row with the columns in ``carry`` as struct ``row``, ``size`` (UTF-8 bytes of the text
    plus 1), ``text_crc32``, ``shard`` and ``slot``, the gapless position in the shard.  A NULL text
    counts as an empty one; NULL is a source of its own; equal rows take neighbouring places.
    """
    text = F.coalesce("text", F.lit(""))
    slim = written(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).cast("long").alias("text_crc32"),
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("group"),
        F.lit("").alias("all"), F.lit(1).alias("one"), uniform_key(seed, "doc_id", "text").alias("key")), "slim")
    total = slim.count()
    ranges = ranges_for(total)
    ties = ["size", "text_crc32"]
    ranked = with_running_total(slim, "group", "key", "one", ranges, ties, "rank")
    counts = slim.groupBy("group").agg(F.count("*").alias("rows"))
    spread = ranked.join(counts, "group").withColumn("part", (F.col("rank") + uniform_key(seed, "group")) / F.col("rows"))
    placed = with_running_total(spread, "all", "part", "one", ranges, ["group", "key", "rank"], "place")
    return placed.withColumn("shard", F.expr(f"place * {shards} div {max(total, 1)}").cast("int")).select(
        "row", "size", "text_crc32", "shard",
        F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}").cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every row of the ``documents`` table in one of 16 shards; shard sizes are level in rows."""
    placed = interleaved_shards(read_table(spark, folder, "documents"), 16)
    return placed.select("row.doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

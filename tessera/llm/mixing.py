"""Mix sources to target weights: each source gives exactly its share of the words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.ranges import ranges_for, uniform_key, with_running_total
from tessera.llm.tables import read_table, written

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Share all words among the sources by weight, none above ``max_epochs`` times its own.

    ``sizes`` has one row per source: ``source, source_size``.  Weights are dealt to the sources in
    code-point order, NULL last, and repeat.  What a full source can't take goes to the others by
    weight.  With sources ordered by how soon they fill up, the final words per weight are the
    highest level that any of them sees when the earlier ones are full.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    at = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (at % len(weights) + 1).cast("int"))
    full = sizes.withColumn("weight", weight).withColumn("most", F.lit(float(max_epochs)) * F.col("source_size"))
    soon = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = soon.rowsBetween(Window.unboundedPreceding, -1)
    after = soon.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everyone.partitionBy())
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return full.withColumn("level", level).withColumn("level", F.max("level").over(everyone.partitionBy())) \
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = MAX_EPOCHS,
                seed: int = 1, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Decide how many words of each document a mixture takes.

    Every row gets a random key from its id and text.  Rows are sorted by key within their source;
    a source repeats whole epochs while its target holds them, and the last epoch stops at the exact
    word where the target is met.  Takes ``doc_id, text, source``; returns one row per input row with
    the columns in ``carry`` as struct ``row``, and ``size`` (words), ``source_size``, ``target`` and
    ``taken``.  NULL texts have no words; NULL is a source of its own.  Equal rows share a key and
    are taken one after the other.  An empty table gives an empty result.
    """
    sized = written(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        uniform_key(seed, "doc_id", "text").alias("key"),
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("group")), "sized")
    rows = sized.count()
    sources = sized.groupBy("group", "source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sources, weights, max_epochs), "targets").select(
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("group"),
        "source_size", "target")
    placed = with_running_total(sized, "group", "key", "size", ranges_for(rows), ["size"], "before") \
        .join(targets, "group")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select("row", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = MAX_EPOCHS,
                    seed: int = 1) -> DataFrame:
    """The mixture itself: ``docs`` with repeats, and the document at a source's limit cut short.

    Documents whose words aren't taken are left out; so are documents without words.
    """
    plan = mix_sources(docs, weights, max_epochs, seed, docs.columns).where("taken > 0")
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    each = plan.withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    text = F.col("row.text")
    tail = F.element_at(F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+", left + 1), -1)
    cut = F.when(left >= F.col("size"), text).otherwise(F.expr("left(row.text, length(row.text) - length(_tail))"))
    each = each.withColumn("_tail", F.when(left < F.col("size"), tail))
    return each.select(*[(cut if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of all sources takes from each document of the ``documents`` table."""
    return mix_sources(read_table(spark, folder, "documents")).select("row.doc_id", "size", "source_size", "target", "taken")

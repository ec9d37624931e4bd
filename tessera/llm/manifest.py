"""A Merkle manifest of a table: one root for all rows, and for each row the proof that it belongs to it.

Every row is a leaf.  The leaves of one tree (a language, say) are hashed in runs of eight, level by
level, to the tree's subroot; the subroots are the leaves of the last tree, which ends in the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tables import written

#: Nodes that are hashed into one parent.
RUN = 8
#: Levels that a block of nodes holds; each block spans RUN ** LEVELS neighbours.
LEVELS = 3

_HEX = 64
_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and itself; NULL is ``-``."""
    def part(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to when it is hashed with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's place ``at`` in its tree and the tree's ``size``, from counts of sorted ranges."""
    ranged = written(nodes.repartitionByRange("tree", *order).withColumn("_range", F.spark_partition_id()), "ranged")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("tree", "_range").agg(F.count("*").alias("_rows")).select(
        "tree", "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"), F.sum("_rows").over(tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order)) - 1
    return ranged.join(starts, ["tree", "_range"]).withColumn("at", F.col("_start") + within)


def _steps(size: Column) -> Column:
    """The levels that a block rises: until its tree has one node left, ``LEVELS`` at most."""
    taken = sum((F.when(size > RUN ** k, 1).otherwise(0) for k in range(LEVELS)), F.lit(0))
    return F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), taken)


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (_HEX * RUN)).cast("int"))
    digests = F.transform(runs, lambda r: F.sha2(F.substring(level, r * _HEX * RUN + 1, F.lit(_HEX * RUN)), 256))
    return F.array_join(digests, "").cast("binary")


def _siblings(levels: Column, place: Column, step: Column) -> Column:
    """The run that holds a leaf's ancestor on one level, left and right of it."""
    level, node = F.element_at(levels, step + 1), F.floor(place / F.pow(F.lit(RUN), step)).cast("int")
    before = node % RUN
    return F.struct(F.substring(level, (node - before) * _HEX + 1, before * _HEX).cast("string").alias("left"),
                    F.substring(level, (node + 1) * _HEX + 1, (RUN - 1 - before) * _HEX).cast("string").alias("right"))


def _proven(nodes: DataFrame, last: bool = False) -> DataFrame:
    """Paths from nodes (``tree, at, size, node, item``) to the root: ``item, node, path, subroot, root``.

    Neighbouring nodes form a block, which keeps each of its levels as one string of hex digests.
    The blocks' top nodes are the nodes of the next call; once every tree has one node left, these
    subroots form the last tree.
    """
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        if last:
            return nodes.select("item", "node", F.array().cast(_PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
        subroots = nodes.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node", F.struct("tree").alias("item"))
        tops = _proven(_numbered(subroots, ["name"]), last=True).select("item.tree", "path", "root")
        return nodes.join(tops, "tree").select("item", "node", "path", F.col("node").alias("subroot"), "root")
    grouped = nodes.groupBy("tree", "size", F.floor(F.col("at") / RUN ** LEVELS).alias("block")) \
        .agg(F.array_sort(F.collect_list(F.struct("at", "node", "item"))).alias("members"))
    first = F.array(F.array_join("members.node", "").cast("binary"))
    blocks = written(grouped.withColumn("levels", F.aggregate(
        _steps(F.col("size")), first, lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))), "blocks")
    above = _proven(blocks.select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("size") / RUN ** LEVELS).alias("size"),
        F.element_at("levels", -1).cast("string").alias("node"), F.struct("tree", "block").alias("item")), last) \
        .select("item.tree", "item.block", F.col("path").alias("above"), "subroot", "root")
    rows = F.transform("members", lambda member, place: F.struct(
        member["item"].alias("item"), member["node"].alias("node"),
        F.transform(_steps(F.col("size")), lambda step: _siblings(F.col("levels"), place, step)).alias("within")))
    return blocks.join(above, ["tree", "block"]).select(F.inline(rows), "above", "subroot", "root") \
        .select("item", "node", F.concat("within", "above").alias("path"), "subroot", "root")


def dataset_manifest(docs: DataFrame, columns: Sequence[str] = _FIELDS, tree: str = "lang", order: str = "doc_id",
                     carry: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    """Each row's leaf digest over ``columns`` and its path to the root of the whole table.

    The rows of one ``tree`` value (NULL is one, and comes first) stand by ascending ``order``, NULL
    first, then by digest.  Returns one row per input row: the columns in ``carry``, ``leaf``, its tree's
    ``subroot``, the ``root``, and ``path``: for each level the siblings left and right as joined hex
    digests.  The root depends on the rows alone, not on how they are stored.  Equal rows are leaves of
    their own.  An empty table gives no rows.
    """
    leaves = written(docs.select(
        F.when(F.col(tree).isNull(), "").otherwise(F.concat(F.lit("="), F.col(tree).cast("string"))).alias("tree"),
        F.col(order).alias("key"), row_digest(columns).alias("node"), F.struct(*carry).alias("item")), "leaves")
    return _proven(_numbered(leaves, ["key", "node"])).select("item.*", F.col("node").alias("leaf"), "subroot", "root", "path")


def verified_documents(docs: DataFrame, received: str) -> DataFrame:
    """Check documents, as they arrived, against the manifest of the published ones.

    ``docs`` holds the published columns and, in column ``received``, the text that arrived.  Returns
    ``doc_id``, the published ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` (all siblings on
    the path), the ``folded_root`` that the received text leads to, and ``verified``: whether that is the
    published root.  NULL and empty texts differ; see ``dataset_manifest`` for ties and repeated rows.
    """
    arrived = row_digest([received if c == "text" else c for c in _FIELDS]).alias("arrived")
    proofs = dataset_manifest(docs, carry=["doc_id", arrived])
    folded = folded_root(F.col("arrived"), F.col("path"))
    return proofs.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))

"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least id of its neighbourhood.

    Edges come and go as (high, low).  Minima are combined before the shuffle, so a node with very
    many edges costs one row per task.
    """
    if larger:
        pairs = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    else:
        pairs = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = pairs.groupBy("node").agg(F.min("other").alias("least")) \
        .select("node", F.least("node", "least").alias("least"))
    linked = pairs.join(least, "node")
    if larger:
        out = linked.where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        out = linked.select(F.col("other").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return out.where("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node on an edge; component is the least id reachable.

    ``edges`` has two columns of comparable ids, in any order; loops and NULLs are ignored.  Each
    round is written to the shared folder; rounds end when the edges stop changing.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    current = written(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                      .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    mark = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        current = written(_stars(_stars(current, larger=True), larger=False), "edges")
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        current.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()

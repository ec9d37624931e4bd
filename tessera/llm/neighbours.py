"""Nearest vectors by shifted Hilbert curves: windows of neighbouring keys, merged and reranked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tables import read_table, written
from tessera.session import ship_package

#: Orderings of all vectors, each with its own projection and shift.
ORDERINGS = 12
#: Share of all vectors that a query sees on either side in one ordering.  A share, not a number,
#: because recall on vectors without structure depends on it alone; structured ones need far less.
WINDOW_SHARE = 0.04
#: Vectors of one ordering that are compared in one go; windows smaller than this are widened to it.
BLOCK_ROWS = 2048
#: Bits on each axis: as fine as 32-bit floats, so that close but unequal vectors get their own keys.
AXES, BITS = 8, 28
#: Vectors, about, that the grid is laid out by.
GRID_ROWS = 4096


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points (a row each) with ``bits`` bits per axis, as sortable bytes.

    From the top bit down, each axis in turn swaps or flips the lower bits of the first one, which
    turns the sub-cube as the curve runs through it; the bits are then Gray-decoded and interleaved.
    """
    x, axes = points.astype(np.int64).T.copy(), points.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(axes):
            up = (x[axis] >> level) & 1 == 1
            swap = np.where(up, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(up, low, swap)
            x[axis] ^= swap
    key = np.zeros((len(points), bits * axes), dtype=np.uint8)
    parity = np.zeros(len(points), dtype=np.int64)
    for place in range(bits * axes):
        parity ^= (x[place % axes] >> (bits - 1 - place // axes)) & 1
        key[:, place] = parity
    return np.packbits(key, axis=1)


def usable(vector: Column) -> Column:
    """Neither NULL, empty nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _planes(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The axes of all orderings side by side, and a shift for each."""
    draws, axes = np.random.default_rng(seed), min(AXES, size)
    planes = [(np.linalg.qr(draws.normal(size=(size, axes)))[0], draws.random(axes)) for _ in range(ORDERINGS)]
    return np.concatenate([p for p, _ in planes], axis=1), np.concatenate([s for _, s in planes])


def _projected(size: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, _ = _planes(size, seed)
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(list(_matrix(batch.column(0)) @ planes), pa.list_(pa.float64()))], names=["places"])
    return run


def grid(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Middle and unit of each axis from some vectors' places on all axes.

    Quantiles, because a single huge vector would stretch a variance until all others share a cell.
    The axes of one ordering have one unit, so that distances count alike on them.
    """
    low, middle, high = np.quantile(places, [0.02, 0.5, 0.98], axis=0)
    spread = ((high - low) / 4.1).reshape(ORDERINGS, -1)  # 4.1 standard deviations, if normal
    unit = np.sqrt((spread ** 2).mean(axis=1))
    return middle, np.repeat(np.where(unit > 0, unit, 1.0), spread.shape[1])


def cells(places: np.ndarray, middle: np.ndarray, unit: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Grid cells: even ones for most vectors, ever wider ones outside, so that far vectors stay apart too."""
    at = 2 * ((places - middle) / unit + 3 + shift) / 7 - 1
    beyond = np.maximum(np.abs(at) - 7 / 8, 0)
    at = np.where(beyond > 0, np.sign(at) * (1 - 1 / 64 / (beyond + 1 / 8)), at)
    return np.clip((at + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def _curve(size: int, middle: np.ndarray, unit: np.ndarray, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, shift = _planes(size, seed)
        for batch in batches:
            if not len(batch):
                continue
            places = cells(_matrix(batch.column(1)) @ planes, middle, unit, shift)
            for number, own in enumerate(np.split(places, ORDERINGS, axis=1)):
                keys = hilbert_key(own, BITS)
                keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), number, np.int32)), keys.cast(pa.binary()), batch.column(0)],
                    names=["ordering", "key", "id"])
    return run


def _rerank(nearest: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy(zero_copy_only=False)
        vectors, ids = _matrix(table["vector"]), table["id"].to_numpy()
        held, held_ids, out = vectors[~asks], ids[~asks], []
        for q in np.flatnonzero(asks):
            if len(held):
                apart = np.sqrt(((held - vectors[q]) ** 2).sum(axis=1))
                edge = np.partition(apart, min(nearest, len(apart)) - 1)[min(nearest, len(apart)) - 1]
                near = np.flatnonzero(apart <= edge)
                near = near[np.lexsort((held_ids[near], apart[near]))][:nearest]
                out.append((np.full(len(near), ids[q]), held_ids[near], apart[near]))
        a, b, d = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query": a.astype(np.int64), "id": b.astype(np.int64), "score": d})
    return run


def nearest_vectors(vectors: DataFrame, asks: Column, nearest: int = 10, share: float = WINDOW_SHARE, seed: int = 1) -> DataFrame:
    """The ``nearest`` closest other vectors found for every row of ``vec_id, embedding`` that ``asks``.

    Returns ``query_id, rank, vec_id, score``: Euclidean distances, ties to the smaller vec_id.  Vectors
    that aren't ``usable``, lack a vec_id or have another length than most take no part.  Repeated rows
    count once.  Equal vectors are searched once and all named, so a crowd of copies costs one search.
    Up to about ``BLOCK_ROWS`` vectors the search is exact.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")) \
        .where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = common["size"]
    same = ["_a", "_b"]
    rows = rows.where(F.size("vector") == size).select("vec_id", "vector", F.xxhash64("vector").alias("_a"), F.hash("vector").alias("_b"))
    order = Window.partitionBy(*same).orderBy("vec_id")
    members = written(rows.dropDuplicates(["vec_id", *same]).withColumn("place", F.row_number().over(order))
                      .where(F.col("place") <= nearest + 1), "members")
    questions = rows.where(asks).select(F.col("vec_id").alias("query_id"), *same).distinct()
    firsts = members.where("place = 1").select(F.col("vec_id").alias("id"), "vector", *same)

    total = firsts.count()
    some = firsts.where(F.pmod(F.xxhash64("id"), F.lit(total // GRID_ROWS + 1)) == 0) if total > GRID_ROWS else firsts
    places = [r["places"] for r in some.select("vector").mapInArrow(_projected(size, seed), "places array<double>").collect()]
    keys = firsts.select("id", "vector").mapInArrow(_curve(size, *grid(np.array(places)), seed), "ordering int, key binary, id long")
    # The range partitions are numbered through: a row's place is its partition's start plus its own place there.
    ranged = written(keys.repartitionByRange("ordering", "key", "id").sortWithinPartitions("ordering", "key", "id")
                     .withColumn("at", F.monotonically_increasing_id()), "curves") \
        .withColumn("part", F.shiftright("at", 33)).withColumn("at", F.col("at").bitwiseAND((1 << 33) - 1))
    starts = ranged.groupBy("part").agg(F.count("*").alias("rows")).select("part", F.coalesce(F.sum("rows").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    placed = ranged.join(F.broadcast(starts), "part").select(
        "ordering", "id", (F.col("start") + F.col("at") - F.col("ordering") * F.lit(total)).alias("place"))

    side = max(int(share * total), BLOCK_ROWS // 2)
    asking = firsts.join(questions.select(*same).distinct(), same, "left_semi").select("id")
    block = lambda place: F.floor(place / BLOCK_ROWS).cast("int")
    held = placed.select("ordering", block(F.col("place")).alias("block"), "id", F.lit(False).alias("asks"))
    wanted = placed.join(asking, "id", "left_semi").select("ordering", F.explode(F.sequence(
        block(F.greatest(F.col("place") - side, F.lit(0))), block(F.least(F.col("place") + side, F.lit(total - 1))))).alias("block"),
        "id", F.lit(True).alias("asks"))
    found = held.union(wanted).join(firsts.select("id", "vector"), "id").groupBy("ordering", "block") \
        .applyInArrow(_rerank(nearest + 1), "query long, id long, score double").distinct()
    best = lambda group, *by: F.row_number().over(Window.partitionBy(group).orderBy(*by))
    found = found.withColumn("rank", best("query", "score", "id")).where(F.col("rank") <= nearest + 1)

    # Every vector stands for its equals: name them, then leave out the asking row itself.
    named = found.join(firsts.select("id", *same), "id").join(members.select(*same, "vec_id"), same) \
        .select("query", "vec_id", "score").withColumn("rank", best("query", "score", "vec_id")).where(F.col("rank") <= nearest + 1)
    answers = questions.join(firsts.select(F.col("id").alias("query"), *same), same).join(named.drop("rank"), "query") \
        .where("vec_id <> query_id")
    return answers.withColumn("rank", best("query_id", "score", "vec_id")).where(F.col("rank") <= nearest) \
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors for each hundredth row of the ``embeddings`` table, searched among all."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)

"""Near-duplicate documents: b-bit MinHash signatures joined within a Hamming distance.

A signature has ``CHUNKS`` chunks of ``CHUNK_SYMBOLS`` 8-bit minima.  Two signatures that differ in
fewer than ``2 * CHUNKS`` symbols have a chunk with at most one difference (pigeonhole), so they meet
under a key made of that chunk without one of its symbols.  Meeting signatures are compared whole,
and every link is confirmed on the full shingle sets.

Large groups of copies are never paired all with all.  Equal shingle sets count as one text.  Each
text is first compared with one leader of its keys, the same one for most of a group.  In further
turns keys have other leaders, and a text is compared with the closest of every other group it meets.
Only texts that are then still apart from others under a shared key
are compared with the rest of that key, in blocks: signatures first, then the full sets of the texts
that have a close one.  Blocks return links, never candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytescan import mix, shingle_hashes, text_slices, word_bounds, word_hashes
from tessera.llm.components import connected_components
from tessera.llm.tables import read_table, written
from tessera.session import ship_package

CHUNKS = 8
CHUNK_SYMBOLS = 5
MAX_DISTANCE = 2 * CHUNKS - 1
#: Turns with new leaders; what they leave apart is then compared in full, so any number is exact.
LEADER_TURNS = 2
#: Texts of one key whose signatures are compared in one go.
BLOCK_ROWS = 2048
#: Shingles of one key's texts that are compared in one go.
BLOCK_SHINGLES = 300_000

_N = CHUNKS * CHUNK_SYMBOLS
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, _N, dtype=np.uint64) | np.uint64(1)


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_bounds(data, offsets)
        hashes = word_hashes(data, starts, ends)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(shingle_hashes(hashes[a:b], size))


def signature(shingles: np.ndarray) -> bytes:
    least = np.full(_N, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at:at + 4096, None] * _FACTORS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(56)).astype(np.uint8).tobytes()


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature (a row of symbols) a key per chunk and left-out symbol."""
    keys = []
    for chunk in range(CHUNKS):
        part = signatures[:, chunk * CHUNK_SYMBOLS:(chunk + 1) * CHUNK_SYMBOLS].astype(np.uint64)
        for out in range(CHUNK_SYMBOLS):
            key = np.full(len(part), len(keys) + 1, dtype=np.uint64)
            for k in range(CHUNK_SYMBOLS):
                if k != out:
                    key = (key << np.uint64(8)) | part[:, k]
            keys.append(key)
    return mix(np.stack(keys, axis=1)).view(np.int64)


def _node(shingles: np.ndarray) -> int:
    """One number for a whole shingle set: equal sets are the same node."""
    return int(mix(mix(shingles ^ _FACTORS[0]).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), _node(s), signature(s)) if len(s) else (0, None, None)
                    for s in _sets(batch.column(1), size)]
            counts, nodes, signatures = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(signatures, pa.binary())], names=["doc_id", "text_hash", "n_shingles", "node", "signature"])
    return run


def _named(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pa.array([_node(s) for s in _sets(batch.column(1), size)], pa.int64())
            yield pa.RecordBatch.from_arrays([nodes, batch.column(1)], names=["node", "text"])
    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 20_000):
            part = batch.slice(at, 20_000)
            if len(part):
                sigs = np.frombuffer(b"".join(part.column(1).to_pylist()), dtype=np.uint8).reshape(-1, _N)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunk_keys(sigs).ravel()), pa.array(np.repeat(part.column(0).to_numpy(), _N))],
                    names=["key", "node"])


def _shingled(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch.column(1), size))
            for at in range(0, len(sets), 256):
                part = sets[at:at + 256]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in part], pa.int64()),
                     pa.array([s.view(np.int64) for s in part], pa.list_(pa.int64()))], names=["node", "shingles"])
    return run


def in_blocks(rows: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Deal each key's texts into groups so that every asking text meets every other one once.

    A group holds asking texts and others of about ``limit`` weight each, however many a key has.
    """
    asking, held = (F.greatest(F.ceil(F.sum(F.when(side, weight)) / limit), F.lit(1)) for side in (F.col("asks"), ~F.col("asks")))
    dealt = rows.join(rows.groupBy("key").agg(asking.alias("_asking"), held.alias("_held")), "key")
    own = F.pmod(F.xxhash64("node"), F.when(F.col("asks"), F.col("_asking")).otherwise(F.col("_held")))
    across = F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("_held")).otherwise(F.col("_asking")) - 1))
    dealt = dealt.select("*", own.alias("_own"), across.alias("_across"))
    return dealt.select(*rows.columns, F.when(F.col("asks"), F.struct("_own", "_across")).otherwise(
        F.struct(F.col("_across").alias("_own"), F.col("_own").alias("_across"))).alias("block"))


def _close_texts(key: tuple, table: pa.Table) -> pa.Table:
    """The texts of a block with a close signature in another component.

    Two texts that share several keys count under the first of them only.
    """
    sigs = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint8).reshape(-1, _N)
    comps, asks = table["component"].to_numpy(), table["asks"].to_numpy()
    others, keys = np.flatnonzero(~asks), chunk_keys(sigs)
    close = np.zeros(len(sigs), dtype=bool)
    for q in np.flatnonzero(asks):
        near = others[comps[others] != comps[q]]
        near = near[(sigs[near] != sigs[q]).sum(axis=1) <= MAX_DISTANCE]
        near = near[keys[q, np.argmax(keys[near] == keys[q], axis=1)] == key[0].as_py()]
        close[near] = True
        close[q] = len(near) > 0
    return table.select(["key", "node", "component", "asks"]).filter(pa.array(close))


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """A link from each asking text to every other component of the block that has a similar text."""
        ids, comps, asks = (table[c].to_numpy() for c in ("node", "component", "asks"))
        shingles = table["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        names, codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
        left, right = [], []
        for q in np.flatnonzero(asks):
            mine = np.zeros(len(names), dtype=bool)
            mine[codes[ends[q] - sizes[q]:ends[q]]] = True
            seen = np.concatenate([[0], np.cumsum(mine[codes])])
            both = seen[ends] - seen[ends - sizes]
            similar = np.flatnonzero(~asks & (comps != comps[q]) & (100 * both >= percent * (sizes + sizes[q] - both)))
            similar = similar[np.unique(comps[similar], return_index=True)[1]]
            left += [ids[q]] * len(similar)
            right += ids[similar].tolist()
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})
    return run


def _similar(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for s, t in zip(_sets(batch.column(2), size), _sets(batch.column(3), size)):
                both = len(np.intersect1d(s, t, assume_unique=True))
                keep.append(100 * both >= percent * (len(s) + len(t) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``/100 or more.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one row per input row:
    ``doc_id, n_shingles, component_id, kept``.  ``component_id`` is the least doc_id reachable over
    links, ``kept`` is true on that document.  Texts without words (NULL and empty ones too) have 0
    shingles and stand alone.  Repeated rows are judged alike.  A row without doc_id follows its
    equals but never links others: ``kept`` is false, and ``component_id`` NULL if it has no equals.
    """
    return _grouped(docs, shingle_words, percent).select("doc_id", "n_shingles", "component_id") \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component, component_id`` of each row; groups differ in ``component``
    even if they share a least doc_id, and texts without words have none."""
    spark = docs.sparkSession
    ship_package(spark)
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(whole.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _sketch(shingle_words), "doc_id long, text_hash long, n_shingles long, node long, signature binary"), "sketches")
    texts = written(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "distinct-texts")
    sig = texts.select("node", "signature")

    # Keys that several texts share.
    entries = sig.mapInArrow(_keys, "key long, node long")
    several = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    shared = written(entries.join(several, "key"), "shared-keys")
    apart = sum((F.substring("signature", i + 1, 1) != F.substring("other", i + 1, 1)).cast("int") for i in range(_N))
    pair = [F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")]

    def led(members: DataFrame, turn: int) -> DataFrame:
        """Texts near a key's leader of this turn, and in another component."""
        leaders = members.groupBy("key").agg(F.min(F.struct(
            F.xxhash64(F.lit(turn), "node"), F.col("node").alias("leader"), F.col("component").alias("theirs"))).alias("lead"))
        return members.join(leaders, "key").select("node", "component", "lead.leader", "lead.theirs") \
            .where("component <> theirs").distinct().join(sig, "node").join(sig.toDF("leader", "other"), "leader") \
            .select("node", "leader", "theirs", apart.alias("apart")).where(F.col("apart") <= MAX_DISTANCE)

    _text_nodes = _named(shingle_words)

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose full sets are similar; only texts that occur in a pair are moved."""
        nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        needed = written(whole.join(texts.join(nodes, "node", "left_semi").select("doc_id"), "doc_id", "left_semi")
                         .select("doc_id", "text").mapInArrow(_text_nodes, "node long, text string")
                         .groupBy("node").agg(F.min("text").alias("text")), f"{name}-texts")
        both = pairs.join(needed.toDF("a", "s"), "a").join(needed.toDF("b", "t"), "b")
        return written(both.select("a", "b", "s", "t").mapInArrow(
            _similar(shingle_words, percent), "a long, b long"), name)

    likely = F.struct(F.when(F.col("apart") <= MAX_DISTANCE // 2, 0).otherwise(F.col("apart")), F.xxhash64("leader"), "leader")
    member, links, asked = shared.withColumn("component", F.col("node")), None, None
    for turn in range(LEADER_TURNS):
        near = led(member, turn)
        best = near.groupBy("node").agg(F.min(likely).alias("best")) if turn == 0 else \
            near.groupBy("node", "theirs").agg(F.min(F.struct("apart", "leader")).alias("best"))
        pairs = best.select("node", "best.leader").select(pair).distinct()
        pairs = written(pairs if asked is None else pairs.join(asked, ["a", "b"], "left_anti"), "pairs")
        found = confirmed(pairs, "links")
        asked = pairs if asked is None else asked.union(pairs)
        links = found if links is None else links.union(found)
        parts = connected_components(links)
        member = written(shared.join(parts, "node", "left").select(
            "key", "node", F.coalesce("component", "node").alias("component")), "grouped-keys")

    # Texts still apart under a shared key are compared with all of that key, block by block.
    split = member.groupBy("key", "component").agg(F.count("*").alias("n")) \
        .groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts")) \
        .where("parts > 1").select("key", F.col("top.component").alias("largest"))
    mixed = member.join(split, "key").withColumn("asks", F.explode(F.when(
        F.col("component") == F.col("largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    close = written(in_blocks(mixed.select("key", "node", "component", "asks"), F.lit(1), BLOCK_ROWS).join(sig, "node")
                    .groupBy("key", "block").applyInArrow(_close_texts, "key long, node long, component long, asks boolean")
                    .distinct(), "close-texts")
    sets = written(whole.join(texts.join(close, "node", "left_semi").select("doc_id"), "doc_id", "left_semi")
                   .mapInArrow(_shingled(shingle_words), "node long, shingles array<long>")
                   .dropDuplicates(["node"]), "shingle-sets")
    sized = close.join(sets.select("node", F.size("shingles").alias("size")), "node")
    more = written(in_blocks(sized, F.col("size"), BLOCK_SHINGLES).join(sets, "node")
                   .groupBy("key", "block").applyInArrow(_links(percent), "a long, b long").distinct(), "last-links")

    final = connected_components(links.union(more))
    named = texts.select("node", "doc_id").join(final, "node", "left") \
        .select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("node", "component", "component_id")
    return sketches.join(named, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", "component", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the least doc_id.

    Rows that share a doc_id but belong to different groups all stay; repeated rows count once.  Rows
    without doc_id can't be told apart and all stay.
    """
    groups = _grouped(docs, shingle_words, percent)
    kept = written(groups.where("doc_id = component_id").groupBy("component", "doc_id").agg(F.min("text_hash").alias("_hash"))
                   .select("doc_id", "_hash"), "kept")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    named = docs.select(row, "doc_id", F.xxhash64("text").alias("_hash")).join(kept, ["doc_id", "_hash"], "left_semi") \
        .dropDuplicates(["doc_id", "_hash"]).select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
    return named.union(docs.where(F.col("doc_id").isNull()))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table on two-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2)

"""Ranked search for words: each query text's best documents out of all, with exact scores.

Documents are indexed as Bloom signatures, stored bit by bit: one bitmap over a block's documents for
each bit position.  The bitmaps of a term's bits, combined, never miss a document that holds the term, so
their weighted sums bound every document's score from above.  Only documents whose bound reaches the
best scores found so far are read again and scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.joins import broadcast_if_small
from tessera.llm.bytescan import mix, text_slices, word_bounds, word_hashes
from tessera.llm.tables import read_table, written
from tessera.session import ship_package

#: Share of a document's length in its score, in percent.
LENGTH_SHARE = 75
#: Documents, and query texts, that are compared at once.
BLOCK_ROWS = 2048
BLOCK_ITEMS = 256

_BREAKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_HASHES = 4
_KEY_BITS = 12
#: A document with more terms than fit gets a fuller signature, which only loosens its bound.
_MOST_BITS = 1 << 22
_SCALE = 1_000_000_000
_INDEX = "keys array<long>, doc_ids array<long>, lengths array<long>, most array<long>, slices binary, terms array<long>, holders array<long>"
_ITEM = "item_id long, item_key long"


def _term_counts(data: np.ndarray, offsets: np.ndarray):
    """Each text's different terms: text, term hash (ascending within the text) and count; and all texts' lengths."""
    starts, ends, first = word_bounds(data, offsets, _BREAKS)
    hashes, lengths = word_hashes(data, starts, ends).view(np.int64), np.diff(first)
    text = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((hashes, text))
    hashes = hashes[order]
    opens = np.ones(len(hashes), dtype=bool)
    opens[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(opens)
    return text[at], hashes[at], np.diff(np.append(at, len(hashes))), lengths


def _bit_places(terms: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The signature bits of terms that occur at least 2 ** level times, one row for each hash."""
    one = mix(terms.view(np.uint64) + np.uint64(level))
    step = mix(one) | np.uint64(1)
    return np.stack([(one + np.uint64(k) * step) & np.uint64(bits - 1) for k in range(_HASHES)]).astype(np.int64)


def _index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents of like size: signatures by bit position, and how many documents hold each term."""
    for batch in batches:
        keys, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for row, data, offsets in text_slices(batch.column(2)):
            text, terms, counts, lengths = _term_counts(data, offsets)
            if not len(terms):
                continue
            most = np.zeros(len(lengths), dtype=np.int64)
            np.maximum.at(most, text, counts)
            entries = np.bincount(text, weights=1 + np.floor(np.log2(counts)), minlength=len(lengths))
            sizes = np.minimum(2 ** np.ceil(np.log2(np.maximum(entries, 4) * _KEY_BITS)), _MOST_BITS).astype(np.int64)
            known = np.unique(terms, return_counts=True)
            for bits in np.unique(sizes[lengths > 0]):
                alike = np.flatnonzero((sizes == bits) & (lengths > 0))
                for docs in np.split(alike, range(BLOCK_ROWS, len(alike), BLOCK_ROWS)):
                    place = np.full(len(lengths), -1)
                    place[docs] = np.arange(len(docs))
                    width = (len(docs) + 7) // 8
                    slices = np.zeros(int(bits) * width, dtype=np.uint8)
                    for level in range(int(most[docs].max()).bit_length()):
                        held = (place[text] >= 0) & (counts >= 1 << level)
                        doc = place[text[held]]
                        for places in _bit_places(terms[held], level, int(bits)):
                            np.bitwise_or.at(slices, places * width + (doc >> 3), (128 >> (doc & 7)).astype(np.uint8))
                    columns = [keys[row + docs], ids[row + docs], lengths[docs], most[docs], slices.tobytes(), *known]
                    yield pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], names=[f.split()[0] for f in _INDEX.split(", ")])
                    known = known[0][:0], known[1][:0]


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(2)):
            text, terms, counts, _ = _term_counts(data, offsets)
            at = pa.array(text + row)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(terms), pa.array(counts)],
                                             names=["item_id", "item_key", "term", "repeats"])


def _damping(lengths: np.ndarray, docs: int, words: int) -> np.ndarray:
    return 8 * (100 - LENGTH_SHARE + LENGTH_SHARE * lengths * docs // words)


def _upper_bounds(row: dict, queries: dict, damping: np.ndarray) -> np.ndarray:
    """For each query and document of a block the highest score that the signatures allow."""
    slices = np.frombuffer(row["slices"], dtype=np.uint8).reshape(-1, (len(damping) + 7) // 8)
    terms, column = np.unique(np.concatenate(queries["terms"]), return_inverse=True)
    lengths, weight = [len(t) for t in queries["terms"]], np.concatenate(queries["weights"])
    exact = np.float32 if weight.sum() < 1 << 24 else np.float64
    weights = np.zeros((len(lengths), len(terms)), dtype=exact)
    weights[np.repeat(np.arange(len(lengths)), lengths), column] = weight
    most = np.array(row["most"])
    bounds, before = np.zeros((len(lengths), len(damping))), np.zeros(len(damping), dtype=np.int64)
    for level in range(int(most.max()).bit_length()):
        present = np.bitwise_and.reduce(slices[_bit_places(terms, level, len(slices))], axis=0)
        seen = present.any(axis=1)
        if not seen.any():
            break
        times = np.minimum(most, (2 << level) - 1)
        value = _SCALE * times // (1000 * times + damping)
        bounds += (weights[:, seen] @ np.unpackbits(present[seen], axis=1, count=len(damping)).astype(exact)) * (value - before)
        before = value
    return bounds


def _candidates(docs: int, words: int, seeds: int):
    """Pairs of query and document: the ``seeds`` highest bounds, or (0) all that may reach a query's best scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {n: (c[k].as_py() if n == "slices" else c[k].values) for n, c in zip(batch.schema.names, batch.columns)}
                fields = row["queries"].flatten()
                queries = dict(zip(("item_id", "item_key", "terms", "weights", "floor", "last"), fields))
                queries |= {n: [v.values.to_numpy() for v in queries[n]] for n in ("terms", "weights")}
                bounds = _upper_bounds(row, queries, _damping(row["lengths"].to_numpy(), docs, words))
                if seeds:
                    chosen = np.zeros(bounds.shape, dtype=bool)
                    np.put_along_axis(chosen, np.argsort(-bounds, axis=1, kind="stable")[:, :seeds], True, axis=1)
                    chosen &= bounds > 0
                else:
                    floor, last = (queries[n].to_numpy()[:, None] for n in ("floor", "last"))
                    ids = row["doc_ids"].to_numpy(zero_copy_only=False)
                    chosen = (bounds > floor) | ((bounds == floor) & (floor > 0) & ~(ids > last))
                query, doc = np.nonzero(chosen)
                yield pa.RecordBatch.from_arrays(
                    [queries["item_id"].take(pa.array(query)), queries["item_key"].take(pa.array(query)), row["keys"].take(pa.array(doc)),
                     pa.array(bounds[query, doc].astype(np.int64))], names=["item_id", "item_key", "key", "bound"])
    return run


def _exact_scores(docs: int, words: int):
    """Score each document against its queries, from its whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column(2)
            for row, data, offsets in text_slices(batch.column(1)):
                text, terms, counts, lengths = _term_counts(data, offsets)
                damping, edges = _damping(lengths, docs, words), np.searchsorted(text, np.arange(len(lengths) + 1))
                found = []
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    value = _SCALE * counts[a:b] // (1000 * counts[a:b] + damping[k])
                    for item in asked[row + k]:
                        wanted = item["terms"].values.to_numpy()
                        at = np.minimum(np.searchsorted(terms[a:b], wanted), b - a - 1)
                        score = (item["weights"].values.to_numpy() * value[at] * (terms[a:b][at] == wanted)).sum()
                        found.append((item["item_id"].as_py(), item["item_key"].as_py(), batch.column(0)[row + k].as_py(), int(score)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["item_id", "item_key", "doc_id", "score"])
    return run


def _best(scored: DataFrame, order: list[Column], top: int) -> DataFrame:
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("item_key").orderBy(*order))).where(F.col("rank") <= top)


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each query text, best first: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  A rare term weighs
    more than a common one, repeats count less and less, and long documents are damped.  All documents
    take part with their whole text; equal scores stand by ascending doc_id (NULL first), scores of 0 are left out.
    Takes ``doc_id, text`` and ``item_id, text``.  NULL texts have no terms; repeated documents are ranked
    each; repeated items are answered once; items with one id but other texts are answered each.
    """
    ship_package(docs.sparkSession)
    own = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = written(own.mapInArrow(_index_texts, _INDEX), "signatures")
    docs_held, words = index.select(F.sum(F.size("keys")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    docs_held, words = docs_held or 0, words or 1

    listed = items.select(F.col("item_id").cast("long").alias("item_id"), F.xxhash64("item_id", "text").alias("item_key"), "text").distinct() \
        .mapInArrow(_list_terms, _ITEM + ", term long, repeats long")
    terms = written(listed, "item-terms")
    holders = index.where(F.size("terms") > 0).select(F.explode(F.arrays_zip("terms", "holders")).alias("t")) \
        .join(broadcast_if_small(terms.select(F.col("term").alias("wanted")).distinct()), F.col("t.terms") == F.col("wanted")) \
        .groupBy(F.col("wanted").alias("term")).agg(F.sum("t.holders").alias("held"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * docs_held + 2) / (2 * F.col("held") + 1)))
    asked = written(terms.join(holders, "term").groupBy("item_id", "item_key").agg(
        F.collect_list(F.struct("term", (weight * F.col("repeats")).cast("long").alias("weight"))).alias("t"))
        .select("item_id", "item_key", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")), "weighted-items")
    blocks = 1 + asked.count() // BLOCK_ITEMS

    def pairs(queries: DataFrame, seeds: int) -> DataFrame:
        """Compare all documents with the queries, block by block."""
        grouped = queries.groupBy(F.pmod("item_key", F.lit(blocks)).alias("block")).agg(F.collect_list(
            F.struct("item_id", "item_key", "terms", "weights", "floor", "last")).alias("queries")).select("queries")
        return index.select("keys", "doc_ids", "lengths", "most", "slices").crossJoin(grouped) \
            .mapInArrow(_candidates(docs_held, words, seeds), _ITEM + ", key long, bound long")

    def scores(found: DataFrame) -> DataFrame:
        wanted = found.select("item_key", "key").distinct().join(asked, "item_key") \
            .groupBy("key", F.pmod("item_key", F.lit(blocks)).alias("block")) \
            .agg(F.collect_list(F.struct("item_id", "item_key", "terms", "weights")).alias("asked")).select("key", "asked")
        return own.join(broadcast_if_small(wanted), "key").select("doc_id", "text", "asked") \
            .mapInArrow(_exact_scores(docs_held, words), _ITEM + ", doc_id long, score long").where("score > 0")

    by_score = [F.desc("score"), F.asc("doc_id")]
    unknown = asked.withColumn("floor", F.lit(0).cast("long")).withColumn("last", F.lit(0).cast("long"))
    seeds = _best(pairs(unknown, 2 * top), [F.desc("bound"), F.asc("key")], 2 * top)
    reached = _best(scores(seeds), by_score, top).where(F.col("rank") == top) \
        .select("item_key", F.col("score").alias("floor"), F.coalesce("doc_id", F.lit(-1 << 63)).alias("last"))
    bounded = asked.join(reached, "item_key", "left").fillna(0, ["floor", "last"])
    return _best(scores(pairs(bounded, 0)), by_score, top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the ``documents`` table that match each text of ``benchmark`` best."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

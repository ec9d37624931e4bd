"""Remove passages that repeat across documents, keeping the earliest occurrence of each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tessera.llm.bytescan import mix, text_slices, word_bounds, word_hashes
from tessera.llm.tables import discard, read_table, written
from tessera.session import ship_package

#: Shorter repeats, such as a common phrase, stay.
MIN_WORDS = 40

_OWN = ["doc_id", "text_hash"]
_STEP = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                   T.StructField("words", T.IntegerType())]))


def text_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, hashes: np.ndarray):
    """The lines that hold a word, of texts given by their word bounds and hashes: first word, words and digest."""
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = breaks[starts[1:]] > breaks[ends[:-1]]
    opens[first[:-1][first[:-1] < len(starts)]] = True
    lines = np.flatnonzero(opens)
    words = np.diff(np.append(lines, len(starts)))
    place = np.arange(len(starts)) - np.repeat(lines, words)
    powers = np.cumprod(np.full(int(words.max()), _STEP, dtype=np.uint64))
    return lines, words, mix(np.add.reduceat(hashes * powers[place], lines)).view(np.int64)


def text_windows(hashes: np.ndarray, first: np.ndarray, length: int):
    """All runs of ``length`` words within one text: their first word, digest and anchor.

    The anchor is the least digest of the run's half-length parts.  Equal runs have equal anchors, and
    neighbouring runs mostly share theirs, so anchors tell cheaply where a text can repeat another.
    """
    count = len(hashes) - length + 1
    if count < 1:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _STEP, dtype=np.uint64)), dtype=np.uint64)])
    back = np.cumprod(np.full(len(hashes), _BACK, dtype=np.uint64))
    digests = lambda size: mix((sums[size:] - sums[:-size]) * back[:len(hashes) - size + 1] + np.uint64(size))
    parts = digests((length + 1) // 2)
    anchors = parts[:count].copy()
    for k in range(1, len(parts) - count + 1):
        np.minimum(anchors, parts[k:k + count], out=anchors)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[:count] == text[length - 1:])
    return at, digests(length)[at].view(np.int64), anchors[at].view(np.int64)


def _list_places(length: int):
    """Each text's lines, and its anchors, once for each place that they have in it; anchors have no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(2)):
                starts, ends, first = word_bounds(data, offsets)
                hashes = word_hashes(data, starts, ends)
                lines, words, digests = text_lines(data, starts, ends, first, hashes)
                at, _, anchors = text_windows(hashes, first, length)
                text = np.searchsorted(first, at, side="right") - 1
                opens = np.ones(len(at), dtype=bool)
                opens[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                begin = np.flatnonzero(opens)
                # No more windows than this hold one place, so a longer row of equal anchors has several.
                place = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
                keep = place % (length - (length + 1) // 2 + 1) == 0
                at = np.concatenate([lines, at[keep]])
                text = np.searchsorted(first, at, side="right") - 1
                rows = pa.array(text + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array((at - first[text]).astype(np.int32)),
                     pa.array(np.concatenate([words, np.zeros(int(keep.sum()), dtype=np.int64)]).astype(np.int32)),
                     pa.array(np.concatenate([digests, anchors[keep]]))], names=["doc_id", "text_hash", "at", "words", "digest"])
    return run


def _list_windows(length: int):
    """The windows whose anchor is in the fourth column, but for those inside the copied lines of the last column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated, copied = batch.column(3), batch.column(4)
            for row, data, offsets in text_slices(batch.column(2)):
                starts, ends, first = word_bounds(data, offsets)
                at, digests, anchors = text_windows(word_hashes(data, starts, ends), first, length)
                keep, edges = np.zeros(len(at), dtype=bool), np.searchsorted(at, first)
                for k in np.flatnonzero(np.diff(edges)):
                    part = slice(edges[k], edges[k + 1])
                    keep[part] = np.isin(anchors[part], repeated[row + k].values.to_numpy())
                    if copied[row + k].is_valid:
                        known = np.sort(copied[row + k].values.to_numpy())
                        place = at[part] - first[k]
                        near = np.searchsorted(known >> 32, place, side="right") - 1
                        keep[part] &= (near < 0) | (place + length > (known & 0xFFFFFFFF)[near])
                text = np.searchsorted(first, at[keep], side="right") - 1
                rows = pa.array(text + row)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows),
                                                  pa.array((at[keep] - first[text]).astype(np.int32)), pa.array(digests[keep])],
                                                 names=["doc_id", "text_hash", "at", "digest"])
    return run


def _cut(text_at: int, min_words: int):
    """Remove runs of marked words; the last column holds a text's marks: first word << 32 | word after the last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(text_at).to_pylist(), [[] for _ in range(len(batch))]
            marks = batch.column(batch.num_columns - 1)
            for row, data, offsets in text_slices(batch.column(text_at)):
                begin, _, first = word_bounds(data, offsets)
                points = None
                for k in range(len(offsets) - 1):
                    if not marks[row + k].is_valid:
                        continue
                    marked = marks[row + k].values.to_numpy()
                    edges = np.append(begin[first[k]:first[k + 1]], offsets[k + 1])
                    edges[0] = offsets[k]
                    depth = np.bincount(marked >> 32, minlength=len(edges)) - np.bincount(marked & 0xFFFFFFFF, minlength=len(edges))
                    turns = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
                    if points is None:  # code points before each byte
                        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    for start, end in zip(turns[::2], turns[1::2]):
                        if end - start >= min_words:
                            a, b = points[edges[start]], points[edges[end]]
                            removed[row + k].append({"start": int(a - points[offsets[k]]), "end": int(b - points[offsets[k]]), "words": int(end - start)})
            for i, spans in enumerate(removed):
                if spans:
                    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(texts[i])]
                    texts[i] = "".join(texts[i][a:b] for a, b in zip(edges[::2], edges[1::2]))
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(removed, pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "words")])))],
                names=[*batch.schema.names[:-1], "removed"])
    return run


def _first_places(passages: DataFrame, place: Column) -> DataFrame:
    """Where each passage that has several places stands first."""
    return passages.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .where("first <> last").select("digest", "first")


def _copied_lines(lines: DataFrame, place: Column, min_words: int) -> DataFrame:
    """Runs of lines that stand in the same order in one earlier place: ``mark`` is first word << 32 | word after the last."""
    later = lines.join(_first_places(lines, place), "digest").where(place != F.col("first")).distinct()
    before = Window.partitionBy(*_OWN).orderBy("at")
    source = F.struct("first.doc_id", "first.text_hash", F.col("first.at") - F.col("at"))
    follows = (F.lag(F.col("at") + F.col("words")).over(before) == F.col("at")) & (F.lag("source").over(before) == F.col("source"))
    runs = later.withColumn("source", source).withColumn("opens", F.when(follows, 0).otherwise(1)) \
        .withColumn("run", F.sum("opens").over(before))
    return runs.groupBy(*_OWN, "run").agg(F.min("at").cast("long").alias("begin"), F.max(F.col("at") + F.col("words")).alias("end")) \
        .where(F.col("end") - F.col("begin") >= min_words).select(*_OWN, (F.shiftleft("begin", 32) + F.col("end")).alias("mark"))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, spans: str = "removed") -> DataFrame:
    """Cut every run of at least ``min_words`` words that occurred earlier, in any document.

    Texts are compared over all documents with A-Z lower-cased and white space ignored.  Of equal runs
    the one with the least doc_id stays (NULL last; then by text hash and place).  Digests of whole lines
    find most copies.  Around them, runs that start or end inside a line are compared window by window, but
    only where texts share an anchor.  Shorter repeats, such as a common phrase or line, stay.

    Takes ``doc_id`` and ``text``; returns all columns with ``text`` cleaned, plus ``spans``: the cuts as
    0-based code-point offsets in the original text, with their words.  An input column of that name is
    replaced.  NULL texts stay NULL.  A later copy of a whole long document becomes empty; rows that
    repeat both doc_id and text are one document.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(spans)
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), F.xxhash64("text").alias("text_hash")]
    texts, place = docs.select(*key, "text"), F.struct(*_OWN, "at")
    places = written(texts.mapInArrow(_list_places(min_words), "doc_id long, text_hash long, at int, words int, digest long"), "places")
    copied = written(_copied_lines(places.where("words > 0"), place, min_words), "copied-lines")
    anchors = places.where("words = 0").select(*_OWN, "digest")
    several = anchors.groupBy("digest").count().where("count > 1").select("digest")
    repeated = written(anchors.join(several, "digest").groupBy(*_OWN).agg(F.collect_set("digest").alias("anchors"))
                       .join(copied.groupBy(*_OWN).agg(F.collect_list("mark").alias("copied")), _OWN, "left"), "repeated-anchors")
    discard(places)
    windows = written(texts.join(repeated, _OWN).select(*_OWN, "text", "anchors", "copied").mapInArrow(
        _list_windows(min_words), "doc_id long, text_hash long, at int, digest long"), "windows")
    discard(repeated)

    # A window that overlaps its own first occurrence is marked from that one's end on.
    begin = F.when((F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash")),
                   F.greatest("at", F.col("first.at") + min_words)).otherwise(F.col("at")).cast("long")
    later = windows.join(_first_places(windows, place), "digest").where(place != F.col("first")) \
        .select(*_OWN, begin.alias("begin"), (F.col("at") + min_words).alias("end")).where("begin < end") \
        .select(*_OWN, (F.shiftleft("begin", 32) + F.col("end")).alias("mark"))
    marks = written(later.union(copied).groupBy(*_OWN).agg(F.collect_set("mark").alias("_marks")), "marks")
    discard(windows)
    discard(copied)
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), key[0].alias("_id"), key[1].alias("_hash"))
    joined = keyed.join(marks.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_marks"), ["_id", "_hash"], "left")
    schema = T.StructType([*docs.schema.fields, T.StructField("removed", _SPANS)])
    out = joined.select(*[F.col(f"_row.`{c}`").alias(c) for c in docs.columns], "_marks").mapInArrow(
        _cut(docs.columns.index("text"), min_words), schema)
    return out.toDF(*docs.columns, spans)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the ``documents`` table without the passages that an earlier document holds."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", (F.size("removed") > 0).alias("changed"), "removed", "text")

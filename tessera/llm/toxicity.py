"""Toxicity classifier: boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.bytescan import LOWER, text_slices, word_bounds, word_hashes
from tessera.llm.labelled import fold, labelled_texts
from tessera.llm.tables import read_table, written
from tessera.session import ship_package

#: Labelled documents the model is fitted on, at most.
TRAINING_ROWS = 12_000
THRESHOLD = 0.3
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes".split()
NEAR_WORDS = 3

_PLAIN = LOWER.copy()
for _a, _b in zip(b"013457@$", b"oieastas"):  # digits and signs that stand for letters
    _PLAIN[_a] = _b
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_END = np.isin(np.arange(256), list(b".,;:!?\"')"))
_STEMS = (4, 5)


def _terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each word, read without disguise, and of its beginnings (a column each)."""
    last = np.maximum.accumulate(np.where(_END[data], -1, np.arange(len(data))))
    ends = np.maximum(last[ends - 1], starts) + 1  # closing marks don't belong to a word
    clear = _PLAIN[data]
    columns = [word_hashes(clear, starts, ends)]
    columns += [word_hashes(clear, starts, np.minimum(ends, starts + n)) ^ np.uint64(n) for n in _STEMS]
    return np.stack(columns, axis=1).view(np.int64)


_YOU = b" ".join(w.encode() for w in SECOND_PERSON)


def _second_person() -> np.ndarray:
    data = np.frombuffer(_YOU, dtype=np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    return np.sort(_terms(data, starts, ends)[:, 0])


def _holds(listed: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(listed):
        return np.zeros(values.shape, dtype=bool)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def text_features(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Dense features of each text; a text without words has zeros.

    Share and number of lexicon words and stems, lexicon words near a second-person word, second-person
    words, capitals, exclamation and question marks, other punctuation, disguised words, and length.
    """
    starts, ends, first = word_bounds(data, offsets)
    count = np.diff(first)
    total = lambda values: np.diff(np.concatenate([[0.0], np.cumsum(values)])[first])
    share = 100.0 / np.maximum(count, 1)
    size = np.maximum(np.diff(offsets), 1)
    per_char = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) * 100.0 / size
    terms = _terms(data, starts, ends) if len(starts) else np.zeros((0, 1 + len(_STEMS)), dtype=np.int64)
    bad = _holds(lexicon, terms)
    word, stem = bad[:, 0], bad[:, 1:].any(axis=1)
    you = _holds(_second_person(), terms[:, 0])
    reach = np.concatenate([[0], np.cumsum(you)])
    at = np.arange(len(you))
    near = reach[np.minimum(at + NEAR_WORDS + 1, len(you))] > reach[np.maximum(at - NEAR_WORDS, 0)]
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    inner = letters[ends] - letters[starts]
    disguised = (inner > 1) & (ends - starts - inner > 0) & _LETTER[data[ends - 1]] & _LETTER[data[starts]] if len(starts) else you
    kind = lambda chars: np.isin(np.arange(256), list(chars))
    return np.stack([total(word) * share, np.log1p(total(word)), total(stem) * share, np.log1p(total(stem)),
                     total((word | stem) & near) * share, total(you) * share, per_char(kind(range(65, 91))), per_char(kind(b"!?")),
                     per_char(kind(b".,;:-")), total(disguised) * share, np.log1p(count)], axis=1)


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for row, data, offsets in text_slices(batch.column(0)):
            starts, ends, first = word_bounds(data, offsets)
            if len(starts):
                terms = _terms(data, starts, ends)
                for k in range(len(first) - 1):
                    own = np.unique(terms[first[k]:first[k + 1]])
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), labels[row + k], np.int32))],
                                                     names=["term", "label"])


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Hashes of all words and stems that hardly occur outside toxic texts (``text, label``).

    They come from the bounded training texts only, so the driver can hold them.
    """
    seen = labelled.select("text", "label").mapInArrow(_list_terms, "term long, label int") \
        .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")) \
        .where((F.col("toxic") >= 3) & (F.col("toxic") >= 0.8 * F.col("texts")))
    return np.sort(np.array([r.term for r in seen.select("term").collect()], dtype=np.int64))


def _features(lexicon: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x for _, data, offsets in text_slices(batch.column(batch.num_columns - 1)) for x in text_features(data, offsets, lexicon)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([x.tolist() for x in rows], pa.list_(pa.float64()))],
                                             names=[*batch.schema.names[:-1], "_features"])
    return run


class ToxicityModel:
    """A lexicon, boosted trees and their calibration; each learned from other labelled texts."""

    def __init__(self, labelled: DataFrame, seed: int = 1):
        """``labelled`` has ``doc_id, text, label``; with one class only, every text gets its label."""
        ship_package(labelled.sparkSession)
        part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(5))
        rows = written(labelled.select("text", "label", part.alias("part")), "labelled")
        self.lexicon = learn_lexicon(rows.where("part < 2"))
        vectors = written(self.features(rows.where("part >= 2"), ["label", "part"]), "toxicity-features") \
            .withColumn("vector", array_to_vector("_features"))
        trees, rest = vectors.where("part < 4").coalesce(2).cache(), vectors.where("part = 4")
        known = trees.agg(F.count("*"), F.avg("label")).first()
        self.constant = known[1] or 0.0 if known[1] in (None, 0, 1) else None
        if self.constant is None:
            self.trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=seed).fit(trees)
            checked = self.trees.transform(rest if rest.limit(1).count() else trees) \
                .select(F.col("label").cast("double").alias("label"), vector_to_array("probability")[1].alias("_p"))
            self.calibration = IsotonicRegression(featuresCol="_p", labelCol="label", predictionCol="score").fit(checked)
        trees.unpersist()

    def features(self, docs: DataFrame, carry: list[str]) -> DataFrame:
        kept = [F.col(f"`{c}`") for c in carry]
        return docs.select(*kept, F.col("text").alias("_text")).mapInArrow(
            _features(self.lexicon), docs.select(*kept).schema.add("_features", T.ArrayType(T.DoubleType())))

    def scores(self, docs: DataFrame, carry: list[str]) -> DataFrame:
        """Score every whole text from 0 to 1 (1: toxic); returns ``carry`` and ``score``.

        NULL and empty texts are scored as texts without words.
        """
        rows = self.features(docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("_row"), "text"), ["_row"])
        if self.constant is not None:
            judged = rows.withColumn("score", F.lit(float(self.constant)))
        else:
            judged = self.calibration.transform(
                self.trees.transform(rows.withColumn("vector", array_to_vector("_features")))
                .select("_row", vector_to_array("probability")[1].alias("_p")))
        return judged.select(*[F.col(f"_row.`{c}`").alias(c) for c in carry], "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the quarter whose id hashes to fold 2 is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = ToxicityModel(labelled_texts(
        docs, read_table(spark, folder, "labels"), "toxic", fold("doc_id", 4) != 2, TRAINING_ROWS))
    return model.scores(docs, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

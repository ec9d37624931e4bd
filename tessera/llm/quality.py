"""Quality classifier: attention over a document's passages, learned from document labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.bytescan import text_slices, word_bounds, word_hashes
from tessera.llm.labelled import fold, labelled_texts
from tessera.llm.tables import read_table
from tessera.session import ship_package

PASSAGE_WORDS = 64
#: Labelled documents the model is fitted on, at most.
TRAINING_ROWS = 8000
THRESHOLD = 0.3

_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"#*$%&|<>", b"!?", b"'\"()-_/@=+", bytes(range(128, 256))]
_CLASS = np.zeros(256, dtype=np.int64)
for _i, _bytes in enumerate(_KINDS):
    _CLASS[list(_bytes)] = _i + 1
_LAGS = (1, 2, 3, 5, 8)
FEATURES = len(_KINDS) + len(_LAGS) + 4


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every passage of ``PASSAGE_WORDS`` words, and each text's first passage.

    Features are shares of byte classes, repeated words at short distances, word lengths and size.  A
    text without words is one passage of zeros.
    """
    starts, ends, first = word_bounds(data, offsets)
    words = np.diff(first)
    passages = np.maximum(1, -(-words // PASSAGE_WORDS))
    begin = np.concatenate([[0], np.cumsum(passages)])
    out = np.zeros((int(begin[-1]), FEATURES), dtype=np.float32)
    if not len(starts):
        return out, begin
    owner = np.repeat(np.arange(len(words)), words)
    mine = begin[owner] + (np.arange(len(starts)) - first[owner]) // PASSAGE_WORDS
    opens = np.flatnonzero(np.diff(mine, prepend=-1))
    rows, size = mine[opens], np.diff(np.append(opens, len(starts))).astype(np.float32)
    lengths = (ends - starts).astype(np.float32)
    chars = np.add.reduceat(lengths, opens)
    classes = _CLASS[data]
    for k in range(len(_KINDS)):
        seen = np.concatenate([[0], np.cumsum(classes == k + 1)])
        out[rows, k] = np.add.reduceat((seen[ends] - seen[starts]).astype(np.float32), opens) / chars
    hashes = word_hashes(data, starts, ends)
    for k, lag in enumerate(_LAGS):
        same = np.zeros(len(starts), dtype=np.float32)
        same[lag:] = (hashes[lag:] == hashes[:-lag]) & (mine[lag:] == mine[:-lag])
        out[rows, len(_KINDS) + k] = np.add.reduceat(same, opens) / size
    rest = len(_KINDS) + len(_LAGS)
    out[rows, rest] = chars / size / 10
    out[rows, rest + 1] = np.add.reduceat((lengths == 1).astype(np.float32), opens) / size
    out[rows, rest + 2] = np.log1p(size) / 4
    out[rows, rest + 3] = 1
    return out, begin


class AttentionModel:
    """Gated attention pooling: passages are encoded, weighed, summed and scored."""

    def __init__(self, features: int = FEATURES, hidden: int = 16, seed: int = 1):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (features, hidden), "encode_bias": (hidden,), "look": (hidden, hidden), "gate": (hidden, hidden),
                  "weigh": (hidden,), "score": (hidden,), "bias": (1,)}
        self.weights = {k: (draw.normal(0, 1 / np.sqrt(s[0]), s) if "bias" not in k else np.zeros(s)).astype(np.float64)
                        for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(features), np.ones(features)

    def _forward(self, x: np.ndarray, first: np.ndarray):
        w, counts = self.weights, np.diff(first)
        h = np.tanh(((x - self.mean) / self.scale) @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-np.clip(h @ w["gate"], -30, 30)))
        raw = (look * gate) @ w["weigh"]
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first[:-1]), counts))
        share /= np.repeat(np.add.reduceat(share, first[:-1]), counts)
        pooled = np.add.reduceat(share[:, None] * h, first[:-1])
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["bias"][0], -30, 30)))
        return h, look, gate, share, pooled, score

    def predict(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(x, first)[-1]

    def _gradients(self, x, first, labels):
        w, counts = self.weights, np.diff(first)
        h, look, gate, share, pooled, score = self._forward(x, first)
        error = (score - labels) / len(labels)
        to_pooled = np.repeat(error[:, None] * w["score"], counts, axis=0)
        to_share = (to_pooled * h).sum(axis=1)
        to_raw = share * (to_share - np.repeat(np.add.reduceat(share * to_share, first[:-1]), counts))
        to_look = to_raw[:, None] * w["weigh"] * gate * (1 - look ** 2)
        to_gate = to_raw[:, None] * w["weigh"] * look * gate * (1 - gate)
        to_h = share[:, None] * to_pooled + to_look @ w["look"].T + to_gate @ w["gate"].T
        to_in = to_h * (1 - h ** 2)
        return {"encode": ((x - self.mean) / self.scale).T @ to_in, "encode_bias": to_in.sum(axis=0), "look": h.T @ to_look,
                "gate": h.T @ to_gate, "weigh": (look * gate).T @ to_raw, "score": pooled.T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 1500, batch: int = 128, seed: int = 1):
        """Adam on the log loss, over random batches of documents with all their passages."""
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        draw, counts = np.random.default_rng(seed), np.diff(first)
        slow = {k: np.zeros_like(v) for k, v in self.weights.items()}
        fast = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(labels), min(batch, len(labels)))
            begin = np.concatenate([[0], np.cumsum(counts[rows])])
            take = np.arange(begin[-1]) + np.repeat(first[rows] - begin[:-1], counts[rows])
            for k, g in self._gradients(x[take], begin, labels[rows]).items():
                slow[k] += 0.1 * (g - slow[k])
                fast[k] += 0.001 * (g * g - fast[k])
                rate = 0.01 * (1 - step / (steps + 1))
                self.weights[k] -= rate * (slow[k] / (1 - 0.9 ** step)) / (np.sqrt(fast[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = []
        for _, data, offsets in text_slices(batch.column(0)):
            x, first = encode_passages(data, offsets)
            made += [x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(made, pa.binary())], names=["label", "passages"])


def fit_quality_model(labelled: DataFrame, seed: int = 1) -> AttentionModel:
    """Fit on a bounded set of labelled texts (``text, label``); only passage features leave the executors."""
    ship_package(labelled.sparkSession)
    rows = labelled.select("text", "label").mapInArrow(_encoded, "label int, passages binary").collect()
    rows.sort(key=lambda r: (bytes(r.passages), r.label))
    model = AttentionModel(seed=seed)
    if not rows:
        return model
    parts = [np.frombuffer(r.passages, dtype=np.float32).reshape(-1, FEATURES) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return model.fit(np.concatenate(parts).astype(np.float64), first, np.array([r.label for r in rows], dtype=float), seed=seed)


def _scored(model: AttentionModel, text_at: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.predict(*encode_passages(data, offsets)) for _, data, offsets in text_slices(batch.column(text_at))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=[*batch.schema.names[:width], "score"])
    return run


def quality_scores(docs: DataFrame, model: AttentionModel, carry: list[str]) -> DataFrame:
    """Score every whole text from 0 to 1 (1: good); returns the columns in ``carry`` and ``score``.

    The score depends on the text alone.  NULL and empty texts are scored too, as one empty passage.
    """
    ship_package(docs.sparkSession)
    kept = docs.select(*[F.col(f"`{c}`") for c in carry])
    needed = kept if "text" in carry else docs.select(*[F.col(f"`{c}`") for c in carry], "text")
    return needed.mapInArrow(_scored(model, needed.columns.index("text"), len(carry)),
                             T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the fifth whose id hashes to fold 0 is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(labelled_texts(
        docs, read_table(spark, folder, "labels"), "quality", fold("doc_id", 5) != 0, TRAINING_ROWS))
    return quality_scores(docs, model, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

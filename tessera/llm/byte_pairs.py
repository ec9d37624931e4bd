"""Byte-level BPE: whole texts to token ids, and back.

A pair of neighbouring bytes that no token of the vocabulary holds marks a certain cut: no merge can
span it.  Texts are split there, each different fragment is encoded once, and the ids are joined.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bytescan import text_slices
from tessera.llm.tables import read_table
from tessera.session import ship_package

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Text handled at once: more repeats more fragments, and takes more memory.
SLICE_BYTES = 4 << 20

#: How byte-level vocabularies split a text into words before merging.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def letter_bytes() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: visible Latin-1 signs stand for themselves,
    the other bytes follow from U+0100 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def merged(token: bytes, order: dict[tuple[bytes, bytes], int]) -> list[bytes]:
    """Merge the bytes of ``token`` pair by pair, always the pair that is first in ``order``."""
    parts = [token[k:k + 1] for k in range(len(token))]
    while len(parts) > 1:
        rank, at = min((order.get(pair, len(order)), k) for k, pair in enumerate(zip(parts, parts[1:])))
        if rank == len(order):
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


def _gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, one after the other."""
    begin = np.cumsum(lengths) - lengths
    return values[np.arange(int(lengths.sum())) + np.repeat(starts - begin, lengths)]


class ByteVocabulary:
    """A ``tokenizers`` file with the bytes of its tokens and the byte pairs at which texts may be cut.

    Fragments go through the faster merges of ``tiktoken``.  It joins two neighbours whenever they form
    a token, which is the same as following the file's merges if these lead to every token.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(self.tokenizer.to_str())
        split = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError(f"{path} is not a byte-level vocabulary without a prefix space")
        letters, numbers = letter_bytes(), self.tokenizer.get_vocab(with_added_tokens=True)
        raw = lambda token: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.pairs = [(raw(a), raw(b)) for a, b in settings["model"]["merges"]]
        ranks = list(dict.fromkeys([*(bytes([b]) for b in letters.values()), *(a + b for a, b in self.pairs)]))
        self.merges = tiktoken.Encoding("fragments", pat_str=_WORDS, mergeable_ranks={t: k for k, t in enumerate(ranks)}, special_tokens={})
        self.special = [token["content"] for token in settings["added_tokens"]]

        held = [b""] * (max(numbers.values()) + 1)
        for token, number in numbers.items():
            held[number] = raw(token)
        added = {token["id"] for token in settings["added_tokens"]}
        by_bytes = {token: number for number, token in enumerate(held) if number not in added}
        self.numbers = np.array([by_bytes[token] for token in ranks], dtype=np.int32)
        self.data = np.frombuffer(b"".join(held), dtype=np.uint8)
        self.lengths = np.array([len(t) for t in held])
        self.starts = np.cumsum(self.lengths) - self.lengths

        self.cuts = np.ones((256, 256), dtype=bool)
        inside = np.ones(len(self.data), dtype=bool)
        inside[self.starts[self.lengths > 0]] = False
        at = np.flatnonzero(inside)
        self.cuts[self.data[at - 1], self.data[at]] = False
        # The split into words looks at more than bytes: never cut inside a character, after what may be
        # white space, or before an apostrophe, which could then open a contraction such as 's.
        self.cuts[:, 0x80:0xC0] = self.cuts[:, ord("'")] = False
        self.cuts[[chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()]] = False

    def lost_tokens(self) -> list[bytes]:
        """Tokens that the file's own merges don't lead to; vocabularies as trained have none."""
        order = {pair: k for k, pair in reversed(list(enumerate(self.pairs)))}
        return [a + b for a, b in order if len(merged(a + b, order)) > 1]

    def _fragment_ids(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all fragments in a row, and how many each has."""
        each = list(map(self.merges.encode_ordinary, fragments))
        for k in {k for token in self.special for k, fragment in enumerate(fragments) if token in fragment}:
            each[k] = [-1 - i for i in self.tokenizer.encode(fragments[k], add_special_tokens=False).ids]
        ranks = np.fromiter(chain.from_iterable(each), dtype=np.int32)
        return np.where(ranks < 0, -1 - ranks, self.numbers[np.maximum(ranks, 0)]), np.fromiter(map(len, each), dtype=np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``data``, and the place where each text's ids begin (and end)."""
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        opens = np.ones(len(data) + 1, dtype=bool)
        np.take(self.cuts, data[:-1].astype(np.uint16) << 8 | data[1:], out=opens[1:-1])
        opens[offsets] = True
        edges = np.flatnonzero(opens)
        fragments = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
        ids, lengths = self._fragment_ids(fragments.dictionary.to_pylist())
        used = fragments.indices.to_numpy()
        places = np.concatenate([[0], np.cumsum(lengths[used])])
        return _gathered(ids, (np.cumsum(lengths) - lengths)[used], lengths[used]), places[np.searchsorted(edges, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of tokens; ids outside the vocabulary have none."""
        ids = ids[ids < len(self.lengths)]
        return _gathered(self.data, self.starts[ids], self.lengths[ids]).tobytes()


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def encode_texts(docs: DataFrame, path: str, carry: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Every text's token ids, exactly as the vocabulary file at ``path`` encodes the whole text.

    Strings of special tokens in a text become those tokens; none are added.  Returns one row per input
    row: the columns in ``carry`` (none of them called ``ids``) and ``ids``, packed as training files
    hold them: little-endian unsigned 32-bit integers.  NULL and empty texts have no ids.
    """
    ship_package(docs.sparkSession)
    if _vocabulary(path).lost_tokens():
        raise ValueError(f"the merges of {path} don't lead to all of its tokens")
    names = list(carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0), SLICE_BYTES):
                ids, places = _vocabulary(path).encode(data, offsets)
                rest = batch.slice(row, len(offsets) - 1).columns[1:]
                yield pa.RecordBatch.from_arrays([*rest, _binary(ids.astype("<u4"), 4 * places)], names=[*names, "ids"])

    schema = docs.select(*names, F.lit(b"").alias("ids")).schema
    return docs.select(text, *names).toDF("_text", *names).mapInArrow(run, schema)


def decode_texts(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``text``, decoded from the packed ``ids``; bytes that are no UTF-8 become U+FFFD.  NULL ids give NULL."""
    ship_package(encoded.sparkSession)
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_vocabulary(path).decode(np.frombuffer(ids.as_buffer(), dtype="<u4")).decode("utf-8", "replace") if ids.is_valid else None
                     for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(run, encoded.select("*", F.lit("").alias("text")).schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table with the vocabulary in ``TOKENIZER_DIR``.

    Digests of ids and text stand for them, to compare runs, vocabularies and copies of a corpus.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    both = decode_texts(encode_texts(read_table(spark, folder, "documents"), path), path)
    return both.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))

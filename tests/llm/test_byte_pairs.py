"""Cut texts must give the ids of the ``tokenizers`` library for whole texts, and decode exactly."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE)
#: Made-up pieces at which a cut could change the split into words.
PIECES = ["'s", "'ll", "'", "''re", "!", "$#", " ", "  ", "\n\n", "\t", "\r", " ", "　", "  ", "\x85", "\x1c", "é", "à", "ñ", "ß", "a",
          "The", "x1", "42", "́", "漢字", "\U0001f600", "‍", "\x00", "<|endoftext|>", "<|endof", "text|>", "Ġ", "ж", "İ", "½", "_"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.ByteVocabulary(PATH)


@pytest.fixture(scope="module")
def whole():
    return Tokenizer.from_file(PATH)


@settings(max_examples=3000, deadline=None)
@given(texts=st.lists(st.one_of(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), st.text(max_size=12)), min_size=1, max_size=4))
def test_fragments_encode_like_whole_texts(vocabulary, whole, texts):
    raw = [t.encode() for t in texts]
    ids, places = vocabulary.encode(np.frombuffer(b"".join(raw), dtype=np.uint8), np.cumsum([0, *map(len, raw)]))
    for text, a, b in zip(texts, places[:-1], places[1:]):
        assert ids[a:b].tolist() == whole.encode(text, add_special_tokens=False).ids
        assert vocabulary.decode(ids[a:b]) == text.encode()


def test_tables_encode_and_decode(spark, whole):
    """Made-up texts: NULL, empty, very long, and extra columns with clashing names."""
    texts = [None, "", "one two", "x" * 30000, "It's <|endoftext|> " * 9000, "one two"]
    docs = spark.createDataFrame([(i, t, "i", i) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int")
    rows = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, PATH, ["doc_id", "n_tokens"]), PATH).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids and row.text == text
    assert byte_pairs.decode_texts(byte_pairs.encode_texts(docs.limit(0), PATH), PATH).count() == 0


def test_unknown_ids_and_broken_characters_decode_like_the_library(vocabulary, whole):
    draw = np.random.default_rng(3)
    for _ in range(200):
        ids = draw.integers(0, 50257, 6)
        assert vocabulary.decode(ids).decode("utf-8", "replace") == whole.decode(ids.tolist(), skip_special_tokens=False)
    assert vocabulary.decode(np.array([60000])) == b""

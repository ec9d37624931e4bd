"""Ranked search against plain scoring of every document, on small made-up rows."""

import math
import re
from collections import Counter

import numpy as np

from tessera.llm import lexical

SCHEMA = "doc_id long, text string, score string, terms int"


def terms(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items, top):
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    number, words = sum(n > 0 for _, _, n in held), sum(n for _, _, n in held)
    found = []
    for item, text in items:
        scores = []
        for doc, counts, n in held:
            if n:
                m = 25 + 75 * n * number // words
                scores.append((-sum(math.floor(1000 * math.log((2 * number + 2) / (2 * sum(t in c for _, c, _ in held) + 1)))
                                    * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if counts[t]), doc))
        found += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:top])]
    return found


def test_search_matches_plain_scoring(spark, monkeypatch):
    """Made-up texts: frequent and rare words, many equal copies, NULL and empty ones, and one long text."""
    monkeypatch.setattr(lexical, "BLOCK_ROWS", 50)
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", 3)
    draw = np.random.default_rng(7)
    vocabulary = np.array([f"{a}{b}" for a in ("Ka", "lo", "é", "x1") for b in "abcdefghijklmnop"])
    weights = 1 / np.arange(1, 65)
    text = lambda size: ", ".join(draw.choice(vocabulary, size, p=weights / weights.sum()))
    docs = [(i, text(int(size))) for i, size in enumerate(draw.integers(1, 90, 300))]
    copy = text(30)
    docs += [(1000 - i, copy) for i in range(120)] + [(2000, None), (2001, ""), (2002, "?! -"), (2003, text(5000)), (2004, "only here")]
    items = [(1, copy), (2, text(12)), (3, "ONLY"), (4, None), (5, "nowhere"), (6, "kaa kaa KAA lob"), (7, docs[5][1]), (8, text(40))]
    got = lexical.ranked_search(spark.createDataFrame([(*d, "s", 1) for d in docs], SCHEMA),
                                spark.createDataFrame([*items, items[1]], "item_id long, text string"), 10)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical.ranked_search(docs.limit(0), items).count() == 0
    assert lexical.ranked_search(docs, items.limit(0)).count() == 0

"""The Merkle manifest against a plain calculation on small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, node string, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def rise(nodes):
    """Root and each node's siblings, by plain lists."""
    paths, owner = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for a in run:
                for i in owner[a]:
                    paths[i] += [nodes[b] for b in run if b != a]
        owner = [[i for a in run for i in owner[a]] for run in runs]
        nodes = [sha(*(nodes[a] for a in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("rows", [1, 8, 9, 700])
def test_manifest_matches_plain_lists(spark, rows):
    """Made-up rows: trees of one, few and many leaves, NULLs, a repeated row and columns with clashing names."""
    langs = [None, "", "en", "en", "en", "en", "de", "é"]
    made = [(i * 7 % 1000, None if i % 5 else f"s{i}", langs[i % len(langs)] if i < 40 else "en", i if i % 3 else None,
             [None, "", f"Text {i} é\n"][i % 3], "n", "t") for i in range(rows)]
    made += made[-1:]
    groups = {}
    for row in sorted(made, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        groups.setdefault(row[2], []).append(row)
    inner = [rise([leaf(r) for r in group]) for group in groups.values()]
    root, outer = rise([subroot for subroot, _ in inner])
    want = sorted((r[0], leaf(r), subroot, root, sha(*path, *above)) for group, (subroot, paths), above in zip(groups.values(), inner, outer)
                  for r, path in zip(group, paths))
    docs = spark.createDataFrame(made, SCHEMA).withColumn("received", F.when(F.col("doc_id") != 7, F.col("text")))
    got = manifest.verified_documents(docs, "received").collect()
    assert sorted(tuple(r)[:5] for r in got) == want
    assert all(r.verified == (r.folded_root == root) for r in got)
    assert {r.doc_id for r in got if not r.verified} == {r[0] for r in made if r[0] == 7 and r[4] is not None}


def test_no_rows_give_no_manifest(spark):
    assert manifest.dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0

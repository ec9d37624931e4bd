"""All stages of the corpus pipeline on a small made-up corpus."""

import tempfile

import numpy as np

import corpus_pipeline
from tests.llm.test_corpus_operators import prose


def test_every_stage_takes_effect(spark, monkeypatch):
    """Good texts, junk, near copies, a shared passage, NULL and empty texts, and a repeated row."""
    passage = prose(900, 60)
    good = [(i, prose(i, 150)) for i in range(150)]
    junk = [(1000 + i, prose(i, 150).upper().replace(" ", "!! ")) for i in range(60)]
    copies = [(2000 + i, good[i][1] + " more") for i in range(20)]
    sharing = [(3000 + i, f"{prose(4000 + i, 90)}\n{passage}\n{prose(5000 + i, 90)}") for i in range(10)]
    odd = [(4000, None), (4001, ""), (4002, " \n "), good[3]]
    texts = [*good, *junk, *copies, *sharing, *odd]
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i // 1000 != 1), 0) for i, _ in {*good, *junk}], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    results, write = [], corpus_pipeline.written
    monkeypatch.setattr(corpus_pipeline, "written", lambda df, name: results.append(write(df, name)) or results[-1])
    last = corpus_pipeline.run(spark, folder).collect()
    rated, single, cut, mixed, _ = [[(r.doc_id, r.text) for r in stage.select("doc_id", "text").collect()] if "text" in stage.columns else None
                                    for stage in results]
    ids = lambda stage: {i for i, _ in stage}
    assert len(ids(rated) & ids(good)) > 145 and len(ids(rated) & ids(junk)) < 5
    assert not ids(single) & ids(copies) and ids(single) == ids(rated) - ids(copies) and len(single) == len(ids(single))
    assert sum(passage in (t or "") for _, t in single) == 10 and sum(passage in (t or "") for _, t in cut) == 1
    assert ids(cut) == ids(single) and all(stage.columns == results[0].columns for stage in results[:4])
    assert ids(mixed) <= ids(cut) and all(t.split() for _, t in mixed)
    assert {r.doc_id for r in last} == ids(mixed) and all(r.restored for r in last)
    assert np.mean([r.sample == 1 for r in last]) >= 0.5

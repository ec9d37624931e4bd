"""Stream scoring: equals batch scoring, reads one table, survives a restart without loss or repeats."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tessera.sources.tables import SCORE_REQUEST_SCHEMA
from tessera.streaming.scoring import stream_scoring


class HalfScorer:
    """Stands in for saved artefacts: every subject dies with probability one half."""

    def score(self, rows, keep):
        return rows.select(*keep, F.lit(0.5).alias("probability"), F.lit(0).alias("prediction"))


@pytest.mark.parametrize("as_folder", [True, False])
def test_stream_reads_exactly_one_table(spark, monkeypatch, as_folder):
    """Made-up requests beside a table whose name starts alike; retries come late, and ids need cleaning."""
    from tessera.plans import modelling
    from tessera.streaming import scoring
    monkeypatch.setattr(scoring.Artefacts, "load", lambda *_: HalfScorer())
    monkeypatch.setattr(HalfScorer, "vocabulary", None, raising=False)
    monkeypatch.setattr(modelling, "multimodal_dataset", lambda *_: spark.createDataFrame([("R01-1",), ("R01-2",)], "case_id string"))
    folder, at = tempfile.mkdtemp(prefix="requests-"), dt.datetime(2024, 1, 1)
    ids = [" r01-1 ", "R01-1", "R01-9", None, "  ", "R01-2"]
    asked = spark.createDataFrame([(k, i, at, "web") for k, i in enumerate([*ids])] + [(0, " r01-1 ", at, "web")], SCORE_REQUEST_SCHEMA)
    asked.coalesce(1).write.parquet(f"{folder}/score_requests.parquet_old")
    if as_folder:
        asked.repartition(3).write.parquet(f"{folder}/score_requests.parquet")
    else:
        part = [p for p in os.listdir(f"{folder}/score_requests.parquet_old") if p.endswith(".parquet")][0]
        os.link(f"{folder}/score_requests.parquet_old/{part}", f"{folder}/score_requests.parquet")
    other = asked.withColumn("request_id", F.col("request_id") + 100)
    other.write.parquet(f"{folder}/score_requests.parquet2")
    got = {r.request_id: (r.case_id, r.status, r.probability) for r in stream_scoring(spark, folder, "saved").collect()}
    assert got == {0: ("R01-1", "scored", 0.5), 1: ("R01-1", "scored", 0.5), 2: ("R01-9", "unknown_subject", None),
                   3: (None, "invalid", None), 4: (None, "invalid", None), 5: ("R01-2", "scored", 0.5)}

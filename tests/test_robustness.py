"""Reruns, drifted exports and small regions: cases where a job could lose rows or stop."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import studies
from tessera.plans import imaging, modelling, radiomics, store, tabular
from tessera.sources.tables import TableFolder


def test_missing_column_is_named(spark, sf001):
    folder = tempfile.mkdtemp(prefix="drift-")
    spark.read.parquet(f"{sf001}/clinical.parquet").withColumnRenamed("weight_lbs", "weight").withColumn("extra", F.lit("x")) \
        .write.parquet(f"{folder}/clinical.parquet")
    with pytest.raises(ValueError, match="weight_lbs"):
        TableFolder(spark, folder).table("clinical")
    names = {r[0] for r in tabular.clinical_column_names(spark, folder).collect()}
    assert "extra" in names and "weight" in names


def test_later_export_uses_the_saved_vocabulary(spark, sf001):
    store, folder = tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="export-")
    first = tabular.clinical_feature_ingest(spark, sf001, 1.0, store)
    changed = F.when(F.col("gender") == "Female", "Unheard of").otherwise(F.col("gender"))
    spark.read.parquet(f"{sf001}/clinical.parquet").withColumn("gender", changed).write.parquet(f"{folder}/clinical.parquet")
    second = tabular.clinical_feature_ingest(spark, folder, 2.0, store)
    assert second.columns == first.columns and second.count() == first.count()


def test_volumes_of_other_subjects_stay(spark):
    out = tempfile.mkdtemp(prefix="volumes-") + "/v"
    rows = lambda s, n: spark.createDataFrame([(s, k, [1]) for k in range(n)], "subject string, k int, image array<int>")
    studies.write_volumes(rows("a", 3), out)
    studies.write_volumes(rows("b", 2), out)
    studies.write_volumes(rows("b", 1), out)
    assert {r.subject: r["count"] for r in spark.read.parquet(out).groupBy("subject").count().collect()} == {"a": 3, "b": 1}


def test_scoring_uses_the_vocabulary_saved_with_the_model(spark, sf001):
    model = modelling.train_model(spark, sf001)
    folder = tempfile.mkdtemp(prefix="export-")
    for name in ("expression", "imaging_store"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    changed = F.when(F.col("gender") == "Female", "Unheard of").otherwise(F.col("gender"))
    spark.read.parquet(f"{sf001}/clinical.parquet").withColumn("gender", changed).write.parquet(f"{folder}/clinical.parquet")
    scored = modelling.batch_scoring(spark, folder, model.folder)
    assert scored.count() == model.fit.dataset.count()
    assert scored.where("probability is null").count() == 0


def test_truncated_slice_sets_only_its_subject_aside(spark, sf001):
    whole = {r.subject for r in radiomics.roi_voxels(spark, sf001).select("subject").distinct().collect()}
    broken = min(whole)
    folder = tempfile.mkdtemp(prefix="truncated-")
    for name in ("dicom_headers", "seg_frames"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    pixels = F.when(F.col("subject") == broken, F.slice("pixels", 1, 5)).otherwise(F.col("pixels"))
    spark.read.parquet(f"{sf001}/ct_pixels.parquet").withColumn("pixels", pixels).write.parquet(f"{folder}/ct_pixels.parquet")
    left = {r.subject for r in radiomics.roi_voxels(spark, folder).select("subject").distinct().collect()}
    assert left == whole - {broken}


def test_rejected_rows_and_pending_subjects_are_written(spark, sf001):
    out = tempfile.mkdtemp(prefix="written-")
    counts = tabular.clinical_rejects(spark, sf001, f"{out}/rejects")
    rows = spark.read.parquet(f"{out}/rejects")
    assert rows.count() == counts.agg(F.sum("n")).first()[0] and "weight_lbs" in rows.columns
    pending = store.imaging_resume_pending(spark, sf001, f"{out}/pending")
    assert spark.read.parquet(f"{out}/pending").count() == pending.count()


def test_texture_tables_join_neighbours_once(spark):
    from tessera.operators.radiomics import texture
    voxels = spark.createDataFrame([("S", 0, r, c, 1 + (r + c) % 2) for r in range(3) for c in range(3)],
                                   "subject string, k int, r int, c int, level int")
    pairs = texture.neighbour_pairs(voxels)
    for table in (texture.glcm_counts(pairs), texture.dependence(voxels, pairs), texture.ngtdm_table(voxels, pairs)):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join ") == 1


def test_pairs_and_counts_give_the_same_textures(spark):
    from tessera.operators.radiomics import texture
    places = [(k, r, c) for k in range(3) for r in range(4) for c in range(4) if (k + 2 * r + c) % 5] + [(9, 9, 9)]
    voxels = spark.createDataFrame([("S", k, r, c, 1 + (k * r + c) % 3) for k, r, c in places], "subject string, k int, r int, c int, level int")
    pairs, counts = texture.neighbour_pairs(voxels), texture.neighbour_counts(voxels)
    for one, other in ((texture.glcm_counts(pairs), texture.glcm_counts(counts)),
                       (texture.dependence(voxels, pairs), texture.dependence(counts)),
                       (texture.ngtdm_table(voxels, pairs), texture.ngtdm_table(counts))):
        rows, wanted = (sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in t.select(*other.columns).collect())
                        for t in (one, other))
        assert rows == wanted and rows


def test_ingest_reports_a_truncated_subject_and_keeps_the_others(spark, sf0001):
    ok = sorted(r.subject for r in imaging.imaging_outcomes(spark, sf0001).where("status = 'ok'").collect())
    folder = tempfile.mkdtemp(prefix="truncated-")
    for name in ("roster", "dicom_headers", "seg_frames"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    pixels = F.when(F.col("subject") == ok[0], F.slice("pixels", 1, 5)).otherwise(F.col("pixels"))
    spark.read.parquet(f"{sf0001}/ct_pixels.parquet").withColumn("pixels", pixels).write.parquet(f"{folder}/ct_pixels.parquet")
    report = {r.subject: r.status for r in imaging.imaging_feature_ingest(spark, folder, store_root=f"{folder}/store").collect()}
    assert report[ok[0]] == "incomplete_volume"
    assert [s for s in sorted(report) if report[s] == "ok"] == ok[1:]
    stored = spark.read.parquet(f"{folder}/store/imaging-features/records").select("subject").collect()
    assert sorted(r.subject for r in stored) == ok[1:]

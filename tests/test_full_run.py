"""Raw tables to predictions in one run, and models on fewer modalities."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tessera.plans import imaging, modelling


@pytest.fixture(scope="module")
def damaged(spark, sf001):
    """The small tables, but one accepted subject with expression data lost the pixels of one slice."""
    folder = tempfile.mkdtemp(prefix="damaged-")
    for name in ("expression", "clinical", "roster", "dicom_headers", "seg_frames"):
        os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    accepted = imaging.imaging_outcomes(spark, sf001).where("status = 'ok'").select("subject")
    known = spark.read.parquet(f"{sf001}/expression.parquet").select(F.col("case_id").alias("subject"))
    subject = accepted.join(known, "subject", "left_semi").agg(F.min("subject")).first()[0]
    path = imaging.volume_assembly(spark, sf001).where(F.col("subject") == subject).agg(F.min("path")).first()[0]
    spark.read.parquet(f"{sf001}/ct_pixels.parquet").where(F.col("path") != path).write.parquet(f"{folder}/ct_pixels.parquet")
    return folder, subject


def test_models_share_split_and_differ_in_features(spark, sf001):
    rows = {r.data_type: r for r in modelling.modality_comparison(spark, sf001).collect()}
    assert list(rows) == ["genomic", "genomic-clinical", "genomic-clinical-imaging"]
    genomic, two, three = rows.values()
    assert genomic.n_features == 21 and three.n_features == two.n_features + 107
    assert len({(r.n_train, r.n_test) for r in rows.values()}) == 1
    whole = modelling.train_evaluate_model(spark, sf001).first()
    shared = ["n_train", "n_test", "n_components", "accuracy", "precision", "recall", "f1", "f1_positive"]
    assert [three[c] for c in shared] == pytest.approx([whole[c] for c in shared])


def test_unknown_data_type_is_an_error(spark, sf001):
    with pytest.raises(ValueError, match="clinical-genomic"):
        modelling.modality_comparison(spark, sf001, ("clinical-genomic",))

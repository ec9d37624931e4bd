"""Jobs that look for patterns across the whole cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.records import live_records
from tessera.operators import associations, leakage, survival
from tessera.operators.clinical import categorical_columns, leakage_features
from tessera.operators.dataset import LABEL, imaging_feature_columns
from tessera.plans.tabular import clinical_feature_columns, clinical_vocabulary, encoded_with
from tessera.sources.tables import TableFolder


def radiogenomic_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate every gene with every image feature, to find image signs of gene activity."""
    t = TableFolder(spark, tables_dir)
    images = live_records(t.table("imaging_store"), "subject")
    return associations.gene_feature_correlations(t.table("expression"), images, imaging_feature_columns(images))


def survival_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival after the CT scan for every value of every categorical clinical column, over both sites."""
    return survival.survival_curves(survival.followed(TableFolder(spark, tables_dir).table("clinical")), categorical_columns())


def leakage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each clinical feature alone tells dead from living subjects, and whether the datasets leave it out."""
    t = TableFolder(spark, tables_dir)
    vocabulary = clinical_vocabulary(t)
    rows = encoded_with(t, vocabulary).where(F.col(LABEL).isin(0, 1))
    auc = leakage.single_feature_auc(rows, clinical_feature_columns(vocabulary), LABEL)
    return auc.select("feature", "auc", (2 * F.abs(F.col("auc") - 0.5)).alias("separation"),
                      F.col("feature").isin(leakage_features(vocabulary)).alias("removed"))

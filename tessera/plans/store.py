"""Jobs over the imaging feature table's offline history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import feature_history as H
from tessera.session import new_work_path
from tessera.sources.feature_store import definitions
from tessera.sources.tables import TableFolder


def feature_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store type of each imaging feature column, record key and event time marked."""
    store = TableFolder(spark, tables_dir).table("imaging_store")
    return definitions(spark, store.schema, "subject", "eventtime")


def feature_record_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imaging feature rows as (feature name, value as text) records."""
    return H.record_encoding(TableFolder(spark, tables_dir).table("imaging_store"))


def feature_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions, repeats, deletions and late writes per subject of the imaging history."""
    return H.history_audit(TableFolder(spark, tables_dir).table("imaging_store"))


def feature_readiness(spark: SparkSession, tables_dir: str, expected: int = 123) -> DataFrame:
    """Whether the imaging table holds enough live subjects to start training."""
    return H.readiness(TableFolder(spark, tables_dir).table("imaging_store"), expected)


def imaging_resume_pending(spark: SparkSession, tables_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """Write the roster subjects with imaging files but no live imaging record, for the next imaging run.

    ``out_path`` is a new table; by default one under the shared folder.
    """
    t = TableFolder(spark, tables_dir)
    pending = H.resume_pending(t.table("roster"), t.table("dicom_headers"), t.table("imaging_store"))
    out_path = out_path or new_work_path(spark, "imaging-pending")
    pending.write.parquet(out_path)
    return spark.read.schema(pending.schema).parquet(out_path)


def modality_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject id: roster, clinical, expression, imaging files, readable CT, live record."""
    t = TableFolder(spark, tables_dir)
    return H.modality_coverage(t.table("roster"), t.table("clinical"), t.table("expression"),
                               t.table("dicom_headers"), t.table("imaging_store"))

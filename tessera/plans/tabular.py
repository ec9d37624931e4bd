"""Jobs over the clinical export and the expression matrix.

Each job takes the session and the folder holding the raw tables and
returns a DataFrame; ingest jobs also append to a feature table.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clinical as C
from tessera.operators import genomic as G
from tessera.operators.dataset import build_dataset
from tessera.session import new_work_path
from tessera.sources.feature_store import FeatureTable
from tessera.sources.tables import TableFolder

_log = logging.getLogger(__name__)

GENOMIC_TABLE = "genomic-features"
CLINICAL_TABLE = "clinical-features"


def _now() -> float:
    return float(time.time())


# --- expression ---------------------------------------------------------------------------

def genomic_rows(tables: TableFolder) -> DataFrame:
    """Genomic feature rows (case_id + 21 genes) from the raw matrix."""
    return G.panel_features(tables.table("expression"))


def genomic_feature_ingest(spark: SparkSession, tables_dir: str, event_time: float | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Pivot the matrix to one zero-filled panel row per subject and append it to the store.

    Returns the appended batch as read back from the feature table.
    """
    t = _now() if event_time is None else float(event_time)
    batch = genomic_rows(TableFolder(spark, tables_dir)).withColumn("eventtime", F.lit(t))
    table = FeatureTable(spark, store_root or new_work_path(spark, "feature-store"), GENOMIC_TABLE)
    table.create_if_absent(batch, "case_id", "eventtime")
    invoked = table.append(batch)
    return table.batch(invoked).drop("write_time", "api_invocation_time", "is_deleted")


def genomic_only_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genomic-only modelling dataset: key and panel genes, no label."""
    return build_dataset("genomic", genomic_rows(TableFolder(spark, tables_dir)))


def expression_qc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-gene quality profile of the expression matrix after resolving repeated cells."""
    return G.expression_profile(TableFolder(spark, tables_dir).table("expression"))


def expression_repeated_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expression cells delivered more than once and the value the genomic job keeps."""
    return G.repeated_cells(TableFolder(spark, tables_dir).table("expression"))


# --- clinical -----------------------------------------------------------------------------

def clinical_encoded(tables: TableFolder) -> tuple[DataFrame, list[tuple[str, str]], DataFrame]:
    """Encoded clinical rows, the fitted vocabulary pairs and the vocabulary table.

    The vocabulary is fitted on the cohort before the sentinel filter, so a
    level held only by dropped rows still gets an (all-zero) column.
    """
    rows = C.cohort(tables.table("clinical"))
    vocab_table = C.fit_vocabulary(rows)
    vocab = C.collect_vocabulary(vocab_table)
    return C.encode(C.drop_not_collected(rows), vocab), vocab, vocab_table


def clinical_vocabulary(tables: TableFolder) -> list[tuple[str, str]]:
    """The one-hot vocabulary pairs of the export at hand."""
    return C.collect_vocabulary(C.fit_vocabulary(C.cohort(tables.table("clinical"))))


def encoded_with(tables: TableFolder, vocab: list[tuple[str, str]]) -> DataFrame:
    """Clinical rows encoded with a vocabulary fitted earlier: new values give zeros, vanished ones keep their column."""
    return C.encode(C.drop_not_collected(C.cohort(tables.table("clinical"))), vocab)


def clinical_feature_columns(vocab: list[tuple[str, str]]) -> list[str]:
    from tessera.functions.names import indicator_name
    return [indicator_name(c, v) for c, v in vocab] + \
        [C.store_name(c) for c in C.NUMERIC_COLUMNS]


def clinical_feature_ingest(spark: SparkSession, tables_dir: str, event_time: float | None = None,
                            store_root: str | None = None) -> DataFrame:
    """Clean and one-hot encode the export and append it to the feature table.

    The first run saves its vocabulary beside the table; later runs encode with it, so a value that
    is new gives zeros and one that is gone keeps its column.
    """
    t = _now() if event_time is None else float(event_time)
    tables = TableFolder(spark, tables_dir)
    root = store_root or new_work_path(spark, "feature-store")
    table = FeatureTable(spark, root, CLINICAL_TABLE)
    saved = f"{table.path}/_vocabulary"
    if table.definition() is None:
        # A vocabulary left by a run that stopped here stays in use.
        C.fit_vocabulary(C.cohort(tables.table("clinical"))).write.mode("ignore").parquet(saved)
    encoded = encoded_with(tables, C.collect_vocabulary(spark.read.parquet(saved)))
    batch = encoded.withColumn("eventtime", F.lit(t))
    table.create_if_absent(batch, "case_id", "eventtime")
    invoked = table.append(batch)
    return table.batch(invoked).drop("write_time", "api_invocation_time", "is_deleted")


def genomic_clinical_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-modality dataset: clinical features and label left-joined to genes, leakage dropped."""
    tables = TableFolder(spark, tables_dir)
    encoded, vocab, _ = clinical_encoded(tables)
    return build_dataset("genomic-clinical", genomic_rows(tables), encoded,
                         clinical_features=clinical_feature_columns(vocab),
                         leakage=C.leakage_features(vocab))


def one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot vocabulary of the categorical clinical columns with names and positions."""
    return C.fit_vocabulary(C.cohort(TableFolder(spark, tables_dir).table("clinical")))


def clinical_export_drift(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Compare the second site's columns and values with the vocabulary that encodes the first site's.

    ``vocabulary_path`` is the vocabulary saved beside the clinical feature table; without it, one is
    fitted on the first site's rows.  Missing columns stop the job and are named; unknown ones are logged.
    """
    tables = TableFolder(spark, tables_dir)
    clinical = tables.table("clinical")
    unknown = [c for c in tables.stored_columns("clinical") if c not in clinical.columns]
    if unknown:
        _log.warning("columns of the clinical export that no feature uses: %s", ", ".join(unknown))
    vocabulary = spark.read.parquet(vocabulary_path) if vocabulary_path else C.fit_vocabulary(C.cohort(clinical))
    return C.vocabulary_drift(vocabulary, C.other_site(clinical))


def clinical_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, sentinel and distinct values of every raw clinical column."""
    return C.missing_profile(TableFolder(spark, tables_dir).table("clinical"))


def clinical_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store names of the clinical header and their collisions."""
    return C.column_names(spark, TableFolder(spark, tables_dir).stored_columns("clinical"))


def clinical_rejects(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the raw clinical rows that the clinical job leaves out, with the reason, and count them.

    ``out_path`` is a new quarantine table; by default one under the shared folder.
    """
    out_path = out_path or new_work_path(spark, "clinical-quarantine")
    rows = C.reject_reason(TableFolder(spark, tables_dir).table("clinical")).where(F.col("reason").isNotNull())
    rows.write.parquet(out_path)
    return C.count_rejects(spark.read.schema(rows.schema).parquet(out_path))

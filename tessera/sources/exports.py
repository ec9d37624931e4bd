"""Readers for the raw exports: the clinical CSV and gene-by-subject expression matrices.

Both return the tables the jobs read (``clinical``, ``expression``), so a
landing step can write them into a table folder once and every job runs on
the Parquet copy.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.joins import broadcast_if_small
from tessera.sources.tables import CLINICAL_COLUMNS, EXPRESSION_SCHEMA


def export_column_name(header: str) -> str:
    """Lower-case, each run of characters other than letters and digits one ``_``, none at the ends."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")


def read_clinical_csv(spark: SparkSession, path: str) -> DataFrame:
    """The clinical export as text columns named and ordered like the ``clinical`` table.

    Every value stays text (no type inference), so tokens such as ``67.0``,
    ``NA`` or ``Not Collected`` reach the encoding rules unchanged; an empty
    field reads as NULL, which those rules treat like the empty text. A
    column of the table that the header lacks raises.
    """
    raw = spark.read.option("header", True).option("inferSchema", False) \
        .option("multiLine", True).option("escape", '"').csv(path)
    named = raw.toDF(*[export_column_name(c) for c in raw.columns])
    absent = [c for c in CLINICAL_COLUMNS if c not in named.columns]
    if absent:
        raise ValueError(f"clinical export lacks columns: {absent}")
    return named.select(*CLINICAL_COLUMNS)


def read_expression_matrices(spark: SparkSession, path: str, index_name: str = "") -> DataFrame:
    """Gene-by-subject TSV matrices as one ``(source, gene, case_id, value)`` row per cell.

    Each file's header row (first field ``index_name``, empty for an unnamed
    index) names its subject columns; every other row is a gene followed by
    one value per subject. The files are read as lines, split over tasks, and
    each row is paired with its own file's header by a join on the file path,
    so files with different subjects or column orders need no loop on the
    driver. ``source`` is the file name. Values that are not numbers
    (``NA``, empty) are NULL; ``NaN`` stays NaN, as in the table. A field
    beyond the header's last subject has no subject and is not a cell.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("source"),
        F.split(F.regexp_replace("value", "\r$", ""), "\t", -1).alias("f")) \
        .where(F.size("f") > 1)
    head = lines.where(F.col("f")[0] == index_name).select("_file", F.col("f").alias("_names"))
    body = lines.where(F.col("f")[0] != index_name)
    cells = body.join(broadcast_if_small(head), "_file").select(
        "source", F.col("f")[0].alias("gene"),
        F.explode(F.transform(
            F.slice("f", 2, F.size("f") - 1),
            lambda v, i: F.struct(F.try_element_at("_names", i + 2).alias("case_id"),
                                  v.alias("text")))).alias("cell"))
    return cells.where(F.col("cell.case_id").isNotNull()).select(
        "source", "gene", F.col("cell.case_id").alias("case_id"),
        F.col("cell.text").try_cast("double").alias("value")) \
        .select(*[F.col(f.name).cast(f.dataType) for f in EXPRESSION_SCHEMA.fields])


def land_exports(spark: SparkSession, out_dir: str, clinical_csv: str | None = None,
                 expression_tsv: str | None = None) -> list[str]:
    """Write the exports as ``clinical`` / ``expression`` tables of a table folder; return their names."""
    written = []
    if clinical_csv is not None:
        read_clinical_csv(spark, clinical_csv).write \
            .parquet(f"{out_dir.rstrip('/')}/clinical.parquet")
        written.append("clinical")
    if expression_tsv is not None:
        read_expression_matrices(spark, expression_tsv).write \
            .parquet(f"{out_dir.rstrip('/')}/expression.parquet")
        written.append("expression")
    return written

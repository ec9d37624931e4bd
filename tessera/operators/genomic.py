"""Expression matrix: resolving repeated cells, the panel pivot and quality profiles.

The matrix arrives long, one row per (source file, gene, subject) cell.  A
cell delivered by several files takes its value from the source greatest in
code-point order; within that source the greatest value wins, NULL and NaN
lowest.  Both rules are one ``max(struct(source, value))``, which Spark
combines map-side, so repeated deliveries never need a sort or a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.missing import nan_to_null

# The 21-gene expression panel, in model order.
PANEL = [
    "LRIG1", "HPGD", "GDF15", "CDH2", "POSTN", "VCAN", "PDGFRA", "VCAM1", "CD44", "CD48", "CD4",
    "LYL1", "SPI1", "CD37", "VIM", "LMO2", "EGR2", "BGN", "COL4A1", "COL5A1", "COL5A2",
]

# Subjects left out of the genomic features because they lack weight or pack-years.
EXCLUDED_SUBJECTS = [
    "R01-003", "R01-004", "R01-006", "R01-007", "R01-015", "R01-016", "R01-018", "R01-022",
    "R01-023", "R01-098", "R01-105",
]


def _candidate(df: DataFrame) -> DataFrame:
    return df.select("gene", "case_id", "source", nan_to_null(F.col("value")).alias("v"))


def _kept(cand) -> F.Column:
    return F.max(F.struct(F.col("source"), F.col("v")))


def resolve_cells(expression: DataFrame) -> DataFrame:
    """One row per (gene, case_id): ``n_rows``, ``n_sources``, ``n_values`` and the kept value."""
    cand = expression.select(
        "gene", "case_id", "source",
        F.when(F.isnan("value"), F.lit("nan")).when(F.col("value").isNull(), F.lit("null"))
        .otherwise(F.col("value").cast("string")).alias("value_key"),
        nan_to_null(F.col("value")).alias("v"))
    return (cand.groupBy("gene", "case_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("source").alias("n_sources"),
                 F.count_distinct("value_key").alias("n_values"),
                 F.max(F.struct("source", "v")).alias("kept"))
            .select("gene", "case_id", "n_rows", "n_sources", "n_values",
                    F.col("kept.v").alias("kept")))


def repeated_cells(expression: DataFrame) -> DataFrame:
    """Cells delivered more than once, with their sources, distinct values and kept value."""
    return resolve_cells(expression).where(F.col("n_rows") > 1)


def panel_features(expression: DataFrame, panel: list[str] = PANEL,
                   excluded: list[str] = EXCLUDED_SUBJECTS) -> DataFrame:
    """Subject x gene features: one row per non-excluded subject, one double per panel gene.

    The scan reads the panel's genes only.  Resolve and pivot are a single
    aggregation keyed by ``case_id``: each gene column is a conditional
    ``max(struct(source, value))``, combined before the shuffle.  Absent, NULL and NaN cells
    become 0.0; a subject without panel genes still gets a row of zeros.
    """
    rows = expression.where(~F.col("case_id").isin(excluded))
    cand = _candidate(rows.where(F.col("gene").isin(panel)))
    aggs = [F.max(F.when(F.col("gene") == g, F.struct("source", "v"))).alias(g.lower())
            for g in panel]
    wide = rows.select("case_id").distinct().join(cand.groupBy("case_id").agg(*aggs), "case_id", "left")
    return wide.select("case_id", *[F.coalesce(F.col(f"{g.lower()}.v"), F.lit(0.0)).alias(g.lower())
                                    for g in panel])


def expression_profile(expression: DataFrame) -> DataFrame:
    """Per gene: rows, sources, subjects, missing resolved cells and value moments."""
    cells = (_candidate(expression).groupBy("gene", "case_id")
             .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("source", "v")).alias("kept")))
    per_gene = cells.groupBy("gene").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_subjects"),
        F.count_if(F.col("kept.v").isNull()).alias("n_missing"),
        F.avg("kept.v").alias("mean"),
        F.stddev_pop("kept.v").alias("stddev"),
        F.min("kept.v").alias("min"),
        F.max("kept.v").alias("max"))
    sources = expression.groupBy("gene").agg(F.count_distinct("source").alias("n_sources"))
    return (per_gene.join(sources, "gene")
            .select("gene", "n_rows", "n_sources", "n_subjects", "n_missing",
                    "mean", "stddev", "min", "max"))


# Reference SQL of the resolved-cell rule, shared by the expression checks below.
_RESOLVED_CELLS_SQL = """
WITH e AS (
  SELECT gene, case_id, source, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
         CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan'
              ELSE CAST(value AS VARCHAR) END AS value_key
  FROM expression),
top AS (SELECT gene, case_id, max(source) AS src FROM e GROUP BY gene, case_id),
kept AS (
  SELECT e.gene, e.case_id, max(e.v) AS v
  FROM e JOIN top ON e.gene = top.gene AND e.case_id = top.case_id AND e.source = top.src
  GROUP BY e.gene, e.case_id)
"""

EXPRESSION_REPEATED_CELLS_SQL = _RESOLVED_CELLS_SQL + """
SELECT e.gene, e.case_id, count(*) AS n_rows, count(DISTINCT e.source) AS n_sources,
       count(DISTINCT e.value_key) AS n_values, any_value(k.v) AS kept
FROM e JOIN kept k ON e.gene = k.gene AND e.case_id = k.case_id
GROUP BY e.gene, e.case_id
HAVING count(*) > 1
"""

EXPRESSION_QC_SQL = _RESOLVED_CELLS_SQL + """
, g AS (SELECT gene, count(*) AS n_rows, count(DISTINCT source) AS n_sources,
               count(DISTINCT case_id) AS n_subjects FROM expression GROUP BY gene)
SELECT g.gene, g.n_rows, g.n_sources, g.n_subjects,
       count(*) FILTER (WHERE k.v IS NULL) AS n_missing,
       avg(k.v) AS mean, stddev_pop(k.v) AS stddev, min(k.v) AS min, max(k.v) AS max
FROM g JOIN kept k ON g.gene = k.gene
GROUP BY g.gene, g.n_rows, g.n_sources, g.n_subjects
"""

GENOMIC_ONLY_DATASET_SQL = _RESOLVED_CELLS_SQL + """
SELECT s.case_id,
""" + ",\n".join(
    f"  coalesce(max(k.v) FILTER (WHERE k.gene = '{g}'), 0.0) AS {g.lower()}" for g in PANEL) + """
FROM (SELECT DISTINCT case_id FROM expression
      WHERE case_id NOT IN (""" + ", ".join(f"'{s}'" for s in EXCLUDED_SUBJECTS) + """)) s
LEFT JOIN kept k ON k.case_id = s.case_id
GROUP BY s.case_id
"""

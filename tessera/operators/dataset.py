"""Modelling datasets: single-, two- and three-modality joins of the feature tables.

All three inputs are subject-level (one row per key after taking the latest
record), so the joins are key-partitioned sort-merge or broadcast joins picked
by Catalyst and AQE; nothing here grows with anything but subjects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.records import STORE_METADATA, latest_records
from tessera.operators.genomic import PANEL

LABEL = "survivalstatus"
KEY = "case_id"
IMAGING_KEY = "subject"
IMAGING_PREFIX = "original_"
MODES = ("genomic", "genomic-clinical", "multimodal")


def gene_columns(panel: list[str] = PANEL) -> list[str]:
    return [g.lower() for g in panel]


def imaging_feature_columns(imaging: DataFrame) -> list[str]:
    """Model features of the imaging table, in table order; diagnostics and paths are not."""
    return [c for c in imaging.columns if c.startswith(IMAGING_PREFIX)]


def one_per_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """One whole row per key, chosen deterministically (greatest row) when a key repeats."""
    return latest_records(df, key, order=[c for c in ["eventtime"] if c in df.columns])


def build_dataset(mode: str, genomic: DataFrame, clinical: DataFrame | None = None,
                  imaging: DataFrame | None = None, clinical_features: list[str] | None = None,
                  leakage: list[str] | None = None) -> DataFrame:
    """Join the modality tables into one modelling dataset.

    ``genomic``: one row per case_id with the panel genes.  ``clinical``:
    encoded rows with ``survivalstatus``; ``clinical_features`` lists its
    feature columns in model order.  ``imaging``: the current imaging records
    keyed by ``subject``.  Modes:

    * ``genomic``: key and genes, no label.
    * ``genomic-clinical``: clinical on the left, genes joined by case_id.
    * ``multimodal``: genomic on the left, clinical by case_id, imaging by the
      *clinical* key, so a subject without a clinical row also loses imaging.

    Missing features become 0; the label is never filled.  Leakage features
    and store bookkeeping are dropped.
    """
    if mode not in MODES:
        raise ValueError(f"unknown dataset mode {mode!r}; expected one of {MODES}")
    genes = gene_columns()
    g = genomic.select(KEY, *genes)
    if mode == "genomic":
        return g
    drop = set(leakage or [])
    clin_cols = [c for c in (clinical_features or []) if c not in drop]
    c = one_per_key(clinical.drop(*[x for x in STORE_METADATA if x in clinical.columns]))
    c = c.select(KEY, LABEL, *clin_cols)
    if mode == "genomic-clinical":
        joined = c.join(g, KEY, "left")
        return joined.select(KEY, F.col(LABEL), *_filled(clin_cols), *_filled(genes))
    img_cols = imaging_feature_columns(imaging)
    i = imaging.select(F.col(IMAGING_KEY).alias("_img_key"), *img_cols)
    cg = c.withColumnRenamed(KEY, "_clin_key")
    joined = (g.join(cg, g[KEY] == cg["_clin_key"], "left")
              .join(i, F.col("_clin_key") == F.col("_img_key"), "left"))
    return joined.select(KEY, F.col(LABEL), *_filled(genes), *_filled(clin_cols),
                         *_filled(img_cols))


def _filled(cols: list[str]) -> list:
    return [F.coalesce(F.col(f"`{c}`"), F.lit(0)).alias(c) for c in cols]

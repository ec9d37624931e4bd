"""Rank correlation between gene expression and image features across subjects."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.missing import nan_to_null
from tessera.session import ship_package

#: Image features that one task correlates with a gene at once.
BLOCK_FEATURES = 16
#: Fewer common subjects give no correlation.
MIN_SUBJECTS = 3


def mean_ranks(values: np.ndarray) -> np.ndarray:
    """Ranks from 1; equal values share the mean of their ranks."""
    _, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts - 1) / 2)[place]


def rank_correlation(one: np.ndarray, two: np.ndarray) -> tuple[int, float | None]:
    """Common subjects and Spearman's correlation over them; NaN marks a missing value."""
    both = ~(np.isnan(one) | np.isnan(two))
    n = int(both.sum())
    if n < MIN_SUBJECTS:
        return n, None
    a, b = (r - r.mean() for r in (mean_ranks(one[both]), mean_ranks(two[both])))
    size = np.sqrt((a @ a) * (b @ b))
    return n, float(np.clip(a @ b / size, -1, 1)) if size else None


def gene_feature_correlations(expression: DataFrame, images: DataFrame, features: list[str], subject: str = "subject") -> DataFrame:
    """Spearman's ``rho`` and the number of subjects ``n`` for every gene and image feature.

    ``expression`` has one row per delivered cell (``gene, case_id, source, value``); the greatest source counts,
    and in it the greatest value.  ``images`` has one row per ``subject``.  Every pair ranks the subjects that have both
    values anew, so a missing value of one feature costs the others nothing.  A task holds one gene's
    values and a few features; the table of images is repeated for each gene, never for each pair.
    """
    ship_package(expression.sparkSession)
    cells = expression.groupBy("gene", "case_id").agg(F.max(F.struct("source", nan_to_null(F.col("value")).alias("v"))).alias("kept")) \
        .select("gene", "case_id", F.col("kept.v").alias("v")).where(F.col("v").isNotNull())
    blocks = [features[k:k + BLOCK_FEATURES] for k in range(0, len(features), BLOCK_FEATURES)]
    rows = images.select(F.col(subject).alias("case_id"), F.posexplode(F.array(*[
        F.array(*[F.col(f"`{f}`").cast("double") for f in block]) for block in blocks])).alias("block", "x"))

    def correlate(group: pd.DataFrame) -> pd.DataFrame:
        gene, block = group["gene"].iloc[0], int(group["block"].iloc[0])
        known, values = group["v"].to_numpy(), np.array([[np.nan if x is None else x for x in row] for row in group["x"]], dtype=float)
        found = [(gene, name, *rank_correlation(known, values[:, k])) for k, name in enumerate(blocks[block])]
        return pd.DataFrame(found, columns=["gene", "feature", "n", "rho"])

    pairs = cells.join(rows, "case_id").groupBy("gene", "block").applyInPandas(correlate, "gene string, feature string, n long, rho double")
    every = expression.select("gene").distinct().select("gene", F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return every.join(pairs, ["gene", "feature"], "left").select(
        "gene", "feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.round(F.nanvl("rho", F.lit(None).cast("double")), 6).alias("rho"))

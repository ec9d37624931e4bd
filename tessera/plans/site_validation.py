"""Train a survival model on one site's clinical records and test it on the other site's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.joins import materialize
from tessera.functions.missing import is_missing
from tessera.operators import clinical as C
from tessera.operators.dataset import KEY, LABEL
from tessera.operators.modelling import metrics as M
from tessera.operators.modelling import pca as PC
from tessera.operators.modelling.manifest import build_manifest
from tessera.operators.modelling.model import Artefacts, fit_trees
from tessera.operators.modelling.scaling import SCALER_SCHEMA, scaler_stats, standardised_array
from tessera.plans.tabular import clinical_feature_columns, clinical_vocabulary, encoded_with
from tessera.session import new_work_path
from tessera.sources.tables import TableFolder


def fit_clinical_model(spark: SparkSession, tables_dir: str, folder: str, seed: int = 0) -> None:
    """Fit on every labelled record of the first site and save all parts, the vocabulary included, in ``folder``."""
    t = TableFolder(spark, tables_dir)
    vocabulary = clinical_vocabulary(t)
    leaking = set(C.leakage_features(vocabulary))
    features = [c for c in clinical_feature_columns(vocabulary) if c not in leaking]
    train = materialize(encoded_with(t, vocabulary).where(F.col(LABEL).isin(0, 1)).select(KEY, LABEL, *features))
    rows, n_train, n_varying = scaler_stats(train, features)
    scaler = spark.createDataFrame(rows, SCALER_SCHEMA).collect()
    x = standardised_array(scaler)
    components, variance, k, pca = PC.fit_pca(train.select(x.alias("x")), len(features), PC.standardised_trace(n_train, n_varying))
    signs = PC.orientation(pca, components, k)
    trees = fit_trees(PC.project(train.withColumn("label", F.col(LABEL)), x, pca, signs, [KEY, "label"]), n_train, seed)
    Artefacts(build_manifest(spark, train).collect(), scaler, PC.projection_table(spark, components, features, k).collect(),
              PC.variance_table(spark, variance, k).collect(), signs, pca, trees, vocabulary).save(spark, folder)


def unseen_values(vocabulary: list[tuple[str, str]]) -> Column:
    """How many categorical columns of a raw clinical row hold a value that the vocabulary lacks."""
    known = {c: [level for column, level in vocabulary if column == c] for c in C.categorical_columns()}
    return sum(((~is_missing(F.col(c)) & ~F.col(c).isin(levels)).cast("int") for c, levels in known.items()), F.lit(0))


def external_site_validation(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Score the second site's records with a model that never saw them, and report its metrics.

    ``folder`` holds a model saved by ``fit_clinical_model``; without it, one is fitted and saved under the
    shared folder.  Predictions and metrics over the labelled rows go to a new folder beside it.
    """
    if folder is None:
        folder = new_work_path(spark, "clinical-model")
        fit_clinical_model(spark, tables_dir, folder)
    saved = Artefacts.load(spark, folder)
    rows = C.drop_not_collected(C.other_site(TableFolder(spark, tables_dir).table("clinical")))
    encoded = C.encode(rows.withColumn("n_unseen", unseen_values(saved.vocabulary)), saved.vocabulary, ["n_unseen"])
    out = new_work_path(spark, "site-validation")
    saved.score(encoded, [KEY, LABEL, "n_unseen"]).write.parquet(f"{out}/predictions")
    scored = spark.read.parquet(f"{out}/predictions")
    M.classification_metrics(scored.where(F.col(LABEL).isNotNull()), LABEL).write.parquet(f"{out}/metrics")
    return scored

"""Jobs that build the multimodal dataset, fit, evaluate, export and score the model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.joins import materialize
from tessera.functions.records import live_records
from tessera.operators import clinical as C
from tessera.operators.dataset import KEY, LABEL, build_dataset
from tessera.operators.modelling import metrics as M
from tessera.operators.modelling import pca as PC
from tessera.operators.modelling.manifest import build_manifest, feature_names
from tessera.operators.modelling.model import Artefacts, fit_trees, with_features
from tessera.operators.modelling.scaling import SCALER_SCHEMA, fit_scaler, scaler_stats, \
    standardised_array
from tessera.operators.modelling.split import stratified_split as split_rows
from tessera.plans.tabular import clinical_feature_columns, clinical_vocabulary, encoded_with, \
    genomic_rows
from tessera.session import new_work_path
from tessera.sources.tables import TableFolder

TOP_FEATURES = 30        # features listed for a correlation circle
IMPORTANCE_COMPONENTS = 20


def multimodal_dataset(spark: SparkSession, tables_dir: str,
                       vocabulary: list[tuple[str, str]] | None = None) -> DataFrame:
    """Genomic rows left-joined to clinical rows and current imaging records (chained key).

    Scoring passes the ``vocabulary`` saved with its model; without one it is fitted on the export.
    """
    t = TableFolder(spark, tables_dir)
    vocab = clinical_vocabulary(t) if vocabulary is None else vocabulary
    encoded = encoded_with(t, vocab)
    imaging = live_records(t.table("imaging_store"), "subject")
    return build_dataset("multimodal", genomic_rows(t), encoded, imaging,
                         clinical_features=clinical_feature_columns(vocab),
                         leakage=C.leakage_features(vocab))


def modelling_dataset(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    """Dataset of one mode: genomic, genomic-clinical or multimodal; others raise."""
    from tessera.plans.tabular import genomic_clinical_dataset
    if mode == "multimodal":
        return multimodal_dataset(spark, tables_dir)
    if mode == "genomic-clinical":
        return genomic_clinical_dataset(spark, tables_dir)
    return build_dataset(mode, genomic_rows(TableFolder(spark, tables_dir)))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label value (NULL included) and the feature count."""
    ds = multimodal_dataset(spark, tables_dir)
    n_features = len(feature_names(ds))
    return ds.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")) \
        .select(LABEL, "n", F.lit(n_features).cast("int").alias("n_features"))


def feature_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered names, types and modalities of the multimodal features."""
    return build_manifest(spark, multimodal_dataset(spark, tables_dir))


# --- fitting ------------------------------------------------------------------------------

@dataclass
class Fit:
    dataset: DataFrame
    split: DataFrame
    features: list[str]
    scaler: list
    comps: np.ndarray
    variance: np.ndarray
    k: int
    projection: list
    manifest: list
    pca: object
    signs: list
    vocabulary: list[tuple[str, str]]


def fit_projection(spark: SparkSession, tables_dir: str, seed: int = 0) -> Fit:
    """Split, standardisation and PCA of the multimodal dataset of a table folder."""
    vocabulary = clinical_vocabulary(TableFolder(spark, tables_dir))
    return fit_dataset(multimodal_dataset(spark, tables_dir, vocabulary), vocabulary, seed)


def fit_dataset(dataset: DataFrame, vocabulary: list[tuple[str, str]], seed: int = 0) -> Fit:
    """Split, standardisation and PCA; the dataset is persisted for the stages that follow."""
    spark = dataset.sparkSession
    ds = dataset.persist()
    features = feature_names(ds)
    labelled = ds.where(F.col(LABEL).isNotNull()).select(KEY, F.col(LABEL).alias("label"))
    split = split_rows(labelled, KEY, "label", seed).persist()
    train = ds.join(split.where(F.col("split") == "train").select(KEY), KEY)
    rows, n_train, n_varying = scaler_stats(train, features)
    scaler = spark.createDataFrame(rows, SCALER_SCHEMA).collect()
    x = standardised_array(scaler)
    train_std = train.select(x.alias("x"))
    comps, variance, k, model = PC.fit_pca(train_std, len(features),
                                           PC.standardised_trace(n_train, n_varying))
    projection = PC.projection_table(spark, comps, features, k).collect()
    manifest = build_manifest(spark, ds).collect()
    return Fit(ds, split, features, scaler, comps, variance, k, projection, manifest, model,
               PC.orientation(model, comps, k), vocabulary)


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Train / validation / test membership of every labelled row, 72/8/20 per class."""
    ds = multimodal_dataset(spark, tables_dir)
    labelled = ds.where(F.col(LABEL).isNotNull()).select(KEY, F.col(LABEL).alias("label"))
    return split_rows(labelled, KEY, "label", seed)


def standardise_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of each feature over the training split."""
    ds = multimodal_dataset(spark, tables_dir).persist()
    labelled = ds.where(F.col(LABEL).isNotNull()).select(KEY, F.col(LABEL).alias("label"))
    train = ds.join(split_rows(labelled, KEY, "label").where("split = 'train'").select(KEY), KEY)
    return fit_scaler(spark, train, feature_names(ds))


def pca_variance_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept principal components with their variance, ratio and cumulative ratio."""
    f = fit_projection(spark, tables_dir)
    return PC.variance_table(spark, f.variance, f.k)


def _scores(f: Fit) -> DataFrame:
    x = standardised_array(f.scaler)
    rows = f.dataset.join(f.split.select(KEY, "split"), KEY, "left") \
        .withColumn("label", F.col(LABEL))
    return PC.project(rows, x, f.pca, f.signs, [KEY, "split", "label"])


def pca_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component scores of every dataset row with its split."""
    return _scores(fit_projection(spark, tables_dir)).select(KEY, "split", "scores")


def _loadings(spark: SparkSession, f: Fit, n_comp: int) -> DataFrame:
    rows = [(j, f.features[i], float(f.comps[i, j])) for j in range(n_comp)
            for i in range(len(f.features))]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def modality_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|loading| x explained-variance ratio per component and feature, also min-max scaled."""
    f = fit_projection(spark, tables_dir)
    n_comp = min(IMPORTANCE_COMPONENTS, f.k)
    total = float(np.sum(f.variance))
    ratio = spark.createDataFrame(
        [(j, float(f.variance[j] / total) if total else 0.0) for j in range(n_comp)],
        "component int, ratio double")
    modality = spark.createDataFrame([(r.feature_name, r.modality) for r in f.manifest],
                                     "feature string, modality string")
    w = Window.partitionBy("component")
    t = _loadings(spark, f, n_comp).join(ratio, "component").join(modality, "feature") \
        .withColumn("weighted", F.abs("loading") * F.col("ratio"))
    lo, hi = F.min("weighted").over(w), F.max("weighted").over(w)
    return t.select("component", "feature", "modality", "loading", "weighted",
                    F.when(hi == lo, F.lit(0.0)).otherwise((F.col("weighted") - lo) / (hi - lo))
                    .alias("scaled"))


def top_loading_features(spark: SparkSession, tables_dir: str, a: int = 0, b: int = 1) -> DataFrame:
    """The 30 features with the largest loadings on components a and b."""
    f = fit_projection(spark, tables_dir)
    d = f.comps.shape[1]
    la = f.comps[:, a] if a < d else np.zeros(len(f.features))
    lb = f.comps[:, b] if b < d else np.zeros(len(f.features))
    t = spark.createDataFrame([(n, float(x), float(y)) for n, x, y in zip(f.features, la, lb)],
                              "feature string, loading_a double, loading_b double")
    r = F.sqrt(F.col("loading_a") ** 2 + F.col("loading_b") ** 2)
    ranked = t.select("feature", "loading_a", "loading_b", r.alias("r")) \
        .orderBy(F.desc("r"), "feature").limit(TOP_FEATURES)
    return ranked.select(F.row_number().over(Window.orderBy(F.desc("r"), "feature")).cast("int")
                         .alias("rank"), "feature", "loading_a", "loading_b", "r")


@dataclass
class Trained:
    fit: Fit
    artefacts: Artefacts
    scores: DataFrame
    folder: str

    def release(self) -> None:
        """Free the cached rows; everything saved in ``folder`` stays."""
        for cached in (self.scores, self.fit.split, self.fit.dataset):
            cached.unpersist()


def train_model(spark: SparkSession, tables_dir: str, folder: str | None = None,
                seed: int = 0) -> Trained:
    """Fit the survival model of a table folder; see ``train_fitted``."""
    return train_fitted(fit_projection(spark, tables_dir, seed), folder, seed)


def train_fitted(f: Fit, folder: str | None = None, seed: int = 0) -> Trained:
    """Fit the trees on the training split, save the artefacts and test predictions in a new ``folder``."""
    spark = f.dataset.sparkSession
    folder = folder or new_work_path(spark, "survival-model")
    scores = _scores(f).persist()
    n_train = f.split.where("split = 'train'").count()
    model = fit_trees(scores.where("split = 'train'"), n_train, seed)
    art = Artefacts(f.manifest, f.scaler, f.projection,
                    PC.variance_table(spark, f.variance, f.k).collect(), f.signs, f.pca, model,
                    f.vocabulary)
    art.save(spark, folder)
    f.split.write.parquet(f"{folder}/split")
    test = f.dataset.join(f.split.where("split = 'test'").select(KEY, "label"), KEY)
    art.score(test, [KEY, "label"]).write.parquet(f"{folder}/test_predictions")
    return Trained(f, art, scores, folder)


def _logloss(df: DataFrame) -> F.Column:
    p = F.least(F.greatest(F.col("p"), F.lit(1e-15)), F.lit(1 - 1e-15))
    return F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))


def training_curve(t: Trained) -> DataFrame:
    """Mean log loss of train and validation rows after each boosting round.

    MLlib reports twice the log loss of the probability it predicts, so its
    per-round errors are halved.
    """
    spark = t.scores.sparkSession
    out = {}
    for split in ("train", "validation"):
        rows = with_features(t.scores.where(F.col("split") == split)) \
            .withColumn("label", F.col("label").cast("double"))
        out[split] = (t.artefacts.model.evaluateEachIteration(rows)
                      if rows.limit(1).count() else [None] * t.artefacts.model.getNumTrees)
    return spark.createDataFrame(
        [(i + 1, None if a is None else a / 2.0, None if b is None else b / 2.0)
         for i, (a, b) in enumerate(zip(out["train"], out["validation"]))],
        "round int, train_logloss double, validation_logloss double")


def gbt_training_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation log loss after each of the 50 boosting rounds."""
    return training_curve(train_model(spark, tables_dir))


def differing_scores(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows scored by either side, and those whose probability or class differ."""
    both = a.select(KEY, F.col("probability").alias("p1"), F.col("prediction").alias("c1")).join(
        b.select(KEY, F.col("probability").alias("p2"), F.col("prediction").alias("c2")), KEY, "full")
    same = F.col("p1").eqNullSafe(F.col("p2")) & F.col("c1").eqNullSafe(F.col("c2"))
    return both.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~same).alias("n_mismatch"))


def train_evaluate_model(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Split, standardise, project, train and report held-out metrics in one row.

    The saved model is loaded again and must score the test rows exactly as the trained one did.
    """
    return evaluate_model(train_model(spark, tables_dir, folder))


def evaluate_model(t: Trained) -> DataFrame:
    """Write the training curve and exports, check the saved model and report held-out metrics in one row."""
    spark = t.scores.sparkSession
    training_curve(t).write.parquet(f"{t.folder}/training_curve")
    export_training_files(t, f"{t.folder}/export")
    preds = spark.read.parquet(f"{t.folder}/test_predictions")
    again = Artefacts.load(spark, t.folder).score(t.fit.dataset.join(preds.select(KEY), KEY, "left_semi"))
    differing = differing_scores(preds, again).first()
    if differing.n_mismatch:
        raise RuntimeError(f"the reloaded model scores {differing.n_mismatch} of {differing.n_rows} test rows differently")
    return held_out_metrics(t)


def held_out_metrics(t: Trained) -> DataFrame:
    """Split sizes, component count and metrics of the stored test predictions, in one row."""
    m = M.classification_metrics(t.scores.sparkSession.read.parquet(f"{t.folder}/test_predictions"))
    sizes = t.fit.split.agg(*[F.count_if(F.col("split") == s).alias(f"n_{s}")
                              for s in ("train", "validation", "test")])
    return sizes.join(m, how="left").select(
        "n_train", "n_validation", "n_test", F.lit(t.fit.k).cast("int").alias("n_components"),
        "accuracy", F.col("precision_weighted").alias("precision"),
        F.col("recall_weighted").alias("recall"), F.col("f1_weighted").alias("f1"), "f1_positive")


#: Feature sets that ``modality_comparison`` knows: the modalities of the manifest, joined by hyphens.
DATA_TYPES = ("genomic", "genomic-clinical", "genomic-clinical-imaging")


def modality_comparison(spark: SparkSession, tables_dir: str, data_types: tuple[str, ...] = DATA_TYPES,
                        seed: int = 0) -> DataFrame:
    """Held-out metrics of one survival model per feature set, to see what each modality adds.

    The split depends on the seed, keys and labels alone, so every model is fitted and tested on the same subjects.
    """
    unknown = [d for d in data_types if d not in DATA_TYPES]
    if unknown:
        raise ValueError(f"unknown data types {unknown}; expected some of {DATA_TYPES}")
    vocabulary = clinical_vocabulary(TableFolder(spark, tables_dir))
    dataset = materialize(multimodal_dataset(spark, tables_dir, vocabulary).where(F.col(LABEL).isNotNull()))
    modality = {r.feature_name: r.modality for r in build_manifest(spark, dataset).collect()}
    rows = []
    for data_type in data_types:
        features = [f for f, m in modality.items() if m in data_type.split("-")]
        t = train_fitted(fit_dataset(dataset.select(KEY, LABEL, *features), vocabulary, seed), seed=seed)
        m = held_out_metrics(t).first()
        rows.append((data_type, len(features), m.n_train, m.n_test, m.n_components,
                     m.accuracy, m.precision, m.recall, m.f1, m.f1_positive))
        t.release()
    return spark.createDataFrame(rows, "data_type string, n_features int, n_train long, n_test long, n_components int, "
                                       "accuracy double, precision double, recall double, f1 double, f1_positive double")


def batch_scoring(spark: SparkSession, tables_dir: str, folder: str | None = None,
                  out_path: str | None = None) -> DataFrame:
    """Score every dataset row with saved artefacts (trained first when none are given)."""
    if folder is None:
        folder = train_model(spark, tables_dir).folder
    art = Artefacts.load(spark, folder)
    scored = art.score(multimodal_dataset(spark, tables_dir, art.vocabulary))
    out_path = out_path or new_work_path(spark, "batch-predictions")
    scored.write.parquet(out_path)
    return spark.read.parquet(out_path)


def model_artifact_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Save, reload and compare: rows scored, mismatches and whether everything loaded."""
    t = train_model(spark, tables_dir, folder)
    ds = t.fit.dataset
    try:
        loaded = Artefacts.load(spark, t.folder)
        ok = True
    except Exception:
        loaded, ok = None, False
    a = t.artefacts.score(ds)
    if loaded is None:
        return a.agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.lit(1)).alias("n_mismatch")) \
            .select("n_rows", "n_mismatch", F.lit(False).alias("loaded"))
    return differing_scores(a, loaded.score(ds)).withColumn("loaded", F.lit(ok))


def export_training_files(t: Trained, out: str) -> DataFrame:
    """Headerless label-first CSV per split, and the dataset with a header ordered by case_id."""
    spark = t.scores.sparkSession
    k = t.fit.k
    rows = []
    for split in ("train", "validation", "test"):
        s = t.scores.where(F.col("split") == split).select(
            F.col("label").cast("int").alias("label"),
            *[F.col("scores")[j].alias(f"pc{j}") for j in range(k)])
        path = f"{out}/{split}"
        s.write.option("header", False).csv(path)
        rows.append((split, spark.read.csv(path).count(), k + 1))
    ds = t.fit.dataset.orderBy(F.asc_nulls_last(KEY))
    ds.write.option("header", True).csv(f"{out}/dataset")
    rows.append(("dataset", spark.read.option("header", True).csv(f"{out}/dataset").count(),
                 len(ds.columns)))
    return spark.createDataFrame(rows, "output string, n_rows long, n_columns int")


def training_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write and count the CSV exports of the projected splits and the joined dataset."""
    t = train_model(spark, tables_dir, folder)
    return export_training_files(t, f"{t.folder}/export")

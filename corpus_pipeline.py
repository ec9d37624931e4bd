"""From raw documents to sampled token ids: filter, deduplicate, mix and encode a corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fold, labelled_texts
from tessera.llm.mixing import mixed_documents
from tessera.llm.near_duplicates import without_near_duplicates
from tessera.llm.pieces import MODEL_FILE, sample_segmentations
from tessera.llm.quality import THRESHOLD, TRAINING_ROWS, fit_quality_model, quality_scores
from tessera.llm.substrings import remove_repeated_passages
from tessera.llm.tables import read_table, written


def _recounted(docs: DataFrame) -> DataFrame:
    """Keep the length column true after texts were cut."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, learned from the ``labels`` table, rejects."""
    labelled = labelled_texts(docs, read_table(spark, sf_dir, "labels"), "quality", fold("doc_id", 5) != 0, TRAINING_ROWS)
    return quality_scores(docs, fit_quality_model(labelled), docs.columns).where(F.col("score") >= THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of nothing else goes."""
    cleaned = remove_repeated_passages(docs, spans="_removed")
    left = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) > 0
    return _recounted(cleaned.where(left | (F.size("_removed") == 0)).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    return _recounted(mixed_documents(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document as piece ids."""
    return sample_segmentations(docs, ["doc_id", "source"], os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Continuous scoring of score requests with Structured Streaming.

Requests are read as a file stream with a declared schema.  Spark's state
store remembers the request ids that the stream has seen, so retried copies
are dropped however late they come, without reading earlier answers.  Each
micro-batch is answered in ``foreachBatch``: ids are cleaned, joined to the
current features and scored with the saved artefacts.  Answers are appended
to ``answers/``, invalid requests also to ``quarantine/``.  Offsets and state
live in a checkpoint, and a batch that is run again replaces its own answers,
so a restart neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.joins import broadcast_if_small
from tessera.operators.dataset import KEY
from tessera.operators.modelling.model import Artefacts
from tessera.session import new_work_path
from tessera.sources.tables import SCORE_REQUEST_SCHEMA, TableFolder

ANSWER_COLUMNS = ["request_id", "case_id", "requested_at", "status", "probability", "prediction"]


def clean_id(col: F.Column) -> F.Column:
    """Trim surrounding white space and upper-case; NULL when nothing is left."""
    t = F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(t != "", t)


def answer_batch(requests: DataFrame, features: DataFrame, artefacts: Artefacts,
                 out_root: str, batch_id: int = 0) -> None:
    """Answer one micro-batch of different requests into ``out_root``.

    Each batch owns a folder ``batch_id=<n>`` of answers and one of quarantined requests.  A batch
    that is run again after a stop replaces both, so nothing is lost or repeated.  Every asked subject is
    scored once, and its score goes to the requests as a broadcast while the scores are small.
    """
    cleaned = requests.select("request_id", clean_id(F.col("case_id")).alias("case_id"), "requested_at").persist()
    asked = features.join(cleaned.select(KEY).where(F.col(KEY).isNotNull()).distinct(), KEY, "left_semi")
    scored = broadcast_if_small(artefacts.score(asked, [KEY]).withColumn("_known", F.lit(True)))
    status = (F.when(F.col(KEY).isNull(), "invalid")
              .when(F.col("_known").isNull(), "unknown_subject").otherwise("scored"))
    out = cleaned.join(scored, KEY, "left").select(
        "request_id", KEY, "requested_at", status.alias("status"), "probability", F.col("prediction").cast("int").alias("prediction"))
    out.write.mode("overwrite").parquet(f"{out_root}/answers/batch_id={batch_id}")
    cleaned.where(F.col(KEY).isNull()).select("request_id", "requested_at") \
        .write.mode("overwrite").parquet(f"{out_root}/quarantine/batch_id={batch_id}")
    cleaned.unpersist()


def start_scoring(spark: SparkSession, source_dir: str, features: DataFrame, artefacts: Artefacts,
                  out_root: str, file_glob: str = "*.parquet", max_files: int | None = None,
                  available_now: bool = True):
    """Start the scoring stream; returns the ``StreamingQuery``.

    The ids of all answered requests stay in the stream's state.  For very many of them, set
    ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB store, which keeps them on disk.
    """
    reader = spark.readStream.schema(SCORE_REQUEST_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_dir).dropDuplicates(["request_id"])
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: answer_batch(df, features, artefacts, out_root, batch_id)) \
        .option("checkpointLocation", f"{out_root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_scoring(spark: SparkSession, tables_dir: str, folder: str | None = None,
                   out_root: str | None = None) -> DataFrame:
    """Answer every request that has arrived, then return all answers written so far."""
    from tessera.plans.modelling import multimodal_dataset, train_model
    if folder is None:
        folder = train_model(spark, tables_dir).folder
    artefacts = Artefacts.load(spark, folder)
    out_root = out_root or new_work_path(spark, "score-stream")
    features = multimodal_dataset(spark, tables_dir, artefacts.vocabulary).checkpoint()
    # A stream takes a single file only by a pattern; this one fits the table's exact name, and a folder of it too.
    table = TableFolder(spark, tables_dir).path("score_requests")
    q = start_scoring(spark, f"{table[:-1]}[{table[-1]}]", features, artefacts, out_root)
    q.awaitTermination()
    return spark.read.parquet(f"{out_root}/answers").select(*ANSWER_COLUMNS)

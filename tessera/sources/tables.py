"""Declared schemas of the raw tables and a reader for a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Clinical export columns, in export order, as read from the CSV (all text).
CLINICAL_COLUMNS = [
    "case_id", "patient_affiliation", "age_at_histological_diagnosis", "weight_lbs", "gender",
    "ethnicity", "smoking_status", "pack_years", "quit_smoking_year", "gg",
    "tumor_location_choice_rul", "tumor_location_choice_rml", "tumor_location_choice_rll",
    "tumor_location_choice_lul", "tumor_location_choice_lll", "tumor_location_choice_l_lingula",
    "tumor_location_choice_unknown", "histology", "pathological_t_stage", "pathological_n_stage",
    "pathological_m_stage", "histopathological_grade", "lymphovascular_invasion",
    "pleural_invasion_elastic_visceral_or_parietal", "egfr_mutation_status",
    "kras_mutation_status", "alk_translocation_status", "adjuvant_treatment", "chemotherapy",
    "radiation", "recurrence", "recurrence_location", "date_of_recurrence",
    "date_of_last_known_alive", "survival_status", "date_of_death", "time_to_death_days",
    "ct_date", "days_between_ct_and_surgery", "pet_date",
]

CLINICAL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CLINICAL_COLUMNS])

EXPRESSION_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("gene", T.StringType()),
    T.StructField("case_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

ROSTER_SCHEMA = T.StructType([
    T.StructField("subject", T.StringType()),
    T.StructField("enrolled_at", T.TimestampType()),
])

DICOM_HEADER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("study_uid", T.StringType()),
    T.StructField("series_uid", T.StringType()),
    T.StructField("modality", T.StringType()),
    T.StructField("sop_uid", T.StringType()),
    T.StructField("instance_number", T.IntegerType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("dr", T.DoubleType()),
    T.StructField("dc", T.DoubleType()),
    T.StructField("rows", T.IntegerType()),
    T.StructField("cols", T.IntegerType()),
    T.StructField("n_frames", T.IntegerType()),
    T.StructField("ref_uids", T.ArrayType(T.StringType())),
    T.StructField("acquired_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
])

CT_PIXELS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
])

SEG_FRAMES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("mask", T.ArrayType(T.IntegerType())),
])

SCORE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("case_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

DECLARED = {
    "clinical": CLINICAL_SCHEMA,
    "expression": EXPRESSION_SCHEMA,
    "roster": ROSTER_SCHEMA,
    "dicom_headers": DICOM_HEADER_SCHEMA,
    "ct_pixels": CT_PIXELS_SCHEMA,
    "seg_frames": SEG_FRAMES_SCHEMA,
    "score_requests": SCORE_REQUEST_SCHEMA,
}


class TableFolder:
    """A folder holding one ``<name>.parquet`` per table.

    Tables with a declared schema are read with it; a column that the stored
    table lacks raises at once and is named.  The imaging feature history is
    read as stored because its feature columns are data-defined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stored_columns(self, name: str) -> list[str]:
        """The columns that the stored table really has, in order."""
        return self.spark.read.parquet(self.path(name)).columns

    def table(self, name: str) -> DataFrame:
        schema = DECLARED.get(name)
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        stored = self.stored_columns(name)
        missing = [c for c in schema.names if c not in stored]
        if missing:
            raise ValueError(f"table {name} lacks the columns {missing}")
        return self.spark.read.schema(schema).parquet(self.path(name))

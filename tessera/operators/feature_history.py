"""Audits of a feature table's offline history: versions, repeats, deletions, readiness.

Every "latest record" here is a ``max(struct(...))`` per key, so a subject
holding a large share of the history is combined map-side instead of being
sorted whole inside one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.records import STORE_METADATA, STORE_ORDER, latest_status

KEY = "subject"


def record_encoding(store: DataFrame, key: str = KEY, event_time: str = "eventtime") -> DataFrame:
    """Each row as ``(feature_name, value_as_string)`` pairs, one per non-metadata column.

    NULL becomes ``nan``; numbers are written as decimal text that parses
    back to the same value.  A projection and an explode: no shuffle.
    """
    cols = [c for c in store.columns if c not in STORE_METADATA]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature_name"),
                 F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("nan")).alias("value_as_string"))
        for c in cols]))
    return (store.select(F.col(key), F.col(event_time), pairs.alias("p"))
            .select(key, event_time, "p.feature_name", "p.value_as_string"))


def history_audit(store: DataFrame, key: str = KEY) -> DataFrame:
    """Per subject: rows, distinct rows, live versions, deletions, late writes, latest deletion."""
    distinct = store.groupBy(*[F.col(f"`{c}`") for c in store.columns]) \
        .agg(F.count(F.lit(1)).alias("_n"))
    distinct = distinct.persist()
    per_key = distinct.groupBy(key).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct(F.when(~F.col("is_deleted"), F.col("eventtime"))).alias("n_versions"),
        F.count_if(F.col("is_deleted")).alias("n_deletions"),
        F.max(F.struct(*[F.col(c) for c in STORE_ORDER])).alias("_latest"))
    # Earliest write among rows with a strictly newer event time, per (key, eventtime).
    per_time = distinct.groupBy(key, "eventtime").agg(F.min("write_time").alias("_min_wt"))
    newer = Window.partitionBy(key).orderBy(F.desc("eventtime")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_time = per_time.select(key, "eventtime", F.min("_min_wt").over(newer).alias("_newer_wt"))
    late = (distinct.where(~F.col("is_deleted")).select(key, "eventtime", "write_time")
            .join(per_time, [key, "eventtime"])
            .groupBy(key).agg(F.count_if(F.col("write_time") > F.col("_newer_wt")).alias("n_late")))
    return (per_key.join(late, key, "left")
            .select(key, "n_rows", "n_distinct", "n_versions", "n_deletions",
                    F.coalesce("n_late", F.lit(0)).alias("n_late"),
                    F.col("_latest.is_deleted").alias("latest_is_deleted")))


def readiness(store: DataFrame, expected: int = 123, key: str = KEY) -> DataFrame:
    """One row: history rows, distinct subjects, live subjects and whether enough are live."""
    per_key = store.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct(*[F.col(c) for c in STORE_ORDER])).alias("_latest"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.col(key)).alias("n_subjects"),
        F.count_if(~F.col("_latest.is_deleted")).alias("n_live"),
    ).select("n_rows", "n_subjects", "n_live", F.lit(expected).cast("int").alias("expected"),
             (F.col("n_live") >= expected).alias("ready"))


def done_subjects(store: DataFrame, key: str = KEY) -> DataFrame:
    """Subjects whose latest record is live."""
    return latest_status(store, key).where(~F.col("latest_is_deleted")).select(key)


def resume_pending(roster: DataFrame, headers: DataFrame, store: DataFrame) -> DataFrame:
    """Roster subjects with imaging files but no live imaging record."""
    files = headers.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_distinct("study_uid").alias("n_studies"))
    return (files.join(roster.select("subject"), "subject", "left_semi")
            .join(done_subjects(store), "subject", "left_anti")
            .select("subject", "n_files", "n_studies"))


def modality_coverage(roster: DataFrame, clinical: DataFrame, expression: DataFrame,
                      headers: DataFrame, store: DataFrame) -> DataFrame:
    """Per id seen anywhere: which tables hold it and how many modalities are usable."""
    flags = ["in_roster", "has_clinical", "has_expression", "has_imaging_files",
             "has_readable_ct", "has_imaging_record"]

    def tagged(df: DataFrame, id_col: str, **on) -> DataFrame:
        return df.select(F.col(id_col).alias("subject"),
                         *[F.lit(on.get(f, False)).alias(f) if not isinstance(on.get(f), F.Column)
                           else on[f].alias(f) for f in flags])

    readable_ct = F.col("error").isNull() & (F.col("modality") == "CT")
    record = latest_status(store, "subject").select(
        "subject", (~F.col("latest_is_deleted")).alias("live"))
    parts = [
        tagged(roster, "subject", in_roster=True),
        tagged(clinical, "case_id", has_clinical=True),
        tagged(expression, "case_id", has_expression=True),
        tagged(headers, "subject", has_imaging_files=True, has_readable_ct=readable_ct),
        tagged(record, "subject", has_imaging_record=F.col("live")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    out = union.where(F.col("subject").isNotNull()).groupBy("subject") \
        .agg(*[F.max(F.coalesce(F.col(f), F.lit(False))).alias(f) for f in flags])
    n = sum(F.col(f).cast("int") for f in ["has_clinical", "has_expression", "has_imaging_record"])
    return out.select("subject", *flags, n.cast("int").alias("n_modalities"))


_LATEST_SQL = """
latest AS (
  SELECT subject, is_deleted FROM (
    SELECT subject, is_deleted, row_number() OVER (PARTITION BY subject ORDER BY eventtime DESC,
           write_time DESC, api_invocation_time DESC, is_deleted DESC) AS rn
    FROM imaging_store) WHERE rn = 1)
"""

FEATURE_READINESS_SQL = "WITH " + _LATEST_SQL + """
SELECT (SELECT count(*) FROM imaging_store) AS n_rows,
       (SELECT count(DISTINCT subject) FROM imaging_store) AS n_subjects,
       (SELECT count(*) FROM latest WHERE NOT is_deleted) AS n_live,
       CAST(123 AS INTEGER) AS expected,
       (SELECT count(*) FROM latest WHERE NOT is_deleted) >= 123 AS ready
"""

FEATURE_HISTORY_AUDIT_SQL = "WITH " + _LATEST_SQL + """,
d AS (SELECT DISTINCT * FROM imaging_store),
late AS (
  SELECT r.subject, count(*) AS n_late FROM d r
  WHERE NOT r.is_deleted AND EXISTS (
    SELECT 1 FROM imaging_store s WHERE s.subject = r.subject AND s.eventtime > r.eventtime
      AND r.write_time > s.write_time)
  GROUP BY r.subject),
per AS (
  SELECT subject, count(*) AS n_distinct,
         count(DISTINCT eventtime) FILTER (WHERE NOT is_deleted) AS n_versions,
         count(*) FILTER (WHERE is_deleted) AS n_deletions
  FROM d GROUP BY subject),
nr AS (SELECT subject, count(*) AS n_rows FROM imaging_store GROUP BY subject)
SELECT nr.subject, nr.n_rows, per.n_distinct, per.n_versions, per.n_deletions,
       coalesce(late.n_late, 0) AS n_late, latest.is_deleted AS latest_is_deleted
FROM nr JOIN per USING (subject) JOIN latest USING (subject) LEFT JOIN late USING (subject)
"""

IMAGING_RESUME_PENDING_SQL = "WITH " + _LATEST_SQL + """
SELECT h.subject, count(*) AS n_files, count(DISTINCT h.study_uid) AS n_studies
FROM dicom_headers h
WHERE h.subject IN (SELECT subject FROM roster)
  AND h.subject NOT IN (SELECT subject FROM latest WHERE NOT is_deleted)
GROUP BY h.subject
"""

MODALITY_COVERAGE_SQL = "WITH " + _LATEST_SQL + """,
ids AS (SELECT subject AS id FROM roster UNION SELECT case_id FROM clinical
        UNION SELECT case_id FROM expression UNION SELECT subject FROM dicom_headers
        UNION SELECT subject FROM imaging_store)
SELECT id AS subject,
  id IN (SELECT subject FROM roster) AS in_roster,
  id IN (SELECT case_id FROM clinical) AS has_clinical,
  id IN (SELECT case_id FROM expression) AS has_expression,
  id IN (SELECT subject FROM dicom_headers) AS has_imaging_files,
  id IN (SELECT subject FROM dicom_headers WHERE error IS NULL AND modality = 'CT') AS has_readable_ct,
  id IN (SELECT subject FROM latest WHERE NOT is_deleted) AS has_imaging_record,
  CAST((id IN (SELECT case_id FROM clinical))::INT + (id IN (SELECT case_id FROM expression))::INT
       + (id IN (SELECT subject FROM latest WHERE NOT is_deleted))::INT AS INTEGER) AS n_modalities
FROM ids WHERE id IS NOT NULL
"""

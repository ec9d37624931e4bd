"""Clinical export: cohort and sentinel filters, one-hot vocabulary, encoding, profiles.

The export is read as text.  The vocabulary is fitted with one explode over
the categorical columns and one aggregation; it is the only thing collected,
behind a size cap, and encoding is then a single projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.missing import NOT_COLLECTED, is_missing, text_or_null
from tessera.functions.names import clean_column_name, find_collisions, indicator_name, \
    indicator_name_col
from tessera.sources.tables import CLINICAL_COLUMNS

KEY = "case_id"
LABEL = "survival_status"
# Measurements carried through as doubles.
NUMERIC_COLUMNS = ["age_at_histological_diagnosis", "weight_lbs", "pack_years",
                   "time_to_death_days", "days_between_ct_and_surgery"]
# Date and year columns the clinical job drops.
DATE_COLUMNS = ["quit_smoking_year", "date_of_recurrence", "date_of_last_known_alive",
                "date_of_death", "ct_date", "pet_date"]
# Columns whose "Not Collected" rows are left out.
SENTINEL_COLUMNS = ["weight_lbs", "pack_years"]
# Text that marks a subject of the second site.
OTHER_SITE_MARK = "AMC"
# Columns that leak the outcome: time to death, recurrence, treatment and pathological stage.
LEAKAGE_COLUMNS = ["time_to_death_days", "recurrence", "recurrence_location", "adjuvant_treatment",
                   "chemotherapy", "radiation", "pathological_t_stage", "pathological_n_stage",
                   "pathological_m_stage"]
# Label text and its class.
LABEL_CODES = {"Dead": 1, "Alive": 0}


def categorical_columns(columns: list[str] = CLINICAL_COLUMNS) -> list[str]:
    skip = {KEY, LABEL, *NUMERIC_COLUMNS, *DATE_COLUMNS}
    return [c for c in columns if c not in skip]


def store_name(column: str) -> str:
    """Store name of a carried-through column: underscores deleted, lower-cased."""
    return clean_column_name(column).lower()


def cohort(clinical: DataFrame) -> DataFrame:
    """Rows of the imaging cohort's site: ``case_id`` does not contain the other site's mark."""
    return clinical.where(~F.col(KEY).contains(OTHER_SITE_MARK))


def other_site(clinical: DataFrame) -> DataFrame:
    """Rows of the second site."""
    return clinical.where(F.col(KEY).contains(OTHER_SITE_MARK))


def drop_not_collected(rows: DataFrame) -> DataFrame:
    """Drop rows whose weight or pack-years is the sentinel; NULL and missing rows stay."""
    cond = F.lit(True)
    for c in SENTINEL_COLUMNS:
        cond = cond & ~F.col(c).eqNullSafe(NOT_COLLECTED)
    return rows.where(cond)


def reject_reason(clinical: DataFrame) -> DataFrame:
    """Each input row with the first reason the clinical job leaves it out, or NULL."""
    sentinel = F.lit(False)
    for c in SENTINEL_COLUMNS:
        sentinel = sentinel | F.col(c).eqNullSafe(NOT_COLLECTED)
    reason = (F.when(F.col(KEY).contains(OTHER_SITE_MARK), "other_site")
              .when(sentinel, "not_collected"))
    return clinical.withColumn("reason", reason)


def count_rejects(rejected: DataFrame) -> DataFrame:
    """Quarantine summary: rows left out per ``case_id`` and first reason."""
    return rejected.groupBy(KEY, "reason").agg(F.count(F.lit(1)).alias("n"))


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (column, value) with the column's export position."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(CLINICAL_COLUMNS.index(c)
                 if c in CLINICAL_COLUMNS else i).alias("col_pos"), F.col(c).alias("level"))
        for i, c in enumerate(columns)]))
    return df.select(cells.alias("cell")).select("cell.*")


def fit_vocabulary(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct non-missing values per categorical column, with position and feature name.

    ``position`` runs over columns in export order and values in code-point
    order; the window orders the already-aggregated vocabulary, which is
    bounded by the number of levels, not by rows.
    """
    columns = columns or categorical_columns(rows.columns)
    counts = (_long(rows, columns).where(~is_missing(F.col("level")))
              .groupBy("column_name", "col_pos", "level").agg(F.count(F.lit(1)).alias("n_rows")))
    order = Window.orderBy("col_pos", "level")
    return counts.select(
        "column_name", "level",
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        indicator_name_col(F.col("column_name"), F.col("level")).alias("feature_name"),
        "n_rows")


def vocabulary_drift(vocabulary: DataFrame, export: DataFrame) -> DataFrame:
    """Compare the values of another export with a fitted vocabulary, before encoding with it.

    One row per categorical column and value found on either side, with its rows there.  ``status`` is
    known, new (it encodes as all zeros) or vanished (its column stays, all zeros).
    """
    found = (_long(export, categorical_columns()).where(~is_missing(F.col("level")))
             .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n_new")))
    both = vocabulary.select("column_name", "level", F.col("n_rows").alias("n_known")) \
        .join(found, ["column_name", "level"], "full")
    status = F.when(F.col("n_new").isNull(), "vanished").when(F.col("n_known").isNull(), "new").otherwise("known")
    return both.select("column_name", "level", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_known", "n_new")],
                       status.alias("status"))


def collect_vocabulary(vocabulary: DataFrame, limit: int | None = None) -> list[tuple[str, str]]:
    """The fitted ``(column, level)`` pairs in position order; more than ``limit`` raise."""
    rows = vocabulary.select("column_name", "level", "position").collect()
    if limit is not None and len(rows) > limit:
        raise ValueError(f"one-hot vocabulary exceeds {limit} entries")
    return [(r.column_name, r.level) for r in sorted(rows, key=lambda r: r.position)]


def encode(rows: DataFrame, vocab: list[tuple[str, str]], carry: Sequence[str] = ()) -> DataFrame:
    """Encoded feature rows: key, indicators in vocabulary order, numerics, 0/1 label, columns in ``carry``.

    Values unseen at fit time give all-zero indicators.  Numerics that are
    missing or not numbers become 0.0; the label maps Dead to 1, Alive and
    missing to 0, other text to NULL.  Raises if two output names collide.
    """
    names = [indicator_name(c, v) for c, v in vocab]
    numeric_names = [store_name(c) for c in NUMERIC_COLUMNS]
    collisions = find_collisions([KEY, *names, *numeric_names, "survivalstatus", "eventtime"])
    if collisions:
        raise ValueError(f"feature names collide after cleaning: {collisions}")
    indicators = [F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(n)
                  for (c, v), n in zip(vocab, names)]
    numerics = [F.coalesce(text_or_null(F.col(c)).try_cast("double"), F.lit(0.0)).alias(n)
                for c, n in zip(NUMERIC_COLUMNS, numeric_names)]
    label = F.when(is_missing(F.col(LABEL)), F.lit(0))
    for text, code in LABEL_CODES.items():
        label = label.when(F.col(LABEL) == text, F.lit(code))
    return rows.select(F.col(KEY), *indicators, *numerics, label.cast("int").alias("survivalstatus"), *carry)


def missing_profile(clinical: DataFrame) -> DataFrame:
    """Per raw column: rows, missing values, the sentinel and distinct other values."""
    columns = clinical.columns
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(c).alias("v"))
        for i, c in enumerate(columns)]))
    long = clinical.select(cells.alias("cell")).select("cell.*")
    # Aggregate per distinct value first: partial sums keep repeated values off the wire.
    per_value = long.groupBy("column_name", "position", "v").agg(F.count(F.lit(1)).alias("n"))
    other = ~is_missing(F.col("v")) & (F.col("v") != NOT_COLLECTED)
    return per_value.groupBy("column_name", "position").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(is_missing(F.col("v")), F.col("n"))), F.lit(0)).alias("n_missing"),
        F.coalesce(F.sum(F.when(F.col("v") == NOT_COLLECTED, F.col("n"))), F.lit(0))
        .alias("n_not_collected"),
        F.count_if(other).alias("n_distinct"),
    ).select("column_name", F.col("position").cast("int"), F.col("n_rows").cast("long"),
             F.col("n_missing").cast("long"), F.col("n_not_collected").cast("long"),
             F.col("n_distinct").cast("long"))


def column_names(spark: SparkSession, columns: list[str]) -> DataFrame:
    """Store names of the raw header and whether they collide after lower-casing."""
    clean = [clean_column_name(c, KEY) for c in columns]
    lower = [c.lower() for c in clean]
    rows = [(raw, i, c, lo, lower.count(lo) > 1) for i, (raw, c, lo) in
            enumerate(zip(columns, clean, lower))]
    schema = T.StructType([
        T.StructField("raw_name", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("clean_name", T.StringType()), T.StructField("lower_name", T.StringType()),
        T.StructField("collides", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def leakage_features(vocab: list[tuple[str, str]]) -> list[str]:
    """Store names of every feature derived from a leakage column."""
    out = [indicator_name(c, v) for c, v in vocab if c in LEAKAGE_COLUMNS]
    out += [store_name(c) for c in NUMERIC_COLUMNS if c in LEAKAGE_COLUMNS]
    return out


# --- reference SQL of the clinical profiles -----------------------------------------------

def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _missing_sql(col: str) -> str:
    from tessera.functions.missing import CSV_NULL_TOKENS
    return f"({col} IS NULL OR {col} IN ({_sql_list(CSV_NULL_TOKENS)}))"


def _cells_sql(columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {CLINICAL_COLUMNS.index(c)} AS col_pos, {c} AS level "
        f"FROM clinical" for c in columns)


CLINICAL_MISSING_PROFILE_SQL = f"""
WITH cells AS ({_cells_sql(CLINICAL_COLUMNS)})
SELECT column_name, CAST(col_pos AS INTEGER) AS position, count(*) AS n_rows,
       count(*) FILTER (WHERE {_missing_sql('level')}) AS n_missing,
       count(*) FILTER (WHERE level = '{NOT_COLLECTED}') AS n_not_collected,
       count(DISTINCT level) FILTER (WHERE NOT {_missing_sql('level')}
                                     AND level <> '{NOT_COLLECTED}') AS n_distinct
FROM cells GROUP BY column_name, col_pos
"""

ONE_HOT_VOCABULARY_SQL = f"""
WITH cells AS ({_cells_sql(categorical_columns())}),
kept AS (SELECT c.* FROM cells c WHERE NOT {_missing_sql('level')}),
rows_used AS (SELECT column_name, col_pos, level, count(*) AS n_rows FROM kept
              WHERE column_name IS NOT NULL GROUP BY column_name, col_pos, level),
named AS (SELECT *, replace(column_name, '_', '') || '_' ||
                 regexp_replace(level, '[ \\-%/<>()=,:]', '', 'g') AS raw FROM rows_used)
SELECT column_name, level,
       CAST(row_number() OVER (ORDER BY col_pos, level) - 1 AS INTEGER) AS position,
       lower(CASE WHEN length(raw) >= 64 THEN left(raw, 60) ELSE raw END) AS feature_name,
       n_rows
FROM named
"""
# The vocabulary is fitted on the cohort only: rows of the other site are removed first.
ONE_HOT_VOCABULARY_SQL = ONE_HOT_VOCABULARY_SQL.replace(
    "FROM clinical", f"FROM clinical WHERE NOT contains(case_id, '{OTHER_SITE_MARK}')")

CLINICAL_REJECTS_SQL = f"""
SELECT case_id, reason, count(*) AS n FROM (
  SELECT case_id,
         CASE WHEN contains(case_id, '{OTHER_SITE_MARK}') THEN 'other_site'
              WHEN weight_lbs IS NOT DISTINCT FROM '{NOT_COLLECTED}'
                OR pack_years IS NOT DISTINCT FROM '{NOT_COLLECTED}' THEN 'not_collected'
         END AS reason
  FROM clinical) r
WHERE reason IS NOT NULL
GROUP BY case_id, reason
"""

"""Survival over time after the CT scan, as product-limit (Kaplan-Meier) estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.missing import is_missing

START = "ct_date"
#: The date up to which a subject was followed, by status.
END = {"Dead": "date_of_death", "Alive": "date_of_last_known_alive"}


def export_date(text: Column) -> Column:
    """The date of an ``M/D/YYYY`` text; NULL for other texts and days that don't exist."""
    return F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_timestamp(text, F.lit("M/d/yyyy")).cast("date"))


def followed(clinical: DataFrame) -> DataFrame:
    """Rows with a known status and both dates, and ``day``: whole days from the scan to the end date."""
    end = F.coalesce(*[F.when(F.col("survival_status") == status, export_date(F.col(c))) for status, c in END.items()])
    return clinical.withColumn("day", F.datediff(end, export_date(F.col(START)))).where("day >= 0")


def survival_curves(rows: DataFrame, columns: list[str], subject: str = "case_id") -> DataFrame:
    """A curve for each value of each column: deaths, subjects at risk and survival on every day with a death.

    ``rows`` come from ``followed``.  Repeated rows of a subject count once.  Rows are summed to days first,
    so the running sums and products see one row per day, however many subjects a value has.  Someone last
    seen alive on a day is still at risk on it.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns]))
    entries = rows.select(cells.alias("c"), subject, "survival_status", "day").select("c.*", subject, "survival_status", "day") \
        .where(~is_missing(F.col("level"))).distinct()
    days = entries.groupBy("column_name", "level", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("survival_status") == "Dead").alias("n_deaths"))
    group = Window.partitionBy("column_name", "level")
    later = group.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = group.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("n_at_risk", F.sum("n").over(later)).where("n_deaths > 0") \
        .withColumn("survival", F.product(1 - F.col("n_deaths") / F.col("n_at_risk")).over(so_far)) \
        .select("column_name", "level", "day", "n_at_risk", "n_deaths", "survival")

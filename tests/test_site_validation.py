"""The second site's scores come from a model that never saw its records."""

import tempfile

from pyspark.sql import functions as F

from tessera.plans import site_validation
from tessera.sources.tables import CLINICAL_SCHEMA


def test_leaving_rows_out_changes_no_other_score(spark, sf001):
    clinical = spark.read.parquet(f"{sf001}/clinical.parquet")
    site = F.col("case_id").contains("AMC")
    usable = clinical.where(site & ~F.coalesce(F.col("weight_lbs"), F.lit("")).eqNullSafe("Not Collected")
                            & ~F.coalesce(F.col("pack_years"), F.lit("")).eqNullSafe("Not Collected"))
    whole = site_validation.external_site_validation(spark, sf001)
    assert whole.columns == ["case_id", "survivalstatus", "n_unseen", "probability", "prediction"]
    scores = {r.case_id: r for r in whole.collect()}
    assert whole.count() == usable.count() > 1
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in scores.values())
    gone, folder = min(scores), tempfile.mkdtemp(prefix="site-")
    clinical.where(F.col("case_id") != gone).write.parquet(f"{folder}/clinical.parquet")
    fewer = {r.case_id: r for r in site_validation.external_site_validation(spark, folder).collect()}
    assert set(fewer) == set(scores) - {gone}
    assert all(r.n_unseen == scores[c].n_unseen and abs(r.probability - scores[c].probability) < 1e-9 for c, r in fewer.items())


def test_unseen_values_are_counted(spark):
    """Made-up rows: a known value, one in other case, a missing one, and a value of another column."""
    rows = [("Male", "Never"), ("male", "NA"), (None, "Male"), ("other", "other")]
    raw = spark.createDataFrame([dict.fromkeys(CLINICAL_SCHEMA.names) | {"gender": g, "smoking_status": s} for g, s in rows], CLINICAL_SCHEMA)
    count = site_validation.unseen_values([("gender", "Male"), ("smoking_status", "Never")])
    assert [r.n for r in raw.select(count.alias("n")).collect()] == [0, 1, 1, 2]

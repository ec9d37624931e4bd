import math

from tessera.operators import feature_history as H
from tessera.plans import store as P
from tests.compare import assert_same


def test_readiness_matches_sql(spark, sf001):
    assert_same(P.feature_readiness(spark, sf001), sf001, H.FEATURE_READINESS_SQL)


def test_history_audit_matches_sql(spark, sf001):
    assert_same(P.feature_history_audit(spark, sf001), sf001, H.FEATURE_HISTORY_AUDIT_SQL)


def test_resume_pending_matches_sql(spark, sf001):
    assert_same(P.imaging_resume_pending(spark, sf001), sf001, H.IMAGING_RESUME_PENDING_SQL)


def test_coverage_matches_sql(spark, sf001):
    assert_same(P.modality_coverage(spark, sf001), sf001, H.MODALITY_COVERAGE_SQL)


def test_definitions(spark, sf001):
    rows = P.feature_definitions(spark, sf001).orderBy("position").collect()
    assert len(rows) == 116
    assert [r.feature_name for r in rows if r.is_record_key] == ["subject"]
    assert [r.feature_name for r in rows if r.is_event_time] == ["eventtime"]
    by = {r.feature_name: r.feature_type for r in rows}
    assert by["diagnostics_mask_original_voxelnum"] == "Integral"
    assert by["eventtime"] == "Fractional" and by["imagename"] == "String"


def test_record_encoding_round_trips(spark, sf001):
    store = P.TableFolder(spark, sf001).table("imaging_store")
    enc = P.feature_record_encoding(spark, sf001)
    assert enc.count() == store.count() * 116
    first = store.limit(1).collect()[0].asDict()
    pairs = {r.feature_name: r.value_as_string for r in enc.where(
        (enc.subject == first["subject"]) & (enc.eventtime == first["eventtime"])).collect()}
    for name, value in first.items():
        if name in ("write_time", "api_invocation_time", "is_deleted"):
            continue
        text = pairs[name]
        if value is None:
            assert text == "nan"
        elif isinstance(value, float):
            assert float(text) == value or (math.isnan(value) and math.isnan(float(text)))
        else:
            assert text == str(value)


def test_latest_hand_case(spark):
    from tessera.functions.records import live_records
    rows = [("A", 1.0, 1, False), ("A", 2.0, 2, False), ("B", 1.0, 1, False), ("B", 2.0, 3, True)]
    df = spark.createDataFrame(rows, "subject string, eventtime double, w int, is_deleted boolean")
    df = df.selectExpr("subject", "eventtime", "timestamp_seconds(w) AS write_time",
                       "timestamp_seconds(w) AS api_invocation_time", "is_deleted")
    out = live_records(df, "subject").collect()
    assert [(r.subject, r.eventtime) for r in out] == [("A", 2.0)]

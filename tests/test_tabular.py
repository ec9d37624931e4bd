from pyspark.sql import functions as F

from tessera.operators import genomic as G
from tessera.plans import tabular as P
from tests.compare import assert_same


def test_genomic_only_matches_sql(spark, sf001):
    assert_same(P.genomic_only_dataset(spark, sf001), sf001, G.GENOMIC_ONLY_DATASET_SQL)


def test_expression_qc_matches_sql(spark, sf001):
    assert_same(P.expression_qc(spark, sf001), sf001, G.EXPRESSION_QC_SQL)


def test_repeated_cells_matches_sql(spark, sf001):
    assert_same(P.expression_repeated_cells(spark, sf001), sf001, G.EXPRESSION_REPEATED_CELLS_SQL)


def test_unknown_mode_raises(spark, sf001):
    import pytest
    from tessera.operators.dataset import build_dataset
    with pytest.raises(ValueError):
        build_dataset("imaging-only", P.genomic_rows(P.TableFolder(spark, sf001)))


from tessera.operators import clinical as C


def test_missing_profile_matches_sql(spark, sf001):
    assert_same(P.clinical_missing_profile(spark, sf001), sf001, C.CLINICAL_MISSING_PROFILE_SQL)


def test_vocabulary_matches_sql(spark, sf001):
    assert_same(P.one_hot_vocabulary(spark, sf001), sf001, C.ONE_HOT_VOCABULARY_SQL)


def test_rejects_matches_sql(spark, sf001):
    assert_same(P.clinical_rejects(spark, sf001), sf001, C.CLINICAL_REJECTS_SQL)


def test_rejects_and_rows_cover_input(spark, sf001):
    tables = P.TableFolder(spark, sf001)
    encoded, _, _ = P.clinical_encoded(tables)
    n_rej = P.clinical_rejects(spark, sf001).agg(F.sum("n")).first()[0] or 0
    assert encoded.count() + n_rej == tables.table("clinical").count()


def test_names_and_hand_cases(spark):
    from tessera.functions.names import clean_column_name, indicator_name
    assert clean_column_name("Weight (lbs)") == "Weightlbs"
    assert clean_column_name("case_id") == "case_id"
    assert len(clean_column_name("a" * 63)) == 63
    assert len(clean_column_name("a" * 64)) == 60
    assert indicator_name("gg", ">0 - 25%") == "gg_025"


def test_encoding_hand_case(spark):
    rows = [("R01-1", "b", "20"), ("R01-2", None, "NA"), ("R01-3", "a", "Not Collected"),
            ("R01-4", "B", "7.5")]
    df = spark.createDataFrame(rows, "case_id string, k string, pack_years string")
    vocab_t = C.fit_vocabulary(df, ["k"])
    vocab = C.collect_vocabulary(vocab_t)
    assert vocab == [("k", "B"), ("k", "a"), ("k", "b")]
    names = [r.feature_name for r in vocab_t.orderBy("position").collect()]
    # lower-casing makes k_B and k_b the same store name
    assert names == ["k_b", "k_a", "k_b"]
    import pytest
    full = df.select("case_id", "k", "pack_years", *[
        F.lit(None).cast("string").alias(c) for c in
        ["age_at_histological_diagnosis", "weight_lbs", "time_to_death_days",
         "days_between_ct_and_surgery", "survival_status"]])
    with pytest.raises(ValueError):
        C.encode(full, vocab)
    enc = C.encode(C.drop_not_collected(full), [("k", "a"), ("k", "b")]).orderBy("case_id").collect()
    assert [r.packyears for r in enc] == [20.0, 0.0, 7.5]
    assert [(r.k_a, r.k_b) for r in enc] == [(0, 1), (0, 0), (0, 0)]
    assert [r.survivalstatus for r in enc] == [0, 0, 0]

"""Correlations, survival curves and export drift against hand cases and plain calculations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import associations, clinical, leakage, survival
from tessera.plans import cohort, tabular
from tessera.sources.tables import CLINICAL_SCHEMA


def plain_spearman(pairs):
    rank = lambda values, x: sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2
    pairs = [(a, b) for a, b in pairs if a is not None and b is not None and not math.isnan(a) and not math.isnan(b)]
    ones, twos = [[rank(side, x) for x in side] for side in zip(*pairs)] if pairs else ([], [])
    if len(pairs) < 3 or len(set(ones)) == 1 or len(set(twos)) == 1:
        return len(pairs), None
    mean = (len(pairs) + 1) / 2
    top = sum((a - mean) * (b - mean) for a, b in zip(ones, twos))
    return len(pairs), top / math.sqrt(sum((a - mean) ** 2 for a in ones) * sum((b - mean) ** 2 for b in twos))


def test_correlations_match_plain_ranks(spark):
    """Made-up cells with ties, NULL, NaN, repeated deliveries, a constant gene and one without common subjects."""
    draw = np.random.default_rng(4)
    subjects = [f"s{k}" for k in range(25)]
    genes = {g: {s: [float(draw.integers(0, 9)), None, math.nan][int(draw.choice(3, p=[.8, .1, .1]))] for s in subjects[:20]} for g in "abc"}
    genes |= {"flat": dict.fromkeys(subjects, 1.0), "apart": {"elsewhere": 2.0}}
    cells = [("f1", g, s, v) for g, row in genes.items() for s, v in row.items()]
    cells += [("f0", "a", "s1", 99.0), ("f1", "a", "s2", -5.0), cells[0]]
    features = [f"original_{k}" for k in range(19)]
    images = {s: [None if draw.random() < .1 else float(draw.integers(0, 30)) for _ in features] for s in subjects[3:]}
    got = associations.gene_feature_correlations(
        spark.createDataFrame(cells, "source string, gene string, case_id string, value double"),
        spark.createDataFrame([(s, *v) for s, v in images.items()], "subject string, " + ", ".join(f"{f} double" for f in features)), features)
    rows = {(r.gene, r.feature): (r.n, r.rho) for r in got.collect()}
    assert len(rows) == 5 * 19
    for (gene, feature), (n, rho) in rows.items():
        want = plain_spearman([(genes[gene].get(s), images[s][features.index(feature)]) for s in images])
        assert n == want[0] and (rho is None) == (want[1] is None) and (rho is None or abs(rho - want[1]) < 1e-6)


def test_every_gene_has_every_feature(spark, sf001):
    genes = spark.read.parquet(f"{sf001}/expression.parquet").select("gene").distinct().count()
    rows = cohort.radiogenomic_associations(spark, sf001)
    assert rows.count() == 107 * genes and rows.where("rho NOT BETWEEN -1 AND 1").count() == 0


def patient(case_id, status, start, end, gender="Male", **more):
    known = dict.fromkeys(CLINICAL_SCHEMA.names) | dict(case_id=case_id, survival_status=status, ct_date=start, gender=gender) | more
    known["date_of_death" if status == "Dead" else "date_of_last_known_alive"] = end
    return tuple(known[c] for c in CLINICAL_SCHEMA.names)


def test_survival_curve_by_hand(spark):
    """Made-up follow-ups with ties, people last seen on a day of death, repeats and unusable rows."""
    rows = [patient("a", "Dead", "1/1/2024", "1/11/2024"), patient("b", "Alive", "1/1/2024", "1/11/2024"),
            patient("c", "Dead", "01/01/2024", "1/21/2024"), patient("d", "Dead", "1/1/2024", "1/21/2024"),
            patient("e", "Alive", "1/1/2024", "2/1/2024"), patient("f", "Alive", "1/1/2024", "1/5/2024")]
    rows += [rows[0], patient("g", "Dead", "1/9/2024", "1/1/2024"), patient("h", "Dead", "2/30/2024", "3/1/2024"), patient("i", "dead", "1/1/2024", "1/2/2024"),
             patient("j", "Dead", "1/1/2024", None), patient("k", "Alive", "1/1/2024", "1/9/2024", "Female"), patient("l", "Dead", "1/1/2024", "1/1/2024", "NA")]
    followed = survival.followed(spark.createDataFrame(rows, CLINICAL_SCHEMA))
    got = sorted(map(tuple, survival.survival_curves(followed, ["gender", "gg"]).collect()))
    assert [r[:5] for r in got] == [("gender", "Male", 10, 5, 1), ("gender", "Male", 20, 3, 2)]
    assert [r[5] for r in got] == pytest.approx([0.8, 0.8 / 3])


def test_curves_never_rise(spark, sf001):
    curves = {}
    for r in cohort.survival_curves(spark, sf001).collect():
        curves.setdefault((r.column_name, r.level), []).append((r.day, r.survival, r.n_at_risk))
    assert curves
    for days in curves.values():
        days.sort()
        assert all(a[1] >= b[1] and a[2] > b[2] for a, b in zip(days, days[1:])) and -1e-12 <= days[-1][1] < 1


def test_known_new_and_vanished_values(spark):
    rows = [patient(f"R01-{k}", "Dead", None, None, gender) for k, gender in enumerate(["Male", "Male", "Female", "NA"])]
    rows += [patient(f"AMC-{k}", "Dead", None, None, gender, smoking_status=None) for k, gender in enumerate(["Male", "male", None])]
    table = spark.createDataFrame(rows, CLINICAL_SCHEMA)
    drift = clinical.vocabulary_drift(clinical.fit_vocabulary(clinical.cohort(table)), clinical.other_site(table))
    assert sorted(map(tuple, drift.collect())) == [("gender", "Female", 1, 0, "vanished"), ("gender", "Male", 2, 1, "known"), ("gender", "male", 0, 1, "new")]


def test_drift_keeps_the_vocabulary(spark, sf001):
    drift, fitted = tabular.clinical_export_drift(spark, sf001), tabular.one_hot_vocabulary(spark, sf001)
    known = drift.where(F.col("n_known") > 0).select("column_name", "level", "n_known")
    assert sorted(map(tuple, known.collect())) == sorted(map(tuple, fitted.select("column_name", "level", "n_rows").collect()))


def test_auc_counts_pairs(spark):
    """Made-up rows with ties, repeats, a constant feature and one that gives the label away."""
    draw = np.random.default_rng(6)
    rows = [(int(y), float(draw.integers(0, 5)), 1.0, float(y)) for y in draw.integers(0, 2, 40)]
    table = spark.createDataFrame(rows + rows[:3], "y int, a double, flat double, tell double")
    got = {r.feature: r.auc for r in leakage.single_feature_auc(table, ["a", "flat", "tell"], "y").collect()}
    pairs = [(one[1] > zero[1]) + (one[1] == zero[1]) / 2 for one in rows + rows[:3] if one[0] for zero in rows + rows[:3] if not zero[0]]
    assert got == pytest.approx({"a": sum(pairs) / len(pairs), "flat": 0.5, "tell": 1.0})
    for condition in ("y = 1", "false"):
        assert [r.auc for r in leakage.single_feature_auc(table.where(condition), ["a", "flat"], "y").collect()] == [None, None]


def test_audit_marks_removed_features(spark, sf001):
    rows = {r.feature: r for r in cohort.leakage_audit(spark, sf001).collect()}
    kept = set(tabular.genomic_clinical_dataset(spark, sf001).columns)
    assert rows and all(r.removed == (f not in kept) and 0 <= r.separation <= 1 for f, r in rows.items())
    assert rows["timetodeathdays"].removed

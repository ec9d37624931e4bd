"""Split, scaling, PCA, boosted trees, artefacts and scoring."""

import numpy as np
import pytest
from tessera.plans import modelling as MP


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return MP.train_model(spark, sf001)


def test_scoring_rejects_missing_feature(spark, trained):
    ds = trained.fit.dataset.drop("lrig1")
    with pytest.raises(ValueError):
        trained.artefacts.score(ds)


def test_curve_is_halved_mllib_loss(spark, trained):
    curve = MP.training_curve(trained).orderBy("round").collect()
    assert len(curve) == 50
    train = trained.scores.where("split = 'train'")
    p = trained.artefacts.score(trained.fit.dataset.join(train.select("case_id"), "case_id"),
                                ["case_id"]).join(train.select("case_id", "label"), "case_id")
    pdf = p.toPandas()
    pr = pdf.probability.clip(1e-15, 1 - 1e-15)
    ll = float(np.mean(-(pdf.label * np.log(pr) + (1 - pdf.label) * np.log(1 - pr))))
    assert curve[-1].train_logloss == pytest.approx(ll, rel=1e-6)
    assert curve[-1].train_logloss < curve[0].train_logloss


def test_scores_centred_on_train(spark, trained):
    s = trained.scores.where("split = 'train'").toPandas()
    m = np.mean(np.vstack(s.scores.to_numpy()), axis=0)
    assert np.allclose(m, 0, atol=1e-8)


def test_manifest_has_no_leakage(spark, trained):
    names = [r.feature_name for r in trained.fit.manifest]
    assert "timetodeathdays" not in names
    assert not any(n.startswith(("recurrence", "pathological", "adjuvant", "chemotherapy",
                                 "radiation")) for n in names)
    assert names[:2] == ["lrig1", "hpgd"]

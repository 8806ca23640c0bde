"""Approval propensity model: held-out accuracy, coverage and repeatability."""

from pyspark.sql import functions as F

from casewise.plans import propensity
from casewise.plans.propensity import approval_propensity_model, holdout_auc, propensity_features


def test_holdout_auc(spark, sf_small):
    assert holdout_auc(spark, sf_small, "2025-04-01") >= 0.6


def test_one_score_per_raised_case(spark, sf_small):
    scores = approval_propensity_model(spark, sf_small)
    raised = propensity_features(spark, sf_small).select("case_id")
    assert scores.count() == scores.select("case_id").distinct().count() == raised.count()
    bad = scores.filter(F.col("p_approved").isNull() | (F.col("p_approved") < 0) | (F.col("p_approved") > 1))
    assert bad.count() == 0


def test_same_inputs_same_scores(spark, odd_dir):
    a = {r.case_id: r.p_approved for r in approval_propensity_model(spark, odd_dir).collect()}
    b = {r.case_id: r.p_approved for r in approval_propensity_model(spark, odd_dir).collect()}
    assert a.keys() == b.keys()
    assert max(abs(a[k] - b[k]) for k in a) < 1e-9


def test_logistic_alternative_also_learns(spark, sf_small):
    assert holdout_auc(spark, sf_small, "2025-04-01", model="logistic") >= 0.6


def test_training_passes_have_no_more_tasks_than_their_rows_need(spark, sf_small, monkeypatch):
    seen = []

    class Recorder:
        def fit(self, rows):
            seen.append(rows.rdd.getNumPartitions())

    monkeypatch.setattr(propensity, "propensity_pipeline", lambda model: Recorder())
    propensity.fit_propensity(propensity_features(spark, sf_small).repartition(64))
    assert seen == [1]

import pytest

from attrition.plans import evaluation as e
from tests.oracle import assert_same, duck

CASES = [
    (e.accuracy_by_model, e.ACCURACY_BY_MODEL_SQL),
    (e.confusion_matrix, e.CONFUSION_MATRIX_SQL),
    (e.classification_report, e.CLASSIFICATION_REPORT_SQL),
    (e.model_comparison, e.MODEL_COMPARISON_SQL),
    (e.roc_auc, e.ROC_AUC_SQL),
    (e.log_loss, e.LOG_LOSS_SQL),
    (e.best_model, e.BEST_MODEL_SQL),
    (e.risk_decisions, e.RISK_DECISIONS_SQL),
    (e.model_agreement, e.MODEL_AGREEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_approx_auc_close_to_exact(spark, sf001):
    exact = {r.model_name: r for r in e.roc_auc(spark, sf001).collect()}
    approx = {r.model_name: r for r in e.approx_roc_auc(spark, sf001).collect()}
    for m, r in exact.items():
        assert approx[m].positives == r.positives and approx[m].negatives == r.negatives
        assert abs(approx[m].auc - r.auc) <= 0.005


def test_auc_ties_and_invariance(spark):
    from attrition.operators.metrics import roc_auc
    rows = [("m", "a", 1, 0.5), ("m", "b", 0, 0.5), ("m", "c", 1, 0.9), ("m", "d", 0, 0.1),
            ("m", "e", 0, -0.0), ("m", "f", 1, 0.0)]
    df = spark.createDataFrame(rows, "model_name string, customer_id string, churn long, "
                                     "probability double")
    got = roc_auc(df).collect()[0]
    # pairs (pos, neg): 9 in all; wins: c beats all 3, a beats d,e and ties b, f ties e
    assert got.positives == 3 and got.negatives == 3
    assert abs(got.auc - (3 + 2.5 + 0.5) / 9) < 1e-12
    squashed = df.selectExpr("model_name", "customer_id", "churn", "probability * 0.001 AS probability")
    assert abs(roc_auc(squashed).collect()[0].auc - got.auc) < 1e-12


def test_auc_of_scores_close_together(spark):
    from attrition.operators.metrics import approx_roc_auc, roc_auc
    rows = spark.range(20_000).selectExpr(
        "'m' AS model_name", "CAST(id % 100 = 0 AND id > 5000 AS BIGINT) AS churn", "id * 1e-10 AS probability")
    positives = list(range(5100, 20_000, 100))
    exact = sum(p - k for k, p in enumerate(positives)) / (len(positives) * (20_000 - len(positives)))
    assert abs(roc_auc(rows).collect()[0].auc - exact) < 1e-12
    assert abs(approx_roc_auc(rows).collect()[0].auc - exact) <= 0.005


def test_best_model_tie_goes_to_earlier_candidate(spark):
    from attrition.operators.metrics import rank_models
    df = spark.createDataFrame([("boosted_weighted", 0.8), ("logreg_balanced", 0.8),
                                ("zzz", None)], "model_name string, auc double")
    got = {r.model_name: r for r in rank_models(df).collect()}
    assert got["logreg_balanced"].selected and got["logreg_balanced"].rank == 1
    assert got["zzz"].rank == 3 and not got["zzz"].selected


def test_exactly_half_is_at_risk(spark):
    from attrition.operators.metrics import risk_decisions
    df = spark.createDataFrame([("m", "a", 0.5), ("m", "b", 0.4999), ("m", "c", None)],
                               "model_name string, customer_id string, probability double")
    got = {r.customer_id: r.risk for r in risk_decisions(df).collect()}
    assert got == {"a": "at_risk", "b": "healthy", "c": None}

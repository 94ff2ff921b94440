"""Score evaluation against the SQL reference and the hand-computed example."""

from __future__ import annotations

import pytest

from claimscreen.operators import metrics as M
from claimscreen.plans import evaluation as J
from tests.conftest import assert_same_rows, duck

CASES = [
    ("confusion_matrix", J.confusion_matrix, J.CONFUSION_MATRIX_SQL),
    ("classification_report", J.classification_report, J.CLASSIFICATION_REPORT_SQL),
    ("positive_f1", J.positive_f1, J.POSITIVE_F1_SQL),
    ("roc_auc", J.roc_auc, J.ROC_AUC_SQL),
    ("roc_auc_binned", J.roc_auc_binned, J.ROC_AUC_SQL),
    ("precision_recall_curve", J.precision_recall_curve, J.PRECISION_RECALL_CURVE_SQL),
    ("best_f1_threshold", J.best_f1_threshold, J.BEST_F1_THRESHOLD_SQL),
    ("average_precision", J.average_precision, J.AVERAGE_PRECISION_SQL),
    ("evaluate_at_threshold", J.evaluate_at_threshold, J.EVALUATE_AT_THRESHOLD_SQL),
    ("apply_threshold", J.apply_threshold, J.APPLY_THRESHOLD_SQL),
    ("recall_at_precision", J.recall_at_precision, J.RECALL_AT_PRECISION_SQL),
    ("attach_predictions", J.attach_predictions, J.ATTACH_PREDICTIONS_SQL),
    ("top_flagged_claims", J.top_flagged_claims, J.TOP_FLAGGED_CLAIMS_SQL),
    ("top_false_negatives", J.top_false_negatives, J.TOP_FALSE_NEGATIVES_SQL),
    ("top_false_positives", J.top_false_positives, J.TOP_FALSE_POSITIVES_SQL),
    ("recall_at_budget", J.recall_at_budget, J.RECALL_AT_BUDGET_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables, sql))


# (label, probability) pairs made up for the test.
EXAMPLE = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.4), (0, 0.3), (1, 0.2), (0, 0.1)]


@pytest.fixture()
def example(spark):
    return spark.createDataFrame([("v", f"c{i}", lab, p) for i, (lab, p) in enumerate(EXAMPLE)],
                                 "model_version string, claim_id string, label int, probability double")


def test_hand_example(example):
    cm = {(r.actual, r.predicted): r.rows for r in M.confusion_matrix(example).collect()}
    assert cm == {(0, 0): 3, (0, 1): 1, (1, 0): 2, (1, 1): 2}
    assert M.roc_auc(example).first().roc_auc == pytest.approx(0.71875)
    assert M.average_precision(example).first().average_precision == pytest.approx(0.747024, abs=1e-6)
    curve = M.precision_recall_curve(example).collect()
    assert len(curve) == 7
    best = M.best_f1_threshold(example).first()
    assert (best.threshold, best.precision, best.recall) == (0.5, 0.75, 0.75)
    ev = M.evaluate_at_threshold(example, M.best_f1_threshold(example)).first()
    assert (ev.tn, ev.fp, ev.fn, ev.tp) == (3, 1, 1, 3)


def test_running_totals_ignore_bucket_count(example):
    a = M.score_curve(example, steps=1).orderBy("threshold").collect()
    b = M.score_curve(example, steps=7).orderBy("threshold").collect()
    assert [(r.tp, r.fp) for r in a] == [(r.tp, r.fp) for r in b]


def test_scores_of_a_claim_meet_in_one_unsorted_shuffle(spark, sf001):
    plan = M.latest_scores(spark.read.parquet(f"{sf001}/claim_scores.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in plan.split("Exchange hashpartitioning")[1]  # no task sorts the scores of a whole file first


@pytest.mark.parametrize("job", [J.top_flagged_claims, J.top_false_negatives, J.top_false_positives, J.score_drift])
def test_short_reports_are_stages(spark, sf001, job):
    job(spark, sf001)
    assert J.scores_workspace(spark, sf001).committed(job.__name__)

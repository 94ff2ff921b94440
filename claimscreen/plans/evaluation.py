"""Jobs that evaluate deployed models' fraud scores, per model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscreen.operators import metrics as M
from claimscreen.operators import review as RV
from claimscreen.plans.labelling import current_claims_table
from claimscreen.sources.tables import read_scores, table_path
from claimscreen.workspace import Workspace


def scores_workspace(spark: SparkSession, tables_dir: str) -> Workspace:
    """Stage folder of reports on the scores in ``tables_dir`` and their claims."""
    return Workspace.for_inputs(spark, "scores", [table_path(tables_dir, name) for name in ("claim_scores", "claims")])


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.labelled_scores(read_scores(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against default prediction (probability > 0.5), per model version."""
    return M.confusion_matrix(_scored(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support and averages at the 0.5 cut."""
    return M.classification_report(_scored(spark, tables_dir))


def positive_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud-class F1 at the 0.5 cut."""
    return M.positive_f1(_scored(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per model version."""
    return M.roc_auc(_scored(spark, tables_dir))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram ROC AUC per model version."""
    return M.roc_auc_binned(_scored(spark, tables_dir))


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall at every distinct probability."""
    return M.precision_recall_curve(_scored(spark, tables_dir))


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The F1-maximising threshold per model version."""
    return M.best_f1_threshold(_scored(spark, tables_dir))


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged share and fraud rate per model version and month, to see when a threshold stops fitting."""
    return scores_workspace(spark, tables_dir).stage("score_drift", lambda: M.score_drift(read_scores(spark, tables_dir)))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision per model version."""
    return M.average_precision(_scored(spark, tables_dir))


def evaluate_at_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and metrics at each version's best-F1 threshold."""
    scored = _scored(spark, tables_dir)
    return M.evaluate_at_threshold(scored, M.best_f1_threshold(scored))


def apply_threshold(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """0/1 predictions at threshold ``t`` (inclusive) for every latest score."""
    latest = M.latest_scores(read_scores(spark, tables_dir))
    return M.apply_threshold(latest, t).select("model_version", "claim_id", "probability", "predicted")


def recall_at_precision(spark: SparkSession, tables_dir: str, target: float = 0.8) -> DataFrame:
    """Highest recall reachable at precision >= target, per model version."""
    return M.recall_at_precision(_scored(spark, tables_dir), target)


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _scored(spark, tables_dir)
    return RV.attach_predictions(scored, current_claims_table(spark, tables_dir), M.best_f1_threshold(scored))


def attach_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled score beside its current claim's review fields and both predictions."""
    return predictions(spark, tables_dir)


def top_flagged_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest-probability claims predicted fraud at the tuned threshold, per version."""
    return scores_workspace(spark, tables_dir).stage("top_flagged_claims", lambda: RV.top_flagged_claims(predictions(spark, tables_dir)))


def top_false_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten confirmed frauds missed at the tuned threshold, nearest misses first, per version."""
    return scores_workspace(spark, tables_dir).stage("top_false_negatives", lambda: RV.top_false_negatives(predictions(spark, tables_dir)))


def top_false_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten cleared claims flagged at the tuned threshold, per version."""
    return scores_workspace(spark, tables_dir).stage("top_false_positives", lambda: RV.top_false_positives(predictions(spark, tables_dir)))


# Reference SQL ----------------------------------------------------------------

SCORED_CTE = """
latest AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY model_version, claim_id ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM claim_scores s) WHERE rn = 1
),
scored AS (SELECT model_version, claim_id, probability, label FROM latest WHERE label IS NOT NULL),
cm AS (
  SELECT model_version,
         count(*) FILTER (WHERE label = 0 AND probability <= 0.5) AS tn,
         count(*) FILTER (WHERE label = 0 AND probability > 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND probability <= 0.5) AS fn,
         count(*) FILTER (WHERE label = 1 AND probability > 0.5) AS tp
  FROM scored GROUP BY model_version
),
pts AS (
  SELECT model_version, probability AS threshold,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY model_version, probability
),
tot AS (SELECT model_version, sum(pos) AS positives, sum(neg) AS negatives FROM pts GROUP BY model_version),
curve AS (
  SELECT p.model_version, threshold, pos, neg, positives, negatives,
         CAST(sum(pos) OVER (PARTITION BY p.model_version ORDER BY threshold DESC) AS BIGINT) AS tp,
         CAST(sum(neg) OVER (PARTITION BY p.model_version ORDER BY threshold DESC) AS BIGINT) AS fp
  FROM pts p JOIN tot USING (model_version)
),
curve2 AS (
  SELECT *,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN positives = 0 THEN 0.0 ELSE tp / positives END AS recall
  FROM curve
),
curve_f1 AS (SELECT *, 2 * precision * recall / (precision + recall + 0.000001) AS f1 FROM curve2),
best AS (
  SELECT model_version, threshold, precision, recall, f1 FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold ASC) AS rn FROM curve_f1)
  WHERE rn = 1
)
"""

CONFUSION_MATRIX_SQL = "WITH " + SCORED_CTE + """
SELECT model_version, actual, predicted, CAST(rows AS BIGINT) AS rows FROM (
  SELECT model_version, 0 AS actual, 0 AS predicted, tn AS rows FROM cm UNION ALL
  SELECT model_version, 0, 1, fp FROM cm UNION ALL
  SELECT model_version, 1, 0, fn FROM cm UNION ALL
  SELECT model_version, 1, 1, tp FROM cm)"""

POSITIVE_F1_SQL = "WITH " + SCORED_CTE + """
SELECT model_version, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM cm"""

CLASSIFICATION_REPORT_SQL = "WITH " + SCORED_CTE + """,
m AS (
  SELECT model_version, tn, fp, fn, tp, tn + fp + fn + tp AS total,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1
  FROM cm
),
m2 AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1c FROM m
)
SELECT model_version, class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM (
  SELECT model_version, 'Not Fraud' AS class, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM m2
  UNION ALL SELECT model_version, 'Fraud', p1, r1, f1c, fn + tp FROM m2
  UNION ALL SELECT model_version, 'accuracy', NULL, NULL, (tn + tp) / total, total FROM m2
  UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1c) / 2, total FROM m2
  UNION ALL SELECT model_version, 'weighted avg', (p0 * (tn + fp) + p1 * (fn + tp)) / total,
         (r0 * (tn + fp) + r1 * (fn + tp)) / total, (f0 * (tn + fp) + f1c * (fn + tp)) / total, total FROM m2)"""

ROC_AUC_SQL = "WITH " + SCORED_CTE + """
SELECT model_version,
       sum(pos * (negatives - fp + neg / 2.0)) / (max(positives) * max(negatives)) AS roc_auc
FROM curve GROUP BY model_version"""

PRECISION_RECALL_CURVE_SQL = "WITH " + SCORED_CTE + """
SELECT model_version, threshold, tp, fp, precision, recall FROM curve2"""

BEST_F1_THRESHOLD_SQL = "WITH " + SCORED_CTE + " SELECT * FROM best"

SCORE_DRIFT_SQL = "WITH " + SCORED_CTE + """,
monthly AS (
  SELECT * FROM (
    SELECT *, CAST(date_trunc('month', scored_at) AS DATE) AS month,
           row_number() OVER (PARTITION BY model_version, date_trunc('month', scored_at), claim_id
                              ORDER BY scored_at DESC, score_id DESC) AS place
    FROM claim_scores) WHERE place = 1
)
SELECT model_version, month, threshold, count(*) AS scored_claims,
       CAST(sum(CAST(m.probability >= threshold AS INTEGER)) AS BIGINT) AS flagged_claims,
       sum(CAST(m.probability >= threshold AS INTEGER)) / count(*) AS flagged_share, count(label) AS investigated_claims,
       count(*) FILTER (WHERE label = 1) AS fraud_claims,
       count(*) FILTER (WHERE label = 1) / nullif(count(label), 0) AS fraud_rate
FROM monthly m LEFT JOIN best USING (model_version) GROUP BY model_version, month, threshold"""

AVERAGE_PRECISION_SQL = "WITH " + SCORED_CTE + """
SELECT model_version, CASE WHEN max(positives) > 0 THEN sum(pos / positives * precision) END AS average_precision
FROM curve2 GROUP BY model_version"""

EVALUATE_AT_THRESHOLD_SQL = "WITH " + SCORED_CTE + """,
c AS (
  SELECT s.model_version, b.threshold,
         count(*) FILTER (WHERE label = 0 AND probability < b.threshold) AS tn,
         count(*) FILTER (WHERE label = 0 AND probability >= b.threshold) AS fp,
         count(*) FILTER (WHERE label = 1 AND probability < b.threshold) AS fn,
         count(*) FILTER (WHERE label = 1 AND probability >= b.threshold) AS tp
  FROM scored s JOIN best b USING (model_version) GROUP BY s.model_version, b.threshold
)
SELECT model_version, threshold, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CAST(tp AS BIGINT) AS tp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy
FROM c"""

APPLY_THRESHOLD_SQL = "WITH " + SCORED_CTE + """
SELECT model_version, claim_id, probability, CAST(probability >= 0.5 AS INTEGER) AS predicted FROM latest"""

RECALL_AT_PRECISION_SQL = "WITH " + SCORED_CTE + """,
ok AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version
                                 ORDER BY recall DESC, precision DESC, threshold DESC) AS rn
    FROM curve2 WHERE precision >= 0.8) WHERE rn = 1
)
SELECT v.model_version, ok.threshold, ok.precision, ok.recall
FROM (SELECT DISTINCT model_version FROM curve2) v LEFT JOIN ok USING (model_version)"""

REVIEW_CTE = """,
cur AS (
  SELECT claim_id, CASE WHEN isnan(billed_amount) THEN NULL ELSE billed_amount END AS billed_amount,
         CASE WHEN isnan(paid_amount) THEN NULL ELSE paid_amount END AS paid_amount, reason_code, outcome
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) AS rn FROM claims)
  WHERE rn = 1
),
preds AS (
  SELECT s.model_version, s.claim_id, c.billed_amount, c.paid_amount, c.reason_code, c.outcome,
         s.probability AS fraud_probability,
         CAST(s.probability > 0.5 AS INTEGER) AS predicted_is_fraud_default_threshold,
         CAST(s.probability >= b.threshold AS INTEGER) AS predicted_is_fraud_optimal_threshold,
         CAST(s.label AS INTEGER) AS is_fraud
  FROM scored s JOIN best b USING (model_version) JOIN cur c USING (claim_id)
)
"""

ATTACH_PREDICTIONS_SQL = "WITH " + SCORED_CTE + REVIEW_CTE + " SELECT * FROM preds"


def _top_sql(condition: str) -> str:
    return "WITH " + SCORED_CTE + REVIEW_CTE + f"""
SELECT model_version, rank, claim_id, billed_amount, paid_amount, reason_code, outcome, fraud_probability,
       predicted_is_fraud_optimal_threshold, is_fraud FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_version ORDER BY fraud_probability DESC, claim_id ASC)
                 AS INTEGER) AS rank
  FROM preds WHERE {condition}) WHERE rank <= 10"""


TOP_FLAGGED_CLAIMS_SQL = _top_sql("predicted_is_fraud_optimal_threshold = 1")
TOP_FALSE_NEGATIVES_SQL = _top_sql("is_fraud = 1 AND predicted_is_fraud_optimal_threshold = 0")
TOP_FALSE_POSITIVES_SQL = _top_sql("is_fraud = 0 AND predicted_is_fraud_optimal_threshold = 1")


def recall_at_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall and precision of reviewing each version's top 100, 500, 1000 and 5000 scores."""
    return M.recall_at_budget(_scored(spark, tables_dir))


RECALL_AT_BUDGET_SQL = "WITH " + SCORED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY probability DESC, claim_id) AS pos FROM scored
),
budgets AS (SELECT unnest([100, 500, 1000, 5000]) AS budget)
SELECT model_version, CAST(budget AS INTEGER) AS budget,
       CAST(count(*) FILTER (WHERE pos <= budget) AS BIGINT) AS reviewed,
       CAST(count(*) FILTER (WHERE pos <= budget AND label = 1) AS BIGINT) AS fraud_found,
       CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE pos <= budget AND label = 1) / count(*) FILTER (WHERE label = 1) END AS recall,
       CASE WHEN count(*) FILTER (WHERE pos <= budget) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE pos <= budget AND label = 1) / count(*) FILTER (WHERE pos <= budget) END
         AS precision
FROM ranked, budgets GROUP BY model_version, budget"""

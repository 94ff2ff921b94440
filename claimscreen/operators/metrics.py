"""Evaluation of fraud scores against investigated outcomes.

Every metric takes a frame of scored rows - group columns (for example the
model version), ``label`` (0/1) and ``probability`` - so the same code
evaluates deployed models' scores and a freshly trained model's test scores.

Counts are global aggregates per group.  Curve metrics first collapse rows
with equal probability, then take exact running totals (see
``claimscreen.operators.running``).  Undefined ratios (0/0) are 0, as an
investigator reading a report expects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscreen.operators.ranking import positions
from claimscreen.operators.running import running_totals, with_range


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def join_by(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the group columns; with no groups, ``right`` is a single row to pair with every row."""
    return left.join(right, list(by), how) if by else left.crossJoin(right)


def by_claim(scores: DataFrame) -> DataFrame:
    """``scores`` dealt by model version and claim, so that several groupings of a claim's scores share one shuffle."""
    return scores.select("model_version", "claim_id", "score_id", "scored_at", "probability", "label").repartition("model_version", "claim_id")


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (model_version, claim_id), the score with the latest scored_at, ties to the larger score_id."""
    return (
        by_claim(scores).groupBy("model_version", "claim_id")
        .agg(F.max_by(F.struct("probability", "label", "score_id", "scored_at"),
                      F.struct("scored_at", "score_id")).alias("_s"))
        .select("model_version", "claim_id", "_s.probability", "_s.label", "_s.score_id", "_s.scored_at")
    )


def labelled_scores(scores: DataFrame) -> DataFrame:
    """Latest scores whose investigation has an outcome."""
    return latest_scores(scores).where(F.col("label").isNotNull())


def predict(probability: str = "probability", cut: float = 0.5, inclusive: bool = False):
    """0/1 prediction: ``probability >= cut`` when inclusive, else ``probability > cut``."""
    hit = F.col(probability) >= F.lit(cut) if inclusive else F.col(probability) > F.lit(cut)
    return hit.cast("int")


def apply_threshold(scored: DataFrame, t: float = 0.5) -> DataFrame:
    """Add ``predicted`` = 1 when probability >= t (equal counts)."""
    return scored.withColumn("predicted", predict(cut=t, inclusive=True))


def confusion_counts(scored: DataFrame, by: Sequence[str], prediction) -> DataFrame:
    """tn, fp, fn, tp per group for a 0/1 prediction column expression."""
    actual = F.col("label")
    return scored.groupBy(*by).agg(
        F.count_if((actual == 0) & (prediction == 0)).alias("tn"),
        F.count_if((actual == 0) & (prediction == 1)).alias("fp"),
        F.count_if((actual == 1) & (prediction == 0)).alias("fn"),
        F.count_if((actual == 1) & (prediction == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ("model_version",), cut: float = 0.5) -> DataFrame:
    """Four (actual, predicted) cells per group at ``probability > cut``, zeros included."""
    counts = confusion_counts(scored, by, predict(cut=cut))
    cells = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("rows"))
             for a, p, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]]
    return counts.select(*by, F.explode(F.array(*cells)).alias("_c")).select(
        *by, F.col("_c.actual").cast("int").alias("actual"), F.col("_c.predicted").cast("int").alias("predicted"),
        F.col("_c.rows").cast("bigint").alias("rows"))


def classification_report(scored: DataFrame, by: Sequence[str] = ("model_version",), cut: float = 0.5,
                          names: tuple[str, str] = ("Not Fraud", "Fraud")) -> DataFrame:
    """Per class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    c = confusion_counts(scored, by, predict(cut=cut))
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    s0, s1 = (tn + fp).cast("double"), (fn + tp).cast("double")

    def wavg(a, b):
        return _ratio(a * s0 + b * s1, total)

    null = F.lit(None).cast("double")
    rows = [
        (names[0], p0, r0, f0, tn + fp),
        (names[1], p1, r1, f1, fn + tp),
        ("accuracy", null, null, _ratio(tn + tp, total), total),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        ("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), total),
    ]
    entries = [F.struct(F.lit(n).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support")) for n, p, r, f, s in rows]
    return c.select(*by, F.explode(F.array(*entries)).alias("_r")).select(*by, "_r.*")


def positive_f1(scored: DataFrame, by: Sequence[str] = ("model_version",), cut: float = 0.5) -> DataFrame:
    """F1 of the fraud class, 2TP / (2TP + FP + FN), 0 when undefined."""
    c = confusion_counts(scored, by, predict(cut=cut))
    return c.select(*by, _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))


def score_curve(scored: DataFrame, by: Sequence[str] = ("model_version",), steps: int = 12) -> DataFrame:
    """One row per group and distinct probability, highest first, with running counts.

    Columns: ``threshold``, ``pos``/``neg`` (rows at exactly that probability),
    ``tp``/``fp`` (rows at or above it), ``positives``/``negatives`` (group
    totals), ``precision`` and ``recall`` of ``probability >= threshold``.
    """
    collapsed = scored.groupBy(*by, F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    cum = running_totals(with_range(collapsed, "threshold", steps=steps), by, "threshold", ["pos", "neg"], F.col("_range"),
                         descending=True)
    totals = collapsed.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return (
        join_by(cum, totals, by)
        .select(*by, "threshold", "pos", "neg",
                F.col("pos_cum").cast("bigint").alias("tp"), F.col("neg_cum").cast("bigint").alias("fp"),
                "positives", "negatives")
        .withColumns({"precision": _ratio(F.col("tp"), F.col("tp") + F.col("fp")),
                      "recall": _ratio(F.col("tp"), F.col("positives"))})
    )


def precision_recall_curve(scored: DataFrame, by: Sequence[str] = ("model_version",)) -> DataFrame:
    """Precision and recall at every distinct probability used as an inclusive threshold."""
    return score_curve(scored, by).select(*by, "threshold", "tp", "fp", "precision", "recall")


def roc_auc(scored: DataFrame, by: Sequence[str] = ("model_version",)) -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ranked right, ties counting half.

    For each distinct probability, its positives beat every negative below it
    and tie with the negatives at it; negatives below = all negatives minus
    those at or above.
    """
    curve = score_curve(scored, by)
    wins = F.col("pos").cast("double") * (
        F.col("negatives") - F.col("fp") + F.col("neg").cast("double") / 2)
    return curve.groupBy(*by).agg(
        F.try_divide(F.sum(wins), F.first("positives").cast("double") * F.first("negatives").cast("double"))
        .alias("roc_auc"))


def roc_auc_binned(scored: DataFrame, by: Sequence[str] = ("model_version",)) -> DataFrame:
    """ROC AUC from a histogram of a few thousand ranges of probabilities: pairs in one range count half.

    The ranges follow the scores, wherever these lie, so only about a thousandth of
    all pairs share one without being tied.
    """
    hist = with_range(scored, "probability", "threshold").groupBy(*by, "threshold").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    below = Window.partitionBy(*by).orderBy("threshold").rowsBetween(Window.unboundedPreceding, -1)
    with_below = hist.withColumn("_neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    wins = F.col("pos").cast("double") * (F.col("_neg_below") + F.col("neg").cast("double") / 2)
    return with_below.groupBy(*by).agg(
        F.try_divide(F.sum(wins), F.sum("pos").cast("double") * F.sum("neg").cast("double")).alias("roc_auc"))


def average_precision(scored: DataFrame, by: Sequence[str] = ("model_version",)) -> DataFrame:
    """Sum over thresholds of the recall step times precision; null without positives."""
    curve = score_curve(scored, by)
    step = F.col("pos").cast("double") / F.col("positives").cast("double") * F.col("precision")
    return curve.groupBy(*by).agg(
        F.when(F.first("positives") > 0, F.sum(step)).alias("average_precision"))


def f1_on_curve(curve: DataFrame, eps: float = 1e-6) -> DataFrame:
    return curve.withColumn(
        "f1", 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(eps)))


def best_f1_threshold(scored: DataFrame, by: Sequence[str] = ("model_version",)) -> DataFrame:
    """The threshold with the largest F1 on the curve, ties to the lowest threshold."""
    curve = f1_on_curve(score_curve(scored, by))
    best = F.max_by(F.struct("threshold", "precision", "recall", "f1"),
                    F.struct(F.col("f1"), -F.col("threshold")))
    return curve.groupBy(*by).agg(best.alias("_b")).select(*by, "_b.*")


def score_drift(scores: DataFrame) -> DataFrame:
    """Per model version and month of scoring: claims above the version's best-F1 threshold, and the fraud rate.

    A claim counts once in each month in which it was scored, by its latest score
    there.  Months follow UTC whatever the session's time zone.  Without an
    investigated claim a version has no threshold, and its flagged counts are null.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("scored_at") / 86_400_000_000).cast("int"))
    monthly = (
        by_claim(scores).withColumn("month", F.trunc(day, "month")).groupBy("model_version", "month", "claim_id")
        .agg(F.max_by(F.struct("probability", "label"), F.struct("scored_at", "score_id")).alias("s"))
        .select("model_version", "month", "s.*")
    )
    thresholds = best_f1_threshold(labelled_scores(scores)).select("model_version", "threshold")
    counts = monthly.join(thresholds, "model_version", "left").groupBy("model_version", "month", "threshold").agg(
        F.count(F.lit(1)).alias("scored_claims"),
        F.sum((F.col("probability") >= F.col("threshold")).cast("bigint")).alias("flagged_claims"),
        F.count("label").alias("investigated_claims"), F.count_if(F.col("label") == 1).alias("fraud_claims"))
    return counts.select(
        "model_version", "month", "threshold", "scored_claims", "flagged_claims",
        (F.col("flagged_claims") / F.col("scored_claims")).alias("flagged_share"), "investigated_claims", "fraud_claims",
        F.try_divide(F.col("fraud_claims").cast("double"), F.col("investigated_claims").cast("double")).alias("fraud_rate"))


def evaluate_at_threshold(scored: DataFrame, thresholds: DataFrame,
                          by: Sequence[str] = ("model_version",)) -> DataFrame:
    """Confusion counts and fraud-class metrics at each group's threshold (inclusive)."""
    joined = join_by(scored, thresholds.select(*by, "threshold"), by)
    c = confusion_counts(joined, list(by) + ["threshold"],
                         (F.col("probability") >= F.col("threshold")).cast("int"))
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    return c.select(
        *by, "threshold", tn.cast("bigint").alias("tn"), fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"), tp.cast("bigint").alias("tp"),
        _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"), _ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"))


def recall_at_precision(scored: DataFrame, target: float = 0.8,
                        by: Sequence[str] = ("model_version",)) -> DataFrame:
    """Highest recall with precision >= target; then highest precision, then highest threshold."""
    curve = score_curve(scored, by)
    groups = curve.select(*by).distinct()
    best = (
        curve.where(F.col("precision") >= F.lit(target))
        .groupBy(*by)
        .agg(F.max_by(F.struct("threshold", "precision", "recall"),
                      F.struct("recall", "precision", "threshold")).alias("_b"))
        .select(*by, "_b.*")
    )
    if not by:
        # A global aggregate has exactly one row, null when no threshold qualifies.
        return best.select("threshold", "precision", "recall")
    return groups.join(best, list(by), "left").select(*by, "threshold", "precision", "recall")


def recall_at_budget(scored: DataFrame, budgets: Sequence[int] = (100, 500, 1000, 5000),
                     by: Sequence[str] = ("model_version",)) -> DataFrame:
    """Fraud found when investigators review only the top ``N`` scores of each group.

    Scores are ranked by probability (highest first, ties to the smaller
    claim_id) with exact distributed positions, then one aggregation counts,
    for every budget, the reviewed rows and the frauds among them.
    """
    ranked = positions(with_range(scored.withColumn("_neg_p", -F.col("probability")), "_neg_p"), list(by),
                       ["_neg_p", "claim_id"], F.col("_range"), "_pos")
    cells = [F.struct(F.lit(n).alias("budget"),
                      F.count_if(F.col("_pos") <= n).alias("reviewed"),
                      F.count_if((F.col("_pos") <= n) & (F.col("label") == 1)).alias("fraud_found"))
             for n in budgets]
    counts = ranked.groupBy(*by).agg(F.count_if(F.col("label") == 1).alias("_positives"), *[
        c.alias(f"_b{i}") for i, c in enumerate(cells)])
    out = counts.select(*by, "_positives", F.explode(F.array(*[F.col(f"_b{i}") for i in range(len(budgets))])).alias("_b"))
    return out.select(
        *by, F.col("_b.budget").cast("int").alias("budget"), F.col("_b.reviewed").cast("bigint").alias("reviewed"),
        F.col("_b.fraud_found").cast("bigint").alias("fraud_found"),
        _ratio(F.col("_b.fraud_found"), F.col("_positives")).alias("recall"),
        _ratio(F.col("_b.fraud_found"), F.col("_b.reviewed")).alias("precision"))

"""The model side of the screening job, as resumable stages.

``ScreeningRun`` ties the stages of one run over a folder of tables
together.  Each stage is written once below the shared work folder and read
back by later stages (see ``claimscreen.workspace``): the feature table, the
fitted feature spec, the model-ready vectors, the split, the folds, the
oversampled training set, the grid-search results, the refit model and the
held-out scores.  A stopped run resumes from the last completed stage, and
each expensive input - such as a fold's training rows - is computed once for
all grid settings.
"""

from __future__ import annotations

import functools
import hashlib
import json
import uuid

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscreen.config import ScreeningConfig
from claimscreen.operators import encoding as E
from claimscreen.operators import explanations as X
from claimscreen.operators import metrics as M
from claimscreen.operators import neighbors as N
from claimscreen.operators import review as RV
from claimscreen.operators import sampling as S
from claimscreen.operators import training as TR
from claimscreen.operators.smote import SMOTE_COLUMNS, smote
from claimscreen.plans.features import feature_stage
from claimscreen.plans.labelling import current_claims_table, screening_workspace
from claimscreen.workspace import model_stage

# Settings of a single fit when none are given: the grid's cheapest shape.
DEFAULT_SETTING = {"n_estimators": 50, "learning_rate": 0.1, "max_depth": 3, "colsample_bytree": 0.9,
                   "subsample": 0.9, "gamma": 0.0}


class ScreeningRun:
    """Stages of one screening run over the claims tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, cfg: ScreeningConfig | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.cfg = cfg or ScreeningConfig()
        self.ws = screening_workspace(spark, tables_dir)
        self._tag = hashlib.sha256(json.dumps(
            {"seed": self.cfg.seed, "test": self.cfg.test_size, "ratio": self.cfg.smote_ratio,
             "k": self.cfg.smote_k, "folds": self.cfg.cv_folds, "grid": self.cfg.grid}, sort_keys=True
        ).encode()).hexdigest()[:10]

    # -- features ------------------------------------------------------------
    def inputs(self) -> DataFrame:
        """Claim features plus the categorical inputs, one row per claim."""
        return feature_stage(self.spark, self.tables_dir)

    def spec(self) -> E.FeatureSpec:
        table = self.ws.stage("feature_spec", lambda: E.fit_feature_spec(self.inputs()).to_frame(self.spark))
        return E.FeatureSpec.from_frame(table)

    def encoded(self) -> DataFrame:
        """The feature table as vectors, computed as it is read."""
        return E.feature_vectors(self.inputs(), self.spec())

    def vectors(self) -> DataFrame:
        """The same vectors as a stage, for the many steps of the model that read them."""
        return self.ws.stage("feature_vectors", self.encoded)

    def matrix(self) -> DataFrame:
        return E.feature_matrix(self.encoded(), self.spec())

    # -- split, folds, oversampling -------------------------------------------
    def split(self) -> DataFrame:
        return self.ws.stage(f"split-{self._tag}", lambda: S.stratified_split(
            self.inputs().select("claim_id", "is_fraud"), "is_fraud", self.cfg.test_size, self.cfg.seed))

    @functools.cached_property
    def _in_test_set(self) -> Column:
        return S.in_test_set(self.split(), "is_fraud", self.cfg.seed)

    def train_vectors(self) -> DataFrame:
        return self.vectors().where(~self._in_test_set)

    def test_vectors(self) -> DataFrame:
        return self.vectors().where(self._in_test_set)

    def folds(self) -> DataFrame:
        return self.ws.stage(f"folds-{self._tag}", lambda: S.stratified_folds(
            self.split().where(F.col("split") == "train").select("claim_id", "is_fraud"),
            "is_fraud", self.cfg.cv_folds, self.cfg.seed))

    def class_weight(self) -> DataFrame:
        return S.positive_class_weight(self.split().where(F.col("split") == "train"))

    def weight_value(self) -> float:
        return self.class_weight().first()["weight"]

    def resampled(self) -> DataFrame:
        return self.ws.stage(f"resampled-{self._tag}", lambda: smote(
            self.spark, self.train_vectors(), self.cfg.smote_ratio, self.cfg.smote_k, self.cfg.seed
        ).select(*SMOTE_COLUMNS))

    # -- model -----------------------------------------------------------------
    def tuning(self) -> DataFrame:
        """Grid search over class-balanced folds of the oversampled training rows."""
        def build() -> DataFrame:
            weight = self.weight_value()
            rows = S.stratified_folds(self.resampled().withColumnRenamed("row_id", "claim_id"),
                                      "label", self.cfg.cv_folds, self.cfg.seed)
            if self.resampled().count() > 2 * TR.SEARCH_ROWS:
                # Every fold reads the rows several times.  Fewer rows are fitted in the order they arrive in, which keeping them would change.
                rows = rows.select("features", "label", "fold").persist()
            folds = [(rows.where(F.col("fold") != f), weight, rows.where(F.col("fold") == f))
                     for f in range(self.cfg.cv_folds)]
            try:
                return TR.grid_search(self.spark, folds, TR.grid_settings(self.cfg.grid), self.cfg.seed)
            finally:
                rows.unpersist()
        return self.ws.stage(f"tuning-{self._tag}", build)

    def model(self) -> GBTClassificationModel:
        """The best setting refit on all oversampled training rows."""
        def build():
            setting = TR.best_setting(self.tuning())
            return self._refit(self.resampled(), self.weight_value(), setting)
        return model_stage(self.ws, f"model-{self._tag}", build, GBTClassificationModel.load)

    def _refit(self, rows: DataFrame, weight: float, setting: dict) -> GBTClassificationModel:
        vec = TR.to_vectors(rows, weight)
        n = vec.count()
        vec = TR.sized(vec, n).persist()
        try:
            return TR.fit(vec, setting, n, self.cfg.seed)
        finally:
            vec.unpersist()

    def test_scores(self) -> DataFrame:
        model = self.model()
        return self.ws.stage(f"test_scores-{self._tag}", lambda: TR.score(model, TR.to_vectors(self.test_vectors())))

    def threshold(self) -> DataFrame:
        return M.best_f1_threshold(self.test_scores(), by=[])

    def importances(self) -> DataFrame:
        return TR.feature_importances(self.spark, self.model(), self.spec().names)

    def explanations(self) -> DataFrame:
        """What each feature adds to the score of every test claim at or above the threshold."""
        threshold = self.threshold().first()["threshold"]
        flagged = self.test_scores().where(F.col("probability") >= threshold).select("claim_id", "probability")
        leaves = X.model_leaves(self.spark, self.model(), self.ws.path(f"explained_model-{uuid.uuid4().hex[:12]}"))
        return X.explain_claims(self.test_vectors().join(flagged, "claim_id"), leaves, self.spec().names)

    # -- grid search with oversampling inside each fold ------------------------
    def fold_vectors(self) -> DataFrame:
        """Training rows with their fold, joined once for the many steps that read them."""
        return self.ws.stage(f"fold_vectors-{self._tag}", lambda: self.train_vectors().join(
            self.folds().select("claim_id", "fold"), "claim_id"))

    def fold_training(self, fold: int) -> tuple[DataFrame, float]:
        """Oversampled rows of the other folds and their fraud weight."""
        rows = self.fold_vectors().where(F.col("fold") != fold).drop("fold")
        weight = S.positive_class_weight(rows.withColumnRenamed("label", "is_fraud")).first()["weight"]
        resampled = self.ws.stage(f"fold_resampled-{fold}-{self._tag}", lambda: smote(
            self.spark, rows, self.cfg.smote_ratio, self.cfg.smote_k, self.cfg.seed).select("label", "features"))
        return resampled, weight

    def fold_holdout(self, fold: int) -> DataFrame:
        return self.fold_vectors().where(F.col("fold") == fold).drop("fold")

    def fold_resampled_tuning(self) -> DataFrame:
        def build() -> DataFrame:
            folds = [(*self.fold_training(f), self.fold_holdout(f)) for f in range(self.cfg.cv_folds)]
            return TR.grid_search(self.spark, folds, TR.grid_settings(self.cfg.grid), self.cfg.seed)
        return self.ws.stage(f"fold_tuning-{self._tag}", build)

    def fold_resampled_model(self) -> GBTClassificationModel:
        def build():
            setting = TR.best_setting(self.fold_resampled_tuning())
            return self._refit(self.resampled(), self.weight_value(), setting)
        return model_stage(self.ws, f"fold_model-{self._tag}", build, GBTClassificationModel.load)

    def out_of_fold_scores(self) -> DataFrame:
        """Training claims scored by models fitted without their fold."""
        def build() -> DataFrame:
            setting = TR.best_setting(self.fold_resampled_tuning())
            parts = []
            for f in range(self.cfg.cv_folds):
                rows, weight = self.fold_training(f)
                model = self._refit(rows, weight, setting)
                parts.append(TR.score(model, TR.to_vectors(self.fold_holdout(f))))
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out
        return self.ws.stage(f"oof_scores-{self._tag}", build)

    # -- review -------------------------------------------------------------------
    def review_lists(self) -> DataFrame:
        scores = self.test_scores()
        t = self.threshold()
        claims = current_claims_table(self.spark, self.tables_dir)
        preds = RV.attach_predictions(scores, claims, t, by=[])
        lists = [("flagged", RV.top_flagged_claims(preds, by=[])),
                 ("false_negative", RV.top_false_negatives(preds, by=[])),
                 ("false_positive", RV.top_false_positives(preds, by=[]))]
        out = None
        for name, df in lists:
            df = df.select(F.lit(name).alias("list"), *df.columns)
            out = df if out is None else out.unionByName(df)
        return out


def _run(spark: SparkSession, tables_dir: str) -> ScreeningRun:
    return ScreeningRun(spark, tables_dir)


def model_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded, standardised model input in long form, one row per (claim, feature)."""
    return _run(spark, tables_dir).matrix()


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model-ready row per claim: ordered feature values and the label."""
    return _run(spark, tables_dir).encoded()


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test assignment with exact class-proportional quotas, seed 42."""
    return _run(spark, tables_dir).split()


def positive_class_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training negatives over positives, before oversampling."""
    return _run(spark, tables_dir).class_weight()


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three class-balanced folds of the training claims."""
    return _run(spark, tables_dir).folds()


def minority_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five nearest fraud-class claims of every complete fraud-class claim."""
    pts = N.complete_points(_run(spark, tables_dir).vectors().where(F.col("label") == 1))
    return N.exact_neighbors(pts, 5)


def minority_neighbors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate five nearest fraud-class claims, linear in the class size."""
    pts = N.complete_points(_run(spark, tables_dir).vectors().where(F.col("label") == 1))
    return N.approx_neighbors(pts, 5)


def smote_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows plus synthetic fraud rows up to 0.7 of the non-fraud rows."""
    return _run(spark, tables_dir).resampled()


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per class for all labelled claims, the training split and the resampled set."""
    run = _run(spark, tables_dir)
    stages = [
        ("all", run.inputs().select(F.col("is_fraud").alias("label"))),
        ("train", run.split().where(F.col("split") == "train").select(F.col("is_fraud").alias("label"))),
        ("resampled", run.resampled().select("label")),
    ]
    out = None
    for name, df in stages:
        c = df.agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"))
        rows = c.select(F.explode(F.array(
            F.struct(F.lit(0).alias("label"), F.col("n0").alias("rows"), (F.col("n0") + F.col("n1")).alias("t")),
            F.struct(F.lit(1).alias("label"), F.col("n1").alias("rows"), (F.col("n0") + F.col("n1")).alias("t")),
        )).alias("_r")).select(
            F.lit(name).alias("stage"), F.col("_r.label").cast("int").alias("label"),
            F.col("_r.rows").cast("bigint").alias("rows"),
            F.coalesce(F.try_divide(100.0 * F.col("_r.rows"), F.col("_r.t").cast("double")), F.lit(0.0)).alias("percent"))
        out = rows if out is None else out.unionByName(rows)
    return out


def train_classifier(spark: SparkSession, tables_dir: str, setting: dict | None = None) -> DataFrame:
    """Fit one weighted classifier on the oversampled training set; report its shape and training F1."""
    run = _run(spark, tables_dir)
    setting = setting or DEFAULT_SETTING
    weight = run.weight_value()
    vec = TR.to_vectors(run.resampled(), weight).persist()
    rows = vec.count()
    model = TR.fit(vec, setting, rows, run.cfg.seed)
    f1 = TR.fold_f1(TR.score(model, vec, keep=()))
    vec.unpersist()
    return spark.createDataFrame(
        [(int(setting["n_estimators"]), float(setting["learning_rate"]), int(setting["max_depth"]),
          float(setting["colsample_bytree"]), float(setting["subsample"]), float(setting["gamma"]),
          int(model.getNumTrees), int(rows), float(weight), float(f1))],
        "n_estimators int, learning_rate double, max_depth int, colsample_bytree double, subsample double, "
        "gamma double, trees int, training_rows bigint, positive_weight double, training_f1 double")


def fraud_model_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold F1 of the 64 grid settings on the oversampled training rows; best refit and kept."""
    run = _run(spark, tables_dir)
    run.model()
    return run.tuning()


def grid_search_fold_resampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same grid with oversampling inside each fold; best refit and kept."""
    run = _run(spark, tables_dir)
    run.fold_resampled_model()
    return run.fold_resampled_tuning()


def score_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out test claims scored by the tuned model."""
    return _run(spark, tables_dir).test_scores().select("claim_id", "label", "probability", "prediction")


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain share of every model feature in the tuned model."""
    return _run(spark, tables_dir).importances()


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most important features."""
    return TR.top_features(_run(spark, tables_dir).importances(), 20)


def flagged_claim_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each feature raised or lowered the fraud score of every flagged test claim."""
    return _run(spark, tables_dir).explanations()


def heldout_metrics(scored: DataFrame) -> DataFrame:
    """AUC, average precision, default-cut and best-threshold metrics of one set of scores."""
    auc = M.roc_auc(scored, by=[])
    ap = M.average_precision(scored, by=[])
    report = M.classification_report(scored, by=[]).where(F.col("class") == "Fraud")
    best = M.best_f1_threshold(scored, by=[])
    one = auc.crossJoin(ap).crossJoin(report.select(
        F.col("precision").alias("precision_default"), F.col("recall").alias("recall_default"),
        F.col("f1").alias("f1_default"))).crossJoin(best.select(
        F.col("threshold").alias("best_threshold"), F.col("precision").alias("precision_best"),
        F.col("recall").alias("recall_best"), F.col("f1").alias("f1_best")))
    names = ["roc_auc", "average_precision", "precision_default", "recall_default", "f1_default",
             "best_threshold", "precision_best", "recall_best", "f1_best"]
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias("_m")
    ).select("_m.*")


def heldout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the tuned model on the held-out test claims."""
    return heldout_metrics(_run(spark, tables_dir).test_scores())


def out_of_fold_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold chosen on out-of-fold training scores, with test metrics at it."""
    return out_of_fold_report(_run(spark, tables_dir))


def out_of_fold_report(run: ScreeningRun) -> DataFrame:
    """The out-of-fold threshold of ``run`` and the test precision, recall and F1 at it."""
    t = M.best_f1_threshold(run.out_of_fold_scores(), by=[]).select("threshold")
    test = run.test_scores().crossJoin(t)
    hit = F.col("probability") >= F.col("threshold")
    c = test.groupBy("threshold").agg(
        F.count_if((F.col("label") == 1) & hit).alias("tp"), F.count_if((F.col("label") == 0) & hit).alias("fp"),
        F.count_if((F.col("label") == 1) & ~hit).alias("fn"))
    tp, fp, fn = F.col("tp").cast("double"), F.col("fp").cast("double"), F.col("fn").cast("double")
    out = t.join(c, "threshold", "left")
    return out.select(
        "threshold",
        F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0)).alias("f1"))

"""Boosted-tree fraud classifier: fitting, grid search, scoring, importances.

Models are MLlib ``GBTClassifier`` fits (logistic loss, seed 42): every
boosting round is a distributed Spark job over the cached training rows.
Fraud rows carry the class weight (training negatives over positives,
counted before oversampling) through ``weightCol``.

Hyper-parameters use the names of the screening grid and map to MLlib:

``n_estimators``      -> ``maxIter``
``learning_rate``     -> ``stepSize``
``max_depth``         -> ``maxDepth``
``colsample_bytree``  -> ``featureSubsetStrategy`` (fraction of features, drawn per node)
``subsample``         -> ``subsamplingRate``
``gamma``             -> ``minInfoGain`` = gamma / training rows: gamma is a
                         minimum summed loss reduction, MLlib's gain is a mean

Missing feature values are replaced by 0 - the mean of a standardised
feature - when rows become vectors.

The grid search scores every setting on the folds with the fraud-class F1
at probability > 0.5.  Its many small fits run side by side, each in one task
(see ``claimscreen.operators.boosting``), and Spark scores all held-out rows with the
small trees that they return; only the chosen setting is fitted by MLlib.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscreen.config import GRID
from claimscreen.operators.boosting import bin_edges, binned, fit_gammas, outcomes
from claimscreen.operators.ranking import lowest
from claimscreen.operators.boosting import fit_trees as fit_trees  # a single fit, for callers of this module

GRID_ORDER = ("n_estimators", "learning_rate", "max_depth", "colsample_bytree", "subsample", "gamma")


def grid_settings(grid: dict | None = None) -> list[dict]:
    """All settings of ``grid`` in grid order (the last parameter varies fastest)."""
    grid = grid or GRID
    values = [grid[name] for name in GRID_ORDER]
    return [dict(zip(GRID_ORDER, combo)) for combo in itertools.product(*values)]


ROWS_PER_PARTITION = 200_000
# Rows of a fold that a fit of the grid search learns from, at most.
SEARCH_ROWS = 250_000


def sized(rows: DataFrame, count: int, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``rows`` spread over one partition per ``rows_per_partition`` rows.

    Each boosting round runs a few small jobs over the training rows; few rows
    go faster with few tasks per job, and many still spread over the cluster.
    Rows that have an id are dealt and sorted by it: the rows drawn for a tree depend
    on their order, so equal tables then give equal models.
    """
    parts = max(1, math.ceil(count / rows_per_partition))
    key = next((name for name in ("row_id", "claim_id") if name in rows.columns), None)
    return rows.repartition(parts, key).sortWithinPartitions(key) if key else rows.repartition(parts)


def filled_features() -> Column:
    """The ``features`` array with 0, the mean of a standardised feature, for nulls."""
    return F.transform("features", lambda x: F.coalesce(x, F.lit(0.0)))


def to_vectors(rows: DataFrame, weight: float | None = None) -> DataFrame:
    """``features`` array -> MLlib vector (nulls as 0), plus ``weight`` for fraud rows."""
    out = rows.withColumn("features", array_to_vector(filled_features())).withColumn("label", F.col("label").cast("double"))
    w = F.lit(1.0) if weight is None else F.when(F.col("label") == 1.0, F.lit(float(weight))).otherwise(F.lit(1.0))
    return out.withColumn("weight", w)


def classifier(setting: dict, rows: int, seed: int = 42) -> GBTClassifier:
    """An MLlib GBT classifier configured from a grid setting."""
    return GBTClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", lossType="logistic", seed=seed,
        maxIter=int(setting["n_estimators"]), stepSize=float(setting["learning_rate"]),
        maxDepth=int(setting["max_depth"]), featureSubsetStrategy=str(float(setting["colsample_bytree"])),
        subsamplingRate=float(setting["subsample"]),
        minInfoGain=float(setting["gamma"]) / max(rows, 1),
    )


def fit(train_vectors: DataFrame, setting: dict, rows: int | None = None, seed: int = 42) -> GBTClassificationModel:
    rows = rows if rows is not None else train_vectors.count()
    return classifier(setting, rows, seed).fit(train_vectors)


def score(model: GBTClassificationModel, vectors: DataFrame, keep: Sequence[str] = ("claim_id",)) -> DataFrame:
    """Fraud probability and the default prediction (probability > 0.5)."""
    out = model.transform(vectors).withColumn("probability", vector_to_array("probability")[1])
    return out.select(*keep, F.col("label").cast("int").alias("label"), "probability",
                      (F.col("probability") > 0.5).cast("int").alias("prediction"))


def fold_f1(scored: DataFrame) -> float:
    """Fraud-class F1 at probability > 0.5: 2TP / (2TP + FP + FN), 0 when undefined."""
    r = scored.agg(F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
                   F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
                   F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn")).first()
    den = 2 * r["tp"] + r["fp"] + r["fn"]
    return 2 * r["tp"] / den if den else 0.0


def _matrix(rows: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Features (missing ones as 0) and labels of all rows, or of a random ``limit`` of more."""
    count = rows.count()
    if count > limit:
        rows = lowest(rows.select("features", "label"), F.xxhash64("features", "label"), limit)
    table = rows.select(filled_features().alias("features"), "label").toArrow()
    labels = table["label"].to_numpy()
    return table["features"].combine_chunks().flatten().to_numpy().reshape(len(labels), -1), labels


def _scored_fold(rows: DataFrame, cuts: list[np.ndarray], fold: int, sizes: list[int], models: Broadcast) -> DataFrame:
    """Totals of hits, flagged rows and frauds over all ``rows``, per setting.

    ``models`` has the fold, the settings and the trees of each model, and ``sizes`` the number of trees of each setting.
    """
    def score_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown = [(pickle.loads(trees), served) for of, served, trees in models.value if of == fold]
        for batch in batches:
            label = batch["label"].to_numpy()
            if len(label):
                bins = binned(batch["features"].flatten().to_numpy().reshape(len(label), -1), cuts)
                found = [(i, *totals) for trees, served in grown
                         for count, totals in outcomes(trees, bins, label, {sizes[i] for i in served}).items()
                         for i in served if sizes[i] == count]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)],
                                                 ["setting", "hits", "flagged", "frauds"])

    spread = rows.select(filled_features().alias("features"), "label").repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return (spread.mapInArrow(score_rows, "setting bigint, hits bigint, flagged bigint, frauds bigint")
            .groupBy("setting").agg(*[F.sum(c).alias(c) for c in ("hits", "flagged", "frauds")]))


def grid_search(spark: SparkSession, folds: list[tuple[DataFrame, float, DataFrame]], settings: list[dict],
                seed: int = 42, fit_rows: int = SEARCH_ROWS) -> DataFrame:
    """Mean fold F1 of every setting.

    ``folds`` are triples of the rows to fit, the weight of their fraud rows, and
    the rows to score; rows have ``features`` and ``label``.  Every fit is a task
    of its own on at most ``fit_rows`` rows of a fold, drawn at random; all rows to
    score are scored.  Settings that differ only in the number of trees share a fit, as do
    those that differ in gamma while their trees are the same.

    Returns one row per setting with ``mean_cv_f1`` and ``is_best`` (largest
    mean, ties to the earliest setting).
    """
    data, cuts = [], []
    for rows, weight, _ in folds:
        x, y = _matrix(rows, fit_rows)
        cuts.append([bin_edges(column) for column in x.T])
        data.append((binned(x, cuts[-1]), y, np.where(y == 1, weight, 1.0)))
    shared = spark.sparkContext.broadcast(data)  # a byte per feature of at most fit_rows rows a fold
    sizes = [int(setting["n_estimators"]) for setting in settings]
    alike: dict[tuple, list[int]] = {}
    for i, setting in enumerate(settings):
        alike.setdefault(tuple(setting[name] for name in GRID_ORDER[1:-1]), []).append(i)
    # Deep trees take longest, so they start first.
    fits = sorted(((members, fold) for members in alike.values() for fold in range(len(folds))),
                  key=lambda fit: -settings[fit[0][0]]["max_depth"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["id"]:
                members, fold = fits[number]
                most = max(sizes[i] for i in members)
                for gammas, trees in fit_gammas(*shared.value[fold], settings[members[0]], {settings[i]["gamma"] for i in members}, most, seed):
                    yield pd.DataFrame({"fold": [fold], "settings": [[i for i in members if settings[i]["gamma"] in gammas]],
                                        "trees": [pickle.dumps(trees)]})

    grown = spark.range(0, len(fits), 1, len(fits)).mapInPandas(run, "fold int, settings array<int>, trees binary").collect()
    # As large as the grid, not the data.
    models = spark.sparkContext.broadcast([(r["fold"], r["settings"], bytes(r["trees"])) for r in grown])
    results = {i: 0.0 for i in range(len(settings))}
    for fold, (_, _, others) in enumerate(folds):
        scored = _scored_fold(others, cuts[fold], fold, sizes, models)
        for r in scored.collect():  # a row per setting
            results[r["setting"]] += 2 * r["hits"] / max(1, r["flagged"] + r["frauds"]) / len(folds)
    best = max(range(len(settings)), key=lambda i: (round(results[i], 12), -i))
    rows = [(int(s["n_estimators"]), float(s["learning_rate"]), int(s["max_depth"]), float(s["colsample_bytree"]),
             float(s["subsample"]), float(s["gamma"]), float(results[i]), i == best) for i, s in enumerate(settings)]
    return spark.createDataFrame(
        rows, "n_estimators int, learning_rate double, max_depth int, colsample_bytree double, subsample double, "
              "gamma double, mean_cv_f1 double, is_best boolean")


def best_setting(results: DataFrame) -> dict:
    r = results.where("is_best").first()
    return {name: r[name] for name in GRID_ORDER}


def feature_importances(spark: SparkSession, model: GBTClassificationModel, names: list[str]) -> DataFrame:
    """Gain-based importance per feature (MLlib normalises them to sum to 1)."""
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame([(n, i, float(values[i])) for i, n in enumerate(names)],
                                 "feature string, position int, importance double")


def top_features(importances: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most important features, ties to the smaller name, ranked from 1."""
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    # One row per model feature: the table is as small as the feature list.
    return (importances.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "feature", "importance"))

"""Encoding and standardising the model input.

The fitted part - feature order, scaling statistics and category levels - is
a ``FeatureSpec``.  It is computed with one global aggregation for the
numeric statistics and one small distinct per categorical column; only those
statistics and levels reach the driver.  The spec is written as a small
table beside the model, so new claims are encoded exactly as the training
claims were.

Numeric features become ``(x - mean) / population std`` (nulls ignored in the
statistics and kept as null; a constant feature becomes 0).  Each categorical
column becomes one 0/1 feature per distinct non-null level except the
smallest in code-point order; a null or unseen level gives all zeros.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscreen.operators.features import NUMERIC_FEATURES

CATEGORICAL_FEATURES = ("service_type", "plan_type")


@dataclass(frozen=True)
class FeatureSpec:
    """Ordered feature names with the scaling statistics and category levels."""

    numeric: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]
    categorical: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def names(self) -> list[str]:
        out = list(self.numeric)
        for col, levels in self.categorical:
            out.extend(f"{col}_{level}" for level in levels)
        return out

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "means": self.means, "stds": self.stds,
                           "categorical": self.categorical})

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpec":
        d = json.loads(text)
        return cls(tuple(d["numeric"]), tuple(d["means"]), tuple(d["stds"]),
                   tuple((c, tuple(levels)) for c, levels in d["categorical"]))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The spec as a one-row table, for writing beside the model."""
        return spark.createDataFrame([(self.to_json(),)], "spec string")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "FeatureSpec":
        return cls.from_json(df.first()["spec"])


def fit_feature_spec(df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
                     categorical: Sequence[str] = CATEGORICAL_FEATURES) -> FeatureSpec:
    """Scaling statistics of ``numeric`` and sorted levels of ``categorical`` over ``df``."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(numeric)],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(numeric)]).first()
    levels = []
    for c in categorical:
        found = sorted(r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().collect())
        # Code-point order; the smallest level is the reference and gets no column.
        levels.append((c, tuple(found[1:])))
    return FeatureSpec(tuple(numeric), tuple(stats[f"m{i}"] for i in range(len(numeric))),
                       tuple(stats[f"s{i}"] for i in range(len(numeric))), tuple(levels))


def feature_values(spec: FeatureSpec) -> list:
    """Column expressions of the encoded features, in spec order."""
    cols = []
    for c, mean, std in zip(spec.numeric, spec.means, spec.stds):
        x = F.col(c).cast("double")
        if mean is None or std is None:
            cols.append(F.lit(None).cast("double"))
        elif std == 0:
            cols.append(F.when(x.isNotNull(), F.lit(0.0)))
        else:
            cols.append((x - F.lit(mean)) / F.lit(std))
    for c, levels in spec.categorical:
        for level in levels:
            cols.append(F.coalesce((F.col(c) == F.lit(level)).cast("double"), F.lit(0.0)))
    return cols


def feature_vectors(df: DataFrame, spec: FeatureSpec, label: str = "is_fraud") -> DataFrame:
    """One row per claim: ``features`` (array<double> in spec order, nulls kept) and ``label``."""
    return df.select("claim_id", F.array(*feature_values(spec)).alias("features"),
                     F.col(label).cast("int").alias("label"))


def feature_matrix(vectors: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Long form of ``vectors``: one row per (claim, feature) with its position."""
    names = F.array(*[F.lit(n) for n in spec.names])
    return vectors.select("claim_id", "label", F.posexplode("features").alias("position", "value")).select(
        "claim_id", F.col("position").cast("int"), F.element_at(names, F.col("position") + 1).alias("feature"),
        "value", "label")

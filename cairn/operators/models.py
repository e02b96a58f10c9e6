"""Classifier training and scoring on Spark.

MLlib fits logistic regression, forests and boosted trees; parameter names
of the model grids are mapped onto MLlib's. Perceptrons, networks and sets
of models over the same rows are fitted in ``cairn.operators.shared_fits``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.shared_fits import fit_logistic, pack_folds

MODEL_NAMES = ["logistic_regression", "random_forest", "boosted_trees", "perceptron", "mlp"]


def assemble(df: DataFrame, features: Sequence[str], output: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error").transform(df)


def _float(v, default: float) -> float:
    return float(v) if v is not None else default


def _int(v, default: int) -> int:
    return int(float(v)) if v is not None else default


def _bool(v, default: bool) -> bool:
    return default if v is None else str(v).lower() in ("true", "1", "yes")


def mllib_estimator(model_name: str, params: dict, n_rows: int, n_classes: int = 2,
                    label: str = "label", features: str = "features", weight: str | None = None, seed: int = 42):
    """An MLlib estimator for a model of the grids with the given parameter
    values (text, as the grids store them).

    Logistic penalty strength C becomes ``regParam = 1 / (C n)`` without
    internal standardisation, matching a penalised log-likelihood summed
    over rows; ``l1``/``l2``/``elasticnet`` set the mixing ratio 1/0/0.5.
    """
    if model_name == "logistic_regression":
        c = _float(params.get("C"), 1.0)
        mix = {"l1": 1.0, "l2": 0.0, "elasticnet": 0.5, "none": 0.0}[str(params.get("penalty", "l2")).lower()]
        reg = 0.0 if str(params.get("penalty", "l2")).lower() == "none" else 1.0 / (c * max(n_rows, 1))
        est = LogisticRegression(labelCol=label, featuresCol=features, regParam=reg, elasticNetParam=mix,
                                 maxIter=_int(params.get("max_iter"), 100), standardization=False)
        return est.setWeightCol(weight) if weight else est
    if model_name == "random_forest":
        est = RandomForestClassifier(
            labelCol=label, featuresCol=features, numTrees=_int(params.get("n_estimators"), 20),
            maxDepth=_int(params.get("max_depth"), 5), minInstancesPerNode=_int(params.get("min_samples_leaf"), 1),
            bootstrap=_bool(params.get("bootstrap"), True), seed=seed,
        )
        return est.setWeightCol(weight) if weight else est
    if model_name == "boosted_trees":
        if n_classes > 2:
            raise ValueError("boosted trees support two classes; use one model per class")
        est = GBTClassifier(
            labelCol=label, featuresCol=features, maxIter=_int(params.get("n_estimators"), 20),
            maxDepth=_int(params.get("max_depth"), 3), stepSize=_float(params.get("learning_rate"), 0.1),
            subsamplingRate=_float(params.get("subsample"), 1.0), lossType="logistic", seed=seed,
        )
        return est.setWeightCol(weight) if weight else est
    raise ValueError(f"no MLlib estimator for {model_name}")


def probability_of(index: int = 1, column: str = "probability") -> Column:
    """Probability of class ``index`` from an MLlib probability vector."""
    return vector_to_array(F.col(column))[index]


@dataclass
class PerceptronModel:
    """Linear decision rule ``w . x + b > 0``; there are no probabilities."""

    weights: list[float]
    bias: float
    features: list[str]

    def margin(self) -> Column:
        expr = F.lit(self.bias)
        for w, c in zip(self.weights, self.features):
            expr = expr + F.lit(w) * F.col(c)
        return expr

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, (self.margin() > F.lit(0.0)).cast("int"))


def one_vs_rest_scores(train: DataFrame, df: DataFrame, features: str, label: str, n_classes: int,
                       max_iter: int = 100, output: str = "scores") -> DataFrame:
    """One binary logistic model per class, all fitted in the same passes
    over ``train``; adds an array of per-class probabilities (not
    normalised) to ``df``. A class without training rows scores 0."""
    data = pack_folds(train.withColumns({"fold": F.lit(0), "split": F.lit("train")}), label, features)
    weights = fit_logistic(data, [{"C": "1", "penalty": "l2", "max_iter": max_iter}], balanced=False).weights[0][0]
    data.release()
    if len(weights) == 1:
        # The model of one of two classes also tells the other.
        weights = [-weights[0], weights[0]]
    rows = data.counts[0]

    def score(c: int) -> Column:
        if c >= len(rows) or rows[c] in (0, rows.sum()):
            return F.lit(float(c < len(rows) and rows[c] > 0))
        *slopes, margin = [F.lit(float(w)) for w in weights[c]]
        for i, w in enumerate(slopes):
            margin = margin + w * F.col("__x")[i]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

    return df.withColumn("__x", vector_to_array(features)).withColumn(output, F.array(*[score(c) for c in range(n_classes)])).drop("__x")

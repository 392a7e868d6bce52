"""Cross-validation building blocks: stratified folds, per-fold scaling, random
Fourier features and accuracy of every tree-count prefix of a forest.

Every fit and every held-out score is a Spark job over the fold's rows; only
fitted parameters and one accuracy per fold reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from revue.operators.features import row_hash
from revue.operators.ranking import global_rank


def stratified_folds(df: DataFrame, label: str, folds: int, seed: int, key: str = "review_id", out: str = "fold") -> DataFrame:
    """Add ``out`` in ``0 .. folds-1`` so each class is spread evenly over the folds.

    Rows are put in one total order (class, seeded hash of the key, key) by
    a distributed sort; consecutive rows of a class take consecutive folds,
    so the per-class counts of any two folds differ by at most one. No class
    is gathered into one task.
    """
    ranked = global_rank(df, [F.col(label), row_hash(seed, key), F.col(key)], "_fold_rank")
    return ranked.withColumn(out, F.pmod(F.col("_fold_rank") - 1, F.lit(folds)).cast("int")).drop("_fold_rank")


def population_scale(train: DataFrame, features: str) -> list[float]:
    """``1 / sd`` per feature, the population deviation over ``train`` (1 where it is 0).

    Dividing by the deviation without centring keeps sparse vectors sparse.
    """
    stats = train.select(Summarizer.metrics("variance", "count").summary(F.col(features)).alias("s")).first()["s"]
    n = stats["count"]
    factor = (n - 1) / n if n > 1 else 0.0
    out = []
    for v in stats["variance"].toArray():
        sd = math.sqrt(max(0.0, float(v) * factor))
        out.append(1.0 / sd if sd > 0 else 1.0)
    return out


def scaled(df: DataFrame, scale: list[float], features: str, out: str) -> DataFrame:
    return ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol=features, outputCol=out).transform(df)


def random_fourier(features: str, dim: int, gamma: float, components: int, seed: int) -> Column:
    """Random Fourier features whose dot products approximate ``exp(-gamma·|x-y|²)``.

    ``z(x) = sqrt(2/D) · cos(W·x + b)`` with ``W ~ N(0, 2·gamma)`` and ``b ~ U[0, 2π)``
    (Rahimi and Recht, 2007). ``W`` and ``b`` are drawn from ``seed`` inside each
    task, so every executor uses the same map; rows are mapped in Arrow
    batches with one matrix product per batch.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, dim))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    norm = math.sqrt(2.0 / components)

    @pandas_udf(ArrayType(DoubleType()))
    def fourier(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=object)
        z = norm * np.cos(np.stack(x.to_numpy()) @ w.T + b)
        return pd.Series(list(z))

    return array_to_vector(fourier(vector_to_array(F.col(features))))


def forest_prefix_accuracy(model, held_out: DataFrame, features: str, label: str, sizes: list[int]) -> dict[int, float]:
    """Held-out accuracy of the forests made of the first ``m`` trees of ``model``, for each ``m``.

    A forest's vote is the sum of its trees' leaf class distributions, and
    its class the first largest entry. Each tree adds its distribution as a
    column in one pass over the held-out rows; the prefix sums are built
    inside the row.
    """
    trees = model.trees
    rows = held_out.select(features, label)
    names = []
    for t, tree in enumerate(trees[: max(sizes)]):
        name = f"_p{t}"
        scorer = tree.copy().setFeaturesCol(features).setRawPredictionCol("").setPredictionCol("").setProbabilityCol(name)
        rows = scorer.transform(rows)
        names.append(name)
    votes = F.array(*[vector_to_array(F.col(n)) for n in names])
    classes = model.numClasses
    zero = F.array_repeat(F.lit(0.0), classes)
    correct = {}
    for m in sizes:
        total = F.aggregate(F.slice(votes, 1, m), zero, lambda acc, v: F.zip_with(acc, v, lambda a, c: a + c))
        predicted = (F.array_position(total, F.array_max(total)) - 1).cast("double")
        correct[m] = F.avg((predicted == F.col(label)).cast("double")).alias(f"m{m}")
    result = rows.agg(*correct.values()).first()
    return {m: float(result[f"m{m}"]) for m in sizes}


def accuracy(scored: DataFrame, label: str, prediction: str = "prediction") -> float:
    return float(scored.agg(F.avg((F.col(prediction) == F.col(label)).cast("double"))).first()[0])

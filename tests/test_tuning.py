"""Cross-validated grid search: folds, the fit-sharing rules and the output table."""

import math
import os

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from revue.operators import models as ML
from revue.operators import tuning as T
from revue.plans import tuning


def test_stratified_folds_spread_each_class_evenly(spark):
    # Made-up labels with unequal classes, one of them smaller than the fold count.
    rows = [(i, 0) for i in range(103)] + [(1000 + i, 1) for i in range(37)] + [(5000 + i, 2) for i in range(3)]
    df = spark.createDataFrame(rows, "review_id bigint, label int")
    folded = T.stratified_folds(df, "label", 5, seed=0)
    counts = {(r.label, r.fold): r["count"] for r in folded.groupBy("label", "fold").count().collect()}
    for label in (0, 1, 2):
        per_fold = [counts.get((label, k), 0) for k in range(5)]
        assert max(per_fold) - min(per_fold) <= 1
        assert sum(per_fold) == {0: 103, 1: 37, 2: 3}[label]
    again = T.stratified_folds(df.repartition(7), "label", 5, seed=0)
    assert sorted(folded.select("review_id", "fold").collect()) == sorted(again.select("review_id", "fold").collect())


def test_random_fourier_features_approximate_the_rbf_kernel(spark):
    points = [[0.0, 0.0, 0.0], [1.0, 0.0, 0.5], [0.2, -0.3, 1.0], [2.0, 1.0, -1.0]]
    gamma = 0.3
    df = spark.createDataFrame([(i, Vectors.dense(p)) for i, p in enumerate(points)], ["i", "x"])
    z = {r.i: r.z.toArray() for r in df.select("i", T.random_fourier("x", 3, gamma, 8192, seed=1).alias("z")).collect()}
    for a in range(len(points)):
        for b in range(len(points)):
            exact = math.exp(-gamma * sum((u - v) ** 2 for u, v in zip(points[a], points[b])))
            assert abs(float(np.dot(z[a], z[b])) - exact) < 0.05


def test_prefix_of_all_trees_is_the_forest_itself(spark):
    rng = np.random.default_rng(3)
    rows = [(Vectors.dense(rng.normal(size=4).tolist()), float(rng.integers(0, 3))) for _ in range(300)]
    df = spark.createDataFrame(rows, ["f", "y"])
    model = RandomForestClassifier(featuresCol="f", labelCol="y", numTrees=7, maxDepth=6, seed=0).fit(df)
    whole = T.accuracy(model.transform(df), "y")
    prefix = T.forest_prefix_accuracy(model, df, "f", "y", [1, 7])
    assert prefix[7] == pytest.approx(whole)
    assert prefix[1] == pytest.approx(T.accuracy(model.trees[0].setFeaturesCol("f").transform(df), "y"))


@pytest.fixture(scope="module")
def small_search(spark, data_root):
    grids = tuning.Grids(
        logistic_c=(1.0,), logistic_iterations=(2, 300), logistic_folds=3,
        svm_c=(1.0,), svm_kernels=("linear", "poly"), svm_gamma=(0.1, 1.0), svm_folds=2,
        forest_trees=(3, 6), forest_depth=(None, 40), forest_leaf=(2,), forest_bootstrap=(True,), forest_folds=2,
    )
    data = os.path.join(data_root, "sf0.001")
    return grids, data, {(r.model, r.params): r for r in tuning.grid_search(spark, data, grids, parallelism=4).collect()}


def test_grid_search_has_one_row_per_setting_and_one_best_per_model(small_search):
    _, _, rows = small_search
    assert len(rows) == 2 + 4 + 4
    for model in ("logistic", "svm", "forest"):
        assert sum(r.best for (m, _), r in rows.items() if m == model) == 1
        best = max(r.mean_accuracy for (m, _), r in rows.items() if m == model)
        assert next(r for (m, _), r in rows.items() if m == model and r.best).mean_accuracy == best
    assert all(0.0 <= r.mean_accuracy <= 1.0 for r in rows.values())


def test_settings_that_share_a_fit_score_the_same(small_search):
    _, _, rows = small_search
    linear = [r.mean_accuracy for (m, p), r in rows.items() if m == "svm" and "linear" in p]
    assert len(set(linear)) == 1
    for trees in (3, 6):
        unlimited = rows[("forest", f"n_estimators={trees}, max_depth=None, min_samples_leaf=2, bootstrap=True")]
        deep = rows[("forest", f"n_estimators={trees}, max_depth=40, min_samples_leaf=2, bootstrap=True")]
        assert unlimited.mean_accuracy == deep.mean_accuracy


def test_logistic_scores_match_fold_by_fold_fits(spark, small_search):
    grids, data, rows = small_search
    table = tuning._grid_table(spark, data, grids)
    for iterations in (2, 300):
        per_fold = []
        for k in range(grids.logistic_folds):
            train = table.where(F.col("fold_logistic") != k)
            held = table.where(F.col("fold_logistic") == k)
            scale = T.population_scale(train, "tfidf")
            model = ML.train_logistic(T.scaled(train, scale, "tfidf", "s"), "s", "label_binary", 1.0, iterations)
            per_fold.append(T.accuracy(model.transform(T.scaled(held, scale, "tfidf", "s")), "label_binary"))
        want = sum(per_fold) / len(per_fold)
        assert rows[("logistic", f"C=1, max_iter={iterations}")].mean_accuracy == pytest.approx(want, abs=1e-12)

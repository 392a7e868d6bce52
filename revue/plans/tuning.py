"""Hyper-parameter search for the three review classifiers by stratified k-fold accuracy.

The training rows of the seeded split keep the TF-IDF features fitted on
them; each model family gets its own stratified, seeded folds. Inside each
fold the deviation scaling is refitted on the fold's training part, as a
scaler inside the model pipeline would be. Every setting of the grid gets a
held-out accuracy per fold; ``mean_accuracy`` is their plain mean, and the
best setting of a model is the first, in grid order, with the highest mean.

Fits are MLlib jobs. Settings that provably give the same model share one
fit:

- logistic: a fit that converges within fewer iterations than a cap is the
  fit at that cap, so the 100, 200 and 300 iteration settings reuse the
  longest fit unless it was still moving at the smaller cap;
- linear SVM: the linear kernel has no gamma, so one fit serves every gamma;
- polynomial SVM: the degree-3 kernel ``(gamma·x·y)³`` with penalty ``C`` has
  the same solution as ``(x·y)³`` with ``C·gamma³`` (the feature map only
  scales), so one fit per distinct product;
- forest: MLlib grows trees at most 30 deep, so depths 30, 40, 50 and
  unlimited share a fit; the 10, 50 and 100 tree settings are scored by the
  first trees of the 200-tree forest, which are independent draws like the
  trees of a smaller forest.

The RBF kernel is learnt as a linear SVM over random Fourier features
(``RBF_COMPONENTS`` of them) and the polynomial one over tensor sketches, both
approximations of the exact kernel machine.
Independent fits run concurrently, ``parallelism`` at a time, like
MLlib's ``CrossValidator``.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.operators import models as ML
from revue.operators.kernel_sketch import CubicKernelSketch
from revue.operators import tuning as T
from revue.plans.modelling import labelled_split, vocab
from revue.session import cut_lineage

RBF_COMPONENTS = 512
# Rows per partition of the fold table: every optimizer iteration is a job
# over all partitions, so small training sets run as few tasks and large
# ones spread over the cluster.
ROWS_PER_PARTITION = 100_000
FOLD_SEED = 0
FOREST_SEED = 0


@dataclass(frozen=True)
class Grids:
    """Settings searched for each model and the number of folds."""

    logistic_c: tuple = (0.01, 0.1, 1.0, 10.0, 100.0)
    logistic_iterations: tuple = (100, 200, 300)
    logistic_folds: int = 5
    svm_c: tuple = (0.01, 0.1, 1.0, 10.0, 100.0)
    svm_kernels: tuple = ("linear", "poly", "rbf")
    svm_gamma: tuple = (0.001, 0.01, 0.1, 1.0, 10.0)
    svm_folds: int = 3
    forest_trees: tuple = (10, 50, 100, 200)
    forest_depth: tuple = (None, 10, 20, 30, 40, 50)
    forest_leaf: tuple = (1, 2, 4)
    forest_bootstrap: tuple = (True, False)
    forest_folds: int = 5
    models: tuple = ("logistic", "svm", "forest")


FULL_GRIDS = Grids()


@dataclass
class _Scores:
    """Held-out accuracies per (model, grid position), filled by concurrent fits."""

    params: dict = field(default_factory=dict)
    folds: dict = field(default_factory=dict)

    def add(self, model: str, index: int, params: str, value: float) -> None:
        self.params[(model, index)] = params
        self.folds.setdefault((model, index), []).append(value)


def _logistic_settings(g: Grids) -> list[tuple[int, float, int, str]]:
    out = []
    for i, (c, it) in enumerate(itertools.product(g.logistic_c, g.logistic_iterations)):
        out.append((i, c, it, f"C={c:g}, max_iter={it}"))
    return out


def _svm_settings(g: Grids) -> list[tuple[int, float, float, str, str]]:
    out = []
    for i, (c, gamma, kernel) in enumerate(itertools.product(g.svm_c, g.svm_gamma, g.svm_kernels)):
        out.append((i, c, gamma, kernel, f"C={c:g}, kernel={kernel}, gamma={gamma:g}"))
    return out


def _forest_settings(g: Grids) -> list[tuple[int, bool, int | None, int, int, str]]:
    out = []
    settings = itertools.product(g.forest_bootstrap, g.forest_depth, g.forest_leaf, g.forest_trees)
    for i, (boot, depth, leaf, trees) in enumerate(settings):
        params = f"n_estimators={trees}, max_depth={depth}, min_samples_leaf={leaf}, bootstrap={boot}"
        out.append((i, boot, depth, leaf, trees, params))
    return out


def _split(table: DataFrame, fold_col: str, k: int) -> tuple[DataFrame, DataFrame]:
    return table.where(F.col(fold_col) != k), table.where(F.col(fold_col) == k)


def _logistic_jobs(table: DataFrame, g: Grids, scores: _Scores) -> list:
    settings = _logistic_settings(g)

    def run(k: int) -> None:
        train, held = _split(table, "fold_logistic", k)
        scale = T.population_scale(train, "tfidf")
        train = T.scaled(train, scale, "tfidf", "scaled").persist()
        held = T.scaled(held, scale, "tfidf", "scaled")
        for c in g.logistic_c:
            fits = {}
            longest = ML.train_logistic(train, "scaled", "label_binary", c, max(g.logistic_iterations))
            ran = longest.summary.totalIterations
            for it in sorted(g.logistic_iterations):
                fits[it] = longest if ran <= it else ML.train_logistic(train, "scaled", "label_binary", c, it)
            for i, sc, it, params in settings:
                if sc == c:
                    scores.add("logistic", i, params, T.accuracy(fits[it].transform(held), "label_binary"))
        train.unpersist()

    return [lambda k=k: run(k) for k in range(g.logistic_folds)]


def _svm_jobs(table: DataFrame, g: Grids, scores: _Scores) -> list:
    settings = _svm_settings(g)
    dim = len(table.select("tfidf").first()["tfidf"])

    def fold_rows(k: int) -> tuple[DataFrame, DataFrame]:
        train, held = _split(table, "fold_svm", k)
        scale = T.population_scale(train, "tfidf")
        return T.scaled(train, scale, "tfidf", "scaled"), T.scaled(held, scale, "tfidf", "scaled")

    def record(kernel: str, match, value: float) -> None:
        for i, c, gamma, kern, params in settings:
            if kern == kernel and match(c, gamma):
                scores.add("svm", i, params, value)

    def fit_and_score(train: DataFrame, held: DataFrame, features: str, c: float) -> float:
        model = ML.train_linear_svm(train, features, "label_binary", c)
        return T.accuracy(model.transform(held), "label_binary")

    def linear(k: int) -> None:
        train, held = fold_rows(k)
        train = train.persist()
        for c in g.svm_c:
            record("linear", lambda sc, _, c=c: sc == c, fit_and_score(train, held, "scaled", c))
        train.unpersist()

    def poly(k: int) -> None:
        train, held = fold_rows(k)
        sketch = CubicKernelSketch(inputCol="scaled", outputCol="kernel")
        train = sketch.transform(train).select("kernel", "label_binary").persist()
        held = sketch.transform(held).select("kernel", "label_binary")
        products = sorted({_product(c, gamma) for c in g.svm_c for gamma in g.svm_gamma})
        for effective in products:
            value = fit_and_score(train, held, "kernel", effective)
            record("poly", lambda sc, gm, e=effective: _product(sc, gm) == e, value)
        train.unpersist()

    def rbf(k: int, gamma: float) -> None:
        train, held = fold_rows(k)
        fourier = T.random_fourier("scaled", dim, gamma, RBF_COMPONENTS, seed=FOLD_SEED)
        train = train.select(fourier.alias("rff"), "label_binary").persist()
        held = held.select(fourier.alias("rff"), "label_binary")
        for c in g.svm_c:
            record("rbf", lambda sc, gm, c=c: sc == c and gm == gamma, fit_and_score(train, held, "rff", c))
        train.unpersist()

    jobs = []
    for k in range(g.svm_folds):
        if "linear" in g.svm_kernels:
            jobs.append(lambda k=k: linear(k))
        if "poly" in g.svm_kernels:
            jobs.append(lambda k=k: poly(k))
        if "rbf" in g.svm_kernels:
            jobs.extend(lambda k=k, gm=gm: rbf(k, gm) for gm in g.svm_gamma)
    return jobs


def _product(c: float, gamma: float) -> float:
    """``C·gamma³`` rounded to 12 significant digits, so equal products compare equal."""
    return float(f"{c * gamma ** 3:.12g}")


def _forest_jobs(table: DataFrame, g: Grids, scores: _Scores) -> list:
    settings = _forest_settings(g)
    depths = sorted({ML.MAX_FOREST_DEPTH if d is None else min(d, ML.MAX_FOREST_DEPTH) for d in g.forest_depth})
    most = max(g.forest_trees)

    def run(k: int, depth: int, leaf: int, boot: bool) -> None:
        train, held = _split(table, "fold_forest", k)
        model = ML.train_forest(train, "tfidf", "label_ternary", trees=most, depth=depth, min_leaf=leaf, bootstrap=boot, seed=FOREST_SEED)
        by_size = T.forest_prefix_accuracy(model, held, "tfidf", "label_ternary", sorted(g.forest_trees))
        for i, b, d, lf, trees, params in settings:
            eff = ML.MAX_FOREST_DEPTH if d is None else min(d, ML.MAX_FOREST_DEPTH)
            if b == boot and eff == depth and lf == leaf:
                scores.add("forest", i, params, by_size[trees])

    return [
        lambda k=k, d=d, lf=lf, b=b: run(k, d, lf, b)
        for k in range(g.forest_folds) for d in depths for lf in g.forest_leaf for b in g.forest_bootstrap
    ]


def _grid_table(spark: SparkSession, data_dir: str, g: Grids) -> DataFrame:
    """Training rows with TF-IDF vectors, both labels and one fold column per model."""
    lab = labelled_split(spark, data_dir)
    train = lab.where(F.col("split") == "train")
    vocabulary = vocab(spark, data_dir)
    fm = ML.fit_features(spark, train, vocabulary)
    table = PipelineModel(stages=fm.stages()).transform(train).select(
        "review_id",
        "tfidf",
        F.col("sentiment_binary").cast("double").alias("label_binary"),
        (F.col("sentiment_multiple") + 1).cast("double").alias("label_ternary"),
    )
    table = T.stratified_folds(table, "label_binary", g.logistic_folds, FOLD_SEED, out="fold_logistic")
    table = T.stratified_folds(table, "label_binary", g.svm_folds, FOLD_SEED, out="fold_svm")
    table = T.stratified_folds(table, "label_ternary", g.forest_folds, FOLD_SEED, out="fold_forest")
    table = cut_lineage(table)
    parts = max(1, math.ceil(table.count() / ROWS_PER_PARTITION))
    return cut_lineage(table.repartition(parts))


def grid_search(spark: SparkSession, data_dir: str, grids: Grids = FULL_GRIDS, parallelism: int = 4) -> DataFrame:
    """``(model, params, mean_accuracy, best)``: one row per model and setting of ``grids``."""
    table = _grid_table(spark, data_dir, grids)
    table = table.persist()
    scores = _Scores()
    jobs = []
    if "logistic" in grids.models:
        jobs += _logistic_jobs(table, grids, scores)
    if "svm" in grids.models:
        jobs += _svm_jobs(table, grids, scores)
    if "forest" in grids.models:
        jobs += _forest_jobs(table, grids, scores)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()
    table.unpersist()
    rows = []
    for model in grids.models:
        keys = sorted(k for k in scores.params if k[0] == model)
        means = {k: sum(scores.folds[k]) / len(scores.folds[k]) for k in keys}
        best = max(keys, key=lambda k: (means[k], -k[1])) if keys else None
        rows += [(model, scores.params[k], means[k], k == best) for k in keys]
    return spark.createDataFrame(rows, "model string, params string, mean_accuracy double, best boolean")

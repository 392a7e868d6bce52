"""Classifiers on review features with MLlib, and models saved with their preparation.

Feature vectors come from MLlib transformers fitted on training rows:
vocabulary counts (``CountVectorizerModel``), IDF weights and deviation
scaling (``ElementwiseProduct``) and L2 normalization (``Normalizer``). The
kernel SVM learns from sketches whose dot products estimate the polynomial kernel
``(gamma · x·y)³`` (see ``revue.operators.kernel_svm``). Only
fitted parameters (bounded by the vocabulary and model size) reach the
driver; training and scoring run as Spark jobs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.operators.cleaning import clean_reviews
from revue.operators.features import fit_idf, fit_scale, row_hash, with_tfidf
from revue.operators.kernel_svm import CubicKernelMachine, Sketcher, entries, fit_machines, held_out_margins, with_sketches
from revue.operators.resources import TextResources
from revue.session import cut_lineage, stored

TOKENS_SQL = (
    "SELECT *, regexp_extract_all(cleaned_review, '[\\\\p{L}\\\\p{N}_]{2,}', 0) AS vocab_tokens FROM __THIS__"
)
KERNEL_GAMMA = 0.01
CALIBRATION_FOLDS = 5
MAX_FOREST_DEPTH = 30  # the deepest tree MLlib grows


@dataclass
class FeatureModel:
    """Fitted feature preparation: vocabulary, IDF and optional scaling."""

    vocabulary: list[str]
    idf: list[float]
    scale: list[float] | None = None

    def stages(self) -> list:
        stages = [
            SQLTransformer(statement=TOKENS_SQL),
            CountVectorizerModel.from_vocabulary(self.vocabulary, inputCol="vocab_tokens", outputCol="tf"),
            ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="tf", outputCol="tfidf_raw"),
            Normalizer(p=2.0, inputCol="tfidf_raw", outputCol="tfidf"),
        ]
        if self.scale is not None:
            stages.append(ElementwiseProduct(scalingVec=Vectors.dense(self.scale), inputCol="tfidf", outputCol="scaled"))
        return stages

    @property
    def output(self) -> str:
        return "scaled" if self.scale is not None else "tfidf"


def fit_features(
    spark: SparkSession,
    train: DataFrame,
    vocab: DataFrame,
    scale: bool = False,
    corpus: DataFrame | None = None,
) -> FeatureModel:
    """Fit IDF on ``corpus`` (default: ``train``) and deviations on ``train``; terms ordered alphabetically."""
    fitted = cut_lineage(fit_idf(train if corpus is None else corpus, vocab))
    idf = {r["term"]: r["idf"] for r in fitted.collect()}
    terms = sorted(idf)
    model = FeatureModel(vocabulary=terms, idf=[idf[t] for t in terms])
    if scale:
        weights = with_tfidf(train, vocab, fitted)
        sd = {r["term"]: r["sd"] for r in fit_scale(weights).collect()}
        model.scale = [1.0 / sd[t] if sd.get(t, 0.0) > 0 else 1.0 for t in terms]
    return model


def _reg_param(train: DataFrame, c: float) -> float:
    """MLlib's ``regParam`` for an L2 penalty of ``1/(2C)`` against summed loss."""
    return 1.0 / (c * train.count())


def train_logistic(train: DataFrame, features: str, label: str, c: float = 1.0, max_iter: int = 100):
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, regParam=_reg_param(train, c), elasticNetParam=0.0,
        maxIter=max_iter, standardization=False, family="binomial",
    )
    return lr.fit(train)


def train_linear_svm(train: DataFrame, features: str, label: str, c: float = 1.0, max_iter: int = 100):
    svm = LinearSVC(featuresCol=features, labelCol=label, regParam=_reg_param(train, c), maxIter=max_iter, standardization=False)
    return svm.fit(train)


def train_forest(
    train: DataFrame, features: str, label: str, trees: int = 10, depth: int | None = None,
    min_leaf: int = 2, bootstrap: bool = True, seed: int = 0,
):
    depth = MAX_FOREST_DEPTH if depth is None else min(depth, MAX_FOREST_DEPTH)
    rf = RandomForestClassifier(
        featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth, minInstancesPerNode=min_leaf,
        bootstrap=bootstrap, featureSubsetStrategy="sqrt", subsamplingRate=1.0, seed=seed,
        cacheNodeIds=True,  # deep trees: rows keep their node id instead of descending every tree each level
    )
    return rf.fit(train)


def margin(col: str = "rawPrediction") -> Column:
    return F.get(vector_to_array(F.col(col)), 1)


def train_kernel_svm(
    train: DataFrame, features: str, label: str, terms: int, c: float = 1.0, gamma: float = KERNEL_GAMMA, folds: int = CALIBRATION_FOLDS, seed: int = 0,
) -> tuple[CubicKernelMachine, float, float]:
    """A machine fitted to all rows, and the sigmoid of its margins (see :func:`fit_platt`).

    The sigmoid is fitted to margins of rows by machines that learned only from the other folds.
    """
    fold = F.pmod(row_hash(seed), F.lit(folds)).cast("int").alias("fold")
    sketcher = Sketcher(terms, gamma)
    rows = stored(with_sketches(train.select(*entries(F.col(features)), F.col(label).cast("double").alias("label"), fold), sketcher))
    weights = fit_machines(rows, sketcher, folds, c)
    a, b = fit_platt(stored(held_out_margins(rows, sketcher, weights)))
    return CubicKernelMachine(inputCol=features, weights=weights[-1].tolist(), gamma=gamma, terms=terms), a, b


def fit_platt(held_out: DataFrame) -> tuple[float, float]:
    """Sigmoid ``p1 = 1 / (1 + exp(A·margin + B))`` fitted to ``margin`` and ``label``; ``p1`` never decreases with the margin."""
    assembled = VectorAssembler(inputCols=["margin"], outputCol="m").transform(held_out)
    sigmoid = LogisticRegression(
        featuresCol="m", labelCol="label", regParam=0.0, family="binomial",
        lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0]),
    ).fit(assembled)
    return -float(sigmoid.coefficients[0]), -float(sigmoid.intercept)


def platt_probability(m: Column, a: float, b: float) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * m + F.lit(b)))


@dataclass
class ReviewModel:
    """A fitted classifier with everything needed to score raw reviews."""

    name: str
    pipeline: PipelineModel
    resources: TextResources
    settings: dict = field(default_factory=dict)

    def clean(self, raw: DataFrame) -> DataFrame:
        """Rows with non-NULL text and their ``cleaned_review``."""
        rows = raw.where(F.col("text").isNotNull())
        return clean_reviews(rows, self.resources, columns={"text": "cleaned_review"}, expand_first=self.settings.get("expand_first", False))

    def featurize(self, raw: DataFrame) -> DataFrame:
        return self.pipeline.transform(self.clean(raw))

    def score(self, raw: DataFrame) -> DataFrame:
        """``(model, review_id, prediction, probability)`` per row with non-NULL text."""
        return self.scored_columns(self.featurize(raw))

    def scored_columns(self, transformed: DataFrame, extra: list[str] | None = None) -> DataFrame:
        extra = extra or []
        kind = self.settings["kind"]
        if kind == "svm":
            m = margin()
            p1 = platt_probability(m, self.settings["platt_a"], self.settings["platt_b"])
            pred = F.when(m > 0, F.lit(1)).otherwise(F.lit(0))
            prob = F.array(F.lit(1.0) - p1, p1)
        else:
            offset = self.settings.get("label_offset", 0)
            pred = (F.col("prediction").cast("int") - F.lit(offset)).cast("int")
            prob = vector_to_array(F.col("probability"))
        return transformed.select(F.lit(self.name).alias("model"), "review_id", *extra, pred.alias("prediction"), prob.alias("probability"))

    def save(self, spark: SparkSession, path: str) -> str:
        path = path.rstrip("/")
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        for name, table in self.resources.tables().items():
            table.write.mode("overwrite").parquet(f"{path}/resources/{name}")
        doc = json.dumps({"name": self.name, **self.settings})
        spark.createDataFrame([(doc,)], "settings string").coalesce(1).write.mode("overwrite").text(f"{path}/settings")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReviewModel":
        path = path.rstrip("/")
        settings = json.loads(spark.read.text(f"{path}/settings").first()[0])
        tables = {n: spark.read.parquet(f"{path}/resources/{n}") for n in ("contractions", "stopwords", "lemmas")}
        res = TextResources(**tables)
        return cls(name=settings.pop("name"), pipeline=PipelineModel.load(f"{path}/pipeline"), resources=res, settings=settings)

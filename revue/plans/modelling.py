"""Named queries and whole jobs for features, models and their evaluation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revue.functions.lookup import Lookup
from revue.operators import features as FT
from revue.operators import metrics as M
from revue.operators import models as ML
from revue.operators.bootstrap import difference_intervals
from revue.operators.resources import TextResources
from revue.plans.common import labelled, raw_reviews
from revue.session import cut_lineage, run_folder, stored
from revue.sources.reviews import read_resource

BINARY_CLASSES = [0, 1]
TERNARY_CLASSES = [-1, 0, 1]
MODEL_CLASSES = {"logistic": BINARY_CLASSES, "svm": BINARY_CLASSES, "forest": TERNARY_CLASSES}
SPLIT_SEED = 42
TEST_SHARE = 0.2


def vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.vocabulary(read_resource(spark, data_dir, "feature_terms"))


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.vocabulary_counts(labelled(spark, data_dir), vocab(spark, data_dir))


def tfidf_rows(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(field, review_id, term, weight)`` for body and title, each fitted on its own column."""
    parts = []
    for field_name, column in (("review", "cleaned_review"), ("title", "cleaned_title")):
        weighted = FT.with_tfidf(df, vocabulary, FT.fit_idf(df, vocabulary, column), column)
        parts.append(FT.explode_weights(weighted).select(F.lit(field_name).alias("field"), "review_id", "term", "weight"))
    return parts[0].unionByName(parts[1])


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf_rows(stored(labelled(spark, data_dir).select("review_id", "cleaned_review", "cleaned_title")), vocab(spark, data_dir))


def tfidf_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body TF-IDF with one column per vocabulary term (alphabetical), zeros filled."""
    df = stored(labelled(spark, data_dir).select("review_id", "cleaned_review"))
    vocabulary = vocab(spark, data_dir)
    terms = sorted(r["term"] for r in vocabulary.collect())
    weighted = FT.with_tfidf(df, vocabulary, FT.fit_idf(df, vocabulary))
    lookup = F.map_from_entries(F.transform("weights", lambda s: F.struct(s["term"], s["weight"])))
    return weighted.select("review_id", *[F.coalesce(lookup[F.lit(t)], F.lit(0.0)).alias(t) for t in terms])


# What models learn from and are judged by.
MODEL_COLUMNS = ["review_id", "cleaned_review", "sentiment", "sentiment_binary", "sentiment_multiple"]


def labelled_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Labelled reviews with a sentiment and their train/test split, stored: ``MODEL_COLUMNS`` and ``split``."""
    # Filtered when read back: a filter on a computed column would compute it once more.
    lab = stored(labelled(spark, data_dir).select(*MODEL_COLUMNS)).where(F.col("sentiment").isNotNull())
    return stored(FT.train_test_split(lab, seed, TEST_SHARE))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_split(spark, data_dir).select("review_id", "split")


def _scaled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_split(spark, data_dir)
    vocabulary = vocab(spark, data_dir)
    weighted = FT.with_tfidf(lab, vocabulary, FT.fit_idf(lab, vocabulary))
    sd = FT.fit_scale(weighted.where(F.col("split") == "train"))
    return FT.with_scaled(weighted, sd)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.explode_weights(_scaled_rows(spark, data_dir), "scaled", "scaled")


def kernel_features(spark: SparkSession, data_dir: str, gamma: float = ML.KERNEL_GAMMA) -> DataFrame:
    scaled = _scaled_rows(spark, data_dir)
    return scaled.select("review_id", F.explode(FT.kernel_monomials(F.col("scaled"), gamma)).alias("k")).select(
        "review_id", "k.monomial", "k.value"
    )


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vocabulary term: reviews mentioning it, their mean compound and negative share."""
    lab = labelled(spark, data_dir)
    vocabulary = vocab(spark, data_dir)
    rows = lab.withColumn("_v", FT.vocabulary_lookup(vocabulary)).select(
        "compound", "sentiment", F.explode(FT.term_counts(F.col("cleaned_review"), Lookup(F.col("_v")))).alias("c")
    )
    per_term = rows.groupBy(F.col("c.term").alias("term")).agg(
        F.count("*").alias("reviews"),
        F.avg("compound").alias("mean_compound"),
        F.avg((F.col("sentiment") == "negative").cast("double")).alias("share_negative"),
    )
    return vocabulary.join(per_term, "term", "left").select(
        "term", F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"), "mean_compound", "share_negative"
    )


@dataclass
class TrainedModels:
    """The three fitted models and their scored test rows."""

    models: dict
    scored: dict


def _train_one(spark, kind, train, test, vocabulary, res, corpus=None) -> tuple[ML.ReviewModel, DataFrame]:
    if kind == "forest":
        fm = ML.fit_features(spark, train, vocabulary, corpus=corpus)
        label, offset = F.col("sentiment_multiple") + 1, 1
    else:
        fm = ML.fit_features(spark, train, vocabulary, scale=True, corpus=corpus)
        label, offset = F.col("sentiment_binary"), 0
    prep = PipelineModel(stages=fm.stages())
    tr = prep.transform(train.withColumn("label", label.cast("double"))).select("review_id", fm.output, "label")
    settings = {"kind": kind, "label_offset": offset}
    if kind == "logistic":
        clf = ML.train_logistic(tr.persist(), fm.output, "label")
    elif kind == "svm":
        clf, settings["platt_a"], settings["platt_b"] = ML.train_kernel_svm(tr, fm.output, "label", len(fm.vocabulary))
    else:
        clf = ML.train_forest(tr.persist(), fm.output, "label", trees=10, min_leaf=2, seed=0)
    tr.unpersist()
    model = ML.ReviewModel(kind, PipelineModel(stages=fm.stages() + [clf]), res, settings)
    truth = "sentiment_multiple" if kind == "forest" else "sentiment_binary"
    scored = model.scored_columns(model.pipeline.transform(test), extra=[F.col(truth).cast("int").alias("label")])
    return model, scored.select("review_id", "label", "prediction", "probability")


def train_models(
    spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = ("logistic", "svm", "forest"), lab: DataFrame | None = None,
) -> TrainedModels:
    """Split labelled reviews and train each model on the training rows.

    IDF weights come from all labelled reviews, scales and classifiers from
    training rows only. ``lab`` takes rows already split by ``labelled_split``.
    Scored rows are written to the shared checkpoint folder.
    """
    lab = labelled_split(spark, data_dir) if lab is None else lab
    train, test = lab.where(F.col("split") == "train"), lab.where(F.col("split") == "test")
    vocabulary = vocab(spark, data_dir)
    res = TextResources.load(spark, data_dir, sentiment=False)
    trained = TrainedModels({}, {})
    for kind in kinds:
        trained.models[kind], scored = _train_one(spark, kind, train, test, vocabulary, res, lab)
        trained.scored[kind] = cut_lineage(scored)
    return trained


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_models(spark, data_dir, ("logistic",)).scored["logistic"]


def satisfaction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every vocabulary term in the logistic model, strongest first; above 0 it speaks for a positive review."""
    lab = labelled_split(spark, data_dir)
    stages = train_models(spark, data_dir, ("logistic",), lab).models["logistic"].pipeline.stages
    weights = spark.createDataFrame(list(zip(stages[1].vocabulary, stages[-1].coefficients.toArray().tolist())), "term string, weight double")
    reviews = FT.vocabulary_counts(lab, vocab(spark, data_dir)).groupBy("term").agg(F.count("*").alias("reviews"))
    rank = F.row_number().over(Window.orderBy(F.abs("weight").desc(), "term")).cast("int")
    return weights.join(reviews, "term", "left").select(rank.alias("rank"), "term", "weight", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))


def model_drift(spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE) -> DataFrame:
    """Accuracy per delivery month of the latest reviews, scored by a logistic model that knows only earlier ones."""
    lab = stored(labelled(spark, data_dir, carry=["ingested_at"]).select(*MODEL_COLUMNS, "ingested_at")).where(F.col("sentiment").isNotNull())
    split = stored(FT.latest_split(lab, test_share))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    model, _ = _train_one(spark, "logistic", train, test, vocab(spark, data_dir), TextResources.load(spark, data_dir, sentiment=False))
    month = F.trunc(F.col("ingested_at").cast("date"), "month").alias("month")
    scored = model.scored_columns(model.pipeline.transform(test), extra=[month, F.col("sentiment_binary").alias("label")])
    return scored.groupBy("month").agg(
        F.count("*").alias("reviews"), F.avg(F.col("label").cast("double")).alias("positive_share"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def select_feature_terms(spark: SparkSession, data_dir: str, k: int = 98) -> DataFrame:
    """A feature vocabulary chosen from the reviews: the words that best tell positive reviews from the others."""
    return FT.select_terms(stored(labelled(spark, data_dir).select(*MODEL_COLUMNS)).where(F.col("sentiment").isNotNull()), k)


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_models(spark, data_dir, ("svm",)).scored["svm"]


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_models(spark, data_dir, ("forest",)).scored["forest"]


def calibrate_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_split(spark, data_dir)
    model = train_models(spark, data_dir, ("svm",), lab).models["svm"]
    m = ML.margin()
    p1 = ML.platt_probability(m, model.settings["platt_a"], model.settings["platt_b"])
    return model.pipeline.transform(lab.where(F.col("split") == "test")).select("review_id", m.alias("margin"), p1.alias("p1"))


def _scored_union(trained: TrainedModels) -> DataFrame:
    parts = [df.withColumn("model", F.lit(k)) for k, df in trained.scored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = train_models(spark, data_dir)
    return M.compare(_scored_union(trained), {k: MODEL_CLASSES[k] for k in trained.scored}, "model")


def model_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model is really better than another: an interval for the difference of each metric on the same test reviews."""
    return difference_intervals(_scored_union(train_models(spark, data_dir)), MODEL_CLASSES)


def save_models(spark: SparkSession, trained: TrainedModels, folder: str) -> DataFrame:
    rows = [(name, model.save(spark, f"{folder}/{name}")) for name, model in trained.models.items()]
    return spark.createDataFrame(rows, "model string, path string")


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_models(spark, train_models(spark, data_dir), run_folder(spark, "models"))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three models, load them back and score the raw feed."""
    saved = save_models(spark, train_models(spark, data_dir), run_folder(spark, "models"))
    reviews = raw_reviews(spark, data_dir).dropDuplicates(["review_id"])
    models = [ML.ReviewModel.load(spark, r["path"]) for r in saved.collect()]
    # The models were saved with the same cleaning settings, so the feed is cleaned once for all.
    cleaned = stored(models[0].clean(reviews).select("review_id", "cleaned_review"))
    parts = [model.scored_columns(model.pipeline.transform(cleaned)) for model in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def review_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole modelling job: split, fit features on training rows, train three
    models, write each model's scored test rows, save the models and compare."""
    folder = run_folder(spark, "review_model_comparison")
    trained = train_models(spark, data_dir)
    for name, df in trained.scored.items():
        df.write.mode("overwrite").parquet(f"{folder}/scored/{name}")
    save_models(spark, trained, f"{folder}/models")
    written = TrainedModels(trained.models, {n: spark.read.parquet(f"{folder}/scored/{n}") for n in trained.scored})
    return M.compare(_scored_union(written), MODEL_CLASSES, "model")

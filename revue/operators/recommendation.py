"""Recommend flags for reviews that come without one, predicted from their text and rating."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.operators.features import train_test_split
from revue.operators.models import fit_features, train_logistic
from revue.session import cut_lineage


def fill_recommendations(reviews: DataFrame, vocabulary: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Learn the flag from reviews that carry it: ``(review_id, split, do_recommend, p_recommend, filled)``.

    ``reviews`` has ``review_id``, ``do_recommend``, ``rating``, ``cleaned_review`` and ``compound``.
    A seeded share of the flagged reviews is held out as 'test', and only the 'train' ones teach the
    logistic model; 'fill' are those without a flag. ``filled`` is the given flag, else whether ``p_recommend``
    exceeds one half. Without training rows ``p_recommend`` is NULL, and nothing is filled.
    """
    # Each rating level has its own weight; a missing or invalid rating has none of them.
    stars = F.array(*[F.coalesce(F.round("rating") == level, F.lit(False)).cast("double") for level in range(1, 6)])
    mood = F.coalesce("compound", F.lit(0.0)).alias("mood")
    rows = reviews.select("review_id", "do_recommend", F.coalesce("cleaned_review", F.lit("")).alias("cleaned_review"), mood, array_to_vector(stars).alias("stars"))
    flagged = train_test_split(rows.where(F.col("do_recommend").isNotNull()), seed, test_share)
    split = cut_lineage(flagged.unionByName(rows.where(F.col("do_recommend").isNull()).withColumn("split", F.lit("fill"))))
    train = split.where(F.col("split") == "train")
    if train.isEmpty():
        scored = split.withColumn("p_recommend", F.lit(None).cast("double"))
    else:
        words = fit_features(reviews.sparkSession, train, vocabulary)
        prepare = PipelineModel(stages=[*words.stages(), VectorAssembler(inputCols=[words.output, "stars", "mood"], outputCol="features")])
        model = train_logistic(prepare.transform(train.withColumn("label", F.col("do_recommend").cast("double"))), "features", "label")
        scored = model.transform(prepare.transform(split)).withColumn("p_recommend", vector_to_array("probability")[1])
    filled = F.coalesce("do_recommend", F.col("p_recommend") > 0.5)
    return scored.select("review_id", "split", "do_recommend", "p_recommend", filled.alias("filled"))

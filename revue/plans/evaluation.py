"""Evaluation queries over scored reviews whose predictions come from the stars.

Star ratings act as a stand-in classifier for the lexicon labels: a binary
task (4 or 5 stars predicts positive, with score ``rating / 5``) and a
ternary task (1-2 stars negative, 3 neutral, 4-5 positive, one-hot scores).
This measures how well stars agree with review text, and exercises the
metric operators on every row of the labelled table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.operators import metrics as M
from revue.plans.common import labelled
from revue.session import cut_lineage, stored

TASK_CLASSES = {"binary": [0, 1], "ternary": [-1, 0, 1]}


def stars_as_predictions(lab: DataFrame) -> DataFrame:
    """``(task, review_id, label, prediction, probability)`` for both tasks.

    Rows need a sentiment and a whole rating from 1 to 5.
    """
    rows = lab.where(F.col("sentiment").isNotNull() & F.col("rating").isin(1.0, 2.0, 3.0, 4.0, 5.0))
    rating = F.col("rating")
    binary_pred = F.when(rating >= 4, F.lit(1)).otherwise(F.lit(0))
    binary = rows.select(
        F.lit("binary").alias("task"), "review_id",
        F.col("sentiment_binary").cast("int").alias("label"), binary_pred.alias("prediction"),
        F.array(F.lit(1.0) - rating / 5, rating / 5).alias("probability"),
    )
    ternary_pred = F.when(rating <= 2, F.lit(-1)).when(rating == 3, F.lit(0)).otherwise(F.lit(1))
    ternary = rows.select(
        F.lit("ternary").alias("task"), "review_id",
        F.col("sentiment_multiple").cast("int").alias("label"), ternary_pred.alias("prediction"),
    ).withColumn(
        "probability",
        F.array(*[F.when(F.col("prediction") == c, F.lit(1.0)).otherwise(F.lit(0.0)) for c in TASK_CLASSES["ternary"]]),
    )
    return binary.unionByName(ternary)


def scored_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    # Stored, since both tasks read the labels, and some metrics more than once.
    return stars_as_predictions(stored(labelled(spark, data_dir).select("review_id", "rating", "sentiment", "sentiment_binary", "sentiment_multiple")))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(scored_by_stars(spark, data_dir), TASK_CLASSES, "task")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy(scored_by_stars(spark, data_dir), list(TASK_CLASSES), "task")


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    cm = cut_lineage(M.confusion_matrix(scored_by_stars(spark, data_dir), TASK_CLASSES, "task"))
    return M.weighted_metrics(cm, "task")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.auc_by_key(scored_by_stars(spark, data_dir), TASK_CLASSES, "task")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cm = cut_lineage(M.confusion_matrix(scored_by_stars(spark, data_dir), TASK_CLASSES, "task"))
    return M.classification_report(cm, "task")

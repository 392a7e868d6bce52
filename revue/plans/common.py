"""Shared inputs of the jobs: the raw feed, prepared rows and labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revue.operators.cleaning import label_reviews
from revue.operators.fill import prepare_reviews
from revue.operators.resources import TextResources
from revue.sources.reviews import scan_reviews_dir


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_reviews_dir(spark, data_dir)


def prepared(spark: SparkSession, data_dir: str, carry: list[str] | None = None) -> DataFrame:
    return prepare_reviews(raw_reviews(spark, data_dir), carry=carry)


def labelled_from(prepared_df: DataFrame, res: TextResources, expand_first: bool = False) -> DataFrame:
    return label_reviews(prepared_df, res, expand_first=expand_first)


def labelled(spark: SparkSession, data_dir: str, carry: list[str] | None = None) -> DataFrame:
    """Deduplicated, filled, cleaned and labelled reviews (spelling left as delivered)."""
    res = TextResources.load(spark, data_dir)
    return labelled_from(prepared(spark, data_dir, carry=carry), res)


LABELLED_COLUMNS = [
    "review_id", "rating", "do_recommend", "review_date", "cleaned_review", "cleaned_title",
    "compound", "sentiment", "sentiment_binary", "sentiment_multiple",
]

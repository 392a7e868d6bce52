"""Approximate summaries for review sets too large for exact answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.operators import sketches
from revue.plans.common import labelled, prepared, raw_reviews

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_reviewers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct handles per product by HyperLogLog (below 1% relative standard error)."""
    return sketches.distinct_per_key(raw_reviews(spark, data_dir), "product_id", "username", "reviewers")


def approx_helpful_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of rating and helpful votes of the prepared reviews (rank error ≤ 0.0001 n)."""
    return sketches.approx_quantiles(prepared(spark, data_dir), ["rating", "num_helpful"], QUANTILES)


def approx_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter terms of the cleaned bodies from mergeable frequent-items summaries."""
    return sketches.heavy_hitters(labelled(spark, data_dir).select("cleaned_review"), "cleaned_review")

"""Streaming jobs over the feed folder, drained and read back as tables.

The feed table of a data folder, be it one file or a folder of files, is read as a
file stream; each job keeps its checkpoint and sink in a fresh run folder, drains what
is delivered and returns the sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revue.operators.resources import TextResources
from revue.session import run_folder
from revue.streaming import feed as S

# A glob for exactly this name: file streams take a single file only from a glob.
FEED_TABLE = "product_reviews.parque[t]"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_feed(spark, f"{data_dir.rstrip('/')}/{FEED_TABLE}")


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivered review id once to the review table."""
    folder = run_folder(spark, "stream_ingest_reviews")
    S.run(S.ingest_stream(_feed(spark, data_dir), f"{folder}/reviews", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/reviews")


def stream_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivered review once and append its label."""
    folder = run_folder(spark, "stream_sentiment_scoring")
    res = TextResources.load(spark, data_dir)
    S.run(S.sentiment_stream(_feed(spark, data_dir), res, f"{folder}/scores", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/scores")


def stream_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and distinct reviews per product and delivery day."""
    folder = run_folder(spark, "stream_delivery_counts")
    S.run(S.delivery_counts_stream(_feed(spark, data_dir), f"{folder}/updates", f"{folder}/checkpoint"))
    return S.delivery_counts(spark, f"{folder}/updates")


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment counts per review day, late reviews included."""
    folder = run_folder(spark, "stream_daily_sentiment")
    res = TextResources.load(spark, data_dir)
    S.run(S.daily_sentiment_stream(_feed(spark, data_dir), res, f"{folder}/updates", f"{folder}/checkpoint"))
    return S.daily_sentiment(spark, f"{folder}/updates")

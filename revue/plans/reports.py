"""Named queries over the feed: scan, quality, fills, text steps, sentiment and reports.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.functions import dates, text
from revue.functions.labels import label_binary as _label_binary
from revue.functions.labels import label_ternary as _label_ternary
from revue.operators import cleaning, explore, fill, quality
from revue.operators import lemmas as inflection
from revue.operators.resources import TextResources
from revue.plans.common import labelled, prepared, raw_reviews
from revue.schema import REVIEW_COLUMNS, SELECTED_COLUMNS
from revue.sources.reviews import read_resource, read_stage, scan_reviews_dir, write_stage
from revue.session import cut_lineage, run_folder


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed under its declared schema, NaN read as NULL."""
    return raw_reviews(spark, data_dir)


def write_stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as a stage table twice with overwrite and read it back."""
    df = raw_reviews(spark, data_dir)
    path = run_folder(spark, "write_stage") + "/stage"
    write_stage(df, path, "overwrite")
    write_stage(df, path, "overwrite")
    return read_stage(spark, path).select(*REVIEW_COLUMNS)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.select_columns(raw_reviews(spark, data_dir))


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.kept_columns(scan_reviews_dir(spark, data_dir, keep_nan=True))


def filter_equals(spark: SparkSession, data_dir: str, column: str = "rating", value=5) -> DataFrame:
    return quality.filter_equals(raw_reviews(spark, data_dir), column, value).select("review_id", "rating", "do_recommend")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(raw_reviews(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.drop_duplicates(raw_reviews(spark, data_dir)).select(*SELECTED_COLUMNS)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(raw_reviews(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    df = raw_reviews(spark, data_dir)
    return df.select("review_id", "date_raw", dates.parse_timestamp(F.col("date_raw")).alias("review_ts"))


def strip_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    df = raw_reviews(spark, data_dir).select(
        "review_id", "date_raw",
        dates.parse_timestamp(F.col("date_raw")).alias("review_ts"),
        dates.zone_offset_minutes(F.col("date_raw")).alias("offset_minutes"),
    )
    return df.where(F.col("review_ts").isNotNull() & F.col("offset_minutes").isNotNull())


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.drop_duplicates(raw_reviews(spark, data_dir))


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill.fill_constants(_deduped(spark, data_dir)).select("review_id", "username", "title", "rating", "num_helpful")


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill.fill_mode(_deduped(spark, data_dir)).select("review_id", "do_recommend")


def fill_mean_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill.fill_mean_timestamp(_deduped(spark, data_dir)).select("review_id", "review_ts", "filled")


def split_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fill.split_date_time(fill.fill_mean_timestamp(_deduped(spark, data_dir)))
    return out.select("review_id", "review_date", "review_time")


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schema_profile(raw_reviews(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.describe_numeric(fill.fill_constants(_deduped(spark, data_dir)))


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.range_checks(fill.fill_constants(_deduped(spark, data_dir)))


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, fill and date-split; the prepared table is written and read back."""
    path = run_folder(spark, "prepare_reviews") + "/prepared"
    write_stage(prepared(spark, data_dir), path)
    return read_stage(spark, path)


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reviews(spark, data_dir).select("review_id", "text")


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text(spark, data_dir).select("review_id", text.lowercase(F.col("text")).alias("lowered"))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text(spark, data_dir).select("review_id", text.strip_punctuation(F.col("text")).alias("stripped"))


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text(spark, data_dir).select("review_id", text.strip_digits(F.col("text")).alias("stripped"))


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    res = TextResources.load(spark, data_dir, sentiment=False)
    lowered = _text(spark, data_dir).select("review_id", text.lowercase(F.col("text")).alias("lowered"))
    return cleaning.expand_only(lowered, res, "lowered", "expanded").select("review_id", "expanded")


def _tokens_of(c: Column) -> Column:
    return text.tokenize(text.strip_digits(text.strip_punctuation(text.lowercase(c))))


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _text(spark, data_dir).select("review_id", _tokens_of(F.col("text")).alias("tokens"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(spark, data_dir)


def _kept(spark: SparkSession, data_dir: str, res: TextResources) -> DataFrame:
    return cleaning.stopword_filter(_tokens(spark, data_dir), res, "tokens", "kept").select("review_id", "kept")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    res = TextResources.load(spark, data_dir, sentiment=False)
    return _kept(spark, data_dir, res)


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    res = TextResources.load(spark, data_dir, sentiment=False)
    return cleaning.lemmatize_tokens(_kept(spark, data_dir, res), res, "kept", "lemmatized").select("review_id", "lemmatized")


def extend_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lemma table with the regular inflected forms that occur in review bodies and titles.

    Words of the lexicon, modifiers and feature vocabulary are not added, since they count as they are.
    """
    res = TextResources.load(spark, data_dir)
    texts = raw_reviews(spark, data_dir).select(F.explode(F.array("text", "title")).alias("text"))
    kept = cleaning.stopword_filter(texts.select(_tokens_of(F.col("text")).alias("tokens")), res, "tokens", "kept")
    known = read_resource(spark, data_dir, "word_counts").select("word").union(res.lemmas.select("lemma"))
    fixed = res.lexicon.select("word").union(res.modifiers.select("word")).union(read_resource(spark, data_dir, "feature_terms"))
    return inflection.extend_lemmas(kept.select(F.explode("kept").alias("word")), res.lemmas, known, fixed)


def clean_text(spark: SparkSession, data_dir: str, expand_first: bool = False) -> DataFrame:
    res = TextResources.load(spark, data_dir, sentiment=False)
    df = raw_reviews(spark, data_dir).select("review_id", "text", "title")
    return cleaning.clean_reviews(df, res, expand_first=expand_first).select("review_id", "cleaned_review", "cleaned_title")


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).select("review_id", "compound")


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).select("review_id", "sentiment")


def label_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).select("review_id", _label_binary(F.col("sentiment")).alias("sentiment_binary"))


def label_ternary(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).select("review_id", _label_ternary(F.col("sentiment")).alias("sentiment_multiple"))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.sentiment_distribution(labelled(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rating_distribution(prepared(spark, data_dir))


def recommend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.recommend_distribution(prepared(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.term_frequencies(labelled(spark, data_dir))


def top_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_terms_by_sentiment(labelled(spark, data_dir))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.collocations(labelled(spark, data_dir))


def word_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and phrases as a word cloud ranks them, for all reviews and for each sentiment."""
    return explore.word_cloud(cut_lineage(labelled(spark, data_dir).select("cleaned_review", "sentiment")))


def review_counts_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment, rating and recommendation counts by product, brand and month, in every combination and in total."""
    return explore.counts_by_dimension(labelled(spark, data_dir, carry=["product_id"]))


def recrawled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.recrawled_reviews(raw_reviews(spark, data_dir))


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.product_sentiment_summary(labelled(spark, data_dir, carry=["product_id"]))


def brand_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.brand_monthly_sentiment(labelled(spark, data_dir))


def rating_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rating_sentiment_agreement(labelled(spark, data_dir))


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.category_sentiment(labelled(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.reviewer_activity(labelled(spark, data_dir, carry=["product_id"]))


def late_arrivals(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return quality.late_arrivals(raw_reviews(spark, data_dir), days)


def helpful_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.helpful_by_sentiment(labelled(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(raw_reviews(spark, data_dir))


def top_helpful_reviews(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The positive and negative reviews of each product that readers found most helpful."""
    return explore.top_helpful_reviews(labelled(spark, data_dir, carry=["product_id"]), k)


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual name, brand and category list of each product."""
    return explore.product_catalogue(raw_reviews(spark, data_dir))

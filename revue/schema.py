"""Declared schemas and column lists of the review feed and its resources."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("product_id", LongType()),
        StructField("name", StringType()),
        StructField("brand", StringType()),
        StructField("categories", StringType()),
        StructField("text", StringType()),
        StructField("rating", DoubleType()),
        StructField("do_recommend", BooleanType()),
        StructField("num_helpful", DoubleType()),
        StructField("date_raw", StringType()),
        StructField("title", StringType()),
        StructField("username", StringType()),
        StructField("user_city", StringType()),
        StructField("user_province", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]

# The twelve columns that define a review's content; dedup compares these.
ANALYSIS_COLUMNS = [
    "name",
    "brand",
    "categories",
    "text",
    "rating",
    "do_recommend",
    "num_helpful",
    "date_raw",
    "title",
    "username",
    "user_city",
    "user_province",
]

SELECTED_COLUMNS = ["review_id"] + ANALYSIS_COLUMNS

FLOAT_COLUMNS = ["rating", "num_helpful"]

RESOURCE_SCHEMAS = {
    "contractions": "form string, expansion string",
    "stopwords": "word string, origin string",
    "lemmas": "form string, lemma string",
    "lexicon": "word string, valence double",
    "modifiers": "word string, boost double, negates boolean",
    "word_counts": "word string, frequency bigint",
    "feature_terms": "term string",
}

SENTIMENTS = ["positive", "negative", "neutral"]

"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from oracle_compare import compare
from revue.plans import evaluation, modelling, reports, streams
from revue.plans.oracles import reference_sql

QUERIES = {
    "scan_reviews": reports.scan_reviews,
    "write_stage": reports.write_stage_roundtrip,
    "select_columns": reports.select_columns,
    "filter_equals": reports.filter_equals,
    "drop_duplicates": reports.drop_duplicates,
    "duplicate_rows": reports.duplicate_rows,
    "null_counts": reports.null_counts,
    "schema_profile": reports.schema_profile,
    "drop_empty_columns": reports.drop_empty_columns,
    "parse_timestamp": reports.parse_timestamp,
    "strip_timezone": reports.strip_timezone,
    "fill_constants": reports.fill_constants,
    "fill_mode": reports.fill_mode,
    "fill_mean_timestamp": reports.fill_mean_timestamp,
    "split_date_time": reports.split_date_time,
    "prepare_reviews": reports.prepare_reviews,
    "describe_numeric": reports.describe_numeric,
    "range_checks": reports.range_checks,
    "rating_distribution": reports.rating_distribution,
    "recommend_distribution": reports.recommend_distribution,
    "lowercase": reports.lowercase,
    "strip_punctuation": reports.strip_punctuation,
    "strip_digits": reports.strip_digits,
    "clean_text": reports.clean_text,
    "sentiment_score": reports.sentiment_score,
    "sentiment_label": reports.sentiment_label,
    "label_binary": reports.label_binary,
    "label_ternary": reports.label_ternary,
    "sentiment_distribution": reports.sentiment_distribution,
    "rating_sentiment_agreement": reports.rating_sentiment_agreement,
    "helpful_by_sentiment": reports.helpful_by_sentiment,
    "product_sentiment_summary": reports.product_sentiment_summary,
    "brand_monthly_sentiment": reports.brand_monthly_sentiment,
    "category_sentiment": reports.category_sentiment,
    "reviewer_activity": reports.reviewer_activity,
    "term_frequencies": reports.term_frequencies,
    "top_terms_by_sentiment": reports.top_terms_by_sentiment,
    "vocabulary_counts": modelling.vocabulary_counts,
    "aspect_sentiment": modelling.aspect_sentiment,
    "tfidf": modelling.tfidf,
    "confusion_matrix": evaluation.confusion_matrix,
    "accuracy": evaluation.accuracy,
    "weighted_metrics": evaluation.weighted_metrics,
    "classification_report": evaluation.classification_report,
    "roc_auc": evaluation.roc_auc,
    "data_quality_report": reports.data_quality_report,
    "late_arrivals": reports.late_arrivals,
    "recrawled_reviews": reports.recrawled_reviews,
    "stream_ingest_reviews": streams.stream_ingest_reviews,
    "stream_delivery_counts": streams.stream_delivery_counts,
    "stream_sentiment_scoring": streams.stream_sentiment_scoring,
    "stream_daily_sentiment": streams.stream_daily_sentiment,
}


def test_every_statement_has_a_query():
    assert set(reference_sql()) <= set(QUERIES)

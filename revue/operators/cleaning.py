"""Cleaning and sentiment scoring of review tables.

All steps are row-local expressions over the attached resource lookups, so a
review table is cleaned and scored in one pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.functions import labels, sentiment, text
from revue.functions.lookup import Lookup
from revue.operators import resources as R


def _with_cleaned(df: DataFrame, res: R.TextResources, columns: dict[str, str], expand_first: bool) -> DataFrame:
    stop_words, lemmas = res.cleaning_words()
    expansions, pattern = Lookup(F.col(R.EXPANSION_COL)), F.col(R.CONTRACTION_PATTERN_COL)
    cleaned = {
        dst: text.clean_text(F.col(src), stop_words, lemmas, expansions, pattern, expand_first=expand_first)
        for src, dst in columns.items()
    }
    return R.detach(res.attach(df, stripped=not expand_first).withColumns(cleaned))


def clean_reviews(
    df: DataFrame,
    res: R.TextResources,
    columns: dict[str, str] | None = None,
    expand_first: bool = False,
) -> DataFrame:
    """Add cleaned text columns (default: ``text`` → ``cleaned_review``, ``title`` → ``cleaned_title``)."""
    columns = columns or {"text": "cleaned_review", "title": "cleaned_title"}
    return _with_cleaned(df, res, columns, expand_first)


def score_reviews(df: DataFrame, res: R.TextResources, cleaned: str = "cleaned_review") -> DataFrame:
    """Add ``compound`` and ``sentiment`` from an already cleaned column."""
    out = df.withColumn("compound", sentiment.compound_score(F.col(cleaned), *res.sentiment_words()))
    return out.withColumn("sentiment", labels.sentiment_label(F.col("compound")))


def label_reviews(
    df: DataFrame, res: R.TextResources, expand_first: bool = False, clean_title: bool = True
) -> DataFrame:
    """Clean body (and title), score and label: adds cleaned columns, ``compound``,
    ``sentiment``, ``sentiment_binary`` and ``sentiment_multiple``."""
    columns = {"text": "cleaned_review"}
    if clean_title:
        columns["title"] = "cleaned_title"
    out = score_reviews(_with_cleaned(df, res, columns, expand_first), res)
    return out.withColumns(
        {
            "sentiment_binary": labels.label_binary(F.col("sentiment")),
            "sentiment_multiple": labels.label_ternary(F.col("sentiment")),
        }
    )


def expand_only(df: DataFrame, res: R.TextResources, column: str, out: str) -> DataFrame:
    """Expand contractions of an already lower-cased column."""
    tmp = res.attach(df)
    tmp = tmp.withColumn(out, text.expand_contractions(F.col(column), Lookup(F.col(R.EXPANSION_COL)), F.col(R.CONTRACTION_PATTERN_COL)))
    return R.detach(tmp)


def stopword_filter(df: DataFrame, res: R.TextResources, column: str, out: str) -> DataFrame:
    """Drop stop words from a token-array column."""
    tmp = res.attach(df)
    tmp = tmp.withColumn(out, text.remove_stopwords(F.col(column), Lookup(F.col(R.STOP_COL))))
    return R.detach(tmp)


def lemmatize_tokens(df: DataFrame, res: R.TextResources, column: str, out: str) -> DataFrame:
    """Lemmatize a token-array column into cleaned text."""
    tmp = res.attach(df)
    tmp = tmp.withColumn(out, text.lemmatize(F.col(column), Lookup(F.col(R.LEMMA_COL))))
    return R.detach(tmp)

"""Sentiment labels and their numeric class encodings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revue.functions.binding import let

POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05


def sentiment_label(compound: Column, positive_at: float = POSITIVE_AT, negative_at: float = NEGATIVE_AT) -> Column:
    """``positive`` at or above 0.05, ``negative`` at or below -0.05, else ``neutral``; NULL stays NULL."""
    return let(
        compound,
        lambda c: F.when(c >= positive_at, F.lit("positive")).when(c <= negative_at, F.lit("negative")).when(c.isNotNull(), F.lit("neutral")),
    )


def label_binary(sentiment: Column) -> Column:
    """Positive is 1; negative and neutral are 0; anything else is NULL."""
    return let(sentiment, lambda s: F.when(s == "positive", F.lit(1)).when(s.isin("negative", "neutral"), F.lit(0)))


def label_ternary(sentiment: Column) -> Column:
    """Negative is -1, positive is 1, anything else (NULL included) is 0."""
    return let(sentiment, lambda s: F.when(s == "negative", F.lit(-1)).when(s == "positive", F.lit(1)).otherwise(F.lit(0)))

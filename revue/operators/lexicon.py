"""A sentiment lexicon that learns words from star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.functions.text import space_tokens
from revue.session import cut_lineage

MIN_REVIEWS = 100
MIN_VALENCE = 1.0


def extend_lexicon(
    reviews: DataFrame, lexicon: DataFrame, taken: DataFrame, min_reviews: int = MIN_REVIEWS, min_valence: float = MIN_VALENCE,
) -> DataFrame:
    """The lexicon with words whose reviews have clearly higher or lower ratings: ``(word, valence, added, reviews, by_stars)``.

    ``reviews`` has ``cleaned_review`` and ``rating``, neither of them NULL. A word's lift is the mean rating of the reviews
    that contain it, less the mean of all. The words that the lexicon holds already tell how much
    valence a star is worth (least squares, weighted by reviews), which turns lifts into ``by_stars``.
    Given words keep their valence; those in ``taken`` (column ``word``) are never added.
    """
    # One entry without a word per review counts the reviews themselves.
    words = F.concat(F.array_distinct(space_tokens(F.col("cleaned_review"))), F.array(F.lit(None).cast("string")))
    counts = cut_lineage(
        reviews.select(F.explode(words).alias("word"), "rating").groupBy("word").agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars")))
    total = counts.where(F.col("word").isNull()).agg(F.max(F.struct("reviews", "stars"))).scalar()
    # One fraction, so that words with exactly the mean rating get exactly no lift.
    n, every = F.col("reviews").cast("double"), F.col("_all.reviews").cast("double")
    lift = (F.col("stars") * every - F.col("_all.stars") * n) / (n * every)
    lifts = counts.where(F.col("word").isNotNull()).withColumn("_all", total).select("word", "reviews", lift.alias("lift"))
    given = lexicon.select("word", "valence").join(lifts, "word", "left")
    weighted = F.col("reviews") * F.col("lift")
    worth = given.agg(F.try_divide(F.sum(weighted * F.col("valence")), F.sum(weighted * F.col("lift")))).scalar()
    by_stars = (worth * F.col("lift")).alias("by_stars")
    new = lifts.where(F.col("reviews") >= min_reviews).join(lexicon.select("word").union(taken.select("word")), "word", "left_anti").select("word", "reviews", by_stars)
    return given.select("word", "valence", F.lit(False).alias("added"), F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"), by_stars).unionByName(
        new.where(F.abs("by_stars") >= min_valence).select("word", F.col("by_stars").alias("valence"), F.lit(True).alias("added"), "reviews", "by_stars"))

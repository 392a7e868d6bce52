"""The tables behind the analysis charts, and per-entity sentiment summaries.

Counts are global or keyed aggregates that combine map-side before any
shuffle; fixed domains (three sentiments, ratings 0 to 5, the two flags) are
generated from literals so absent classes still get a zero row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.functions.text import space_tokens, trim_space
from revue.operators.ranking import global_rank
from revue.schema import SENTIMENTS
from revue.session import cut_lineage

TOP_K = 200
COLLOCATION_MIN_SCORE = 30.0
COLLOCATION_MIN_COUNT = 2


def _domain_counts(df: DataFrame, key: str, domain: list, key_type: str) -> DataFrame:
    """Count of rows per value of ``domain`` (zero when absent) from one global aggregate."""
    aggs = [F.count_if(F.col(key) == F.lit(v)).alias(f"c{i}") for i, v in enumerate(domain)]
    entries = F.array(*[F.struct(F.lit(v).cast(key_type).alias(key), F.col(f"c{i}").alias("count")) for i, v in enumerate(domain)])
    return df.agg(*aggs).select(F.inline(entries))


def _with_percent(counts: DataFrame) -> DataFrame:
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("percent", F.round(F.try_divide(F.col("count") * 100.0, total), 1))


def sentiment_distribution(df: DataFrame) -> DataFrame:
    """``(sentiment, count, percent)`` for positive, negative and neutral."""
    return _with_percent(_domain_counts(df, "sentiment", SENTIMENTS, "string"))


def rating_distribution(df: DataFrame) -> DataFrame:
    """``(rating, count)`` for each whole rating 0 to 5; other values are not counted."""
    return _domain_counts(df, "rating", list(range(6)), "int")


def recommend_distribution(df: DataFrame) -> DataFrame:
    """``(do_recommend, count, percent)`` for true and false; NULL flags are not counted."""
    return _with_percent(_domain_counts(df, "do_recommend", [True, False], "boolean"))


def _merge_plurals(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Fold a term ending in ``s`` (not ``ss``) into its singular when that also occurs."""
    singular = F.expr("substring(term, 1, length(term) - 1)")
    plural = (F.col("term").endswith("s")) & ~(F.col("term").endswith("ss")) & (F.length("term") > 1)
    cand = counts.withColumn("target", F.when(plural, singular))
    present = counts.select(*keys, F.col("term").alias("target"), F.lit(True).alias("present"))
    resolved = cand.join(present, [*keys, "target"], "left").select(
        *keys, F.when(F.col("present"), F.col("target")).otherwise(F.col("term")).alias("term"), "count"
    )
    return resolved.groupBy(*keys, "term").agg(F.sum("count").alias("count"))


def _token_counts(df: DataFrame, keys: list[str], column: str = "cleaned_review") -> DataFrame:
    """Occurrences per term, stored so that later joins do not clean the corpus again."""
    tokens = df.select(*keys, F.explode(space_tokens(F.col(column))).alias("term"))
    return cut_lineage(tokens.groupBy(*keys, "term").agg(F.count("*").alias("count")))


def term_frequencies(df: DataFrame, k: int = TOP_K, column: str = "cleaned_review", merge_plurals: bool = True) -> DataFrame:
    """Top ``k`` terms by count (ties by term), with ``weight = count / largest count``."""
    counts = _token_counts(df, [], column)
    if merge_plurals:
        counts = _merge_plurals(counts, [])
    top = counts.orderBy(F.col("count").desc(), F.col("term")).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("term"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "term", "count",
        (F.col("count") / F.max("count").over(Window.partitionBy())).alias("weight"),
    )


def top_terms_by_sentiment(df: DataFrame, k: int = TOP_K, column: str = "cleaned_review") -> DataFrame:
    """Top ``k`` terms within each sentiment; plurals merge within the sentiment."""
    counted = _token_counts(df, ["sentiment"], column).where(F.col("sentiment").isNotNull())
    counts = _merge_plurals(counted, ["sentiment"])
    w = Window.partitionBy("sentiment").orderBy(F.col("count").desc(), F.col("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        "sentiment", "rank", "term", "count",
        (F.col("count") / F.max("count").over(Window.partitionBy("sentiment"))).alias("weight"),
    )


def xlogx_ratio(o: Column, e: Column) -> Column:
    """``o ln(o / e)``, 0 for an empty cell or one that the margins leave no room for."""
    return F.when((o > 0) & (e > 0), o * F.log(F.try_divide(o, e))).otherwise(F.lit(0.0))


def collocations(
    df: DataFrame,
    column: str = "cleaned_review",
    min_score: float = COLLOCATION_MIN_SCORE,
    min_count: int = COLLOCATION_MIN_COUNT,
) -> DataFrame:
    """Adjacent word pairs scored by Dunning's log-likelihood G²: ``(first, second, count, score)``."""
    return collocations_by(df.withColumn("_all", F.lit(True)), "_all", column, min_score, min_count).drop("_all")


def collocations_by(
    df: DataFrame,
    key: str,
    column: str = "cleaned_review",
    min_score: float = COLLOCATION_MIN_SCORE,
    min_count: int = COLLOCATION_MIN_COUNT,
) -> DataFrame:
    """The collocations of each group of reviews; ``key`` has few values and no NULL.

    The 2×2 table counts the ``N - R`` adjacent positions (``N`` tokens, ``R``
    non-empty reviews) by first-is-a and second-is-b, with the token counts
    ``c(a)``, ``c(b)`` as margins and ``c(ab)`` in the corner.
    """
    def entry(first: Column, second: Column) -> Column:
        return F.struct(first.cast("string").alias("first"), second.cast("string").alias("second"))

    # One pass counts tokens (no second), adjacent pairs, and non-empty reviews (neither).
    none = F.lit(None)
    toks = df.select(key, space_tokens(F.col(column)).alias("t"))
    pairs = F.zip_with(F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))), F.slice("t", 2, F.greatest(F.size("t"), F.lit(0))), entry)
    entries = F.concat(F.transform("t", lambda w: entry(w, none)), pairs, F.transform(F.slice("t", 1, 1), lambda _w: entry(none, none)))
    counts = cut_lineage(toks.select(key, F.explode(entries).alias("e")).groupBy(key, "e.first", "e.second").agg(F.count("*").alias("count")))
    unigrams = counts.where(F.col("first").isNotNull() & F.col("second").isNull()).select(key, F.col("first").alias("term"), F.col("count").alias("c"))
    reviews = F.when(F.col("first").isNull(), -F.col("count"))
    positions = counts.where(F.col("second").isNull()).groupBy(key).agg(F.sum(F.coalesce(reviews, F.col("count"))).cast("double").alias("m"))
    totals = positions.agg(F.map_from_entries(F.collect_list(F.struct(key, "m")))).scalar()
    pair_counts = counts.where((F.col("first") != F.col("second")) & (F.col("count") >= min_count))
    a = unigrams.select(key, F.col("term").alias("first"), F.col("c").alias("ca"))
    b = unigrams.select(key, F.col("term").alias("second"), F.col("c").alias("cb"))
    j = pair_counts.join(a, [key, "first"]).join(b, [key, "second"]).withColumn("m", totals[F.col(key)])
    o11 = F.col("count").cast("double")
    o12 = F.col("ca") - F.col("count")
    o21 = F.col("cb") - F.col("count")
    o22 = F.col("m") - F.col("ca") - F.col("cb") + F.col("count")
    r1, r2 = F.col("ca").cast("double"), F.col("m") - F.col("ca")
    c1, c2 = F.col("cb").cast("double"), F.col("m") - F.col("cb")
    m = F.col("m")
    g2 = 2.0 * (
        xlogx_ratio(o11, r1 * c1 / m) + xlogx_ratio(o12, r1 * c2 / m)
        + xlogx_ratio(o21, r2 * c1 / m) + xlogx_ratio(o22, r2 * c2 / m)
    )
    return j.withColumn("score", g2).where(F.col("score") > min_score).select(key, "first", "second", "count", "score")


def word_cloud(df: DataFrame, k: int = TOP_K, column: str = "cleaned_review") -> DataFrame:
    """Words and phrases in one ranking, for all reviews and for those of each sentiment: ``(cloud, rank, term, count, weight)``.

    Phrases are the collocations of a cloud's own reviews. A phrase's count is
    taken off both its words, so that nothing counts twice; plurals merge into
    their singular, and words with nothing left go.
    """
    clouds = F.explode(F.array_compact(F.array(F.lit("all"), "sentiment"))).alias("cloud")
    rows = df.select(clouds, column)
    phrases = cut_lineage(collocations_by(rows, "cloud", column).select("cloud", "first", "second", "count"))
    taken = phrases.select("cloud", F.explode(F.array("first", "second")).alias("term"), "count").groupBy("cloud", "term").agg(F.sum("count").alias("taken"))
    left = _token_counts(rows, ["cloud"], column).join(taken, ["cloud", "term"], "left")
    words = _merge_plurals(left.select("cloud", "term", (F.col("count") - F.coalesce("taken", F.lit(0))).alias("count")), ["cloud"])
    entries = words.where(F.col("count") > 0).unionByName(phrases.select("cloud", F.concat_ws(" ", "first", "second").alias("term"), "count"))
    w = Window.partitionBy("cloud").orderBy(F.col("count").desc(), F.col("term"))
    top = entries.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    weight = F.col("count") / F.max("count").over(Window.partitionBy("cloud"))
    return top.select("cloud", "rank", "term", "count", weight.alias("weight"))


def counts_by_dimension(df: DataFrame) -> DataFrame:
    """Reviews by sentiment, rating and recommendation for every combination of product, brand and month, and in total.

    ``level`` names the dimensions of a row; the others are NULL. One pass over the
    reviews counts all levels.
    """
    dimensions = ["product_id", "brand_key", "month"]
    counts = [
        F.count("*").alias("reviews"), *_sentiment_counts(),
        *[F.count_if(F.col("rating") == r).alias(f"rating_{r}") for r in range(6)],
        F.count_if("do_recommend").alias("recommended"), F.count_if(~F.col("do_recommend")).alias("not_recommended"),
    ]
    rows = df.select(
        "product_id", brand_key(F.col("brand")).alias("brand_key"), F.trunc("review_date", "month").alias("month"), "sentiment", "rating", "do_recommend")
    used = F.concat_ws("+", *[F.when(F.grouping(d) == 0, d) for d in dimensions])
    cube = rows.cube(*dimensions).agg(used.alias("used"), *counts)
    return cube.select(F.when(F.col("used") == "", "total").otherwise(F.col("used")).alias("level"), *cube.columns[:3], *cube.columns[4:])


def _sentiment_counts() -> list[Column]:
    return [F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS]


def _valid_rating() -> Column:
    return F.when(F.col("rating").between(1, 5), F.col("rating"))


def product_sentiment_summary(df: DataFrame) -> DataFrame:
    """Per product: reviews, mean of 1-5 ratings, share recommending and sentiment counts."""
    return df.groupBy("product_id").agg(
        F.count("*").alias("reviews"),
        F.avg(_valid_rating()).alias("mean_rating"),
        F.avg(F.col("do_recommend").cast("double")).alias("recommend_share"),
        *_sentiment_counts(),
    )


def brand_key(c: Column) -> Column:
    """Brand compared after trimming white space and lower-casing."""
    return F.lower(trim_space(c))


def brand_monthly_sentiment(df: DataFrame) -> DataFrame:
    """Per brand and month of the review date: reviews and mean compound score."""
    return df.groupBy(brand_key(F.col("brand")).alias("brand_key"), F.trunc("review_date", "month").alias("month")).agg(
        F.count("*").alias("reviews"), F.avg("compound").alias("mean_compound")
    )


def rating_sentiment_agreement(df: DataFrame) -> DataFrame:
    """Count of reviews per whole rating 0-5 and sentiment, all 18 pairs present."""
    domain = [(r, s) for r in range(6) for s in SENTIMENTS]
    aggs = [F.count_if((F.col("rating") == r) & (F.col("sentiment") == s)).alias(f"c{i}") for i, (r, s) in enumerate(domain)]
    entries = F.array(*[F.struct(F.lit(r).alias("rating"), F.lit(s).alias("sentiment"), F.col(f"c{i}").alias("count")) for i, (r, s) in enumerate(domain)])
    return df.agg(*aggs).select(F.inline(entries))


def split_categories(c: Column) -> Column:
    """Comma-separated categories, each trimmed, empty parts and repeats dropped, case kept."""
    parts = F.transform(F.split(c, ","), trim_space)
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def category_sentiment(df: DataFrame) -> DataFrame:
    """Per category: reviews and sentiment counts; a review counts once per listed category."""
    exploded = df.select(F.explode(split_categories(F.col("categories"))).alias("category"), "sentiment")
    return exploded.groupBy("category").agg(F.count("*").alias("reviews"), *_sentiment_counts())


def reviewer_activity(df: DataFrame) -> DataFrame:
    """Per handle: reviews, distinct products, mean 1-5 rating, positive share and activity rank."""
    per_user = df.groupBy("username").agg(
        F.count("*").alias("reviews"),
        F.count_distinct("product_id").alias("products"),
        F.avg(_valid_rating()).alias("mean_rating"),
        F.try_divide(F.count_if(F.col("sentiment") == "positive"), F.count("sentiment")).alias("positive_share"),
    )
    return global_rank(per_user, [F.col("reviews").desc(), F.col("username").asc()], "rank")


def helpful_by_sentiment(df: DataFrame) -> DataFrame:
    """Per sentiment: reviews, total and mean helpful votes (negative votes included)."""
    aggs = []
    for i, s in enumerate(SENTIMENTS):
        is_s = F.col("sentiment") == s
        aggs += [F.count_if(is_s).alias(f"n{i}"), F.sum(F.when(is_s, F.col("num_helpful"))).alias(f"t{i}")]
    entries = F.array(
        *[
            F.struct(
                F.lit(s).alias("sentiment"), F.col(f"n{i}").alias("reviews"),
                F.coalesce(F.col(f"t{i}").cast("double"), F.lit(0.0)).alias("total_helpful"),
                F.try_divide(F.col(f"t{i}"), F.col(f"n{i}")).cast("double").alias("mean_helpful"),
            )
            for i, s in enumerate(SENTIMENTS)
        ]
    )
    return df.agg(*aggs).select(F.inline(entries))


def top_helpful_reviews(df: DataFrame, k: int = 3) -> DataFrame:
    """Per product and sentiment, the ``k`` positive and negative reviews with most helpful votes (at least one).

    Ties go to the smaller ``review_id``. Each task keeps its own first ``k``
    before the shuffle, so a product with most of the reviews stays cheap.
    """
    voted = df.where(F.col("sentiment").isin("positive", "negative") & (F.col("num_helpful") >= 1))
    w = Window.partitionBy("product_id", "sentiment").orderBy(F.col("num_helpful").desc(), F.col("review_id"))
    ranked = voted.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("product_id", "sentiment", "rank", "review_id", "num_helpful", "title", "text")


def product_catalogue(df: DataFrame) -> DataFrame:
    """One row per product: its commonest name, brand and category list, and its number of reviews.

    Each value is chosen by itself and returned unchanged; a tie goes to the
    value that sorts first. Rows that share a ``review_id`` count once.
    """
    fields = ["name", "brand", "categories"]
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    rows = df.dropDuplicates(["review_id"]).select("product_id", F.explode(entries).alias("e"))
    counts = rows.groupBy("product_id", "e.field", "e.value").agg(F.count("*").alias("n"))
    usual = [
        F.min_by(F.when(F.col("field") == f, F.col("value")), F.when(F.col("field") == f, F.struct(-F.col("n"), F.col("value")))).alias(f)
        for f in fields
    ]
    return counts.groupBy("product_id").agg(*usual, F.sum(F.when(F.col("field") == "name", F.col("n"))).alias("reviews"))

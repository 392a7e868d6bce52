"""What buyers dislike about each product, and when their opinion of it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revue.functions.text import space_tokens
from revue.operators.explore import xlogx_ratio
from revue.session import cut_lineage

MIN_COMPLAINTS = 2
MIN_REVIEWS_A_SIDE = 20
COMPOUND_UNITS = 10_000  # compound scores have four decimals, so these units are whole numbers


def product_complaints(lab: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` words that its negative reviews use most noticeably more often than those of all other products.

    A word counts once per review, and only from two reviews of the product on. ``share`` and
    ``share_elsewhere`` are the parts of the negative reviews that contain it; ``score`` is
    Dunning's log-likelihood of the difference. Ties go to the word that sorts first.
    """
    # One entry without a term per review counts the reviews themselves.
    terms = F.concat(F.array_distinct(space_tokens(F.col("cleaned_review"))), F.array(F.lit(None).cast("string")))
    negative = lab.where((F.col("sentiment") == "negative") & F.col("cleaned_review").isNotNull())
    counts = cut_lineage(negative.select("product_id", F.explode(terms).alias("term")).groupBy("product_id", "term").agg(F.count("*").alias("reviews")))
    words, sizes = counts.where(F.col("term").isNotNull()), counts.where(F.col("term").isNull())
    everywhere = words.groupBy("term").agg(F.sum("reviews").alias("_with"))
    found = (
        words.where(F.col("reviews") >= MIN_COMPLAINTS)
        .join(everywhere, "term")
        .join(sizes.select("product_id", F.col("reviews").alias("_own")), "product_id")
        .withColumn("_all", sizes.agg(F.sum("reviews")).scalar())
    )
    a, own, total, present = F.col("reviews"), F.col("_own"), F.col("_all"), F.col("_with")
    b, c = own - a, present - a
    others = total - own
    d = others - c

    def cell(observed, row, column):
        return xlogx_ratio(observed.cast("double"), row.cast("double") * column / total)

    score = 2 * (cell(a, own, present) + cell(b, own, total - present) + cell(c, others, present) + cell(d, others, total - present))
    whole = "decimal(19,0)"  # products of two counts can exceed a bigint
    more_often = a.cast(whole) * d.cast(whole) > b.cast(whole) * c.cast(whole)
    scored = found.where(more_often).select(
        "product_id", "term", "reviews", (a / own).alias("share"), (c / others).alias("share_elsewhere"), F.round(score, 6).alias("score"))
    best = Window.partitionBy("product_id").orderBy(F.col("score").desc(), "term")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select("product_id", "rank", "term", "reviews", "share", "share_elsewhere", "score")


def turning_points(scored: DataFrame, min_reviews: int = MIN_REVIEWS_A_SIDE) -> DataFrame:
    """Per product, the day that best splits its reviews into two periods of different sentiment.

    ``scored`` has ``product_id``, ``day`` and ``compound``; rows without a day or score are left
    out. Both periods hold at least ``min_reviews`` reviews, the later one starting on the day. ``score`` is the
    variance that the split explains, in units of the product's own variance. Ties go to the
    earliest day; products that can't be split, or whose reviews all score alike, have no row.
    Reviews are added up by day first, so a window holds the days of a product and not its reviews.
    """
    units = F.round(F.col("compound") * COMPOUND_UNITS).cast("bigint")
    days = scored.where(F.col("day").isNotNull() & F.col("compound").isNotNull()).groupBy("product_id", "day").agg(
        F.count("*").alias("n"), F.sum(units).alias("s"), F.sum(units * units).cast("decimal(38,0)").alias("q"))
    product = Window.partitionBy("product_id")
    earlier = product.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select(
        "product_id", "day", F.sum("n").over(earlier).alias("n1"), F.sum("s").over(earlier).alias("s1"),
        F.sum("n").over(product).alias("n"), F.sum("s").over(product).alias("s"), F.sum("q").over(product).alias("q"))
    whole = "decimal(19,0)"
    spread = F.col("n").cast(whole) * F.col("q") - F.col("s").cast(whole) * F.col("s").cast(whole)
    split = sums.select("*", (F.col("n") - F.col("n1")).alias("n2"), (F.col("s") - F.col("s1")).alias("s2"), spread.cast("double").alias("spread"))
    possible = split.where((F.col("n1") >= min_reviews) & (F.col("n2") >= min_reviews) & (F.col("spread") > 0))
    before, after = F.col("s1") / F.col("n1"), F.col("s2") / F.col("n2")
    variance = F.col("spread") / F.col("n") / F.col("n")
    score = F.round(F.col("n1") / F.col("n") * F.col("n2") * (after - before) * (after - before) / variance, 6)
    rows = possible.select(
        "product_id", "day", F.col("n1").alias("reviews_before"), F.col("n2").alias("reviews_after"),
        (before / COMPOUND_UNITS).alias("mean_before"), (after / COMPOUND_UNITS).alias("mean_after"), score.alias("score"))
    best = F.min_by(F.struct(*rows.columns[1:]), F.struct(-F.col("score"), F.col("day")))
    return rows.groupBy("product_id").agg(best.alias("best")).select("product_id", "best.*")

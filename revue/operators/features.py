"""Vocabulary features, TF-IDF, the seeded train/test split, scaling and the
explicit degree-3 polynomial kernel map.

Per-review features are kept as arrays of ``struct(term, value)`` sorted by
term and computed inside the row; fitted statistics (document frequency,
deviations) are small keyed aggregates over the fixed vocabulary that reach
the rows as scalar-subquery lookups. Only the long output form explodes rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.functions.binding import let
from revue.functions.lookup import Lookup
from revue.functions.text import feature_tokens
from revue.operators.ranking import global_rank
from revue.operators.resources import check_bounded, lookup_table
from revue.session import cut_lineage

MAX_VOCABULARY = 100_000
HASH_BUCKET_SHIFT = 44  # 2^20 buckets of the 64-bit row hash


def vocabulary(feature_terms: DataFrame) -> DataFrame:
    """Distinct non-NULL feature terms, checked to be small enough to ship with tasks."""
    terms = feature_terms.where(F.col("term").isNotNull()).select("term").distinct()
    return check_bounded(terms, "feature_terms", MAX_VOCABULARY)


def vocabulary_lookup(vocab: DataFrame) -> Column:
    return lookup_table(vocab.select("term", F.lit(True).alias("v")), "term", "v")


def term_counts(text: Column, vocab: Lookup) -> Column:
    """Per row: ``array<struct<term, count>>`` of vocabulary tokens, sorted by term."""

    def count_all(toks: Column) -> Column:
        return F.array_sort(
            F.transform(
                F.array_distinct(toks),
                lambda t: F.struct(t.alias("term"), F.size(F.filter(toks, lambda x: x == t)).cast("bigint").alias("count")),
            )
        )

    kept = F.filter(feature_tokens(text), lambda t: vocab[t].isNotNull())
    return let(kept, count_all)


def vocabulary_counts(df: DataFrame, vocab: DataFrame, column: str = "cleaned_review") -> DataFrame:
    """``(review_id, term, count)`` for every vocabulary term a review contains."""
    counts = df.withColumn("_v", vocabulary_lookup(vocab)).select("review_id", F.explode(term_counts(F.col(column), Lookup(F.col("_v")))).alias("c"))
    return counts.select("review_id", "c.term", "c.count")


def fit_idf(df: DataFrame, vocab: DataFrame, column: str = "cleaned_review") -> DataFrame:
    """Smoothed IDF per vocabulary term: ``ln((1 + n) / (1 + df)) + 1``.

    ``n`` counts rows with a non-NULL ``column``, including rows with no
    vocabulary term. Returns ``(term, idf)`` for every vocabulary term.
    """
    rows = df.where(F.col(column).isNotNull()).withColumn("_v", vocabulary_lookup(vocab))
    n = rows.agg(F.count("*")).scalar()
    doc_freq = rows.select(F.explode(term_counts(F.col(column), Lookup(F.col("_v")))).alias("c")).groupBy(F.col("c.term").alias("term")).agg(
        F.count("*").alias("df")
    )
    idf = vocab.join(doc_freq, "term", "left").select(
        "term", (F.log((1 + n) / (1 + F.coalesce(F.col("df"), F.lit(0)))) + 1).alias("idf")
    )
    return idf


def tfidf_weights(text: Column, vocab: Lookup, idf: Lookup) -> Column:
    """Per row: L2-normalized ``count · idf`` as ``array<struct<term, weight>>`` (weights > 0)."""

    def normalize(raw: Column) -> Column:
        norm = F.sqrt(F.aggregate(raw, F.lit(0.0), lambda acc, s: acc + s["weight"] * s["weight"]))
        return let(
            norm,
            lambda nrm: F.filter(
                F.transform(raw, lambda s: F.struct(s["term"].alias("term"), (s["weight"] / nrm).alias("weight"))),
                lambda s: s["weight"] > 0,
            ),
        )

    raw = F.transform(term_counts(text, vocab), lambda c: F.struct(c["term"].alias("term"), (c["count"] * idf[c["term"]]).alias("weight")))
    return let(raw, normalize)


def with_tfidf(df: DataFrame, vocab: DataFrame, idf: DataFrame, column: str = "cleaned_review", out: str = "weights") -> DataFrame:
    """Add the TF-IDF array column ``out`` using fitted ``idf``."""
    tmp = df.withColumns({"_v": vocabulary_lookup(vocab), "_idf": lookup_table(idf, "term", "idf")})
    return tmp.withColumn(out, tfidf_weights(F.col(column), Lookup(F.col("_v")), Lookup(F.col("_idf")))).drop("_v", "_idf")


def explode_weights(df: DataFrame, column: str = "weights", value: str = "weight", keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["review_id"]
    return df.select(*keys, F.explode(column).alias("_w")).select(*keys, F.col("_w.term").alias("term"), F.col(f"_w.{value}").alias(value))


def row_hash(seed: int, key: str = "review_id") -> Column:
    """Seeded 64-bit hash of the row key; the split order depends on nothing else."""
    return F.xxhash64(F.lit(seed), F.col(key))


def train_test_split(df: DataFrame, seed: int = 42, test_share: float = 0.2, key: str = "review_id") -> DataFrame:
    """Add ``split`` ('train' / 'test'): exactly ``ceil(test_share · n)`` test rows.

    Rows are ordered by a seeded hash of ``key`` (ties by key), so the split is
    the same for any partitioning and row order. The cut is found without a
    global sort: rows are counted per hash bucket (2^20 buckets), the bucket
    holding the cut is located from the bucket totals, and only that bucket's
    rows are ranked.
    """
    first = row_hash(seed, key)
    return _split_first(df, first, F.col(key), F.shiftright(first, HASH_BUCKET_SHIFT), test_share)


def latest_split(df: DataFrame, test_share: float = 0.2, time: str = "ingested_at", key: str = "review_id") -> DataFrame:
    """Add ``split``: the latest ``ceil(test_share · n)`` rows by ``time``, then ``key``, are 'test' and all earlier ones 'train'.

    Rows without a time are the earliest. Times and keys alone are sorted, by all tasks together.
    """
    ranked = global_rank(df.select(time, key), [F.col(time).desc(), F.col(key).desc()], kind="bigint")
    test_rows = math.ceil(Decimal(str(test_share)) * ranked.count())
    place = F.struct(time, key)
    first = ranked.where(F.col("rank") == test_rows).agg(F.max(place)).scalar()
    return df.withColumn("split", F.when(place >= first, "test").otherwise("train"))


def _split_first(df: DataFrame, first: Column, tie: Column, bucket: Column, test_share: float) -> DataFrame:
    """Mark the share of rows that sort first by ``first`` and ``tie`` as 'test'; ``bucket`` never falls along that order."""
    h = df.withColumns({"_h": first, "_k": tie, "_b": bucket})
    share = F.lit(str(test_share)).cast("decimal(20,10)")
    buckets = h.groupBy("_b").agg(F.count("*").alias("_n"))
    totals = buckets.select(
        "_b", "_n",
        F.sum("_n").over(_cumulative()).alias("_cum"),
        F.ceil(F.sum("_n").over(_everything()) * share).cast("bigint").alias("_t"),
    )
    cut = totals.where((F.col("_cum") >= F.col("_t")) & (F.col("_t") > 0)).agg(
        F.min_by(F.struct(F.col("_b").alias("b"), (F.col("_t") - F.col("_cum") + F.col("_n")).alias("rem")), F.col("_b"))
    ).scalar()
    edge = h.withColumn("_cut", cut).where(F.col("_b") == F.col("_cut.b"))
    ranked = edge.select("_h", "_k", F.col("_cut.rem").alias("_rem"), F.row_number().over(_ordered()).alias("_r"))
    threshold = ranked.where(F.col("_r") == F.col("_rem")).agg(F.max(F.struct("_h", "_k"))).scalar()
    is_test = F.struct("_h", "_k") <= threshold
    return h.withColumn("split", F.when(F.coalesce(is_test, F.lit(False)), F.lit("test")).otherwise(F.lit("train"))).drop("_h", "_k", "_b")


def _cumulative() -> Window:
    return Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _everything() -> Window:
    return Window.partitionBy()


def _ordered() -> Window:
    return Window.orderBy("_h", "_k")


def fit_scale(train: DataFrame, column: str = "weights") -> DataFrame:
    """Population standard deviation of each term's weight over ``train`` rows, absent weights as 0."""
    n = train.agg(F.count("*")).scalar()
    sums = train.select(F.explode(column).alias("_w")).groupBy(F.col("_w.term").alias("term")).agg(
        F.sum("_w.weight").alias("s1"), F.sum(F.col("_w.weight") * F.col("_w.weight")).alias("s2")
    )
    mean, mean_square = F.col("s1") / n, F.col("s2") / n
    variance = mean_square - mean * mean
    # What rounding leaves of a constant weight's variance is none.
    return sums.select("term", F.when(variance > 1e-12 * mean_square, F.sqrt(variance)).otherwise(0.0).alias("sd"))


def scaled_weights(weights: Column, sd: Lookup) -> Column:
    """Divide each weight by its term's deviation; a zero or unknown deviation leaves it unchanged."""
    return F.transform(
        weights,
        lambda s: F.struct(
            s["term"].alias("term"),
            F.when(F.coalesce(sd[s["term"]], F.lit(0.0)) > 0, s["weight"] / sd[s["term"]]).otherwise(s["weight"]).alias("scaled"),
        ),
    )


def with_scaled(df: DataFrame, sd: DataFrame, column: str = "weights", out: str = "scaled") -> DataFrame:
    tmp = df.withColumn("_sd", lookup_table(sd, "term", "sd"))
    return tmp.withColumn(out, scaled_weights(F.col(column), Lookup(F.col("_sd")))).drop("_sd")


def kernel_monomials(scaled: Column, gamma: float = 0.01, value: str = "scaled") -> Column:
    """Explicit feature map of ``(gamma · x·y)³`` for a sparse, term-sorted vector.

    One entry per degree-3 monomial ``a*b*c`` (terms in alphabetical order)
    with value ``x_a x_b x_c · sqrt(gamma³ · m)``, ``m`` the number of distinct
    orderings of the three terms.
    """

    def expand(x: Column) -> Column:
        k = F.size(x)

        def mono(i: Column, j: Column, l: Column) -> Column:
            m = F.when((i == j) & (j == l), F.lit(1.0)).when((i == j) | (j == l), F.lit(3.0)).otherwise(F.lit(6.0))
            a, b, c = F.get(x, i), F.get(x, j), F.get(x, l)
            return F.struct(
                F.concat_ws("*", a["term"], b["term"], c["term"]).alias("monomial"),
                (a[value] * b[value] * c[value] * F.sqrt(m * gamma**3)).alias("value"),
            )

        triples = F.flatten(
            F.transform(
                F.sequence(F.lit(0), k - 1),
                lambda i: F.flatten(F.transform(F.sequence(i, k - 1), lambda j: F.transform(F.sequence(j, k - 1), lambda l: mono(i, j, l)))),
            )
        )
        return F.when(k > 0, triples).otherwise(F.array().cast("array<struct<monomial:string,value:double>>"))

    return let(F.array_sort(scaled), expand)


def select_terms(df: DataFrame, k: int = 98, column: str = "cleaned_review", label: str = "sentiment_binary") -> DataFrame:
    """The ``k`` words whose presence separates label 1 from 0 best: ``(rank, term, reviews, positive_share, score)``.

    ``score`` is the chi-squared statistic of the word's presence against the
    label, to six decimals; ties go to the word that sorts first. Rows with a
    NULL label are left out.
    """
    # One entry without a term per review counts the reviews themselves.
    terms = F.concat(F.coalesce(F.array_distinct(feature_tokens(F.col(column))), F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    rows = df.where(F.col(label).isNotNull()).select(F.explode(terms).alias("term"), F.col(label).cast("double").alias("positive"))
    counts = cut_lineage(rows.groupBy("term").agg(F.count("*").alias("reviews"), F.sum("positive").alias("a")))
    total = counts.where(F.col("term").isNull()).agg(F.max(F.struct("reviews", "a"))).scalar()
    found = counts.where(F.col("term").isNotNull()).withColumn("_all", total)
    a, present, positive, n = F.col("a"), F.col("reviews"), F.col("_all.a"), F.col("_all.reviews").cast("double")
    b, c = present - a, positive - a
    d = n - positive - b
    apart = a * d - b * c
    score = F.coalesce(F.try_divide(n * apart * apart, present * (n - present) * positive * (n - positive)), F.lit(0.0))
    scored = found.select("term", "reviews", (a / present).alias("positive_share"), F.round(score, 6).alias("score"))
    order = [F.col("score").desc(), F.col("term")]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "reviews", "positive_share", "score")

"""Edge cases of the review operators, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from revue.functions import dates, labels, text
from revue.operators import cleaning, explore, features, fill, quality
from revue.operators.resources import TextResources
from revue.schema import REVIEW_SCHEMA


def reviews(spark, rows):
    """Review rows from partial dicts; unspecified columns are NULL."""
    names = [f.name for f in REVIEW_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], REVIEW_SCHEMA)


@pytest.fixture(scope="module")
def res(spark):
    return TextResources(
        contractions=spark.createDataFrame(
            [("won't", "will not"), ("didn't", "did not"), ("n't", " not"), ("'s", " is"), ("ain't", "am not")], "form string, expansion string"
        ).where(F.col("form") != "ain't"),
        stopwords=spark.createDataFrame([("i", "base"), ("it", "base"), ("very", "base"), ("not", "base")], "word string, origin string"),
        lemmas=spark.createDataFrame([("batteries", "battery"), ("dont", "do not")], "form string, lemma string"),
        lexicon=spark.createDataFrame([("good", 2.0)], "word string, valence double"),
        modifiers=spark.createDataFrame(
            [("really", 0.293, False), ("slightly", -0.293, False), ("not", 0.0, True)], "word string, boost double, negates boolean"
        ),
    )


def test_duplicates_keep_smallest_id_and_nulls_match(spark):
    df = reviews(spark, [{"review_id": i, "name": "a", "rating": None} for i in (3, 1, 2)] + [{"review_id": 4, "name": "a", "rating": 0.0}])
    kept = sorted(r.review_id for r in quality.drop_duplicates(df).collect())
    later = sorted((r.review_id, r.first_id) for r in quality.duplicate_rows(df).collect())
    assert kept == [1, 4]
    assert later == [(2, 1), (3, 1)]


def test_repeated_id_is_listed_as_its_own_duplicate(spark):
    df = reviews(spark, [{"review_id": 7, "name": "a"}, {"review_id": 7, "name": "a"}])
    assert [(r.review_id, r.first_id) for r in quality.duplicate_rows(df).collect()] == [(7, 7)]


def test_mode_tie_goes_to_false(spark):
    df = reviews(spark, [{"review_id": 1, "do_recommend": True}, {"review_id": 2, "do_recommend": False}, {"review_id": 3}])
    assert {r.review_id: r.do_recommend for r in fill.fill_mode(df).collect()}[3] is False


def test_mean_timestamp_fills_missing_and_junk(spark):
    df = reviews(spark, [{"review_id": i, "date_raw": d} for i, d in enumerate(["2020-01-01", "2020-01-02", None, "junk"])])
    out = {r.review_id: (r.review_ts, r.filled) for r in fill.fill_mean_timestamp(df).collect()}
    assert out[2] == (dt.datetime(2020, 1, 1, 12), True)
    assert out[3] == (dt.datetime(2020, 1, 1, 12), True)
    assert out[0] == (dt.datetime(2020, 1, 1), False)


def test_quartiles_interpolate(spark):
    df = reviews(spark, [{"review_id": i, "rating": float(i)} for i in (1, 2, 3, 4)])
    stats = {r.statistic: r.rating for r in quality.describe_numeric(df, ["rating"]).collect()}
    assert (stats["25%"], stats["50%"], stats["75%"]) == (1.75, 2.5, 3.25)


def test_range_checks_ignore_null(spark):
    df = reviews(spark, [{"review_id": i, "rating": v} for i, v in enumerate([-1.0, 0.0, 5.0, 6.0, None])])
    assert {r.check: r.violations for r in quality.range_checks(df).collect()}["rating_range"] == 2


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2017-01-02T23:30:00+05:00", dt.datetime(2017, 1, 2, 23, 30)),
        ("  2016-05-04 10:20:30.5 ", dt.datetime(2016, 5, 4, 10, 20, 30, 500000)),
        ("05/04/2016", dt.datetime(2016, 5, 4)),
        ("2016-02-30", None),
        ("0000-00-00T00:00:00Z", None),
        ("N/A", None),
    ],
)
def test_parse_timestamp_keeps_wall_clock(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "d string").select(dates.parse_timestamp(F.col("d")).alias("t")).first().t
    assert got == expected


def test_time_of_day_shows_micros_only_when_set(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 5, 6, 7),), (dt.datetime(2020, 1, 1, 5, 6, 7, 120),)], "t timestamp_ntz")
    assert [r.x for r in df.select(dates.time_of_day(F.col("t")).alias("x")).collect()] == ["05:06:07", "05:06:07.000120"]


def test_strip_punctuation_and_digits(spark):
    df = spark.createDataFrame([("E-ink 16GB café a_b!",)], "t string")
    out = df.select(text.strip_digits(text.strip_punctuation(text.lowercase(F.col("t")))).alias("x")).first().x
    assert out == "eink gb café a_b"


def test_contractions_need_a_word_boundary(spark, res):
    df = spark.createDataFrame([(1, "won't didn't ain't reader's")], "review_id long, t string")
    out = cleaning.expand_only(df, res, "t", "x").first().x
    assert out == "will not did not ain't reader is"


def test_clean_text_keeps_not_and_splits_lemmas(spark, res):
    df = spark.createDataFrame(
        [(1, "I don't like it", None), (2, "not very good good", ""), (3, "123 !!!", "Batteries")],
        "review_id long, text string, title string",
    )
    out = {r.review_id: (r.cleaned_review, r.cleaned_title) for r in cleaning.clean_reviews(df, res).collect()}
    assert out[1] == ("do not like", None)
    assert out[2] == ("not good good", "")
    assert out[3] == ("", "battery")
    first = cleaning.clean_reviews(df.limit(1), res, expand_first=True).first()
    assert first.cleaned_review == "do not like"


@pytest.mark.parametrize(
    "cleaned, expected",
    [("good", 0.4588), ("not good", -0.357), ("really good", 0.5095), ("not really good", -0.4013), ("table", 0.0), (None, None)],
)
def test_compound_score(spark, res, cleaned, expected):
    df = spark.createDataFrame([(1, cleaned)], "review_id long, cleaned_review string")
    assert cleaning.score_reviews(df, res).first().compound == expected


def test_labels_at_thresholds(spark):
    df = spark.createDataFrame([(0.05,), (0.0499,), (-0.05,), (None,)], "c double")
    got = [r.s for r in df.select(labels.sentiment_label(F.col("c")).alias("s")).collect()]
    assert got == ["positive", "neutral", "negative", None]
    other = spark.createDataFrame([("other",)], "s string").select(
        labels.label_binary(F.col("s")).alias("b"), labels.label_ternary(F.col("s")).alias("t")
    ).first()
    assert (other.b, other.t) == (None, 0)


def test_rating_distribution_counts_whole_ratings_only(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (4.5,)], "rating double")
    got = {r.rating: r["count"] for r in explore.rating_distribution(df).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 2}


def test_tfidf_smoothed_and_normalized(spark):
    df = spark.createDataFrame([(1, "good good battery"), (2, "good"), (3, "table")], "review_id long, cleaned_review string")
    vocab = spark.createDataFrame([("battery",), ("good",)], "term string")
    weighted = features.with_tfidf(df, vocab, features.fit_idf(df, vocab))
    got = {(r.review_id, r.term): r.weight for r in features.explode_weights(weighted).collect()}
    assert got[(1, "battery")] == pytest.approx(0.549351, abs=1e-6)
    assert got[(1, "good")] == pytest.approx(0.835592, abs=1e-6)
    assert got[(2, "good")] == pytest.approx(1.0)
    assert not any(k[0] == 3 for k in got)


def test_split_is_exact_and_ignores_partitioning(spark):
    df = spark.range(1593).withColumnRenamed("id", "review_id")
    a = features.train_test_split(df, 42, 0.2)
    b = features.train_test_split(df.repartition(7), 42, 0.2)
    test_a = {r.review_id for r in a.where("split = 'test'").collect()}
    test_b = {r.review_id for r in b.where("split = 'test'").collect()}
    assert len(test_a) == 319 and test_a == test_b


def test_kernel_map_reproduces_the_kernel(spark):
    df = spark.createDataFrame([(1, [("a", 0.5), ("b", 1.5)]), (2, [("a", 2.0), ("c", -1.0), ("b", 0.25)])],
                               "review_id long, x array<struct<term:string,scaled:double>>")
    maps = {r.review_id: {e.monomial: e.value for e in r.m} for r in df.select("review_id", features.kernel_monomials(F.col("x"), 0.01).alias("m")).collect()}
    dot = 0.5 * 2.0 + 1.5 * 0.25
    shared = sum(v * maps[2][k] for k, v in maps[1].items() if k in maps[2])
    assert math.isclose(shared, (0.01 * dot) ** 3, rel_tol=1e-9)

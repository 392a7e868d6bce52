"""Complaints, turning points, learnt sentiment words, topics and missing flags on rows made for the tests."""

import math
import random
from datetime import date, timedelta

import pytest

from revue.operators.lexicon import extend_lexicon
from revue.operators.products import product_complaints, turning_points
from revue.operators.recommendation import fill_recommendations


def test_complaints_are_words_that_other_products_lack(spark):
    rows = [(1, "noisy fan fan"), (1, "noisy fan"), (1, "noisy"), (2, "late fan"), (2, "late"), (2, "fan"), (2, ""), (3, "noisy")]
    others = [(1, "great great", "positive"), (1, "great", "positive"), (2, None, None)]
    lab = spark.createDataFrame([(*r, "negative") for r in rows] + others, "product_id long, cleaned_review string, sentiment string")
    found = {(r["product_id"], r["term"]): tuple(r) for r in product_complaints(lab).collect()}
    # noisy: 3 of 3 against 1 of 5; fan: 2 of 3 against 2 of 5 and 2 of 4 against 2 of 4, so only a complaint about the first.
    assert set(found) == {(1, "noisy"), (1, "fan"), (2, "late")}
    # 8 reviews in all, 4 with the word: what was found against what equal shares would give.
    score = 2 * (3 * math.log(3 / 1.5) + 1 * math.log(1 / 2.5) + 4 * math.log(4 / 2.5))
    assert found[1, "noisy"] == (1, 1, "noisy", 3, 1.0, 0.2, pytest.approx(score, abs=1e-6))
    assert found[1, "fan"][1:6] == (2, "fan", 2, 2 / 3, 0.4)
    assert product_complaints(lab.where("product_id = 1")).isEmpty() and product_complaints(lab.limit(0)).isEmpty()
    assert {r["rank"] for r in product_complaints(lab, 1).collect()} == {1}


def test_turning_points_equal_trying_every_day(spark):
    rng = random.Random(3)
    start = date(2020, 1, 1)
    rows = [(p, start + timedelta(days=rng.randrange(30)), round(rng.uniform(-1, 1), 4)) for p in (1, 2) for _ in range(80)]
    rows += [(3, start + timedelta(days=i % 9), 0.25) for i in range(90)] + [(4, start + timedelta(days=i), i / 100) for i in range(9)]
    # Days 10 and 20 split this product equally well.
    rows += [(5, start + timedelta(days=d), c) for d, c in ((0, 0.0), (10, 1.0), (20, 0.0)) for _ in range(20)]
    odd = [(1, None, 0.5), (1, start, None), (6, None, None)]
    found = {r["product_id"]: tuple(r)[1:] for r in turning_points(spark.createDataFrame(rows + odd, "product_id long, day date, compound double")).collect()}
    assert set(found) == {1, 2, 5}
    assert found[5][0] == start + timedelta(days=10)
    for product in (1, 2):
        mine = [(d, c) for p, d, c in rows if p == product]
        mean = sum(c for _, c in mine) / len(mine)
        spread = sum((c - mean) ** 2 for _, c in mine) / len(mine)
        tried = []
        for day in sorted({d for d, _ in mine}):
            before, after = [c for d, c in mine if d < day], [c for d, c in mine if d >= day]
            if min(len(before), len(after)) >= 20:
                m1, m2 = sum(before) / len(before), sum(after) / len(after)
                tried.append((len(before) * len(after) / len(mine) * (m2 - m1) ** 2 / spread, day, len(before), len(after), m1, m2))
        score, *best = max(tried, key=lambda t: t[0])
        assert found[product] == (best[0], best[1], best[2], pytest.approx(best[3]), pytest.approx(best[4]), pytest.approx(score, abs=1e-6))


def lexicon_of(spark, ratings):
    texts = ["good sturdy", "good sturdy very", "bad flimsy", "bad flimsy the"]
    reviews = spark.createDataFrame([*zip(texts, ratings)], "cleaned_review string, rating double")
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0), ("absent", 1.0)], "word string, valence double")
    taken = spark.createDataFrame([("very",), ("the",)], "word string")
    result = extend_lexicon(reviews, lexicon, taken, min_reviews=1)
    return {r["word"]: tuple(r)[1:] for r in result.collect()}


def test_lexicon_learns_from_stars(spark):
    # Good reviews lie two stars above the mean of 3 and bad ones two below, so a star is worth 1.
    assert lexicon_of(spark, [5.0, 5.0, 1.0, 1.0]) == {
        "good": (2.0, False, 2, 2.0), "bad": (-2.0, False, 2, -2.0), "absent": (1.0, False, 0, None),
        "sturdy": (2.0, True, 2, 2.0), "flimsy": (-2.0, True, 2, -2.0),
    }


def test_lexicon_learns_nothing_from_equal_stars(spark):
    assert lexicon_of(spark, [4.0] * 4) == {"good": (2.0, False, 2, None), "bad": (-2.0, False, 2, None), "absent": (1.0, False, 0, None)}


FLAG_SCHEMA = "review_id long, do_recommend boolean, rating double, cleaned_review string, compound double"


@pytest.fixture(scope="module")
def terms(spark):
    return spark.createDataFrame([("broken",), ("nice",)], "term string")


def flags(spark, rows, terms):
    return {r["review_id"]: r for r in fill_recommendations(spark.createDataFrame(rows, FLAG_SCHEMA), terms).collect()}


def test_missing_flags_follow_text_and_rating(spark, terms):
    def row(i, flag, happy):
        return (i, flag, None if i % 3 == 0 else 5.0 if happy else 1.0, "nice thing" if happy else "broken thing", 0.6 if happy else -0.6)

    rng = random.Random(5)
    rows = [row(i, happy if rng.random() < 0.9 else not happy, happy) for i in range(201) for happy in [rng.random() < 0.6]]
    rows += [row(1000 + i, None, i % 2 == 0) for i in range(10)] + [(2000, None, None, None, None)]
    found = flags(spark, rows, terms)
    assert len(found) == len(rows)
    assert sum(r["split"] == "test" for r in found.values()) == 41 and sum(r["split"] == "fill" for r in found.values()) == 11
    assert [found[1000 + i]["filled"] for i in range(10)] == [True, False] * 5
    assert 0 <= found[2000]["p_recommend"] <= 1
    assert all(found[r[0]]["filled"] == r[1] for r in rows if r[1] is not None)
    # Turning the flags of held-out reviews round changes none of the probabilities.
    turned = flags(spark, [(r[0], not r[1] if found[r[0]]["split"] == "test" else r[1], *r[2:]) for r in rows], terms)
    assert all(turned[i]["p_recommend"] == pytest.approx(r["p_recommend"], abs=1e-9) for i, r in found.items())


def test_flags_without_examples_stay_missing(spark, terms):
    found = flags(spark, [(1, None, 5.0, "nice", 0.5), (2, None, 1.0, "broken", -0.5)], terms)
    assert [tuple(r) for r in found.values()] == [(i, "fill", None, None, None) for i in found]


def test_one_kind_of_flag_teaches_only_that(spark, terms):
    found = flags(spark, [(i, True, 5.0, "nice", 0.5) for i in range(10)] + [(99, None, 1.0, "broken", -0.5)], terms)
    assert found[99]["filled"] is True and found[99]["p_recommend"] > 0.5

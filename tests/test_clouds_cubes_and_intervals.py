"""Word clouds with phrases, counts by dimension, and intervals for model differences."""

import datetime
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revue.operators import explore


def test_cloud_takes_phrases_off_their_words(spark):
    # 25 of 50 'battery' and 25 of 30 'life' form the phrase; other words only pad the corpus.
    texts = ["battery life"] * 20 + ["batteries life"] * 5 + ["battery"] * 25 + ["life"] * 5 + [f"pad{i} fill{i}" for i in range(400)]
    rows = spark.createDataFrame([(t, "positive" if i < 45 else None) for i, t in enumerate(texts)] + [(None, "negative"), ("", "neutral")],
                                 "cleaned_review string, sentiment string")
    cloud = explore.word_cloud(rows.withColumn("cleaned_review", F.regexp_replace("cleaned_review", "batteries", "battery")))
    found = {(r["cloud"], r["term"]): (r["rank"], r["count"], r["weight"]) for r in cloud.collect()}
    assert found["all", "battery"] == (1, 25, 1.0) and found["all", "battery life"] == (2, 25, 1.0) and found["all", "life"] == (3, 5, 0.2)
    assert {c for c, _ in found} == {"all", "positive"}


def test_cloud_takes_phrases_off_merged_plurals(spark):
    texts = ["long cables"] * 10 + ["cable"] * 3 + [f"pad{i} fill{i}" for i in range(200)]
    rows = spark.createDataFrame([(t, None) for t in texts], "cleaned_review string, sentiment string")
    found = {r["term"]: r["count"] for r in explore.word_cloud(rows).collect()}
    assert found["long cables"] == 10 and found["cable"] == 3 and "long" not in found and "cables" not in found


def test_counts_by_dimension_equal_plain_counts(spark):
    rng = random.Random(1)
    days = [datetime.date(2020, 1, 5), datetime.date(2020, 1, 9), datetime.date(2020, 2, 1), None]
    rows = [(rng.randint(1, 3), rng.choice(["Acme", " acme ", "Bolt"]), rng.choice(days), rng.choice(["positive", "negative", "neutral", None]),
             rng.choice([0.0, 4.5, 5.0]), rng.choice([True, False, None])) for _ in range(200)]
    table = spark.createDataFrame(rows, "product_id long, brand string, review_date date, sentiment string, rating double, do_recommend boolean")
    want = Counter()
    for product, brand, day, sentiment, rating, flag in rows:
        values = {"product_id": product, "brand_key": brand.strip().lower(), "month": day and day.replace(day=1)}
        for bits in range(8):
            used = [d for i, d in enumerate(values) if bits >> i & 1]
            key = ("+".join(used) or "total", *[values[d] if d in used else None for d in values])
            for column in ("reviews", sentiment, f"rating_{rating:g}", {True: "recommended", False: "not_recommended", None: None}[flag]):
                want[key, column] += 1
    found = explore.counts_by_dimension(table)
    for r in found.collect():
        assert all(r[c] == want[tuple(r)[:4], c] for c in found.columns[4:])
    assert found.count() == len({key for key, _ in want})


@pytest.fixture(scope="module")
def scored(spark):
    """Three made-up models on the same 400 rows; the first is better than the others."""
    rng = random.Random(7)
    rows = []
    for i in range(400):
        truth = rng.random() < 0.7
        for model, skill in (("a", 0.9), ("b", 0.75)):
            right = rng.random() < skill
            p = rng.uniform(0.5, 1) if truth == right else rng.uniform(0, 0.5)
            rows.append((model, i, int(truth), int(p > 0.5), [1 - p, p]))
        kind = rng.choice([-1, 0, 1])
        guess = kind if rng.random() < 0.6 else rng.choice([-1, 0, 1])
        rows.append(("c", i, kind, guess, [0.8 if guess == k else 0.1 for k in (-1, 0, 1)]))
    return spark.createDataFrame(rows, "model string, review_id long, label int, prediction int, probability array<double>")


CLASSES = {"a": [0, 1], "b": [0, 1], "c": [-1, 0, 1]}

"""Collocations, catalogue, helpful reviews and the corpus dictionary on hand-made rows."""

import math
from collections import Counter

from revue.operators import explore, quality
from revue.sources.reviews import scan_reviews


def test_collocation_scores_equal_a_plain_computation(spark):
    texts = ["fast charger works"] * 12 + ["works fine"] * 15 + ["fine screen"] * 3 + ["", None, "alone", "works works works"]
    df = spark.createDataFrame([(t,) for t in texts], "cleaned_review string")
    tokens = [t.split() for t in texts if t]
    single, pairs = Counter(w for t in tokens for w in t), Counter(p for t in tokens for p in zip(t, t[1:]))
    m = sum(single.values()) - len(tokens)
    want = {}
    for (a, b), n in pairs.items():
        ca, cb = single[a], single[b]
        cells = [(n, ca * cb / m), (ca - n, ca * (m - cb) / m), (cb - n, (m - ca) * cb / m), (m - ca - cb + n, (m - ca) * (m - cb) / m)]
        score = 2 * sum(o * math.log(o / e) for o, e in cells if o > 0 and e > 0)
        if a != b and n >= 2 and score > 30:
            want[a, b] = (n, round(score, 6))
    got = {(r["first"], r["second"]): (r["count"], round(r["score"], 6)) for r in explore.collocations(df).collect()}
    assert ("fast", "charger") in want and got == want


def test_catalogue_takes_the_commonest_values(spark):
    rows = [(1, 7, "Tab 8", "b", "x"), (1, 7, "Tab 8", "b", "x"), (2, 7, "Tab 8", "a", "y"), (3, 7, "TAB 8", "a", "x"), (4, 7, "TAB 9", "b", "y"), (5, 8, "Pen", "p", "")]
    df = spark.createDataFrame(rows, "review_id long, product_id long, name string, brand string, categories string")
    got = {r["product_id"]: tuple(r)[1:] for r in explore.product_catalogue(df).collect()}
    assert got == {7: ("Tab 8", "a", "x", 4), 8: ("Pen", "p", "", 1)}


def test_helpful_reviews_rank_within_product_and_sentiment(spark):
    rows = [(1, 5.0, "positive"), (2, 9.0, "positive"), (3, 5.0, "positive"), (4, 0.0, "negative"), (5, 2.0, "neutral"), (6, 1.0, "negative"), (7, None, "negative")]
    df = spark.createDataFrame([(7, i, n, s, "t", "b") for i, n, s in rows], "product_id long, review_id long, num_helpful double, sentiment string, title string, text string")
    got = sorted((r["sentiment"], r["rank"], r["review_id"]) for r in explore.top_helpful_reviews(df, 2).collect())
    assert got == [("negative", 1, 6), ("positive", 1, 2), ("positive", 2, 1)]


def test_a_column_of_nan_is_not_empty(spark, tmp_path):
    path = str(tmp_path / "feed")
    spark.sql("select 1L review_id, double('NaN') rating, cast(null as double) num_helpful").write.parquet(path)
    kept = [r["column"] for r in quality.kept_columns(scan_reviews(spark, path, keep_nan=True)).collect()]
    assert kept == ["review_id", "rating"]

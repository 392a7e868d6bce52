"""Streaming restarts, heavy-hitter bounds and spelling against brute force."""

import datetime as dt
import itertools
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from revue.operators import sketches
from revue.operators.resources import TextResources
from revue.plans import streams
from revue.schema import REVIEW_SCHEMA
from revue.session import table_path
from revue.streaming import feed as S


def _rows(ids, day):
    names = [f.name for f in REVIEW_SCHEMA.fields]
    base = {"product_id": 1, "name": "n", "brand": "b", "categories": "c", "text": "good stuff", "date_raw": "2016-01-02"}
    out = []
    for i in ids:
        r = dict(base, review_id=i, ingested_at=dt.datetime(2018, 1, day, 10, i % 60))
        out.append(tuple(r.get(n) for n in names))
    return out


def test_stream_ingest_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, ckpt = (os.path.join(root, x) for x in ("source", "sink", "ckpt"))
    spark.createDataFrame(_rows([1, 2, 3], 1), REVIEW_SCHEMA).write.parquet(os.path.join(source, "d1"))
    S.run(S.ingest_stream(S.read_feed(spark, source + "/*"), sink, ckpt))
    assert sorted(r.review_id for r in spark.read.parquet(sink).collect()) == [1, 2, 3]
    # A later delivery repeats id 2 and 3 and brings 4; the restarted stream appends only 4.
    spark.createDataFrame(_rows([2, 3, 4, 4], 2), REVIEW_SCHEMA).write.parquet(os.path.join(source, "d2"))
    S.run(S.ingest_stream(S.read_feed(spark, source + "/*"), sink, ckpt))
    assert sorted(r.review_id for r in spark.read.parquet(sink).collect()) == [1, 2, 3, 4]
    S.run(S.ingest_stream(S.read_feed(spark, source + "/*"), sink, ckpt))
    assert spark.read.parquet(sink).count() == 4


@pytest.fixture(scope="module")
def split_feed(spark, data_root):
    """A data folder whose feed table is a folder of several files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("contractions", "stopwords", "lemmas", "lexicon", "modifiers"):
        spark.read.parquet(table_path(os.path.join(data_root, "sf0.001"), name)).write.parquet(table_path(folder, name))
    rows = spark.createDataFrame(_rows([1, 2, 3, 3], 1), REVIEW_SCHEMA)
    rows.repartition(3, "review_id").write.parquet(table_path(folder, "product_reviews"))
    return folder


def test_daily_sentiment_reads_a_feed_of_many_files(spark, split_feed):
    (day,) = streams.stream_daily_sentiment(spark, split_feed).collect()
    assert (day.day, day.positive + day.negative + day.neutral) == (dt.date(2016, 1, 2), 3)


def test_ingest_stream_reads_a_feed_of_many_files(spark, split_feed):
    assert sorted(r.review_id for r in streams.stream_ingest_reviews(spark, split_feed).collect()) == [1, 2, 3]


def test_scoring_stream_reads_a_feed_of_many_files(spark, split_feed):
    assert sorted(r.review_id for r in streams.stream_sentiment_scoring(spark, split_feed).collect()) == [1, 2, 3]


def test_delivery_counts_read_a_feed_of_many_files(spark, split_feed):
    (day,) = streams.stream_delivery_counts(spark, split_feed).collect()
    assert (day.deliveries, day.distinct_reviews) == (4, 3)


def test_daily_sentiment_updates_late_days(spark, data_root):
    res = TextResources.load(spark, os.path.join(data_root, "sf0.001"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, updates, ckpt = (os.path.join(root, x) for x in ("source", "updates", "ckpt"))
    spark.createDataFrame(_rows([1, 2], 1), REVIEW_SCHEMA).write.parquet(os.path.join(source, "d1"))
    S.run(S.daily_sentiment_stream(S.read_feed(spark, source + "/*"), res, updates, ckpt))
    spark.createDataFrame(_rows([2, 3], 5), REVIEW_SCHEMA).write.parquet(os.path.join(source, "d2"))
    S.run(S.daily_sentiment_stream(S.read_feed(spark, source + "/*"), res, updates, ckpt))
    days = S.daily_sentiment(spark, updates).collect()
    assert len(days) == 1 and days[0].day == dt.date(2016, 1, 2)
    assert days[0].positive + days[0].negative + days[0].neutral == 3


def test_delivery_counts_keep_rows_out_of_order(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, updates, ckpt = (os.path.join(root, x) for x in ("source", "updates", "ckpt"))
    for name, ids, day in (("d1", [1, 2], 1), ("d2", [3], 9), ("d3", [4], 10), ("d4", [2, 5], 1)):
        spark.createDataFrame(_rows(ids, day), REVIEW_SCHEMA).write.parquet(os.path.join(source, name))
        S.run(S.delivery_counts_stream(S.read_feed(spark, source + "/*"), updates, ckpt))
    days = {r.day.day: (r.deliveries, r.distinct_reviews) for r in S.delivery_counts(spark, updates).collect()}
    assert days == {1: (4, 3), 9: (1, 1), 10: (1, 1)}


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(7)
    words = [f"w{i}" for i in range(40)]
    weights = [1.0 / (i + 1) for i in range(40)]
    docs = [" ".join(rnd.choices(words, weights, k=rnd.randint(0, 12))) for _ in range(600)] + [None, ""]
    df = spark.createDataFrame([(d,) for d in docs], "t string").repartition(6)
    k = 9
    got = {r.term: r["count"] for r in sketches.heavy_hitters(df, "t", k=k, top=50).collect()}
    truth = {}
    for d in docs:
        for w in (d or "").split():
            truth[w] = truth.get(w, 0) + 1
    n = sum(truth.values())
    for term, est in got.items():
        assert truth[term] <= est <= truth[term] + n / (k + 1)
    assert {t for t, c in truth.items() if c > 2 * n / (k + 1)} <= set(got)


def _damerau(a: str, b: str) -> int:
    """Unrestricted Damerau-Levenshtein distance (Lowrance-Wagner)."""
    inf = len(a) + len(b)
    last = {}
    d = [[inf] * (len(b) + 2) for _ in range(len(a) + 2)]
    for i in range(len(a) + 1):
        d[i + 1][1], d[i + 1][0] = i, inf
    for j in range(len(b) + 1):
        d[1][j + 1], d[0][j + 1] = j, inf
    for i in range(1, len(a) + 1):
        db = 0
        for j in range(1, len(b) + 1):
            k, l = last.get(b[j - 1], 0), db
            cost = 0 if a[i - 1] == b[j - 1] else 1
            if cost == 0:
                db = j
            d[i + 1][j + 1] = min(d[i][j] + cost, d[i + 1][j] + 1, d[i][j + 1] + 1, d[k][l] + (i - k - 1) + 1 + (j - l - 1))
        last[a[i - 1]] = i
    return d[len(a) + 1][len(b) + 1]

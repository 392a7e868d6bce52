"""Merges of delivered batches into the bucketed review table, and copies of one review."""

import os
from datetime import datetime

import pytest

from revue.operators import quality
from revue.schema import REVIEW_SCHEMA


def batch(spark, *rows):
    """Reviews of ``(id, text, delivery day)``; the other columns stay empty."""
    values = [{"review_id": i, "text": text, "ingested_at": datetime(2020, 1, day)} for i, text, day in rows]
    return spark.createDataFrame([tuple(v.get(f.name) for f in REVIEW_SCHEMA.fields) for v in values], REVIEW_SCHEMA)


def files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_all_copies_of_a_review_but_one_are_listed(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPIES_CHUNK", 10)
    rows = spark.createDataFrame([(5, "x")] * 31 + [(6, "x")] * 2 + [(7, None)] * 11 + [(8, "y")], "review_id long, text string")
    found = sorted(tuple(r) for r in quality.duplicate_rows(rows, ["text"]).collect())
    assert found == [(5, 5)] * 30 + [(6, 5)] * 2 + [(7, 7)] * 10

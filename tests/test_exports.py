"""Exports with the source's headers come back as the same rows."""

from datetime import datetime

import pytest

from revue.schema import REVIEW_COLUMNS
from revue.sources.exports import EXPORT_HEADERS, read_exports


def write(path, columns, rows):
    """A file as the source writes it: every text in quotes, nothing at all for NULL."""
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(",".join(columns) + "\n")
        for row in rows:
            file.write(",".join("" if row[c] is None else '"' + str(row[c]).replace('"', '""') + '"' for c in columns) + "\n")
    return str(path)


def test_exports_keep_every_text_and_find_columns_by_header(spark, tmp_path):
    headers = [EXPORT_HEADERS.get(c, c) for c in REVIEW_COLUMNS] + ["Reviews.sourceURLs"]
    # Odd texts, made up for the test.
    texts = ["a, \"b\"\nc", "", None, "  outer ", "é👍\r\nd\\", "\"", "\\\"", "line\rline"]
    rows = [
        dict.fromkeys(headers) | {"review_id": i, "Reviews.text": t, "Reviews.rating": "NaN" if i else 4.5, "Reviews.doRecommend": "true", "ingested_at": "2020-01-02 03:04:05.000006"}
        for i, t in enumerate(texts)
    ]
    paths = [write(tmp_path / "a.csv", headers, rows[:4]), write(tmp_path / "b.csv", headers[::-1], rows[4:])]
    out = read_exports(spark, paths)
    assert out.columns == REVIEW_COLUMNS
    got = sorted(out.collect())
    assert [r["text"] for r in got] == texts
    assert [r["rating"] for r in got] == [4.5] + [None] * 7
    assert got[0]["do_recommend"] is True and got[0]["ingested_at"] == datetime(2020, 1, 2, 3, 4, 5, 6)


def test_a_missing_header_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="Reviews.text"):
        read_exports(spark, [write(tmp_path / "a.csv", ["review_id", "Name"], [])])

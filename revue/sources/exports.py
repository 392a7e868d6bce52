"""Review exports: delimited text files that carry the source's own column headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.schema import FLOAT_COLUMNS, REVIEW_SCHEMA
from revue.sources.reviews import nan_to_null

# Header of each review column in the source's exports; the other columns keep their names.
EXPORT_HEADERS = {
    "name": "Name",
    "brand": "Brand",
    "categories": "Categories",
    "text": "Reviews.text",
    "rating": "Reviews.rating",
    "do_recommend": "Reviews.doRecommend",
    "num_helpful": "Reviews.numHelpful",
    "date_raw": "Reviews.date",
    "title": "Reviews.title",
    "username": "Reviews.username",
    "user_city": "Reviews.userCity",
    "user_province": "Reviews.userProvince",
}

# Quotes are doubled inside quoted text. An empty field is NULL and a quoted empty one is empty text, so the
# NULL marker is a character that no text holds.
READ_OPTIONS = {
    "header": True, "multiLine": True, "escape": '"', "lineSep": "\n", "nullValue": "\u0000", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_exports(spark: SparkSession, paths: list[str], headers: dict[str, str] | None = None) -> DataFrame:
    """Rows of all exports under the review table's column names and types; NaN becomes NULL.

    Columns are found by their header, in any order and per export; others are
    ignored. A missing header is an error. Each path is a file or a folder of
    files with one header line each.
    """
    headers = EXPORT_HEADERS if headers is None else headers
    parts = []
    for path in paths:
        rows = spark.read.options(**READ_OPTIONS).csv(path)
        missing = [headers.get(c, c) for c in REVIEW_SCHEMA.names if headers.get(c, c) not in rows.columns]
        if missing:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        parts.append(rows.select(*[F.col(f"`{headers.get(f.name, f.name)}`").cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumns({c: nan_to_null(F.col(c)) for c in FLOAT_COLUMNS})

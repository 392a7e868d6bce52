"""Imputation and date splitting of deduplicated reviews.

Fill values learned from data (the commonest flag, the mean timestamp) are
computed by one global aggregate each, evaluated as scalar subqueries: the
aggregates combine map-side and only one row reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.functions.dates import micros_to_ntz, ntz_to_micros, parse_timestamp, time_of_day
from revue.operators.quality import drop_duplicates
from revue.schema import ANALYSIS_COLUMNS
from revue.session import stored

FILL_CONSTANTS = {"username": "Unknown", "title": "Untitled", "rating": 0.0, "num_helpful": 0.0}


def fill_constants(df: DataFrame, values: dict | None = None) -> DataFrame:
    """Fill NULL (and NaN for doubles) with fixed values; other values are unchanged."""
    values = values or FILL_CONSTANTS
    cols = {}
    for c, v in values.items():
        x = F.col(c)
        missing = x.isNull() | F.isnan(x) if isinstance(v, float) else x.isNull()
        cols[c] = F.when(missing, F.lit(v)).otherwise(x)
    return df.withColumns(cols)


def mode_value(df: DataFrame, column: str = "do_recommend") -> Column:
    """Scalar subquery: the commonest non-NULL value; a tie goes to the smallest value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    return counts.agg(F.min_by(F.col(column), F.struct(-F.col("n"), F.col(column)))).scalar()


def fill_mode(df: DataFrame, column: str = "do_recommend") -> DataFrame:
    """Fill NULLs of ``column`` with its mode; an all-NULL column stays NULL."""
    return df.withColumn(column, F.coalesce(F.col(column), mode_value(df, column)))


def mean_timestamp(ts_df: DataFrame, column: str = "review_ts") -> Column:
    """Scalar subquery: exact mean of a timestamp column, rounded down to a microsecond.

    Microseconds are summed as ``DECIMAL(38,0)``, which cannot overflow at any
    realistic row count.
    """
    micros = ntz_to_micros(F.col(column)).cast("decimal(38,0)")
    agg = ts_df.agg(F.sum(micros).alias("s"), F.count(F.col(column)).alias("n"))
    # The remainder goes first, so that the division is exact.
    mean = F.when(F.col("n") > 0, ((F.col("s") - F.pmod("s", "n")) / F.col("n")).cast("bigint"))
    return agg.select(micros_to_ntz(mean)).scalar()


def fill_mean_timestamp(df: DataFrame, raw: str = "date_raw") -> DataFrame:
    """Parse ``raw`` into ``review_ts``; NULL or unparsable dates get the mean; ``filled`` marks them."""
    parsed = df.withColumn("review_ts", parse_timestamp(F.col(raw)))
    mean = mean_timestamp(parsed.select("review_ts"))
    return parsed.withColumns(
        {"filled": F.col("review_ts").isNull(), "review_ts": F.coalesce(F.col("review_ts"), mean)}
    )


def split_date_time(df: DataFrame, ts: str = "review_ts") -> DataFrame:
    """Add ``review_date`` and ``review_time`` (``HH:MM:SS`` plus ``.ffffff`` when not zero)."""
    return df.withColumns({"review_date": F.col(ts).cast("date"), "review_time": time_of_day(F.col(ts))})


PREPARED_COLUMNS = [
    "review_id", "name", "brand", "categories", "text", "rating", "do_recommend", "num_helpful",
    "title", "username", "review_ts", "review_date", "review_time",
]


def prepare_reviews(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Deduplicate, fill and date-split a raw review table.

    Order: drop duplicates on the twelve analysis columns; fill constants; fill
    the recommend flag with its mode; fill missing dates with the mean
    timestamp; split date and time. ``carry`` keeps extra raw columns (such as
    ``product_id`` or ``date_raw``) from each group's smallest-id row. City and province,
    which the source never fills, are not part of the output.
    """
    carry = carry or []
    # Stored, since the mode and the mean read it before the rows themselves do.
    deduped = stored(drop_duplicates(raw, ANALYSIS_COLUMNS, carry=[c for c in carry if c not in ANALYSIS_COLUMNS]))
    filled = fill_constants(deduped)
    filled = fill_mode(filled, "do_recommend")
    filled = fill_mean_timestamp(filled)
    out = split_date_time(filled)
    return out.select(*PREPARED_COLUMNS, *carry)

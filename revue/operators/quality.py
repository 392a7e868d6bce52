"""Projection, deduplication and profiling of the review table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from revue.functions.dates import ntz_to_micros, parse_timestamp
from revue.schema import ANALYSIS_COLUMNS, SELECTED_COLUMNS
from revue.session import cut_lineage

MICROS_PER_DAY = 86_400_000_000
COPIES_CHUNK = 100_000


def select_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep ``review_id`` and the twelve analysis columns, in order."""
    return df.select(*(columns or SELECTED_COLUMNS))


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Rows per column that are NULL or a floating NaN, as ``(column, nulls)``."""
    aggs = [F.count_if(_missing(df, c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    return wide.unpivot([], df.columns, "column", "nulls")


def empty_columns(df: DataFrame) -> list[str]:
    """Columns that hold NULL in every row (one aggregate; the answer is bounded by the schema)."""
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if row[c] == 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """``df`` without its all-NULL columns."""
    return df.drop(*empty_columns(df))


def kept_columns(df: DataFrame) -> DataFrame:
    """``(column, position)`` of the columns :func:`drop_empty_columns` keeps, 1-based."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    entries = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("column"), F.col(c).alias("n")) for i, c in enumerate(df.columns)])
    kept = counts.select(F.filter(entries, lambda e: e["n"] > 0).alias("kept"))
    return kept.select(F.posexplode("kept").alias("p", "e")).select(
        F.col("e.column").alias("column"), (F.col("p") + 1).cast("int").alias("position")
    )


def filter_equals(df: DataFrame, column: str = "rating", value=5) -> DataFrame:
    """Rows whose ``column`` equals ``value``; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def drop_duplicates(df: DataFrame, columns: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """One row per distinct tuple of ``columns`` (NULLs equal), keeping the smallest ``review_id``.

    ``carry`` names extra columns taken from that smallest-id row. The
    aggregation combines map-side, so a hot tuple is reduced before the shuffle.
    """
    columns = columns or ANALYSIS_COLUMNS
    aggs = [F.min("review_id").alias("review_id")]
    if carry:
        kept = F.min_by(F.struct(*[F.col(c) for c in carry]), F.col("review_id")).alias("_carry")
        aggs.append(kept)
    out = df.groupBy(*columns).agg(*aggs)
    cols = ["review_id"] + columns + ([F.col(f"_carry.{c}").alias(c) for c in carry] if carry else [])
    return out.select(*cols)


def _null_safe_on(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def duplicate_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every row that repeats an earlier one: ``(review_id, first_id)``.

    Groups are equal ``columns`` tuples, ordered by ``review_id``; all rows but
    one copy of the group's first id are listed. Group sizes are aggregated
    map-side and joined back, so a hot group is split by adaptive skew join
    instead of being sorted in one task.
    """
    columns = columns or ANALYSIS_COLUMNS
    rows = df.select("review_id", *columns)
    groups = rows.groupBy(*columns).agg(F.min("review_id").alias("first_id"), F.count("*").alias("n")).where(F.col("n") > 1)
    g = groups.alias("g")
    r = rows.alias("r")
    joined = r.join(g, _null_safe_on(r, g, columns), "inner").select(F.col("r.review_id").alias("review_id"), F.col("g.first_id").alias("first_id"))
    later = joined.where(F.col("review_id") > F.col("first_id"))
    # Copies of a first id come back in chunks that are dealt to tasks, however many there are.
    copies = joined.where(F.col("review_id") == F.col("first_id")).groupBy("first_id").agg((F.count("*") - 1).alias("n")).where(F.col("n") > 0)
    chunks = copies.select("first_id", "n", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / COPIES_CHUNK))).alias("chunk"))
    dealt = chunks.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "first_id", "chunk")
    size = F.least(F.col("n") - F.col("chunk") * COPIES_CHUNK, F.lit(COPIES_CHUNK)).cast("int")
    firsts = dealt.select(F.explode(F.array_repeat("first_id", size)).alias("review_id")).select("review_id", F.col("review_id").alias("first_id"))
    return later.unionByName(firsts)


def recrawled_reviews(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Reviews delivered again under a new id: ``(review_id, first_id, delay_days)``.

    Delay is whole days, rounded down, from the first id's earliest delivery
    to this id's earliest delivery.
    """
    columns = columns or ANALYSIS_COLUMNS
    per_id = df.groupBy(*columns, "review_id").agg(F.min("ingested_at").alias("first_seen"))
    groups = per_id.groupBy(*columns).agg(
        F.min("review_id").alias("first_id"),
        F.min_by("first_seen", "review_id").alias("first_id_seen"),
        F.count("*").alias("ids"),
    ).where(F.col("ids") > 1)
    p, g = per_id.alias("p"), groups.alias("g")
    joined = p.join(g, _null_safe_on(p, g, columns), "inner")
    delay = ntz_to_micros(F.col("p.first_seen")) - ntz_to_micros(F.col("g.first_id_seen"))
    return joined.where(F.col("p.review_id") > F.col("g.first_id")).select(
        F.col("p.review_id").alias("review_id"),
        F.col("g.first_id").alias("first_id"),
        F.floor(delay / F.lit(MICROS_PER_DAY)).cast("bigint").alias("delay_days"),
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """``(position, column, data_type, non_null)`` per column, NaN counted as missing."""
    aggs = [F.count_if(~_missing(df, c)).alias(c) for c in df.columns]
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("non_null"))
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return df.agg(*aggs).select(F.inline(entries))


STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


QUARTILES = [0.25, 0.5, 0.75]
# Rank error that approximate percentiles may have, as a share of all rows.
RANK_ERROR = 1e-4


def exact_quantiles(df: DataFrame, columns: list[str], shares: list[float]) -> dict[str, list[float | None]]:
    """Quantiles of each column, interpolated between neighbours in order; NULL values don't count.

    Approximate percentiles of known error enclose each quantile in a narrow
    range. The values below the range are only counted, and only those inside it are put
    in order, so that no task holds a whole column even if all its values differ.
    """
    around = [min(max(s + e, 0.0), 1.0) for s in shares for e in (-2 * RANK_ERROR, 2 * RANK_ERROR)]
    found = df.agg(*[F.struct(F.count(c).alias("n"), F.percentile_approx(c, around, int(1 / RANK_ERROR)).alias("range")).alias(c) for c in columns]).first()
    # For each column and share: row count, rank wanted, and the range.
    targets = {
        (c, i): (found[c]["n"], int((found[c]["n"] - 1) * share), *found[c]["range"][2 * i:2 * i + 2])
        for c in columns if found[c]["n"] for i, share in enumerate(shares)
    }
    if not targets:
        return {c: [None] * len(shares) for c in columns}
    outside = df.agg(*[
        F.struct(
            F.count_if(F.col(c) < low).alias("below"), F.max(F.when(F.col(c) < low, F.col(c))).alias("before"),
            F.min(F.when(F.col(c) > high, F.col(c))).alias("after"),
        ).alias(f"{c}:{i}")
        for (c, i), (_, _, low, high) in targets.items()
    ]).first()
    inside = F.array_compact(F.array(*[
        F.when(F.col(c).between(low, high), F.struct(F.lit(f"{c}:{i}").alias("target"), F.col(c).cast("double").alias("value")))
        for (c, i), (_, _, low, high) in targets.items()
    ]))
    counted = df.select(F.explode(inside).alias("v")).groupBy("v.target", "v.value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("target").orderBy("value"))
    wanted = F.create_map(*[F.lit(x) for (c, i), t in targets.items() for x in (f"{c}:{i}", t[1] + 1 - outside[f"{c}:{i}"]["below"])])
    ranked = counted.withColumn("upto", upto).withColumn("rank", wanted[F.col("target")])
    ends = {r["target"]: r for r in ranked.groupBy("target").agg(
        F.min(F.when(F.col("upto") >= F.col("rank"), F.col("value"))).alias("lower"),
        F.min(F.when(F.col("upto") > F.col("rank"), F.col("value"))).alias("upper"),
    ).collect()}
    result: dict[str, list[float | None]] = {c: [None] * len(shares) for c in columns}
    for (c, i), (n, rank, _, _) in targets.items():
        lower, upper, beside = ends[f"{c}:{i}"]["lower"], ends[f"{c}:{i}"]["upper"], outside[f"{c}:{i}"]
        # One of the two neighbours can lie just outside the range.
        lower = beside["before"] if beside["below"] > rank else lower
        upper = beside["after"] if upper is None else upper
        part = (n - 1) * shares[i] - rank
        result[c][i] = lower if part == 0 else (1 - part) * lower + part * upper
    return result


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact linear-interpolated quartiles and max per column."""
    columns = columns or ["rating", "num_helpful"]
    df = cut_lineage(df.select(*columns))
    quartiles = exact_quantiles(df, columns, QUARTILES)
    aggs = []
    for c in columns:
        x = F.col(c)
        q = [F.lit(v).cast("double") for v in quartiles[c]]
        aggs.append(F.array(F.count(x).cast("double"), F.avg(x), F.stddev_samp(x), F.min(x).cast("double"), *q, F.max(x).cast("double")).alias(c))
    wide = df.agg(*aggs)
    stats = F.array(*[F.lit(s) for s in STATISTICS])
    zipped = F.arrays_zip(stats.alias("statistic"), *[F.col(c).alias(c) for c in columns])
    return wide.select(F.inline(zipped)).select(F.col("statistic"), *[F.col(c).cast("double").alias(c) for c in columns])


def range_checks(df: DataFrame) -> DataFrame:
    """Ratings below 0 or above 5 and negative helpful votes; NULL is not a violation."""
    wide = df.agg(
        F.count_if((F.col("rating") < 0) | (F.col("rating") > 5)).alias("rating_range"),
        F.count_if(F.col("num_helpful") < 0).alias("helpful_negative"),
    )
    return wide.unpivot([], ["rating_range", "helpful_negative"], "check", "violations")


def data_quality_report(df: DataFrame) -> DataFrame:
    """One row per quality measure of a raw feed, ``(measure, value)``."""
    distinct = df.groupBy(*ANALYSIS_COLUMNS).agg(F.lit(1).alias("one")).agg(F.count("*")).scalar()
    aggs = [F.count("*").alias("rows")]
    aggs += [F.count_if(_missing(df, c)).alias(f"null_{c}") for c in df.columns]
    aggs += [
        F.count_if((F.col("rating") < 0) | (F.col("rating") > 5)).alias("rating_range"),
        F.count_if(F.col("num_helpful") < 0).alias("helpful_negative"),
        F.count_if(F.col("date_raw").isNotNull() & parse_timestamp(F.col("date_raw")).isNull()).alias("unparsable_dates"),
    ]
    wide = df.agg(*aggs).withColumn("distinct_rows", distinct).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
    measures = ["rows", "distinct_rows", "duplicate_rows"] + [f"null_{c}" for c in df.columns] + [
        "rating_range", "helpful_negative", "unparsable_dates"
    ]
    return wide.select(*[F.col(m).cast("bigint") for m in measures]).unpivot([], measures, "measure", "value")


def late_arrivals(df: DataFrame, days: int = 30) -> DataFrame:
    """Per product, reviews delivered more than ``days`` whole days after their review date."""
    delay_days = F.floor(
        (ntz_to_micros(F.col("ingested_at")) - ntz_to_micros(parse_timestamp(F.col("date_raw")))) / F.lit(MICROS_PER_DAY)
    ).cast("bigint")
    per_review = (
        df.select("review_id", "product_id", delay_days.alias("delay_days"))
        .where(F.col("delay_days") > days)
        .groupBy("review_id")
        .agg(F.first("product_id").alias("product_id"), F.max("delay_days").alias("delay_days"))
    )
    return per_review.groupBy("product_id").agg(
        F.count("*").alias("late_reviews"), F.max("delay_days").alias("max_delay_days")
    )

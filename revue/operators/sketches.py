"""Bounded-memory summaries: distinct counts, quantiles and heavy-hitter terms.

Each summary is built per partition and merged, so no task or the driver
ever holds more than a fixed-size sketch, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.session import cut_lineage

DISTINCT_BITS = 14  # 2^14 registers: a relative standard error below 1%
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_COUNTERS = 1999
TOP_TERMS = 200


def distinct_per_key(df: DataFrame, key: str, column: str, out: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-null ``column`` values per ``key``.

    Sketches combine map-side, so a key holding a large share of the rows
    costs one sketch per partition, not a shuffle of its rows. A sketch grows with its
    values up to a fixed size, so many keys with few values each need little memory.
    """
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, DISTINCT_BITS)).alias(out))


def approx_quantiles(df: DataFrame, columns: list[str], ps: list[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(column, p, value)``: Greenwald-Khanna quantiles with rank error ``n / accuracy``."""
    probs = F.array(*[F.lit(p) for p in ps])
    aggs = [F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns]
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.lit(p).alias("p"), F.get(F.col(c), i).alias("value"))
            for c in columns
            for i, p in enumerate(ps)
        ]
    )
    return df.agg(*aggs).select(F.inline(entries))


def _local_summary(k: int):
    """Misra-Gries summary of one partition's tokens: at most ``k`` counters.

    Emits ``(term, count, decrement)`` rows; the row with a null term carries
    the total subtracted from every counter, which bounds the undercount.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        decrement = 0
        for batch in batches:
            tokens = batch.iloc[:, 0].dropna().str.split(" ").explode()
            tokens = tokens[tokens.notna() & (tokens != "")]
            counts = counts.add(tokens.value_counts(), fill_value=0)
            counts, decrement = _reduce(counts, k, decrement)
        out = pd.DataFrame({"term": counts.index.astype(object), "count": counts.values.astype("int64")})
        out["decrement"] = 0
        yield pd.concat([out, pd.DataFrame({"term": [None], "count": [0], "decrement": [decrement]})], ignore_index=True)

    return summarize


def _reduce(counts: pd.Series, k: int, decrement: int) -> tuple[pd.Series, int]:
    if len(counts) <= k:
        return counts, decrement
    cut = int(counts.nlargest(k + 1).iloc[-1])
    kept = counts - cut
    return kept[kept > 0], decrement + cut


def heavy_hitters(df: DataFrame, column: str, k: int = HEAVY_HITTER_COUNTERS, top: int = TOP_TERMS) -> DataFrame:
    """Frequent space-separated terms with counts never below the truth and at most ``N / (k + 1)`` above.

    Each partition reduces its tokens to a Misra-Gries summary of ``k``
    counters; the summaries (``k`` rows per partition) are summed by term
    and reduced once more. A term's estimate is its merged counter plus the
    total decrement of the partition summaries. Every term with more than
    ``2N / (k + 1)`` occurrences survives; the ``top`` largest are returned,
    ties by term.
    """
    summaries = df.select(column).mapInPandas(_local_summary(k), "term string, count bigint, decrement bigint")
    # A summary depends on row order, so all figures below must come from one run of it.
    summaries = cut_lineage(summaries)
    merged = summaries.groupBy("term").agg(F.sum("count").alias("count"), F.sum("decrement").alias("decrement"))
    counters = merged.where(F.col("term").isNotNull()).select("term", "count")
    slack = merged.where(F.col("term").isNull()).agg(F.coalesce(F.sum("decrement"), F.lit(0))).scalar()
    cut = (
        counters.orderBy(F.col("count").desc(), F.col("term")).limit(k + 1)
        .agg(F.when(F.count("*") > k, F.min("count")).otherwise(F.lit(0)))
        .scalar()
    )
    kept = counters.where(F.col("count") > cut).select("term", (F.col("count") + slack).cast("bigint").alias("count"))
    return kept.orderBy(F.col("count").desc(), F.col("term")).limit(top)

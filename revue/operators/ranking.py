"""Dense 1-based row numbers over a global order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.session import cut_lineage

ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (a total order), of type ``kind``.

    The rows are range-partitioned and sorted by Spark's distributed sort;
    each sorted partition numbers its rows locally, the per-partition counts
    (one row per partition) give the offsets, and a broadcast join adds them.
    The numbered table is checkpointed first so both passes see the same
    partitioning even if tasks are retried.
    """
    numbered = cut_lineage(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    )
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    out = numbered.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_off") + F.col("_local") + 1).cast(kind))
    return out.drop("_part", "_local", "_off")

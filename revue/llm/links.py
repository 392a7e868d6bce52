"""Connected components of links, inside a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.session import run_folder


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable number for each of ``n`` nodes linked by the pairs ``a``, ``b``."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (jumped := root[root]).tolist() != root.tolist():
            root = jumped
    return root


def _stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back.

    Unlike a checkpoint, the new table brings its true size, on which the plans of later rounds rest.
    """
    path = run_folder(rows.sparkSession, "links")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Component of each linked id (``id``, ``component``: the smallest id in reach), from pairs ``a``, ``b`` of longs.

    Each round points every node at its smallest neighbour, follows the
    pointers to their ends, and keeps only the links between these, so that at
    most half of the nodes are left. Neighbours are reduced to one minimum in
    each task, so a node with many links is no hot spot.
    """
    links = _stored(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        ends = _stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("end")))
        moved = True
        while moved:
            above = ends.select(F.col("id").alias("end"), F.col("end").alias("above"))
            jumped = _stored(ends.join(above, "end").select("id", F.col("above").alias("end"), (F.col("above") != F.col("end")).alias("moved")))
            moved, ends = not jumped.filter("moved").isEmpty(), jumped.select("id", "end")
        if found is None:
            found = ends
        else:
            above = ends.select(F.col("id").alias("end"), F.col("end").alias("above"))
            found = _stored(found.join(above, "end", "left").select("id", F.coalesce("above", "end").alias("end")))
        low, high = ends.select(F.col("id").alias("a"), F.col("end").alias("low")), ends.select(F.col("id").alias("b"), F.col("end").alias("high"))
        left = links.join(low, "a").join(high, "b").filter("low != high")
        links = _stored(left.select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b")).distinct())
    if found is None:
        return edges.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    return found.select("id", F.col("end").alias("component"))


def deal_pairs(rows: DataFrame, group: list[str], key: str, size: int) -> DataFrame:
    """Copy the rows of each group so that every two of them meet in a block pair (``low``, ``high``) of bounded size.

    A group of n rows makes about n / ``size`` blocks, and each of its rows is
    sent once per block; ``block`` tells which of the two it belongs to.
    """
    counts = rows.groupBy(*group).agg(F.ceil(F.count("*") / size).alias("blocks"))
    dealt = rows.join(counts, group).withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")))
    copied = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return copied.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")

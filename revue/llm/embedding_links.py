"""Near-duplicate embeddings, found exactly with cover trees.

The vectors of a label are dealt to blocks. For every two blocks a task builds a
cover tree of each, whose nested levels halve their radii, and walks both at
once: two nodes farther apart than their covering radii and the threshold
allow are dropped with all below them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.llm.links import components, deal_pairs, local_components
from revue.session import cut_lineage

BLOCK_ROWS = 2_000
LEAF_ROWS = 32
# Rounding of distances between unit vectors; pruning leaves this much room.
SLACK = 1e-7


@dataclass
class Node:
    """Vectors within ``radius`` of the one at ``center``; ``children`` is empty for a leaf."""

    center: int
    radius: float
    members: np.ndarray
    children: list[Node]


def _distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def cover_tree(x: np.ndarray, leaf_radius: float) -> Node:
    """Tree over unit vectors; nodes within ``leaf_radius`` or of few vectors stay whole."""
    def grow(center: int, members: np.ndarray, near: np.ndarray, radius: float) -> Node:
        node = Node(center, float(near.max()), members, [])
        if len(members) <= LEAF_ROWS or node.radius <= leaf_radius:
            return node
        while radius >= node.radius:
            radius /= 2
        left, at = members, near
        while len(left):
            close = at <= radius
            close[left == center] = True
            node.children.append(grow(center, left[close], at[close], radius))
            left = left[~close]
            if len(left):
                center = int(left[0])
                at = _distances(x[left] @ x[center])
        return node

    every = np.arange(len(x))
    return grow(0, every, _distances(x @ x[0]), 2.0)


def near_pairs(x: np.ndarray, y: np.ndarray, a: Node, b: Node, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows of ``x`` under ``a`` and of ``y`` under ``b`` with at least this cosine."""
    reach = math.sqrt(2 - 2 * cosine) + SLACK
    left, right, open_pairs = [], [], [(a, b)]
    while open_pairs:
        p, q = open_pairs.pop()
        if not p.children and not q.children:
            i, j = np.nonzero(x[p.members] @ y[q.members].T >= cosine)
            left.append(p.members[i])
            right.append(q.members[j])
            continue
        ps, qs = p.children or [p], q.children or [q]
        apart = _distances(x[[n.center for n in ps]] @ y[[n.center for n in qs]].T)
        allowed = np.array([n.radius for n in ps])[:, None] + np.array([n.radius for n in qs]) + reach
        open_pairs += [(ps[i], qs[j]) for i, j in zip(*np.nonzero(apart <= allowed))]
    return np.concatenate([np.zeros(0, dtype=np.int64), *left]), np.concatenate([np.zeros(0, dtype=np.int64), *right])


def _unit(vectors: pa.ChunkedArray) -> np.ndarray:
    x = np.array(vectors.to_pylist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of huge or tiny components in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def link_block(table: pa.Table, cosine: float) -> pa.Table:
    """Links of each vector with the other block, and the smallest id that it reaches within the two."""
    order = np.argsort(table["id"].to_numpy(), kind="stable")
    table = table.take(pa.array(order))
    ids, own = table["id"].to_numpy(), table["block"].to_numpy()
    x = _unit(table["vector"])
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    first, second = np.flatnonzero(own == low), np.flatnonzero(own == high)
    if not len(first) or not len(second):
        return pa.table({"id": ids[:0], "links": ids[:0], "near": ids[:0]})
    reach = math.sqrt(2 - 2 * cosine)
    tree = cover_tree(x[first], reach)
    a, b = near_pairs(x[first], x[second], tree, tree if low == high else cover_tree(x[second], reach), cosine)
    a, b = first[a], second[b]
    links = np.bincount(a[a != b], minlength=len(ids))
    if low != high:
        links += np.bincount(b, minlength=len(ids))
    linked = np.flatnonzero(links)
    return pa.table({"id": ids[linked], "links": links[linked], "near": ids[local_components(len(ids), a, b)][linked]})


def link_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label", cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one group, and their components: ``key``, ``n_links``, ``component_id``, ``kept``.

    Vectors that are null, empty or zero, or hold a null or non-finite
    component, link with nothing, nor do rows with a null group; vectors of
    different lengths are never compared. Rows that repeat a key count as one
    vector. The work grows with the square of the largest group, spread over
    tasks that each hold two blocks.
    """
    picked = rows.select(F.col(key).cast("long").alias("id"), F.struct(F.col(group).alias("group"), F.col(vector).alias("vector")).alias("own"))
    every = cut_lineage(picked.groupBy("id").agg(F.min("own").alias("own")).select("id", "own.*"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = every.filter(F.col("group").isNotNull() & finite & F.exists("vector", lambda v: v != 0)).withColumn("length", F.size("vector"))
    found = deal_pairs(usable, ["group", "length"], "id", BLOCK_ROWS).groupBy("group", "length", "low", "high")

    def link(table: pa.Table) -> pa.Table:
        return link_block(table, cosine)

    near = cut_lineage(found.applyInArrow(link, "id long, links long, near long"))
    links = near.groupBy("id").agg(F.sum("links").alias("n_links"))
    out = every.select("id").join(links, "id", "left").join(components(near.select(F.col("id").alias("a"), F.col("near").alias("b"))), "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))

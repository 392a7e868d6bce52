"""Trie of shared conversation beginnings, built as a burst trie.

Every distinct conversation starts in one container below the root. Containers
that hold too many burst: their conversations move, by their next turn, into
containers one turn further down, and the place where they met becomes a head of
the trie. The containers that remain are small. They are dealt over the cluster and
sorted, and one sweep over the sorted conversations yields their nodes. The counts of
the heads are summed up from what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.session import run_folder

# Distinct conversations that a container may hold before it bursts.
CONTAINER_SIZE = 2000
# Ids written as one piece of text before they are hashed.
IDS_PER_PIECE = 10_000
NODES_PER_BATCH = 10_000

NODE_SCHEMA = (
    "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, "
    "ends string, turn binary, top boolean, parent binary"
)


@dataclass(slots=True)
class Node:
    """A node while its container is swept; ``above`` is its parent, and ``size`` the length of its last turn."""

    depth: int
    above: Node | None
    turn: bytes | None
    size: int
    conv_id: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None


def digest(value: Column) -> Column:
    """First 16 bytes of the SHA-256 hash."""
    return F.substring(F.unhex(F.sha2(value.cast("binary"), 256)), 1, 16)


def turn_id(turn: Column) -> Column:
    return digest(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def hash_ids(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids of each ``path``, ascending and joined by commas: ``path``, ``ends``.

    A hash is taken from start to end by one task. Ids reach it as long pieces
    of text, which other tasks have sorted and written, and it holds one piece at a time.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = members.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(ids.alias("ids"))

    def hashed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.string()))], names=["path", "ends"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state = None, None
        for batch in batches:
            done = []
            for own, text in zip(batch["path"].to_pylist(), batch["ids"].to_pylist()):
                if own == path:
                    state.update(b",")
                else:
                    if state:
                        done.append((path, state.hexdigest()))
                    path, state = own, hashlib.sha256()
                state.update(text.encode())
            yield hashed(done)
        if state:
            yield hashed([(path, state.hexdigest())])

    return pieces.repartition("path").sortWithinPartitions("path", "piece").select("path", "ids").mapInArrow(finish, "path binary, ends string")


def sweep(depth: int, sequences: Iterable[tuple]) -> list[Node]:
    """Nodes of one container, every node after its parent; the first is the container's top, at ``depth``.

    A sequence is (turn ids, their lengths, smallest member, number of members,
    hash of their ids). Sequences come sorted by their turn ids.
    """
    nodes: list[Node] = []
    path: list[Node] = []
    before: list[bytes] = []
    for ids, sizes, conv_id, convs, ends in sequences:
        shared = depth
        while shared < min(len(ids), len(before)) and ids[shared] == before[shared]:
            shared += 1
        del path[shared - depth + 1:]
        for d in range(depth + len(path), len(ids) + 1):
            path.append(Node(d, path[-1] if path else None, ids[d - 1] if d else None, sizes[d - 1] if d else 0))
            nodes.append(path[-1])
        end = path[-1]
        end.conv_id, end.convs, end.ends = conv_id, convs, ends
        before = ids
    # Backwards, a node is complete before its parent takes it up.
    for node in reversed(nodes):
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.size
        if parent := node.above:
            parent.conv_id = node.conv_id if parent.conv_id is None else min(parent.conv_id, node.conv_id)
            parent.convs += node.convs
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved
    return nodes


def sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all containers of a partition, which lie one after another."""
    def sequences() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[column.to_pylist() for column in batch.columns])

    def written(nodes: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes), types)], names=names)

    names = [part.split()[0] for part in NODE_SCHEMA.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}[part.split()[1]] for part in NODE_SCHEMA.split(", ")]
    out: list[tuple] = []
    for (_, parent, depth), own in groupby(sequences(), key=lambda s: s[:3]):
        for node in sweep(depth, (s[3:] for s in own)):
            above = node.above
            out.append((
                node.depth, node.conv_id, above and above.conv_id, node.convs, node.children, node.leaves, node.saved,
                node.ends, node.turn, above is None, parent if above is None else None))
        while len(out) >= NODES_PER_BATCH:
            yield written(out[:NODES_PER_BATCH])
            out = out[NODES_PER_BATCH:]
    if out:
        yield written(out)


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns", container_size: int = CONTAINER_SIZE) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (``depth`` 0) to whole ones.

    ``turns`` is an array of structs ``role`` and ``text``, and ``key`` a long. A null
    array is empty, and a null role or text is an empty one. Rows without a key are left
    out; rows that repeat a key count as conversations of their own. No rows give no node.

    ``conv_id`` is the node's smallest member, and ``role`` and ``text`` are its last turn.
    ``saved`` is what storing the node's subtree once saves, in characters, and ``ends``
    the SHA-256 hash of the ids of the members that end here, ascending and joined by commas.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    whole = F.transform(F.coalesce(F.col(turns), empty), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    given = conversations.where(F.col(key).isNotNull()).select(F.col(key).alias("conv_id"), whole.alias("turns"))
    coded = given.select("conv_id", F.transform("turns", turn_id).alias("ids"), F.transform("turns", lambda t: F.length(t["text"])).alias("sizes"))
    coded = _stored(coded.withColumn("path", digest(F.array_join(F.transform("ids", F.hex), ""))), "coded-conversations")
    distinct = coded.groupBy("path").agg(
        F.first("ids").alias("ids"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("convs"))
    rows = distinct.join(hash_ids(coded), "path").drop("path")
    rows = rows.select(digest(F.lit("")).alias("head"), F.lit(None).cast("binary").alias("parent"), "*")

    settled, heads, ended, depth = [], [], [], 0
    while True:
        rows = _stored(rows, "trie-containers")
        full = rows.groupBy("head").agg(
            F.count("*").alias("n"), F.first("parent").alias("parent"), F.first(F.get(F.col("sizes"), F.lit(depth - 1))).alias("size"),
            F.first(F.get(F.col("ids"), F.lit(depth - 1))).alias("turn"),
        ).where(F.col("n") > container_size).drop("n")
        full = _stored(full, "trie-heads")
        settled.append(rows.join(full, "head", "left_anti").withColumn("depth", F.lit(depth).cast("long")))
        if full.isEmpty():
            break
        burst = rows.join(full.select("head"), "head")
        heads.append(full)
        ended.append(burst.where(F.size("ids") == depth))
        turn = F.get(F.col("ids"), F.lit(depth))
        rows = burst.where(F.size("ids") > depth).withColumns({"parent": F.col("head"), "head": digest(F.concat("head", turn))})
        depth += 1

    containers = reduce(DataFrame.unionByName, settled).select("head", "parent", "depth", "ids", "sizes", "conv_id", "convs", "ends")
    nodes = _stored(containers.repartition("head").sortWithinPartitions("head", "ids").mapInArrow(sweep_containers, NODE_SCHEMA), "trie-nodes")

    tops = nodes.where("top").drop("top", "parent_conv_id")
    above = []
    for level in reversed(range(len(heads))):
        below = reduce(DataFrame.unionByName, [tops.where(F.col("depth") == level + 1), *[a.drop("head") for a in above[-1:]]])
        parts = below.select(F.col("parent").alias("head"), "conv_id", "n_convs", F.lit(1).alias("child"), "n_leaves", "saved", F.lit(None).cast("string").alias("ends"))
        own = ended[level].select("head", "conv_id", F.col("convs").alias("n_convs"), F.lit(0).alias("child"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved"), "ends")
        sums = parts.union(own).groupBy("head").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("below"), F.max("ends").alias("ends"))
        saved = F.col("below") + (F.col("n_convs") - 1) * F.coalesce("size", F.lit(0))
        above.append(_stored(heads[level].join(sums, "head").select(
            F.lit(level).cast("long").alias("depth"), "conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved"), "ends", "turn", "head", "parent"), "trie-heads"))

    if above:
        burst = reduce(DataFrame.unionByName, above)
        known = burst.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        outer = tops.unionByName(burst.drop("head")).join(known, "parent", "left")
        nodes = nodes.where("not top").drop("top").unionByName(outer)
    texts = given.select(F.explode("turns").alias("t")).groupBy(turn_id(F.col("t")).alias("turn")).agg(F.first("t").alias("t"))
    none = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(texts, "turn", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", F.coalesce("ends", none).alias("ends"), "t.role", "t.text")

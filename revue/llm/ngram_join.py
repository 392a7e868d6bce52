"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Candidates come from a chosen-path join. A set descends a path of sampled
n-grams, and sets that share the path share a bucket; a bucket stays as it is once
small and is split by the next sample otherwise. Sets of similarity s stay
together with probability s at each step, and repeated runs with fresh samples
lift the chance that a similar pair meets to the target recall. Groups of
candidates are then compared exactly, n-gram by n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.llm.links import components, deal_pairs, local_components
from revue.session import cut_lineage

WIDTH = 5
SIMILARITY = 0.8
RECALL = 0.999
STEPS = 4
# A bucket up to this size is compared as it is; the last step compares larger ones block by block.
BUCKET_ROWS = 64
BLOCK_ROWS = 500

_BASE, _STEP = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def runs_for(recall: float, similarity: float, steps: int) -> int:
    """Runs after which a pair of this similarity has met with this probability, even if all steps were needed."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**steps))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Words lie between ASCII white space, with A to Z in lower case. A text with
    fewer words is one n-gram; one without a word has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    letters = np.frombuffer(b" ".join(words), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    # A letter counts by its place in the word, so equal words are equal sums wherever they stand.
    place = np.arange(len(letters)) - np.repeat(starts, lengths + 1)[:len(letters)]
    letters[starts[1:] - 1] = 0
    own = _mixed(np.add.reduceat(letters * _mixed(place.astype(np.uint64) * _STEP + _BASE), starts))
    n = max(len(words) - width + 1, 1)
    grams = np.zeros(n, dtype=np.uint64)
    for i in range(min(width, len(words))):
        grams = grams * _BASE + own[i:n + i]
    return np.unique(_mixed(grams))


def keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Texts by ``id``, with a hash ``node`` that tells the texts of one id apart."""
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.withColumn("node", F.xxhash64("id", "text"))


def sketches(docs: DataFrame, key: str, text: str, width: int, samples: int) -> DataFrame:
    """One row per text with a word: ``id``, ``node``, a fingerprint of its n-gram set, and the n-gram that each sample picks."""
    seeds = _mixed(np.arange(1, samples + 1, dtype=np.uint64) * _STEP)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, nodes, sets, picks = [], [], [], []
            for own, value, node in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                grams = ngram_hashes(value.as_py(), width)
                if own is None or not len(grams):
                    continue
                least = np.full(samples, np.iinfo(np.uint64).max, dtype=np.uint64)
                for i in range(0, len(grams), 4096):
                    part = grams[i:i + 4096, None] ^ seeds
                    least = np.minimum(least, (part * _STEP ^ (part >> np.uint64(32))).min(axis=0))
                ids.append(own)
                nodes.append(node)
                sets.append(grams.sum(dtype=np.uint64).tobytes() + (grams ^ (grams >> np.uint64(7))).sum(dtype=np.uint64).tobytes())
                picks.append((least >> np.uint64(32)).astype("<u4").tobytes())
            columns = [pa.array(ids, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sets, pa.binary()), pa.array(picks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "node", "set", "picks"])

    return keyed(docs, key, text).select("id", "text", "node").mapInArrow(sketch, "id long, node long, set binary, picks binary")


def candidate_links(sets: DataFrame, similarity: float, recall: float, steps: int) -> DataFrame:
    """Pairs ``a``, ``b`` that span every group of probably similar sets (``id``, ``picks``)."""
    runs = runs_for(recall, similarity, steps)
    # Pairs whose samples agree well below the threshold are not worth an exact look: 3.5 deviations.
    least = similarity - 3.5 * math.sqrt(similarity * (1 - similarity) / (runs * steps))

    def pick(step: int) -> Column:
        return F.substring("own", 4 * step + 1, 4)

    rows = sets.select("id", "picks", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    rows = rows.select("id", F.substring("picks", F.col("run") * (4 * steps) + 1, F.lit(4 * steps)).alias("own"), "run")
    rows = rows.select("id", "own", F.xxhash64("run", pick(0)).alias("path"))
    done = []
    for step in range(1, steps + 1):
        sizes = cut_lineage(rows.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1"))
        shared = cut_lineage(rows.join(sizes, "path"))
        last = step == steps
        done.append(shared if last else shared.filter(F.col("size") <= BUCKET_ROWS))
        if last:
            break
        rows = shared.filter(F.col("size") > BUCKET_ROWS).drop("size").withColumn("path", F.xxhash64("path", pick(step)))
        if rows.isEmpty():
            break
    buckets = done[0]
    for more in done[1:]:
        buckets = buckets.unionByName(more)
    buckets = cut_lineage(buckets.drop("own")).join(sets.select("id", "picks"), "id")

    def agree(picks: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        parts = [(picks[a[i:i + 50_000]] == picks[b[i:i + 50_000]]).mean(axis=1) >= least for i in range(0, len(a), 50_000)]
        return np.concatenate([np.zeros(0, dtype=bool), *parts])

    def spanning(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
        """Links from each id to the smallest one that it reaches."""
        known, place = np.unique(ids, return_inverse=True)
        near = known[local_components(len(known), place[a], place[b])]
        return pa.table({"a": known, "b": near}).filter(pa.array(known != near))

    def compare_small(table: pa.Table) -> pa.Table:
        order = np.argsort(table["path"].to_numpy(), kind="stable")
        path, ids, picks = table["path"].to_numpy()[order], table["id"].to_numpy()[order], _picks(table["picks"])[order]
        later = np.searchsorted(path, path, side="right") - np.arange(len(path)) - 1
        a = np.repeat(np.arange(len(path)), later)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)
        same = agree(picks, a, b)
        return spanning(ids, a[same], b[same])

    def compare_blocks(table: pa.Table) -> pa.Table:
        ids, block, picks = table["id"].to_numpy(), table["block"].to_numpy(), _picks(table["picks"])
        left, right = np.flatnonzero(block == table["low"][0].as_py()), np.flatnonzero(block == table["high"][0].as_py())
        a, b = np.repeat(left, len(right)), np.tile(right, len(left))
        same = agree(picks, a, b)
        return spanning(ids, a[same], b[same])

    small, large = buckets.filter(F.col("size") <= BUCKET_ROWS), buckets.filter(F.col("size") > BUCKET_ROWS)
    # Small buckets share a task call, about this many rows to each.
    bundles = max(1, math.ceil(small.count() / 10_000))
    bundled = small.select("path", "id", "picks", F.pmod("path", F.lit(bundles)).alias("bundle"))
    pairs = bundled.groupBy("bundle").applyInArrow(compare_small, "a long, b long")
    dealt = deal_pairs(large.select("path", "id", "picks"), ["path"], "id", BLOCK_ROWS)
    return pairs.unionByName(dealt.groupBy("path", "low", "high").applyInArrow(compare_blocks, "a long, b long")).distinct()


def _picks(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").reshape(len(column), -1)


def common_grams(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams every set on the left shares with every set on the right."""
    grams, at = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    sizes = np.array([len(s) for s in [*left, *right]])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    width = max(64, 4_000_000 // len(sizes))
    for start in range(0, len(grams), width):
        i, j = np.searchsorted(at, [start, start + width])
        has = np.zeros((len(sizes), min(width, len(grams) - start)), dtype=np.float32)
        has[owner[i:j], at[i:j] - start] = 1
        shared += has[:len(left)] @ has[len(left):].T
    return shared


def link_block(table: pa.Table, similarity: float, width: int) -> pa.Table:
    """Exact links of each text with the other block, weighted by copies, and the smallest id that it reaches.

    No document counts as linked with itself, though it may have several texts.
    """
    table = table.take(pa.array(np.argsort(table["id"].to_numpy(), kind="stable")))
    ids, nodes, copies, blocks = (table[c].to_numpy() for c in ("id", "node", "copies", "block"))
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    sets = [ngram_hashes(t.as_py(), width) for t in table["text"]]
    first, second = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    if not len(first) or not len(second):
        return pa.table({"id": ids[:0], "node": ids[:0], "links": ids[:0], "near": ids[:0]})
    shared = common_grams([sets[i] for i in first], [sets[i] for i in second])
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    either = sizes[first][:, None] + sizes[second] - shared
    a, b = np.nonzero(shared >= similarity * either - 1e-6)
    a, b = first[a], second[b]
    itself = ids[a] == ids[b]
    links = np.bincount(a, weights=np.where(a == b, 0, copies[b] - itself), minlength=len(ids))
    if low != high:
        links += np.bincount(b, weights=copies[a] - itself, minlength=len(ids))
    linked = np.unique(np.concatenate([a[a != b], b[a != b]]))
    near = ids[local_components(len(ids), a, b)]
    return pa.table({"id": ids[linked], "node": nodes[linked], "links": links[linked].astype(np.int64), "near": near[linked]})


def link_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, similarity: float = SIMILARITY, recall: float = RECALL, steps: int = STEPS,
) -> DataFrame:
    """Near-duplicate class of every document: ``key``, ``class_id``, ``n_links``, ``kept``.

    Two documents are linked if their sets of ``width``-word n-grams have at
    least this Jaccard similarity. ``n_links`` counts the linked documents,
    copies included; ``class_id`` is the smallest key in reach of links, and
    ``kept`` marks the document that has it. Copies are joined first and then
    compared as one. Null texts and those without a word link with nothing.
    ``key`` is a whole number; rows that repeat a key count as one document,
    found by any of its texts. Where these differ, its ``n_links`` is that of
    the text with most links, and others count it once per text that they
    resemble. Rows with a null key are left out.
    """
    samples = steps * runs_for(recall, similarity, steps)
    every = cut_lineage(sketches(docs, key, text, width, samples))
    # Each class is compared by the text of its smallest id, told by the node.
    first = F.min(F.struct("id", "node")).alias("first")
    classes = every.groupBy("set").agg(first, F.countDistinct("id").alias("copies"), F.min("picks").alias("picks"))
    classes = cut_lineage(classes.select("set", "first.id", "first.node", "copies", "picks"))
    groups = components(candidate_links(classes.select(F.col("node").alias("id"), "picks"), similarity, recall, steps))
    chosen = cut_lineage(groups.withColumnRenamed("id", "node").join(classes.select("id", "node", "copies"), "node"))
    members = chosen.join(keyed(docs, key, text), ["id", "node"]).groupBy("id", "node", "component", "copies").agg(F.min("text").alias("text"))

    def link(table: pa.Table) -> pa.Table:
        return link_block(table, similarity, width)

    dealt = deal_pairs(cut_lineage(members), ["component"], "node", BLOCK_ROWS)
    near = cut_lineage(dealt.groupBy("component", "low", "high").applyInArrow(link, "id long, node long, links long, near long"))
    links = near.groupBy("id", "node").agg(F.sum("links").alias("links"))
    # A document with several texts holds their classes together.
    sets = F.xxhash64("set")
    several = every.groupBy("id").agg(F.min(sets).alias("low"), F.max(sets).alias("high")).filter("low != high").select("id")
    bridges = every.join(several, "id").select(F.col("id").alias("a"), "set").join(classes.select("set", F.col("id").alias("b")), "set").select("a", "b")
    found = components(near.select(F.col("id").alias("a"), F.col("near").alias("b")).unionByName(bridges))
    per_class = classes.select("set", "id", "node", "copies").join(links, ["id", "node"], "left").join(found, "id", "left").select(
        "set", F.coalesce("component", "id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    linked = every.select("id", "set").join(per_class, "set").groupBy("id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    keys = docs.select(F.col(key).cast("long").alias("id")).dropna().distinct()
    out = keys.join(linked, "id", "left")
    own = F.coalesce("class_id", "id")
    return out.select(F.col("id").alias(key), own.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), (own == F.col("id")).alias("kept"))

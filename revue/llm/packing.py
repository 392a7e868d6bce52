"""Packing of token runs into sequences of fixed capacity.

Runs are dealt to groups of bounded size. Each group is packed by best-fit
decreasing, and lower bounds from dual-feasible functions tell how many
sequences it needs at least. A group that reaches its bound is certified
optimal. The others hand over the runs of their emptiest sequences, which are
dealt anew among them and packed again.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from revue.session import cut_lineage

GROUP_ROWS = 20_000
ROUNDS = 4


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that can take it."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    spaces: list[int] = []  # distinct free spaces of open bins, ascending
    by_space: dict[int, list[int]] = {}
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(spaces, size)
        if at < len(spaces):
            space = spaces[at]
            own = by_space[space]
            chosen = own.pop()
            if not own:
                del by_space[space], spaces[at]
        else:
            chosen, space, used = used, capacity, used + 1
        bins[i], offsets[i] = chosen, capacity - space
        left = space - size
        if left not in by_space:
            by_space[left] = []
            insort(spaces, left)
        by_space[left].append(chosen)
    return bins, offsets


def bins_needed(lengths: np.ndarray, capacity: int, steps: int = 64) -> int:
    """Lower bound on the number of bins, the best over two families of dual-feasible functions.

    The first rounds items above ``capacity - k`` up to a whole bin and those
    below ``k`` down to nothing. The second rounds each item down to a multiple
    of a k-th of a bin, by its share in (k + 1)-ths.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    total = np.concatenate([[0], np.cumsum(count * size)])
    number = np.concatenate([[0], np.cumsum(count)])
    best = -(-int(total[-1]) // capacity)
    for k in range(1, capacity // 2 + 1):
        whole = int(number[-1] - number[capacity - k + 1])
        between = int(total[capacity - k + 1] - total[k])
        best = max(best, whole + -(-between // capacity))
    for k in range(1, steps + 1):
        share = (k + 1) * size
        rounded = np.where(share % capacity == 0, size * k, share // capacity * capacity)
        best = max(best, -(-int((count * rounded).sum()) // (k * capacity)))
    return best


def _pack_group(table: pa.Table, length: str, capacity: int, last: bool) -> pa.Table:
    lengths = table[length].to_numpy().astype(np.int64)
    if len(lengths) and (lengths.max() > capacity or lengths.min() < 0):
        raise ValueError(f"lengths must lie between 0 and {capacity}")
    bins, offsets = best_fit_decreasing(lengths, capacity)
    filled = np.bincount(bins, weights=lengths)
    gap = len(filled) - bins_needed(lengths, capacity)
    again = np.zeros(len(filled), dtype=bool)
    if gap and not last:
        # The emptiest sequences, enough for their free space to make up the gap several times over.
        order = np.argsort(filled, kind="stable")
        enough = np.searchsorted(np.cumsum(capacity - filled[order]), 4 * gap * capacity) + 1
        again[order[:enough]] = True
    group = table["packing_group"][0].as_py()
    return (
        table.drop_columns(["packing_group"])
        .append_column("sequence_id", pa.array((group << 32) + bins))
        .append_column("offset", pa.array(offsets))
        .append_column("packing_again", pa.array(again[bins]))
    )


def pack(runs: DataFrame, length: str = "length", capacity: int = 2048, group_rows: int = GROUP_ROWS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every run, using as few sequences as the bounds allow.

    ``length`` must not be null and lies between 0 and ``capacity``. Each row is
    packed once, repeated rows too. Runs of a sequence follow each other
    without a gap from offset 0. Sequence ids are unique but not consecutive.
    Columns called ``sequence_id``, ``offset``, ``packing_group`` or
    ``packing_again`` are replaced or dropped. Runs are dealt by row number,
    not by value, so no group exceeds about ``group_rows`` rows.
    """
    own = runs.drop("sequence_id", "offset", "packing_group", "packing_again")
    schema = StructType([*own.schema.fields]).add("sequence_id", LongType()).add("offset", LongType()).add("packing_again", BooleanType())
    # Stored with its row numbers, so that a repeated task deals the rows as before.
    left = cut_lineage(own.withColumn("packing_group", F.monotonically_increasing_id()))
    packed, first_group = None, 0
    for turn in range(rounds):
        groups = max(1, math.ceil(left.count() / group_rows))
        last = turn == rounds - 1 or (turn > 0 and groups == 1)
        dealt = left.withColumn("packing_group", F.pmod(F.xxhash64("packing_group", F.lit(turn)), F.lit(groups)) + F.lit(first_group))

        def pack_group(table: pa.Table) -> pa.Table:
            return _pack_group(table, length, capacity, last)

        done = cut_lineage(dealt.groupBy("packing_group").applyInArrow(pack_group, schema))
        kept = done.filter(~F.col("packing_again")).drop("packing_again")
        packed = kept if packed is None else packed.unionByName(kept)
        if last:
            break
        left = done.filter("packing_again").select(*own.columns, F.monotonically_increasing_id().alias("packing_group"))
        if left.isEmpty():
            break
        first_group += groups
    return packed

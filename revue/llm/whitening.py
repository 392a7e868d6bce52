"""Whitening of embeddings from exact integer statistics.

Vectors are counted in whole steps of 1/64. The bits of each dimension, taken
over many rows, are packed into machine words (bit slices). The dot product of two
dimensions is then a sum of AND-ed slices' bit counts, each weighted by a power of
two, and no rounding ever enters the sums. The covariance is centred in whole
numbers before its eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.session import run_folder

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
# Entries from here on do not fit in whole steps.
LARGEST_ENTRY = 2.0 ** 56
# Rows whose bits are packed at once.
SLICE_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Fitted statistics; ``low`` is taken off each dimension's steps to keep numbers small.

    ``sums`` are over the distinct vectors, after ``low`` is taken off. ``axes``
    holds one unit eigenvector a row, and ``variances`` its eigenvalue (0: no
    variance along it). ``trace`` is the variance of all dimensions together.
    """

    rows: int
    low: tuple[int, ...]
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    trace: float


def steps(vector: Column) -> Column:
    """A vector in whole steps, ``floor(64 * entry) + 1000000``; null if it is null or an entry is null, not finite or too large."""
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double")) < LARGEST_ENTRY), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + OFFSET))


def with_steps(df: DataFrame, column: str, name: str) -> DataFrame:
    """Rows with a usable vector, and its steps as ``name``.

    All vectors must be equally long. Where they are not, the commonest length
    counts (the longest of equally common ones), and other vectors are not usable.
    """
    found = df.withColumn(name, steps(F.col(column))).where(F.size(name) > 0)
    usual = found.groupBy(F.size(name).alias("size")).agg(F.count("*").alias("n")).agg(F.max_by("size", F.struct("n", "size"))).scalar()
    return found.where(F.size(name) == usual)


def bit_slices(values: np.ndarray, bits: int) -> np.ndarray:
    """Bits of whole numbers (rows by dimensions) as words over the rows: bits by dimensions by words."""
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), dtype=np.int64)
    padded[:len(values)] = values
    planes = (padded[None] >> np.arange(bits)[:, None, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=1, bitorder="little").transpose(0, 2, 1).copy().view(np.uint64)


def shifted_products(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit counts ``p[i, s, j]`` whose sum over s, weighted by ``2**s``, is the dot product of dimensions i <= j."""
    slices = bit_slices(values, bits)
    dimensions = values.shape[1]
    counts = np.zeros((dimensions, 2 * bits - 1, dimensions), dtype=np.int64)
    for bit, i in np.argwhere(slices.any(axis=2)):
        counts[i, bit:bit + bits, i:] += np.bitwise_count(slices[bit, i] & slices[:, i:]).sum(axis=2, dtype=np.int64)
    return counts


def cross_products(vectors: DataFrame, column: str, low: list[int], bits: int) -> np.ndarray:
    """Exact dot products of all dimensions, as Python integers; the last dimension is all ones.

    Tasks send bit counts, so what reaches the driver depends on the dimensions and never on the rows.
    """
    lowest = np.array(low, dtype=np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                own = np.stack(batch[column].iloc[at:at + SLICE_ROWS]) - lowest
                total = total + shifted_products(np.column_stack([own, np.ones(len(own), dtype=np.int64)]), bits)
        if np.any(total):
            i, shift, j = np.nonzero(total)
            yield pd.DataFrame({"i": i, "j": j, "shift": shift, "n": total[i, shift, j]})

    parts = vectors.select(column).mapInPandas(count, "i int, j int, shift int, n long")
    products = np.zeros((len(low) + 1, len(low) + 1), dtype=object)
    for r in parts.groupBy("i", "j", "shift").agg(F.sum("n").alias("n")).collect():
        products[r["i"], r["j"]] += r["n"] << r["shift"]
    return np.triu(products) + np.triu(products, 1).T


def fit(df: DataFrame, column: str, components: int = 16) -> tuple[Whitening | None, DataFrame]:
    """Fit to the distinct vectors of ``column``, given in steps; also returns these, stored. No rows: no fit."""
    path = run_folder(df.sparkSession, "distinct-vectors")
    df.select(column).distinct().write.parquet(path)
    distinct = df.sparkSession.read.parquet(path)
    ranges = distinct.select(F.posexplode(column).alias("i", "x")).groupBy("i").agg(F.min("x").alias("low"), F.max("x").alias("high")).orderBy("i").collect()
    if not ranges:
        return None, distinct
    low = [r["low"] for r in ranges]
    bits = max(1, *(int(r["high"] - r["low"]).bit_length() for r in ranges))
    products = cross_products(distinct, column, low, bits)
    n, sums = products[-1, -1], products[-1, :-1]
    scatter = n * products[:-1, :-1] - np.outer(sums, sums)
    covariance = (scatter / (n * n)).astype(float)
    trace = float(np.trace(scatter) / (n * n))
    variances, vectors = np.linalg.eigh(covariance)
    # Rounding leaves a tiny eigenvalue where there is no variance.
    variances = np.where(variances > trace * len(low) * np.finfo(float).eps, variances, 0.0)
    return Whitening(n, tuple(low), tuple(sums), vectors.T[::-1][:components].copy(), variances[::-1][:components].copy(), trace), distinct


def whiten(vector: Column, model: Whitening) -> Column:
    """Struct of ``deviation`` and ``whitened`` for a vector in steps.

    ``deviation`` is the exact sum of ``(rows * entry - sum of all entries)**2``, in text,
    since it can outgrow a long. ``whitened`` has one entry a component, null where
    the component has no variance.
    """
    low, sums = np.array(model.low, dtype=np.int64), model.sums
    some = model.variances > 0
    scaled = (model.axes[some] / np.sqrt(model.variances[some])[:, None]).T

    @F.pandas_udf("deviation string, whitened array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                yield pd.DataFrame({"deviation": [], "whitened": []}, dtype=object)
                continue
            own = np.stack(batch) - low
            bound = model.rows * max(int(own.max()), 1)
            # Python's own integers take over where 64 bits could overflow.
            exact = np.int64 if bound * bound * len(low) < 2 ** 62 else object
            apart = own.astype(exact) * model.rows - np.array(sums, dtype=exact)
            whitened = np.full((len(own), len(some)), None, dtype=object)
            whitened[:, some] = (apart / model.rows).astype(float) @ scaled
            yield pd.DataFrame({"deviation": [str(d) for d in (apart * apart).sum(axis=1)], "whitened": list(whitened)})

    return project(vector)


def identity_error(distinct: DataFrame, column: str, model: Whitening) -> float:
    """Largest distance between the covariance of the whitened fit rows and the identity, over components with variance."""
    some = np.flatnonzero(model.variances > 0).tolist()
    if not some:
        return 0.0
    rows = distinct.select(whiten(F.col(column), model)["whitened"].alias("w")).select(*[F.col("w")[k].alias(f"c{k}") for k in some])
    pairs = [(a, b) for a in some for b in some if a <= b]
    found = rows.agg(*[F.covar_pop(f"c{a}", f"c{b}") for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))

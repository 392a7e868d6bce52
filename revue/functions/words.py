"""Cleaning and scoring of whole batches of texts, word by word.

Texts arrive as Arrow arrays. Each distinct word of a batch is looked up once; all else is
arithmetic on the places of words, so the cost of a text hardly depends on the size of the resources.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# All white space, with the separators \x1c-\x1f.
SPACE_PATTERN = r"[\x09-\x0d\x1c-\x20\x{85}\p{Z}]+"


def _words(texts: pa.Array, split, pattern: str) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Of each word its text's number and its place in the list of distinct words, which comes last."""
    lists = split(texts, pattern)
    found = lists.flatten().dictionary_encode()
    owner, code = pc.list_parent_indices(lists).to_numpy(), found.indices.to_numpy()
    distinct = found.dictionary.to_pylist()
    if "" in distinct:
        filled = code != distinct.index("")
        owner, code = owner[filled], code[filled]
    return owner, code, distinct


def clean_words(c: Column, stop_words: set[str], lemmas: dict[str, str], fused: dict[str, list[str]]) -> Column:
    """Words of a text without ``stop_words``, as their lemmas and joined with single spaces; ``fused`` forms are split first."""
    def form(word: str) -> str | None:
        kept = [lemmas.get(w, w) for w in fused.get(word, [word]) if w not in stop_words]
        return " ".join(kept) if kept else None

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        owner, code, distinct = _words(texts, pc.split_pattern_regex, SPACE_PATTERN)
        forms = pa.array([form(w) for w in distinct], pa.string())
        kept = forms.is_valid().to_numpy(zero_copy_only=False)[code]
        ends = np.cumsum(np.bincount(owner[kept], minlength=len(texts)))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), forms.take(pa.array(code[kept])))
        return pc.if_else(texts.is_valid(), pc.binary_join(lists, " "), pa.scalar(None, pa.string()))

    return clean(c)


def valence_sum(c: Column, valence: dict[str, float], boost: dict[str, float], negates: dict[str, bool], factors: list[float], negation: float) -> Column:
    """Sum of the valences of a cleaned text's words, each moved by up to ``len(factors)`` words before it (see ``revue.functions.sentiment``)."""
    @F.arrow_udf("double")
    def add(texts: pa.Array) -> pa.Array:
        owner, code, distinct = _words(texts, pc.split_pattern, " ")
        known = np.array([w in valence for w in distinct], dtype=bool)
        counts = np.array([w in valence and negates.get(w, True) for w in distinct], dtype=bool)
        start, boosts, negators = (np.array([d.get(w, 0) for w in distinct], dtype=t) for d, t in ((valence, float), (boost, float), (negates, bool)))
        at = np.flatnonzero(counts[code])
        value = start[code[at]]
        for k, factor in enumerate(factors, 1):
            before = np.maximum(at - k, 0)
            word = code[before]
            active = (at >= k) & (owner[before] == owner[at]) & ~known[word]
            value = np.where(active, value + boosts[word] * factor * np.sign(value), value)
            value = np.where(active & negators[word], value * negation, value)
        total = np.bincount(owner[at], weights=value, minlength=len(texts))
        return pa.array(total, pa.float64(), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return add(c)

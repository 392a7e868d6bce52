"""Rule-based text quality: plain counts, and divergence from how a language usually looks.

Each language has two reference histograms, summed over all its documents: kinds
of characters, and its common words. A document's own histograms are compared
with them by Jensen-Shannon distance. Short texts are exempt, since their
histograms say little.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COMMON_WORDS = 50
# A word is common in a language if it makes up this share of its words.
COMMON_SHARE = 0.002
MIN_WORDS = 50
MAX_CHAR_DISTANCE = 0.3
# Word histograms of short texts are noisy, so they get one over the root of their words on top.
MAX_WORD_DISTANCE = 0.3

KINDS = ("lower", "upper", "digit", "stop", "symbol", "other")
RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "char_distance double, word_distance double, base_failed boolean, kept boolean"
)


def kinds_of(text: str) -> np.ndarray:
    """Characters of a text by kind, white space left out."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.bincount(_kind_table()[np.minimum(points, 0xFFFF)], minlength=len(KINDS) + 1)[:len(KINDS)]


_TABLE: list[np.ndarray] = []


def _kind_table() -> np.ndarray:
    if not _TABLE:
        def kind(c: str) -> int:
            if c.isspace():
                return len(KINDS)
            if c.isalpha():
                return 1 if c.isupper() else 0
            return 2 if c.isdigit() else 3 if c in ".,;:!?'\"()-" else 4 if c.isascii() else 5

        _TABLE.append(np.array([kind(chr(i)) for i in range(0x10000)], dtype=np.uint8))
    return _TABLE[0]


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words covered by any run of ``width`` words that occurs at least twice, the first time included."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, range(len(words))), dtype=np.int64, count=len(words))
    runs, bits = ids, len(words).bit_length()
    if bits * width < 64:
        runs = sum(ids[i:n + i] << (bits * i) for i in range(width))
    else:
        for i in range(1, width):  # numbers stay below the number of words, so that two fit side by side
            runs = np.unique((runs[:n + width - 1 - i] << bits) | ids[i:], return_inverse=True)[1]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.flatnonzero(np.isin(runs, twice))
    np.add.at(covered, at, 1)
    np.add.at(covered, at + width, -1)
    return int((np.cumsum(covered) > 0).sum())


def distance(own: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, 0 to 1; 1 if either is empty."""
    if not own.sum() or not reference.sum():
        return 1.0
    p, q = own / own.sum(), reference / reference.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return math.sqrt(max(0.0, min(1.0, parts.sum() / 2)))


@dataclass
class References:
    """Histograms of each language: its kinds of characters, and its common words with all others last."""

    kinds: dict[str, np.ndarray] = field(default_factory=dict)
    words: dict[str, dict[bytes, int]] = field(default_factory=dict)
    counts: dict[str, np.ndarray] = field(default_factory=dict)

    def nearest(self, kinds: np.ndarray, words: list[bytes]) -> tuple[float, float]:
        """Distances of characters and words to the language whose common words lie nearest."""
        found = Counter(words)
        best = (1.0, 1.0)
        for lang, places in self.words.items():
            own = np.zeros(len(places) + 1)
            for word, i in places.items():
                own[i] = found.get(word, 0)
            own[-1] = len(words) - own.sum()
            best = min(best, (distance(own, self.counts[lang]), distance(kinds, self.kinds[lang])))
        return best[1], best[0]


def fit_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> References:
    """Sum the histograms over all documents with a language.

    Words are counted and ranked on the cluster. Only the ``COMMON_WORDS``
    first of each language, its total and its kinds of characters come to the
    driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, texts in batch.groupby("lang")["text"]:
                words, kinds = Counter(), np.zeros(len(KINDS), dtype=np.int64)
                for value in texts:
                    words.update(value.encode("utf-8", "surrogatepass").lower().split())
                    kinds += kinds_of(value)
                yield pd.DataFrame({"lang": own, "what": "word", "item": list(words), "n": list(words.values())})
                yield pd.DataFrame({"lang": own, "what": "kind", "item": [str(i).encode() for i in range(len(KINDS))], "n": kinds})
                yield pd.DataFrame({"lang": own, "what": "total", "item": [b""], "n": [words.total()]})

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sums = rows.mapInPandas(count, "lang string, what string, item binary, n long").groupBy("lang", "what", "item").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", "what").orderBy(F.desc("n"), "item"))
    found: dict[str, dict[str, list[tuple[bytes, int]]]] = {}
    for row in sums.withColumn("rank", rank).filter(F.col("rank") <= COMMON_WORDS).orderBy("lang", "what", "rank").collect():
        found.setdefault(row["lang"], {}).setdefault(row["what"], []).append((bytes(row["item"]), row["n"]))
    out = References()
    for own, parts in found.items():
        total = parts["total"][0][1]
        common = [(word, n) for word, n in parts.get("word", []) if n >= COMMON_SHARE * total]
        out.kinds[own] = np.array([n for _, n in sorted(parts["kind"])], dtype=float)
        out.words[own] = {word: i for i, (word, _) in enumerate(common)}
        out.counts[own] = np.array([n for _, n in common] + [total - sum(n for _, n in common)], dtype=float)
    return out


def judge_text(text: str | None, references: References) -> tuple:
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, repeats = len(words), repeated_words(words)
    failed = n < 10 or 100 * repeats > 20 * n
    kind, word = references.nearest(kinds_of(text), raw.lower().split()) if n >= MIN_WORDS and references.words else (None, None)
    return (
        n,
        len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
        sum(raw.count(SYMBOLS[i:i + 1]) for i in range(len(SYMBOLS))),
        len(lines) - len(set(lines)),
        repeats,
        kind,
        word,
        failed,
        not failed and (kind is None or kind <= MAX_CHAR_DISTANCE and word <= MAX_WORD_DISTANCE + n ** -0.5),
    )


def quality_of(text: Column, references: References) -> Column:
    """Struct of a text's counts, its distances to the nearest language, and the verdicts.

    ``base_failed`` marks texts under 10 words, or with over a fifth of their
    words in repeated five-word runs. ``kept`` also asks for both distances to
    be small; they are null, and not asked for, under ``MIN_WORDS`` words or
    without references. A null text is empty and fails.
    """
    @F.pandas_udf(RESULT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in RESULT.split(", ")]
        for batch in batches:
            yield pd.DataFrame([judge_text(t, references) for t in batch], columns=names)

    return judge(text)

"""Language identification with rank-order n-gram profiles.

A profile lists a language's most frequent letter n-grams (one to three letters,
word edges included) by rank. A document is compared with each profile by the
out-of-place distance: how far each of its own most frequent n-grams stands from
its place in the profile, or the full profile length where it is absent.

Letters are numbered by a fixed rule (``letter_table``), so that an n-gram is an
integer and whole batches are counted by sorting. Rare letters of large
scripts may share a number; the letters of one alphabet do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_LENGTH = 400
UNDETERMINED = "und"
# With English, French, German and Spanish profiles, 10,000 texts of these languages score 0.38 or more, and a passage
# unlike the texts learnt from still 0.33. Polish, Finnish, Swedish and Italian passages, random letters and base64 stay below 0.3.
MIN_SCORE = 0.3
# Characters counted at once; a longer text is counted in pieces.
PIECE_CHARS = 1 << 20
RESULT = "lang_pred string, score double"

_GRAM_BITS = 24
_COUNT_BITS = 24
_NONE = 255  # fills the unused places of n-grams shorter than three


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Number of each code point: 0 for all but letters, 1 to 26 for a to z, 27 to 253 for the rest."""
    numbers = np.zeros(0x110000, dtype=np.uint8)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    numbers[letters] = 27 + letters % 227
    numbers[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return numbers


def gram_counts(texts: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the n-grams of texts per owner: arrays of owner, n-gram and count, sorted by the first two."""
    keys, counts, pieces, piece_owners, held = [], [], [], [], 0

    def flush() -> None:
        if pieces:
            k, c = _count_pieces(pieces, piece_owners)
            keys.append(k)
            counts.append(c)
            pieces.clear()
            piece_owners.clear()

    for text, owner in zip(texts, owners):
        padded = f" {text.lower()}  "
        for start in range(0, len(padded) - 2, PIECE_CHARS):
            piece = padded[start:start + PIECE_CHARS + 2]
            pieces.append(piece)
            piece_owners.append(owner)
            held += len(piece)
            if held >= PIECE_CHARS:
                flush()
                held = 0
    flush()
    if not keys:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty
    key, count = (keys[0], counts[0]) if len(keys) == 1 else _merge(np.concatenate(keys), np.concatenate(counts))
    return key >> _GRAM_BITS, key & ((1 << _GRAM_BITS) - 1), count


def _count_pieces(pieces: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that start in each piece but for its last two characters, which only complete them."""
    kind = np.uint32 if max(owners) < 1 << (32 - _GRAM_BITS) else np.uint64
    points = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = letter_table()[points]
    c = letters.astype(kind)
    lengths = np.array([len(p) for p in pieces])
    owner = np.repeat(np.array(owners, dtype=kind) << _GRAM_BITS, lengths)[:-2]
    starts = np.ones(len(c), dtype=bool)
    ends = np.cumsum(lengths)
    starts[ends - 1] = starts[ends - 2] = False
    first, second, starts = letters[:-2] > 0, letters[1:-1] > 0, starts[:-2]
    one = owner + c[:-2] + (_NONE << 16 | _NONE << 8)
    two = owner + (c[:-2] << 8) + c[1:-1] + (_NONE << 16)
    three = owner + (c[:-2] << 16) + (c[1:-1] << 8) + c[2:]
    keys = np.concatenate([one[starts & first], two[starts & (first | second)], three[starts & second]])
    keys.sort()
    at = _firsts(keys)
    return keys[at].astype(np.int64), np.diff(at, append=len(keys))


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal sorted keys begins."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), dtype=bool), keys[1:] != keys[:-1]]))


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    at = _firsts(keys)
    return keys[at], np.add.reduceat(counts, at) if len(at) else counts


def fit_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", length: int = PROFILE_LENGTH) -> dict[str, list[int]]:
    """Learn one profile per language from all labelled rows: its ``length`` most frequent n-grams.

    Rows with a null text or language teach nothing. Each task sends one count
    per language and n-gram, whatever the number of rows, so a language or a
    source with most of the rows is summed before the shuffle.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, names = pd.factorize(batch["lang"])
            owner, gram, n = gram_counts(batch["text"].tolist(), codes.tolist())
            yield pd.DataFrame({"lang": np.asarray(names, dtype=object)[owner], "gram": gram, "n": n})

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = rows.mapInPandas(partial, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = counts.withColumn("rank", rank).filter(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(texts: list[str | None], profiles: dict[str, list[int]], length: int = PROFILE_LENGTH) -> tuple[list[str], np.ndarray]:
    """Nearest language and score of each text; see ``language_of``."""
    names = sorted(profiles)
    best = np.full(len(texts), -1)
    score = np.zeros(len(texts))
    if names:
        known = np.unique(np.concatenate([np.array(profiles[x], dtype=np.int64) for x in names]))
        places = np.full((len(names), len(known) + 1), -1)
        for i, name in enumerate(names):
            places[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))
        for start, stop in _groups(texts):
            own = [t or "" for t in texts[start:stop]]
            owner, gram, count = gram_counts(own, list(range(len(own))))
            if not len(owner):
                continue
            high = (1 << _COUNT_BITS) - 1
            order = np.sort((owner << (_COUNT_BITS + _GRAM_BITS)) | ((high - np.minimum(count, high)) << _GRAM_BITS) | gram)
            owner, gram = order >> (_COUNT_BITS + _GRAM_BITS), order & ((1 << _GRAM_BITS) - 1)
            first = np.searchsorted(owner, np.arange(len(own)))
            rank = np.arange(len(owner)) - first[owner]
            top = rank < length
            owner, gram, rank = owner[top], gram[top], rank[top]
            at = np.searchsorted(known, gram)
            at[known[np.minimum(at, len(known) - 1)] != gram] = len(known)
            n = np.bincount(owner, minlength=len(own))
            away = np.stack([
                np.bincount(owner, np.where((p := place[at]) < 0, length, np.abs(p - rank)), minlength=len(own))
                for place in places
            ])
            some = n > 0
            best[start:stop] = np.where(some, away.argmin(axis=0), -1)
            score[start:stop] = np.where(some, 1 - away.min(axis=0) / np.maximum(n * length, 1), 0)
    return [names[i] if i >= 0 else UNDETERMINED for i in best], score


def _groups(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``PIECE_CHARS`` characters together and at most 256 rows, whose numbers fit beside an n-gram in 32 bits."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "") + 3
        if held >= PIECE_CHARS or i - start == 255:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def language_of(text: Column, profiles: dict[str, list[int]]) -> Column:
    """Struct of ``lang_pred``, the nearest profile's language, and ``score``, from 0 (nothing in common) to 1.

    A null text, or one without a letter, gives ``und`` and 0, as does every
    text when there are no profiles. Equally near languages give the first in
    alphabetical order.
    """
    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang, score = identify(batch.tolist(), profiles)
            yield pd.DataFrame({"lang_pred": lang, "score": score})

    return predict(text)


def keep_identified(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Drop the rows whose text is undetermined or resembles no known language; all columns stay as they are.

    A close relative of a known language, such as Portuguese beside Spanish, can
    pass, and so can a text of a few words in any language with the same letters.
    """
    found = language_of(F.col(text), profiles)
    return docs.filter((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))

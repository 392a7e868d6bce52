"""Subword pieces: encoding, decoding and likelihood over a SentencePiece vocabulary.

Texts are cut at blanks, where no piece can reach across, and each distinct
word is solved once. Words of equal length advance together: at each end
position the hashes of all substrings that end there are looked up among the
sorted piece hashes, and one vectorized maximum (or log-sum) closes the step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"
# Unknown characters cost this much more than the least likely piece.
UNKNOWN_PENALTY = 10.0
# Distinct words whose ids a worker remembers before it starts anew, and words solved at once.
REMEMBERED_WORDS = 100_000
WORDS_AT_ONCE = 20_000
# Characters of texts encoded at once.
CHARS_AT_ONCE = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD = regex.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in id order with their natural-log probabilities; ``byte_ids`` spell unknown characters."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    normal: tuple[bool, ...]
    byte_ids: tuple[int, ...]
    unknown_id: int


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file.

    Unigram models hold log probabilities. Merge-order (BPE) models hold only
    ranks, which Zipf's law turns into log probabilities; segmentations are
    then the likeliest ones, not those of the merge order.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = model.SentencePiece
    normal = np.array([p.type in (kinds.NORMAL, kinds.USER_DEFINED) for p in model.pieces])
    scores = np.array([p.score for p in model.pieces])
    if model.trainer_spec.model_type == model.trainer_spec.BPE:
        rank = np.zeros(len(scores))
        rank[np.flatnonzero(normal)[np.argsort(-scores[normal], kind="stable")]] = np.arange(normal.sum())
        share = np.where(normal, 1 / (rank + 2.7), 0)
        scores = np.log(np.where(normal, share / share.sum(), 1)).astype(np.float32).astype(float)
    spelt = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    return Vocabulary(
        tuple(p.piece for p in model.pieces),
        tuple(scores.tolist()),
        tuple(normal.tolist()),
        tuple(spelt[f"<0x{b:02X}>"] for b in range(256)) if len(spelt) == 256 else (),
        next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN),
    )


class Lattice:
    """All segmentations of words into pieces."""

    def __init__(self, vocabulary: Vocabulary):
        ids = np.flatnonzero(vocabulary.normal)
        pieces = [vocabulary.pieces[i] for i in ids]
        keys = np.array([self._key(p) for p in pieces], dtype=np.uint64)
        order = np.argsort(keys)
        if (np.diff(keys[order].astype(object)) == 0).any():
            raise ValueError("two pieces share a hash")
        self.keys, self.ids = keys[order], ids[order]
        self.scores = np.array(vocabulary.scores)[self.ids]
        self.unknown = min(self.scores.min(initial=0.0), 0.0) - UNKNOWN_PENALTY
        self.longest = max(map(len, pieces), default=1)
        # One bit of each hash's first 20 tells most other substrings apart before the search.
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[(self.keys >> np.uint64(44)).astype(np.int64)] = True
        self.powers = np.array([pow(int(_BASE), i, 1 << 64) for i in range(self.longest + 1)], dtype=np.uint64)

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * int(_BASE) + ord(c) + 1) % (1 << 64)
        return key

    def _edges(self, words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each end position: its number, and score and place of the piece of every length, longest first.

        The place is -1 for the unknown character; the score is minus infinity where there is no piece.
        """
        length = len(words[0])
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        points = points.reshape(len(words), length).T.astype(np.uint64) + np.uint64(1)
        hashes = np.zeros((length + 1, len(words)), dtype=np.uint64)
        for i in range(length):
            hashes[i + 1] = hashes[i] * _BASE + points[i]
        for end in range(1, length + 1):
            most = min(end, self.longest)
            keys = hashes[end] - hashes[end - most:end] * self.powers[most:0:-1, None]
            at = np.full(keys.shape, -1)
            maybe = np.nonzero(self.seen[(keys >> np.uint64(44)).astype(np.int64)])
            found = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
            at[maybe] = np.where(self.keys[found] == keys[maybe], found, -1)
            scores = np.where(at >= 0, self.scores[at], -np.inf)
            scores[-1] = np.where(at[-1] >= 0, scores[-1], self.unknown)
            yield end, scores, at

    def best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Likeliest segmentation of equally long words: the places in ``ids`` of all their pieces, and where each word's end.

        The place -1 is an unknown character.
        Of equally likely ones, the last piece is the longest possible, then the one before it, and so on.
        """
        total = np.zeros((len(words[0]) + 1, len(words)))
        start = np.zeros(total.shape, dtype=np.int64)
        place = np.zeros(total.shape, dtype=np.int64)
        every = np.arange(len(words))
        for end, scores, at in self._edges(words):
            sums = total[end - len(scores):end] + scores
            choice = sums.argmax(axis=0)
            total[end] = sums[choice, every]
            start[end] = end - len(scores) + choice
            place[end] = at[choice, every]
        # All words step back together; those already at their start yield a filler.
        place[0] = filler = -2
        steps, end = [], np.full(len(words), len(words[0]))
        while end.any():
            steps.append(place[end, every])
            end = start[end, every]
        back = np.stack(steps[::-1], axis=1)
        return back[back != filler], np.cumsum((back != filler).sum(axis=1))

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """Natural-log probability of equally long words, summed over all their segmentations."""
        total = np.zeros((len(words[0]) + 1, len(words)))
        for end, scores, _ in self._edges(words):
            total[end] = np.logaddexp.reduce(total[end - len(scores):end] + scores, axis=0)
        return total[-1]


def by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Positions of the non-empty words, in blocks of one length and a bounded number of characters."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(own):
            step = max(1, WORDS_AT_ONCE * 8 // int(lengths[own[0]]))
            for i in range(0, len(own), step):
                yield own[i:i + step]


class PieceEncoder:
    """Encodes texts and remembers the ids of each word."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.lattice = Lattice(vocabulary)
        self.known: dict[str, bytes] = {}

    def _spell(self, character: str) -> list[int]:
        v = self.vocabulary
        return [v.byte_ids[b] for b in character.encode("utf-8", "surrogatepass")] if v.byte_ids else [v.unknown_id]

    def learn(self, words: list[str]) -> None:
        for block in by_length(words):
            own = [words[i] for i in block]
            places, ends = self.lattice.best(own)
            ids = np.where(places < 0, -1, self.lattice.ids[places]).astype("<i4")
            raw, bounds = ids.tobytes(), [0, *(4 * ends).tolist()]
            self.known.update(zip(own, [raw[a:b] for a, b in zip(bounds, bounds[1:])]))
            for i in np.unique(np.searchsorted(ends, np.flatnonzero(places < 0), side="right")).tolist():
                out, at = [], 0
                for p in ids[bounds[i] // 4:bounds[i + 1] // 4].tolist():
                    out += self._spell(own[i][at]) if p < 0 else [p]
                    at += 1 if p < 0 else len(self.vocabulary.pieces[p])
                self.known[own[i]] = np.array(out, dtype="<i4").tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        words = [_WORD.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        new = {w for own in words for w in own if w not in self.known}
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {}
            new = {w for own in words for w in own}
        self.learn(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), dtype="<i4") for own in words]


@lru_cache(maxsize=1)
def piece_encoder(vocabulary: Vocabulary) -> PieceEncoder:
    """The encoder of a worker process, kept from task to task with the words it knows."""
    return PieceEncoder(vocabulary)


class PieceDecoder:
    """Gives back the texts of piece ids."""

    def __init__(self, vocabulary: Vocabulary):
        spelt = {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        self.written = [spelt.get(i) or p.replace(BLANK, " ").encode("utf-8") for i, p in enumerate(vocabulary.pieces)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Texts in order, in lists of about ``CHARS_AT_ONCE`` characters."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "") + 1
        if held >= CHARS_AT_ONCE:
            yield texts[start:i + 1]
            start, held = i + 1, 0
    yield texts[start:]


def id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    """Arrays of ids as one Arrow column, without a Python object per id."""
    ends = np.cumsum([0, *map(len, ids)])
    values = np.concatenate(ids) if ids else np.zeros(0, dtype="<i4")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Array of piece ids of a text; null and empty texts give an empty array."""
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(vocabulary)
        for batch in batches:
            yield id_lists([x for some in slices(batch.to_pylist()) for x in encoder.encode(some)])

    return ids(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of an array of piece ids; null gives null. Ids outside the vocabulary are an error.

    Gives back every text that holds no U+2581, which stands for a blank.
    """
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = PieceDecoder(vocabulary)
        for batch in batches:
            yield pd.Series([None if own is None else decoder.decode(own) for own in batch], dtype=object)

    return texts(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Struct of ``ids``, as ``encode`` gives them, and ``restored``: whether ``decode`` gives the text back (a null one as empty).

    One Python step does both, so that no second set of workers holds the same texts.
    """
    @F.arrow_udf("ids array<int>, restored boolean")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = piece_encoder(vocabulary), PieceDecoder(vocabulary)
        for batch in batches:
            ids, same = [], []
            for some in slices(batch.to_pylist()):
                found = encoder.encode(some)
                same += [decoder.decode(own) == (t or "") for own, t in zip(found, some)]
                ids += found
            yield pa.StructArray.from_arrays([id_lists(ids), pa.array(same, pa.bool_())], names=["ids", "restored"])

    return both.asNondeterministic()(text)  # keeps plans from encoding a text again for each use of the result

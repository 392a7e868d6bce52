"""Probability of texts under a subword lattice fitted to a corpus.

A word's probability sums over all ways to cut it into vocabulary pieces, whether
it was met in training or not. The vocabulary's own scores choose the first
segmentation of the corpus's words. How often each piece occurs there, with every
word counted as often as it was met, gives the probabilities used.

Texts are dealt to blocks of bounded size. Only a block's distinct words meet
the corpus-wide word table, so a word in every text is sent once per block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.llm.pieces import BLANK, Lattice, Vocabulary, by_length
from revue.session import run_folder

BLOCK_ROWS = 5_000
BLOCK_BYTES = 32_000_000
# Distinct words counted by a task before it hands them on.
COUNTED_WORDS = 500_000
END = b" "  # no word can be a blank


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """How often each word, and the end of a text, occurs in all texts (``word`` binary, ``n``)."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts.update(words_of(value))
                counts[END] += 1
                if len(counts) > COUNTED_WORDS:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    return docs.select(F.col(text)).mapInArrow(partial, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def _marked(words: list[bytes]) -> list[str]:
    return [BLANK + w.decode("utf-8", "replace") for w in words]


def fit_pieces(words: DataFrame, vocabulary: Vocabulary) -> Vocabulary:
    """Probabilities of the pieces over all words of a corpus (``word``, ``n``), each cut in its likeliest way.

    Every piece counts once more than it was seen. One row per piece comes to the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary)
        total = np.zeros(len(lattice.ids), dtype=np.int64)
        for batch in batches:
            marked, met = _marked(batch.column(0).to_pylist()), batch.column(1).to_numpy()
            for block in by_length(marked):
                places, ends = lattice.best([marked[i] for i in block])
                times = np.repeat(met[block], np.diff(ends, prepend=0))
                total += np.bincount(places[places >= 0], times[places >= 0], len(total)).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lattice.ids[seen]), pa.array(total[seen])], ["id", "n"])

    rows = words.filter(F.col("word") != F.lit(END)).select("word", "n").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.array(vocabulary.normal, dtype=float)
    for row in rows.collect():
        counts[row["id"]] += row["n"]
    scores = np.log(np.where(counts > 0, counts, 1) / max(counts.sum(), 1))
    return replace(vocabulary, scores=tuple(scores.tolist()))


@dataclass(frozen=True)
class WordModel:
    """What scoring needs besides the word table: corpus totals and the piece probabilities."""

    vocabulary: Vocabulary
    tokens: int  # all tokens of the training texts, their ends included
    distinct: int
    ends: int  # training texts

    def subword_log10(self, lattice: Lattice, words: list[bytes]) -> np.ndarray:
        marked, out = _marked(words), np.zeros(len(words))
        for block in by_length(marked):
            out[block] = lattice.log_likelihood([marked[i] for i in block]) / math.log(10)
        return out

    def score_block(self, texts: list[str | None], words: list[bytes], counts: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        """Tokens, known tokens, base score and score of each text, given the known words among them."""
        lattice, place = Lattice(self.vocabulary), dict(zip(words, range(len(words))))
        plain = math.log10(self.tokens + self.distinct + 1)
        end = math.log10(max(self.ends, 1) / max(self.tokens, 2))
        for start in range(0, len(texts), 200):
            own = [words_of(t) for t in texts[start:start + 200]]
            new = list({w for text in own for w in text if w not in place})
            place.update(zip(new, range(len(place), len(place) + len(new))))
            counts = np.concatenate([counts, np.zeros(len(new), dtype=np.int64)])
            scores = np.concatenate([scores, self.subword_log10(lattice, new)])
            for text in own:
                at = np.fromiter(map(place.__getitem__, text), dtype=np.int64, count=len(text))
                met = counts[at]
                yield (
                    len(text) + 1,
                    int((met > 0).sum()) + (self.ends > 0),
                    float(np.log10(met + 1).sum()) + math.log10(self.ends + 1) - (len(text) + 1) * plain,
                    float(scores[at].sum()) + end,
                )


def _distinct_words(docs: pa.Table) -> pa.Table:
    words: set[bytes] = set()
    for text in docs["text"].to_pylist():
        words.update(words_of(text))
    return pa.table({"block": pa.repeat(docs["block"][0], len(words)), "word": pa.array(list(words), pa.binary())})


def fit(docs: DataFrame, text: str, vocabulary: Vocabulary) -> tuple[WordModel, DataFrame]:
    """Count the words of all texts and fit the pieces to them; returns the model and its stored word table."""
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "word-counts")
    word_counts(docs, text).write.parquet(path)
    table = spark.read.parquet(path)
    total = table.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
        F.count("*").alias("distinct"),
        F.coalesce(F.max(F.when(F.col("word") == F.lit(END), F.col("n"))), F.lit(0)).alias("ends"),
    ).first()
    return WordModel(fit_pieces(table, vocabulary), **total.asDict()), table


def score_texts(docs: DataFrame, model: WordModel, table: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, its tokens and their log10 probabilities.

    Tokens are the words and one end per text; a null text has only its end.
    ``n_known`` counts those met in training, ``train_tokens`` all tokens of
    the training texts. ``base_score`` is a plain word model with one added to
    every count, ``score`` the lattice model; both are finite without any
    training text. ``key`` deals the rows to blocks, so it should differ
    between most rows; repeated rows are scored each.
    """
    size = docs.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes")).first()
    blocks = max(1, math.ceil(size["rows"] / BLOCK_ROWS), math.ceil(size["bytes"] / BLOCK_BYTES))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model.vocabulary)
        for batch in batches:
            scores = model.subword_log10(lattice, batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], ["word", "n", "score"])

    def score(own: pa.Table, words: pa.Table) -> pa.Table:
        rows = model.score_block(own["text"].to_pylist(), words["word"].to_pylist(), words["n"].to_numpy(), words["score"].to_numpy())
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table([own["key"], *columns], names=["key", "n_tokens", "n_known", "base_score", "score"])

    dealt = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).alias("block"))
    distinct = dealt.groupBy("block").applyInArrow(_distinct_words, "block long, word binary")
    words = table.filter(F.col("word") != F.lit(END)).mapInArrow(known, "word binary, n long, score double")
    met = distinct.join(words, "word").select("block", "word", "n", "score")
    kind = dealt.schema["key"].dataType.simpleString()
    scored = dealt.groupBy("block").cogroup(met.groupBy("block")).applyInArrow(
        score, f"key {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")

"""Token ids of whole texts from a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

END_ID = 0
# Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 300_000


class RareCharacter(ValueError):
    """A word holds a character that Python's Unicode tables do not know."""


class WordIds(dict):
    """Ids of words, little-endian unsigned 32-bit, found with the vocabulary's merges on first use."""

    def __init__(self, model):
        self.merge = model.tokenize
        # Byte-level vocabularies write each byte as a character: printable ones as themselves, the rest from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.characters = {b: b if b in plain else next(others) for b in range(256)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            raise RareCharacter
        written = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.characters)
        self[word] = ids = np.array([t.id for t in self.merge(written)], dtype="<u4").tobytes()
        return ids


class WordEncoder:
    """Encodes texts with a lower-casing byte-level vocabulary that drops white space.

    Gives the ids that the vocabulary file defines. Words repeat, so each is
    merged once and then looked up.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        parts = json.loads(tokenizer_json)
        self.words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.ids = WordIds(self.tokenizer.model)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        if not any(mark in text for mark in self.special):
            # The vocabulary lower-cases letter by letter, so a final capital sigma gets no form of its own.
            plain = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
            try:
                return b"".join(map(self.ids.__getitem__, self.words.findall(plain)))
            except RareCharacter:
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a worker process, kept from task to task with the words it knows."""
    return WordEncoder(tokenizer_json)


def id_pieces(text: Column, tokenizer_json: str, length: int) -> Column:
    """Array of a document's ids, an end id last, cut after every ``length`` ids; each piece is binary.

    A null text counts as empty and gives one piece that holds only the end id.
    """
    @F.pandas_udf("array<binary>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(tokenizer_json)
        end, step = np.array([END_ID], dtype="<u4").tobytes(), 4 * length
        for batch in batches:
            ids = [encoder.encode(t or "") + end for t in batch]
            yield pd.Series([[x[i:i + step] for i in range(0, len(x), step)] for x in ids], dtype=object)

    return encode(text)

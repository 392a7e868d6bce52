"""Spelling of long words, and lookups in large tables."""

import random

from pyspark.sql import functions as F

from revue.functions.lookup import Lookup
from revue.functions.text import strip_digits, strip_punctuation, strip_punctuation_and_digits, tokenize
from revue.operators.resources import lookup_table


def within_two(a, b):
    """Damerau-Levenshtein distance of two words if it is at most 2."""
    def edits(w, letters):
        out = {w[:i] + w[i + 1:] for i in range(len(w))} | {w[:i] + c + w[i:] for i in range(len(w) + 1) for c in letters}
        out |= {w[:i] + c + w[i + 1:] for i in range(len(w)) for c in letters}
        return out | {w[:i] + w[i + 1] + w[i] + w[i + 2:] for i in range(len(w) - 1)}

    near_a, near_b = edits(a, set(b)), edits(b, set(a))
    return 0 if a == b else 1 if b in near_a else 2 if near_a & near_b else None


def misspelt(rng, word, times):
    letters = list(word)
    for _ in range(times):
        i = rng.randrange(len(letters) - 1)
        kind = rng.randrange(4)
        if kind == 0:
            del letters[i]
        elif kind == 1:
            letters.insert(i, rng.choice("abcde"))
        elif kind == 2:
            letters[i] = rng.choice("abcde")
        else:
            letters[i], letters[i + 1] = letters[i + 1], letters[i]
    return "".join(letters)


def test_lookup_finds_every_key_of_a_large_table(spark):
    table = spark.range(20_000).select(F.concat(F.lit("w"), "id").alias("k"), F.col("id").alias("v"))
    keys = spark.createDataFrame([("w0",), ("w19999",), ("w20000",), (None,), ("",)], "k string")
    got = keys.withColumn("held", lookup_table(table, "k", "v")).select(Lookup(F.col("held"))[F.col("k")]).collect()
    assert [r[0] for r in got] == [0, 19_999, None, None, None]
    empty = keys.withColumn("held", lookup_table(table.limit(0), "k", "v")).select(Lookup(F.col("held"))[F.col("k")]).collect()
    assert {r[0] for r in empty} == {None}


def test_cannot_is_two_tokens(spark):
    row = spark.range(1).select(tokenize(F.lit("i cannot cannots")).alias("t")).first()
    assert row["t"] == ["i", "can", "not", "cannots"]


def test_stripping_in_one_pass_equals_both_steps_for_every_character(spark):
    codes = [c for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000]
    texts = spark.createDataFrame([("".join(f"a{chr(c)}" for c in codes[i:i + 4096]),) for i in range(0, len(codes), 4096)], "t string")
    apart = strip_digits(strip_punctuation(F.col("t")))
    assert texts.where(strip_punctuation_and_digits(F.col("t")) != apart).isEmpty()


def test_tokens_end_at_every_white_space(spark):
    spaces = [chr(c) for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000 and chr(c).isspace()]
    row = spark.createDataFrame([("".join(f"a{s}" for s in spaces) + "a\u200bb",)], "t string").select(tokenize(F.col("t")).alias("t")).first()
    assert row["t"] == ["a"] * len(spaces) + ["a\u200bb"]

"""Licence notices in texts, found by their rarest words and these words' relative positions.

An index lists, for each notice, its rarest words with their places in it. The
same words are looked up in each text. Where several of them lie exactly as far apart as
in the notice, the text may hold it, and it does if the phrases that
the notice cannot do without stand there too. All work is done by built-in functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.functions.binding import let
from revue.session import run_folder

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words of a notice that the index lists, and the share of their weight that must be in place.
INDEXED_WORDS = 8
LEAST_SHARE = 0.6


@dataclass(frozen=True)
class Notice:
    """A licence notice and the phrases that must all stand in a text that carries it; all in lower-case words."""

    label: str
    text: str
    phrases: tuple[str, ...]


# Phrases that name a licence wherever they stand.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Opening or best-known sentences of common licences, and the short lines that refer to them.
NOTICES = (
    Notice("mit", "released under the mit license", ("the mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
           ("permission is hereby granted", "free of charge")),
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "version 2")),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("gnu general public license", "version 3")),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", ("gnu general public license", "version 2")),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
           ("free software", "gnu general public license")),
    Notice("lgpl", "under the terms of the gnu lesser general public license", ("gnu lesser general public license",)),
    Notice("agpl", "under the terms of the gnu affero general public license", ("gnu affero general public license",)),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("source and binary forms",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           ("with or without fee", "hereby granted")),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered software", "public domain")),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ("creative commons attribution",)),
)


def words_of(text: Column) -> Column:
    """Words of a text in order, with A to Z in lower case; a null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), F.lit(WORD), 0)


def known_words(words: Column, vocabulary: set[str]) -> Column:
    """The words that ``vocabulary`` holds, as structs of ``word`` and ``at``, their place in the text."""
    marked = F.transform(words, lambda w, i: F.when(w.isin(sorted(vocabulary)), F.struct(w.alias("word"), i.alias("at"))))
    return F.filter(marked, lambda m: m.isNotNull())


def phrase_places(words: Column, known: Column, phrases: Sequence[str]) -> Column:
    """Every place where a phrase's words stand one after another: structs of ``phrase`` and ``start``.

    ``known`` must list all words of the phrases. Each phrase is tried only where its longest word stands.
    """
    tests = []
    for phrase in phrases:
        parts = phrase.split()
        key = max(range(len(parts)), key=lambda k: len(parts[k]))
        tests.append((phrase, parts, key))

    def found(k: Column) -> Column:
        places = []
        for phrase, parts, key in tests:
            start = k["at"] - key
            same = k["word"] == parts[key]
            for i, part in enumerate(parts):
                if i != key:
                    same = same & F.coalesce(F.get(words, start + i) == part, F.lit(False))
            places.append(F.when(same, F.struct(F.lit(phrase).alias("phrase"), start.alias("start"))))
        return F.array(*places)

    keys = sorted({parts[key] for _, parts, key in tests})
    return F.filter(F.flatten(F.transform(F.filter(known, lambda k: k["word"].isin(keys)), found)), lambda p: p.isNotNull())


def rare_word_index(scanned: DataFrame, notices: Sequence[Notice], indexed_words: int = INDEXED_WORDS) -> DataFrame:
    """The rarest words of each notice: ``word``, ``notice`` (its number), ``place`` in it, ``weight`` and ``total`` weight.

    A word's weight is its inverse document frequency over all texts.
    """
    spark = scanned.sparkSession
    places = [(w, n, i) for n, notice in enumerate(notices) for i, w in enumerate(notice.text.split())]
    seen = scanned.select(F.explode(F.array_distinct(F.transform("known", lambda k: k["word"]))).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    all_texts = scanned.agg(F.count("*")).scalar()
    weight = F.log((1 + all_texts) / (1 + F.coalesce("texts", F.lit(0)))) + 1e-9
    weighed = spark.createDataFrame(places, "word string, notice int, place int").join(seen, "word", "left").withColumn("weight", weight)
    rank = F.row_number().over(Window.partitionBy("notice").orderBy(F.desc("weight"), "place"))
    kept = weighed.withColumn("rank", rank).where(F.col("rank") <= indexed_words)
    return kept.select("word", "notice", "place", "weight", F.sum("weight").over(Window.partitionBy("notice")).alias("total"))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Licences of every row: the key, ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` are all places of the base phrases (``phrase``, ``start``), in order.
    ``notices`` are the notices found (``label``, ``start`` and ``share``: how much of
    the weight of its rarest words is in place); a notice may start before the text does, if its
    first words are cut off. Places count words from 0. Rows that repeat a key
    or have none are searched each. A null text is empty.
    """
    spark = docs.sparkSession
    phrases = [*BASE_PHRASES, *sorted({p for n in notices for p in n.phrases} - set(BASE_PHRASES))]
    vocabulary = {w for t in (*phrases, *(n.text for n in notices)) for w in t.split()}

    def read(words: Column) -> Column:
        return let(known_words(words, vocabulary), lambda known: F.struct(
            F.size(words).alias("n_words"), known.alias("known"), phrase_places(words, known, phrases).alias("places")))

    # Stored, so that texts are read once; only their licence words go on.
    path = run_folder(spark, "license-words")
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), let(words_of(F.col(text)), read).alias("found"))
    found.select("row", "key", "found.*").write.parquet(path)
    scanned = spark.read.parquet(path)

    # A few words per notice, so this side is small whatever the corpus.
    index = F.broadcast(rare_word_index(scanned, notices))
    looked_up = scanned.select("row", F.explode("known").alias("k")).select("row", "k.word", "k.at").join(index, "word")
    aligned = looked_up.groupBy("row", "notice", (F.col("at") - F.col("place")).alias("start"), "total").agg(F.sum("weight").alias("weight"))
    likely = aligned.select("row", "notice", "start", (F.col("weight") / F.col("total")).alias("share")).where(F.col("share") >= LEAST_SHARE)
    candidates = likely.groupBy("row").agg(F.collect_list(F.struct("notice", "start", "share")).alias("candidates"))

    needed = F.array(*[F.array(*map(F.lit, n.phrases)) for n in notices])
    lengths, labels = F.array(*[F.lit(len(n.text.split())) for n in notices]), F.array(*[F.lit(n.label) for n in notices])

    def holds(c: Column) -> Column:
        def inside(p: Column) -> Column:
            return (p["start"] >= c["start"]) & (p["start"] < c["start"] + lengths[c["notice"]])

        return F.forall(needed[c["notice"]], lambda phrase: F.exists("places", lambda p: (p["phrase"] == phrase) & inside(p)))

    own = F.array_sort(F.transform(F.filter("candidates", holds), lambda c: F.struct(
        c["start"].alias("start"), labels[c["notice"]].alias("label"), F.least(c["share"], F.lit(1.0)).alias("share"))))
    base = F.array_sort(F.transform(F.filter("places", lambda p: p["phrase"].isin(list(BASE_PHRASES))), lambda p: F.struct(
        p["start"].alias("start"), p["phrase"].alias("phrase"))))
    none = F.array().cast("array<struct<start:int,label:string,share:double>>")
    return scanned.join(candidates, "row", "left").select(
        F.col("key").alias(key), "n_words", base.alias("phrases"), F.coalesce(own, none).alias("notices"))

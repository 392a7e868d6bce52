"""Whitening, conversation tries and licence scans, against plain computations."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revue.llm import license_scan, prefix_trie, queries, whitening


def write(table, folder, name):
    table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_whitened_embeddings_equal_numpy(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(150, 6)) @ rng.normal(size=(6, 6))).tolist()
    # One entry far out needs many more bits than the others.
    vectors += [vectors[0], vectors[0], [1e5, 0.0, 0.0, 0.0, 0.0, 0.0]]
    odd = [None, [None] + [0.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0], []]
    rows = [(i, v, "own") for i, v in enumerate(vectors + odd)]
    folder = write(spark.createDataFrame(rows, "vec_id long, embedding array<double>, steps string"), tmp_path, "embeddings")
    found = queries.whitened_embeddings(spark, folder, components=4).orderBy("vec_id", "component").collect()

    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (x - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert [(r["vec_id"], r["component"]) for r in found] == [(i, k) for i in range(len(vectors)) for k in range(1, 5)]
    got = np.array([r["whitened"] for r in found]).reshape(-1, 4)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-6)
    assert {r["n"] for r in found} == {n}
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, total)) for own in x]
    assert [r["deviation"] for r in found[::4]] == exact
    assert np.allclose([r["explained"] for r in found[:4]], values[::-1][:4] / values.sum())
    assert max(r["identity_error"] for r in found) < 1e-6


def test_whitening_without_variance_or_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    found = queries.whitened_embeddings(spark, write(rows, tmp_path / "same", "embeddings")).collect()
    assert len(found) == 4 and {(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in found} == {(1, 0, None, None)}
    assert queries.whitened_embeddings(spark, write(rows.limit(0), tmp_path / "none", "embeddings")).count() == 0


def test_bit_slices_give_exact_products():
    values = np.random.default_rng(2).integers(0, 2 ** 20, size=(130, 5))
    counts = whitening.shifted_products(values, 20)
    products = (counts.astype(object) * np.array([1 << s for s in range(39)], dtype=object)[None, :, None]).sum(axis=1)
    assert (np.triu(products) == np.triu(values.T @ values)).all()


def plain_trie(conversations):
    """Nodes of a trie of (id, turns), from all beginnings of all conversations."""
    members = defaultdict(list)
    for key, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((key, depth == len(turns)))
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1]) if path else 0
            leaves[path[:depth]] += not children[path]
    first = {path: min(own)[0] for path, own in members.items()}
    return Counter(
        (first[p], len(p), first[p[:-1]] if p else None, len(own), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(str(k) for k, ends in sorted(own) if ends).encode()).hexdigest(), *(p[-1] if p else (None, None)))
        for p, own in members.items()
    )


@pytest.mark.parametrize("container_size", [1, 4, 1000])
def test_trie_equals_plain_beginnings(spark, monkeypatch, container_size):
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 10)
    monkeypatch.setattr(prefix_trie, "NODES_PER_BATCH", 7)
    rng = np.random.default_rng(4)
    # Made-up turns: few different ones, so that conversations share beginnings.
    turns = [("user", "hi"), ("user", ""), ("", "user"), ("assistant", "hello there"), ("system", "é")]
    rows = [(i, [turns[t] for t in rng.integers(0, 5, size=rng.integers(0, 6))]) for i in range(60)]
    rows += [(i, [turns[0], turns[3]]) for i in range(95, 130)] + [(-3, [turns[0]])]
    given = spark.createDataFrame([*rows, (None, [turns[0]])], "conv_id long, turns array<struct<role:string,text:string>>")
    odd = spark.createDataFrame([(200, None), (201, [("user", None), (None, "user")])], given.schema)
    found = prefix_trie.prefix_trie(given.union(odd), container_size=container_size).collect()
    assert Counter(map(tuple, found)) == plain_trie([*rows, (200, []), (201, [turns[1], turns[2]])])


def test_trie_of_nothing_has_no_node(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")).count() == 0


def test_license_phrases_equal_a_plain_search(spark, tmp_path):
    # Made-up texts with real licence lines.
    texts = [
        None, "", "...", "All rights reserved. all  RIGHTS\nreserved", "licensed under cc by-nc 4.0. ccby cc, by", "general public licence",
        "été general-public_license " * 300 + "cc by", "Released under the MIT license.", "the MIT licence", "all all rights reserved reserved",
        "x " * 50 + "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "the program of the general terms, free of charge, is modified", "K all rights reserved \U0001f600 cc by",
    ]
    rows = [(i, t, 1.0) for i, t in enumerate(texts)] + [(3, texts[3], 1.0), (None, texts[4], 1.0)]
    folder = write(spark.createDataFrame(rows, "doc_id long, text string, word double"), tmp_path, "documents")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def plain(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        places = [(i, label) for phrase, label in license_scan.BASE_PHRASES.items() for i in range(len(words)) if " ".join(words[i:i + len(phrase.split())]) == phrase]
        starts = [i for i, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({k for _, k in places}))

    found = queries.license_notices(spark, folder).collect()
    got = Counter((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in found)
    assert got == Counter((i, *plain(t)) for i, t, _ in rows)
    labels = {r["doc_id"]: r["labels"] for r in found}
    assert (labels[7], labels[8], labels[10], labels[11]) == ("mit", "", "gpl", "")
    assert labels[4] == "cc-by,cc-by-nc" and all(set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) for r in found)
    assert all((r["score"] > 0) == (r["labels"] != "") and 0 <= r["score"] <= 1 for r in found)


def test_licenses_of_no_documents(spark):
    assert license_scan.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_round_trip_equals_encoding_and_decoding(spark):
    from revue.llm import pieces

    vocabulary = queries.piece_vocabulary()
    texts = spark.createDataFrame([("A text, twice. " * 3,), (None,), ("",), ("one▁two",), ("日本語 \U0001f600",)], "text string")
    both = texts.select("text", pieces.round_trip(F.col("text"), vocabulary).alias("r"), pieces.encode(F.col("text"), vocabulary).alias("ids")).collect()
    assert all(r["r"]["ids"] == r["ids"] for r in both)
    assert [r["r"]["restored"] for r in both] == [True, True, True, False, True]


def test_rare_characters_get_the_ids_of_the_library(spark):
    from tokenizers import Tokenizer

    from revue.llm import tokens

    text = queries.tokenizer_text("word_bpe_49k.json")
    encoder, library = tokens.WordEncoder(text), Tokenizer.from_str(text)
    for sample in ("plain words", "new Ᲊletter", "\U0001fae9 face", "͸unassigned", "x\U00010d50y and more"):
        assert np.frombuffer(encoder.encode(sample), "<u4").tolist() == library.encode(sample, add_special_tokens=False).ids

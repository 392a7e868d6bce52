"""Operators that compare or pack documents, against brute force."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revue.llm import embedding_links, links, ngram_join, packing, queries, tokens


def classes(ids, pairs):
    """Smallest id in reach of each id, and its number of links."""
    near, count = {i: i for i in ids}, dict.fromkeys(ids, 0)
    for a, b in pairs:
        count[a] += 1
        count[b] += 1
    for _ in ids:
        for a, b in pairs:
            near[a] = near[b] = min(near[a], near[b])
    return {i: (near[i], count[i]) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 30)] + [(5, 5), (900, 901), (901, 900)]
    pairs += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    got = {r["id"]: r["component"] for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = classes({i for p in pairs for i in p}, pairs)
    assert all(got.get(i, i) == w for i, (w, _) in want.items())
    assert links.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(8, 16))
    vectors = [(centers[i % 8] + rng.normal(size=16) * (0.12 if i % 3 else 1.0)).tolist() for i in range(200)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, vectors[0], None), (304, vectors[0], 0), (305, [None] * 16, 0), (306, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("n_links", F.lit("own"))
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 200 or i == 304}
    label = {i: k for i, _, k in rows}
    pairs = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    want = classes([r[0] for r in rows], pairs)
    got = {r["vec_id"]: (r["component_id"], r["n_links"]) for r in embedding_links.link_vectors(table.union(table.limit(3))).collect()}
    assert pairs and got == want
    assert embedding_links.link_vectors(table.limit(0)).count() == 0


def similar(a, b):
    def grams(t):
        words = t.lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    a, b = grams(a or ""), grams(b or "")
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b)


def test_text_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BUCKET_ROWS", 4)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 10)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for group in (30, 6, 2, 2, 1, 1):
        base = [rng.choice(words) for _ in range(120)]
        for _ in range(group):
            own = list(base)
            for _ in range(rng.randint(0, 2)):
                own[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(own))
    texts += [texts[0], texts[0].upper(), None, "", " ", "two words", "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit("own"))
    want = classes(range(len(texts)), [(a, b) for a in range(len(texts)) for b in range(a) if similar(texts[a], texts[b])])
    found = ngram_join.link_texts(docs.union(docs.limit(2))).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == want and len(found) == len(texts)
    assert ngram_join.link_texts(docs.limit(0)).count() == 0


def test_a_document_is_found_by_each_of_its_texts(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(100)) for x in "abc")
    rows = [(3, a), (7, a), (7, b), (8, b), (9, b + " more"), (10, c), (10, c), (11, None)]
    found = ngram_join.link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {3: (3, 1), 7: (3, 2), 8: (3, 2), 9: (3, 2), 10: (10, 0), 11: (11, 0)}


@pytest.mark.parametrize("lengths", [[], [10], [6, 6, 6], [5, 5, 5, 5], [7, 3, 6, 4, 5, 5], [0, 10, 1]])
def test_bound_never_exceeds_the_bins_used(lengths):
    lengths = np.array(lengths, dtype=np.int64)
    bins, offsets = packing.best_fit_decreasing(lengths, 10)
    used = len(set(bins.tolist()))
    assert packing.bins_needed(lengths, 10) <= used
    for b in set(bins.tolist()):
        own = sorted((o, n) for o, n, k in zip(offsets.tolist(), lengths.tolist(), bins.tolist()) if k == b)
        assert sum(n for _, n in own) <= 10 and all(o + n == p for (o, n), (p, _) in zip(own, own[1:]))


def test_packing_places_every_run_once(spark):
    rng = random.Random(4)
    rows = [(i % 50, rng.randint(1, 100), "own") for i in range(3000)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, length long, offset string"), capacity=100, group_rows=500).collect()
    assert sorted((r["doc_id"], r["length"]) for r in packed) == sorted((d, n) for d, n, _ in rows)
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 100
    assert len(sequences) <= 1.02 * packing.bins_needed(np.array([n for _, n, _ in rows]), 100)


def test_packed_runs_hold_the_ids_of_every_text(spark):
    vocabulary = queries.tokenizer_text("word_bpe_49k.json")
    texts = ["some words to pack " * 5, "a few more", None, "a few more", ""]
    packed = queries.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary, 8).collect()
    encoder, end = tokens.WordEncoder(vocabulary), np.array([tokens.END_ID], dtype="<u4").tobytes()
    for i, text in enumerate(texts):
        own = sorted((r["start"], bytes(r["ids"])) for r in packed if r["doc_id"] == i)
        assert b"".join(ids for _, ids in own) == encoder.encode(text or "") + end
    sequences = {}
    for r in sorted(packed, key=lambda r: r["offset"]):
        sequence = sequences.setdefault(r["sequence_id"], [])
        assert len(sequence) == r["offset"] and len(r["ids"]) == 4 * r["length"]
        sequence.extend(np.frombuffer(r["ids"], dtype="<u4").tolist())
    assert max(map(len, sequences.values())) <= 8


def test_copies_go_whatever_their_ids(spark):
    import corpus_pipeline

    a, b, c, d = (" ".join(f"{x}{i}" for i in range(50)) for x in "abcd")
    rows = [(None, a), (5, a), (1, a), (1, a), (None, b), (None, b), (2, c), (2, d)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (None, b), (2, c), (2, d)], key=str)


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = queries.read(spark, folder, "documents")
    total = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes, name
        docs = kept
    assert total / 2 < docs.count() < total
    assert stage(spark, docs.limit(0), folder).count() == 0

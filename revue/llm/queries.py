"""Corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame over whole tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.llm import embedding_links, language_id, language_model, license_scan, ngram_join, packing, pieces, quality_rules, secret_scan, site_quality, tokens, url_filters, whitening
from revue.llm.url_filters import SiteRule
from revue.session import run_folder, table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three of four folds of those with a known language."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    profiles = language_id.fit_profiles(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token runs of at most 2048 ids, packed into sequences of that length.

    ``ids_crc32`` is the checksum of a run's ids.
    """
    packed = pack_documents(read(spark, data_dir, "documents"), tokenizer_text("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048) -> DataFrame:
    """Cut each document's ids into runs and pack these into sequences of ``capacity`` ids.

    ``ids`` holds a run's ids as little-endian unsigned 32-bit numbers. The runs
    of a ``sequence_id``, joined in the order of ``offset``, are a training sequence.
    """
    cut = docs.select("doc_id", F.posexplode(tokens.id_pieces(F.col("text"), tokenizer_json, capacity)).alias("piece", "ids"))
    runs = cut.select(
        F.monotonically_increasing_id().alias("run"),
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )
    # Stored, so that texts are encoded once and only the lengths go through the packing.
    path = run_folder(docs.sparkSession, "token-runs")
    runs.write.parquet(path)
    runs = docs.sparkSession.read.schema(runs.schema).parquet(path)
    places = packing.pack(runs.select("run", "length"), "length", capacity).select("run", "sequence_id", "offset")
    return runs.join(places.hint("shuffle_hash"), "run").drop("run")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Text of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def piece_vocabulary(folder: str | None = None) -> pieces.Vocabulary:
    return pieces.read_vocabulary(str(Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    found = read(spark, data_dir, "documents").select("doc_id", pieces.round_trip(F.col("text"), piece_vocabulary()).alias("found"))
    return found.select("doc_id", F.size("found.ids").alias("n_pieces"), "found.ids", "found.restored")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from six of seven folds, beside that of a plain word model."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    model, words = language_model.fit(docs.filter(~held_out), "text", piece_vocabulary())
    scored = language_model.score_texts(docs, model, words)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


SITE_RULES = (
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    judged = url_filters.judge(read(spark, data_dir, "pages"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "glob")


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, against references summed over all of them."""
    docs = read(spark, data_dir, "documents")
    references = quality_rules.fit_references(docs)
    return docs.select("doc_id", quality_rules.quality_of(F.col("text"), references).alias("q")).select("doc_id", "q.*")


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of documents whose source is the host, and whose language is the path on it."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    host, path = F.col("source"), F.concat_ws("/", "source", "lang")
    evidence = site_quality.fit_evidence(docs, labels, good)
    priors = site_quality.site_priors(docs, evidence, host, path)
    return site_quality.classify(docs, evidence, priors, host, path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, from its text and its site, and whether to keep it."""
    judged = classify_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.select("doc.doc_id", "evidence", "prior", "quality", (F.col("quality") >= 0.5).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near-duplicates of the same label, at a cosine of 0.98 or more."""
    return embedding_links.link_vectors(read(spark, data_dir, "embeddings"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates: five-word n-grams, similarity of 0.8 or more."""
    return ngram_join.link_texts(read(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, as counts per kind and as spans ``kind:start:end``."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["rule"] < len(secret_scan.BASE_RULES))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in secret_scan.BASE_RULES]
    return found.select("doc.doc_id", *counts, F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 16) -> DataFrame:
    """Every embedding along the strongest components of all of them, in units of their deviation.

    Embeddings that are null or hold null or non-finite entries are left out.
    ``deviation`` is null where it outgrows a long.
    """
    rows = whitening.with_steps(read(spark, data_dir, "embeddings"), "embedding", "steps")
    model, distinct = whitening.fit(rows, "steps", components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(v / model.trace) if model.trace else None).cast("double") for v in model.variances])
    error = whitening.identity_error(distinct, "steps", model)
    found = rows.select("vec_id", whitening.whiten(F.col("steps"), model).alias("w"))
    long = found.select("vec_id", F.expr("try_cast(w.deviation AS long)").alias("deviation"), F.posexplode("w.whitened").alias("at", "whitened"))
    return long.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document, as the places of three base phrases and as labels.

    ``score`` is the best share of a licence's rare words in place: 1 for a base phrase, 0 without any licence.
    """
    found = license_scan.find_licenses(read(spark, data_dir, "documents"))
    label = F.create_map(*[F.lit(part) for pair in license_scan.BASE_PHRASES.items() for part in pair])
    base = F.transform("phrases", lambda p: label[p["phrase"]])

    def written(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    score = F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), written(base).alias("base_labels"),
        written(F.concat(base, F.transform("notices", lambda n: n["label"]))).alias("labels"), score.alias("score"),
    )

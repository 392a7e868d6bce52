"""Preparation of a document corpus for training, as a chain of stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with the columns they came with; the last returns the packed token runs. ``run``
writes every stage's result to the shared checkpoint folder and reads it
back, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.llm import language_id, ngram_join, queries, secret_scan
from revue.session import run_folder, table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that resemble no language of the corpus."""
    return language_id.keep_identified(docs, language_id.fit_profiles(docs))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, given their text and their site."""
    judged = queries.classify_documents(docs, queries.read(spark, data_dir, "labels"))
    return judged.filter("quality >= 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each class of near-duplicates, that with the smallest id.

    Every row is a document of its own: copies go even if they share an id or
    have none, and different texts under one id stay. A row without an id is
    kept only if no row of its class has one.
    """
    path = run_folder(spark, "numbered-documents")
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    linked = ngram_join.link_texts(numbered, key="row").filter("n_links > 0").select("row", "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = linked.join(numbered.select("row", "doc_id"), "row").groupBy("class_id").agg(first).select("first.row")
    dropped = linked.join(kept, "row", "left_anti").select("row")
    return numbered.join(dropped, "row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay, and ``n_chars`` follows the text."""
    found = secret_scan.find_secrets(docs)
    text = secret_scan.redact(F.col("doc.text"), F.col("secrets"))
    clean = found.select(F.col("doc").withField("text", text).alias("doc"))
    return clean.select(F.col("doc").withField("n_chars", F.length("doc.text").cast("long")).alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token runs of all documents with their ids, packed into sequences of 2048 ids."""
    return queries.pack_documents(docs, queries.tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("language_id", identify_language),
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

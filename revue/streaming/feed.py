"""Structured Streaming jobs over the delivered review feed.

Every job reads the feed folder as a file stream under the declared schema,
keeps its progress in a checkpoint folder (so a restart resumes where the
last committed micro-batch ended) and writes to a Parquet sink whose commit
log makes each micro-batch land exactly once. ``run`` drains what has been
delivered (``availableNow``) and stops; the same functions run forever with
a processing-time trigger instead.

Keyed state (review ids already seen, open aggregates) lives in the state
store, partitioned by key across executors; the RocksDB provider keeps it
off the JVM heap, so the set of seen review ids can grow with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revue.functions.dates import parse_timestamp
from revue.operators.cleaning import label_reviews
from revue.operators.resources import TextResources
from revue.schema import REVIEW_COLUMNS, REVIEW_SCHEMA, SENTIMENTS
from revue.sources.reviews import nan_to_null

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed(spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The feed folder as a stream of review rows, NaN read as NULL."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(folder)
    return feed.withColumns({c: nan_to_null(F.col(c)) for c in ("rating", "num_helpful")})


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a drain-and-stop query; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def _append(df: DataFrame, sink: str, checkpoint: str, drain: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def new_reviews(feed: DataFrame) -> DataFrame:
    """Each ``review_id`` once, however late a re-delivery comes (state holds every id seen)."""
    return feed.dropDuplicates(["review_id"])


def ingest_stream(feed: DataFrame, sink: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Append each new review to the review table exactly once."""
    use_rocksdb_state(feed.sparkSession)
    return _append(new_reviews(feed).select(*REVIEW_COLUMNS), sink, checkpoint, drain)


def scored(feed: DataFrame, res: TextResources) -> DataFrame:
    """New reviews cleaned and scored on their own text: ``review_id, compound, sentiment`` plus the date text."""
    rows = new_reviews(feed).select("review_id", "text", "title", "date_raw")
    return label_reviews(rows, res, clean_title=False)


def sentiment_stream(feed: DataFrame, res: TextResources, sink: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Append ``(review_id, compound, sentiment)`` for each review as it is delivered."""
    use_rocksdb_state(feed.sparkSession)
    return _append(scored(feed, res).select("review_id", "compound", "sentiment"), sink, checkpoint, drain)


def _versioned_updates(updates: str):
    """A micro-batch writer that stores each batch's updated rows under its batch id.

    Re-running a batch after a failure overwrites the same folder, so the
    updates table stays exactly-once without a transactional sink.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    return write


def _update(df: DataFrame, updates: str, checkpoint: str, drain: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_versioned_updates(updates))
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="1 minute")
    return writer.start()


def delivery_counts_stream(feed: DataFrame, updates: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Deliveries per ``(product_id, day, review_id)``, updated as rows arrive.

    Days are never closed: a row that arrives out of order, however late,
    still counts on its day. The state is one small row per product, day and
    review; this grain keeps the distinct count exact without holding id sets
    in one aggregate.
    """
    use_rocksdb_state(feed.sparkSession)
    rows = feed.select("product_id", "review_id", F.col("ingested_at").cast("date").alias("day"))
    counts = rows.groupBy("product_id", "day", "review_id").agg(F.count("*").alias("deliveries"))
    return _update(counts, updates, checkpoint, drain)


def delivery_counts(spark: SparkSession, updates: str) -> DataFrame:
    """``(product_id, day, deliveries, distinct_reviews)`` from the latest update of each key."""
    latest = spark.read.parquet(updates).groupBy("product_id", "day", "review_id").agg(F.max("deliveries").alias("n"))
    return latest.groupBy("product_id", "day").agg(
        F.sum("n").cast("bigint").alias("deliveries"), F.count("*").cast("bigint").alias("distinct_reviews")
    )


def daily_sentiment_stream(feed: DataFrame, res: TextResources, updates: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Per review day, counts of each sentiment, re-emitted whenever a review for that day arrives.

    Days are never closed: a review delivered years late still updates its
    day. The state is one small row per calendar day.
    """
    use_rocksdb_state(feed.sparkSession)
    rows = scored(feed, res).withColumn("day", parse_timestamp(F.col("date_raw")).cast("date"))
    rows = rows.where(F.col("day").isNotNull() & F.col("sentiment").isNotNull())
    counts = rows.groupBy("day").agg(*[F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS])
    return _update(counts, updates, checkpoint, drain)


def daily_sentiment(spark: SparkSession, updates: str) -> DataFrame:
    """``(day, positive, negative, neutral)`` from the latest update of each day."""
    latest = spark.read.parquet(updates).groupBy("day").agg(
        F.max_by(F.struct(*[F.col(s) for s in SENTIMENTS]), F.col("batch_id")).alias("c")
    )
    return latest.select("day", *[F.col(f"c.{s}").cast("bigint").alias(s) for s in SENTIMENTS])

"""Running lexicon sentiment over a feed of JSON posts.

Posts are deduplicated on id and text in the streaming state, so a post
redelivered later is counted once; no watermark is set because late posts
must not be dropped. The state holds an id and a hash for each distinct post
that carries the wanted tag, by default in RocksDB, off the heap. Once deduplicated, a
post's score depends on its text alone, so each micro-batch scores its new
posts with a batch join against the static lexicon and appends them under
its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import start_stream

from tessera.plans.sentiment import token_scores
from tessera.sources.readers import POST_SCHEMA


def _score_batch(lexicon: DataFrame, table: str):
    def write(posts: DataFrame, batch_id: int) -> None:
        scores = (token_scores(posts, lexicon, ("id", "text")).groupBy("id", "text")
                  .agg(F.sum("score").cast("bigint").alias("score")))
        scores.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def start_sentiment_stream(spark: SparkSession, posts_dir: str, lexicon: DataFrame, table: str,
                           checkpoint: str, tag: str | None = None,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True, rocksdb: bool = True,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Score each distinct (id, text) post arriving as JSON Lines in ``posts_dir``."""
    reader = spark.readStream.schema(POST_SCHEMA).format("json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    posts = reader.load(posts_dir)
    if tag is not None:
        posts = posts.filter(F.col("text").contains(tag))
    posts = posts.withColumn("text_hash", F.sha2("text", 256)).dropDuplicates(["id", "text_hash"]).drop("text_hash")
    writer = (posts.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_score_batch(lexicon.select("word", "score"), table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_stream(spark, writer, state_partitions, rocksdb)


def read_scores(spark: SparkSession, table: str, positive_only: bool = False) -> DataFrame:
    """``id, text, score`` of every scored post so far."""
    scores = spark.read.schema("id bigint, text string, score bigint, batch_id bigint").parquet(table)
    scores = scores.select("id", "text", "score")
    return scores.filter(F.col("score") > 0) if positive_only else scores


def run_sentiment_stream(spark: SparkSession, posts_dir: str, lexicon: DataFrame, table: str,
                         checkpoint: str, tag: str | None = None, positive_only: bool = False,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every post file currently in ``posts_dir`` and return the scores."""
    query = start_sentiment_stream(spark, posts_dir, lexicon, table, checkpoint, tag,
                                   max_files_per_trigger)
    query.awaitTermination()
    return read_scores(spark, table, positive_only)

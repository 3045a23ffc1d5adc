"""Each day's most used hashtags, kept current while posts keep arriving.

The streaming state holds one key per post and tag, so posts delivered again count once;
there is no watermark, because late posts still count for their own day. Each micro-batch
publishes the complete counts as ``<table>/batch_id=<id>``: those of the batch before plus
its own. A batch that runs again overwrites what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.ranking import top_n_per_group
from tessera.session import start_stream

POST_SCHEMA = "id bigint, created_at timestamp_ntz, hashtags array<string>"
COUNT_SCHEMA = "day date, hashtag string, n_posts bigint"


def post_tags(posts: DataFrame) -> DataFrame:
    """One row per post and tag, tags lower-cased: ``id, day, hashtag``."""
    tags = posts.select("id", F.col("created_at").cast("date").alias("day"), F.explode("hashtags").alias("hashtag"))
    return tags.filter(F.col("hashtag").isNotNull()).withColumn("hashtag", F.lower("hashtag"))


def _publish(table: str):
    def write(tags: DataFrame, batch_id: int) -> None:
        counts = tags.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
        if batch_id:
            before = tags.sparkSession.read.schema(COUNT_SCHEMA).parquet(f"{table}/batch_id={batch_id - 1}")
            counts = counts.unionByName(before).groupBy("day", "hashtag").agg(F.sum("n_posts").alias("n_posts"))
        counts.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def start_hashtag_stream(spark: SparkSession, posts_dir: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         rocksdb: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Count the distinct posts per day and tag of the JSON Lines files arriving in ``posts_dir``."""
    reader = spark.readStream.schema(POST_SCHEMA).format("json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    tags = post_tags(reader.load(posts_dir)).dropDuplicates(["id", "day", "hashtag"])
    writer = (tags.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(_publish(table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_stream(spark, writer, state_partitions, rocksdb)


def trending_hashtags(spark: SparkSession, table: str, k: int = 10) -> DataFrame:
    """The ``k`` most used tags of each day so far: ``day, hashtag, n_posts, rank``; ties by tag."""
    published = spark.read.schema(f"{COUNT_SCHEMA}, batch_id bigint").parquet(table)
    latest = published.agg(F.max("batch_id")).first()[0]
    counts = published.filter(F.col("batch_id") == F.lit(latest)).drop("batch_id")
    return top_n_per_group(counts, ["day"], [F.col("n_posts").desc(), F.col("hashtag").asc()], k)

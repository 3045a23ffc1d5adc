"""Word counts maintained while text files keep arriving in a folder.

The file source records which files it has read in the checkpoint, so a file
is never counted twice; the running counts live in the streaming state store.
Each micro-batch publishes the complete counts, one row per word, as
``<table>/batch_id=<id>``; ``read_word_counts`` reads the latest of them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import start_stream

from tessera.functions.text import space_tokens


def _publish(table: str):
    def write(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def start_word_count_stream(spark: SparkSession, input_dir: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True, rocksdb: bool = False,
                            state_partitions: int | None = None,
                            max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start counting tokens of every line of the files arriving in ``input_dir``.

    Every batch publishes all counts, so for many small files limit a batch by its bytes, not by its files.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    lines = reader.load(input_dir)
    counts = (lines.select(F.explode(space_tokens(F.col("value"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publish(table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_stream(spark, writer, state_partitions, rocksdb)


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """The complete counts: ``word, n`` as published by the latest batch."""
    published = spark.read.schema("word string, n bigint, batch_id bigint").parquet(table)
    latest = published.agg(F.max("batch_id")).first()[0]  # from the folder names, no column is read
    return published.filter(F.col("batch_id") == F.lit(latest)).select("word", "n")


def run_word_count_stream(spark: SparkSession, input_dir: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file currently in ``input_dir`` and return the counts."""
    query = start_word_count_stream(spark, input_dir, table, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return read_word_counts(spark, table)

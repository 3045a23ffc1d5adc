"""Clicks that led to a purchase, over clicks and purchases read as two streams.

Both streams carry a watermark. An event is forgotten once nothing that may still arrive can
match it, and a purchase without clicks is reported at that time. Events that come more than
``lateness`` after newer ones are dropped. ``end_feed`` tells the streams that nothing more will
come, which settles the purchases still waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import start_stream

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
PAIR_SCHEMA = ("purchase_id bigint, user_id bigint, purchased_at timestamp_ntz, value double, "
               "click_id bigint, clicked_at timestamp_ntz")
END = "9000-01-01 00:00:00"


def _events(spark: SparkSession, folder: str, kind: str, lateness: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(EVENT_SCHEMA).format("json")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # watermarks need an instant; reading the time as UTC keeps it free of the session's time zone
    return (reader.load(folder).where((F.col("event_type") == kind) & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("at", F.concat(F.col("ts").cast("string"), F.lit("Z")).cast("timestamp")).withWatermark("at", lateness)
            .where(F.col("at") < F.lit(f"{END}Z").cast("timestamp")).dropDuplicates())


def start_purchase_click_stream(spark: SparkSession, events_dir: str, table: str, checkpoint: str, lateness: str = "3 days",
                                hours: int = 24, max_files_per_trigger: int | None = None, available_now: bool = True,
                                rocksdb: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Link each purchase to its user's clicks at the same time or up to ``hours`` earlier.

    Reads JSON Lines events arriving in ``events_dir`` and appends the pairs to ``table``. Events
    equal in all columns are one.
    """
    purchases = _events(spark, events_dir, "purchase", lateness, max_files_per_trigger).select(
        F.col("event_id").alias("purchase_id"), "user_id", F.col("ts").alias("purchased_at"), "value", F.col("at").alias("bought"))
    clicks = _events(spark, events_dir, "click", lateness, max_files_per_trigger).select(
        F.col("event_id").alias("click_id"), F.col("user_id").alias("clicker"), F.col("ts").alias("clicked_at"), F.col("at").alias("clicked"))
    # the bounds on instants let Spark forget old events; a day may have 25 hours there, so the exact limit is the last one
    led = F.expr(f"user_id = clicker AND clicked <= bought AND clicked >= bought - INTERVAL '{int(hours) + 1}' HOUR "
                 f"AND clicked_at >= purchased_at - INTERVAL '{int(hours)}' HOUR")
    pairs = purchases.join(clicks, led, "left_outer").select("purchase_id", "user_id", "purchased_at", "value", "click_id", "clicked_at")
    writer = pairs.writeStream.format("parquet").outputMode("append").option("path", table).option("checkpointLocation", checkpoint)
    return start_stream(spark, writer.trigger(availableNow=True) if available_now else writer, state_partitions, rocksdb)


def end_feed(spark: SparkSession, events_dir: str) -> None:
    """Add a last click and a last purchase that only move the streams' clocks past all others."""
    (spark.createDataFrame([(0, "click"), (0, "purchase")], "user_id bigint, event_type string")
     .withColumn("ts", F.lit(END).cast("timestamp_ntz")).coalesce(1).write.mode("append").json(events_dir))


def purchase_clicks(spark: SparkSession, table: str) -> DataFrame:
    """The pairs reported so far; purchases without clicks have null click columns."""
    return spark.read.schema(PAIR_SCHEMA).parquet(table)

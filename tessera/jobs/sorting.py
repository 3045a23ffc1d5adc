"""Sorting jobs over posts (``tweets``): secondary sort, total order, per-handle folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import sorting as plan
from tessera.sources.readers import read_positional_csv, read_table
from tessera.sources.writers import write_csv, write_text

TOTAL_SORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_handle, created_at, id) AS BIGINT) AS seq,
       user_handle, created_at, id FROM tweets
"""
POST_KEYS_SQL = "SELECT user_handle, created_at, id FROM tweets"

POST_COLUMNS = ["user_handle", "created_at", "id"]
POST_TYPES = ["string", "timestamp_ntz", "bigint"]


def total_sort(spark: SparkSession, tables: str) -> DataFrame:
    """Every post numbered in one global order of handle, time and id."""
    posts = read_table(spark, tables, "tweets").select(*POST_COLUMNS)
    return plan.total_sort(posts, POST_COLUMNS)


def _ts_text(c: str):
    # A cast keeps the wall-clock value whatever the session time zone.
    return F.col(c).cast("string")


def _parse_line(value):
    """``handle,created_at,id`` back into fields; the handle may itself hold commas."""
    pat = r"(?s)\A(.*),([^,]*),([^,]*)\z"
    return [F.regexp_extract(value, pat, i) for i in (1, 2, 3)]


def secondary_sort_export(spark: SparkSession, csv_path: str, out: str,
                          csv_out: str | None = None, num_partitions: int | None = None,
                          null_value: str = "") -> DataFrame:
    """Rows of each handle in one partition and file, sorted by time then id.

    Reads headerless CSV (handle, created_at, id), writes one text line per
    row to ``out`` (and the same partitions as CSV to ``csv_out``). Returns
    the written rows.
    """
    posts = read_positional_csv(spark, csv_path, POST_COLUMNS, POST_TYPES, null_value=null_value)
    ordered = plan.secondary_sort(posts, "user_handle", ["created_at", "id"], num_partitions)
    write_text(ordered, out, ["user_handle", _ts_text("created_at"), "id"], sep=",")
    if csv_out:
        write_csv(ordered, csv_out)
    h, t, i = _parse_line(F.col("value"))
    return spark.read.text(out).select(
        h.alias("user_handle"), F.nullif(t, F.lit("")).cast("timestamp_ntz").alias("created_at"),
        i.cast("bigint").alias("id"))


def sorted_partitioned_export(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """One folder per handle holding its posts as ``created_at,id`` lines, sorted.

    Rows are range-partitioned on (handle, time, id): a handle with many posts
    spans several consecutive tasks, each writing one sorted file into the
    handle's folder, and the files in name order continue each other.
    """
    posts = read_table(spark, tables, "tweets").select(*POST_COLUMNS)
    ordered = plan.range_sorted(posts, "user_handle", ["created_at", "id"])
    (ordered.select("user_handle", F.concat_ws(",", _ts_text("created_at"), F.col("id").cast("string"))
                    .alias("value"))
     .write.mode("overwrite").partitionBy("user_handle").text(out))
    written = spark.read.schema("value string, user_handle string").text(out)
    return written.select("user_handle", F.substring_index("value", ",", 1).cast("timestamp_ntz").alias("created_at"),
                          F.substring_index("value", ",", -1).cast("bigint").alias("id"))

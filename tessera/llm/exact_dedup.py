"""Exact deduplication that a huge group of copies can't slow down. Spark built-ins only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave all other characters alone."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32) -> DataFrame:
    """Tell for every document which of its exact copies stays: the one with the largest id.

    Texts are equal if they are identical after lower-casing A-Z; a null text counts as
    empty. Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Rows that repeat an id and text all count in group_size and are kept or dropped
    together. A null id stays only if all copies have one. Other columns are ignored,
    whatever their names. An empty table gives an empty result. ``salts``, at most 64, is
    the number of parts that the copies of one text are split into.
    """
    judged = _judged(docs, id_col, text_col, salts)
    return judged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32) -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns."""
    return _judged(docs, id_col, text_col, salts).where("kept").select("row.*")


def _judged(docs: DataFrame, id_col: str, text_col: str, salts: int) -> DataFrame:
    """Join each row to the winner of its group.

    Copies within a task are combined first (Spark's partial aggregation), then those of
    one digest and salt, then the winners of the salts, so at most ``salts`` rows of a
    group meet in the last step. Both aggregations group by the text itself: two texts
    that only share a digest stay apart. The winner goes back to each salt of its group, so
    that a huge group's rows aren't joined in one task either.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                       docs[id_col].cast("long").alias("doc_id"),
                       ascii_lower(F.coalesce(docs[text_col].cast("string"), F.lit(""))).alias("content"))
    rows = (rows.withColumn("text_sha256", F.sha2("content", 256))
            .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int")))
    salted = (rows.groupBy("text_sha256", "salt", "content")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    winners = (salted.groupBy("text_sha256", "content")
               .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                    F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("salt").cast("int"))).alias("used"))
               .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
               .where(F.getbit("used", F.col("salt")) == 1)
               .select("text_sha256", "salt", "keep_id", "group_size"))
    return (rows.drop("content").join(winners, ["text_sha256", "salt"])
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))

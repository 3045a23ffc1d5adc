"""Keeping book ratings and the book catalogue together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_isbn(isbn: str) -> Column:
    """ASCII letters and digits alone, in upper case; null if there are none."""
    return F.nullif(F.upper(F.regexp_replace(isbn, "[^A-Za-z0-9]", "")), F.lit(""))


def match_ratings(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Each rating with the catalogue's ISBN of its book, and how it was found.

    ``match`` is ``exact``, ``plain`` (same letters and digits, written differently; of several
    such books the first in order) or ``none``. All ratings stay, repeated ones included. Each
    catalogue side holds a key once, so ratings never multiply and a popular book's ratings can
    be split over tasks.
    """
    exact = books.where("isbn IS NOT NULL").select("isbn", F.col("isbn").alias("_exact")).distinct()
    plain = books.groupBy(plain_isbn("isbn").alias("_key")).agg(F.min("isbn").alias("_plain")).where("_key IS NOT NULL")
    match = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_plain").isNotNull(), "plain").otherwise("none")
    return (ratings.withColumn("_key", plain_isbn("isbn")).join(exact, "isbn", "left").join(plain, "_key", "left")
            .select("user_id", "isbn", "book_rating", F.coalesce("_exact", "_plain").alias("book_isbn"), match.alias("match")))

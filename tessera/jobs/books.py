"""Catalogue jobs over the tables ``books`` and ``book_ratings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.changes import table_changes
from tessera.plans.books import match_ratings
from tessera.session import scratch_path
from tessera.sources.readers import read_table

MATCHED_SCHEMA = "user_id bigint, isbn string, book_rating int, book_isbn string, match string"
BOOK_RATINGS_MATCHED_SQL = """
WITH p AS (SELECT upper(regexp_replace(isbn, '[^A-Za-z0-9]', '', 'g')) AS plain, min(isbn) AS isbn FROM books GROUP BY 1)
SELECT r.user_id, r.isbn, r.book_rating, coalesce(b.isbn, p.isbn) AS book_isbn,
  CASE WHEN b.isbn IS NOT NULL THEN 'exact' WHEN p.isbn IS NOT NULL THEN 'plain' ELSE 'none' END AS match
FROM book_ratings r LEFT JOIN books b ON r.isbn = b.isbn
LEFT JOIN p ON p.plain != '' AND p.plain = upper(regexp_replace(r.isbn, '[^A-Za-z0-9]', '', 'g'))
"""


def book_ratings_matched(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write every rating under its book's catalogue ISBN, and those that match no book apart.

    ``output`` gets one table per kind of match: ``match=exact``, ``match=plain`` and, for the
    ratings to look into, ``match=none``. Returns all three.
    """
    output = output or scratch_path(spark, "matched-ratings")
    matched = match_ratings(read_table(spark, tables_dir, "book_ratings"), read_table(spark, tables_dir, "books"))
    matched.write.mode("overwrite").partitionBy("match").parquet(output)
    return spark.read.schema(MATCHED_SCHEMA).parquet(output)


def book_catalogue_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Books added, removed and changed between two deliveries of the catalogue, by ISBN."""
    return table_changes(old, new, "isbn").select("isbn", "change", "book_title", "book_author", "year_of_publication", "publisher")

"""Matching ratings to the catalogue, and changes between two deliveries."""

from collections import Counter

import duckdb
import pytest

from tessera.jobs import books as jobs
from tessera.operators.changes import apply_changes, table_changes
from tessera.plans.books import match_ratings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matched_ratings_against_sql(spark, data_dir, folder, scratch):
    con = duckdb.connect()
    for table in ("books", "book_ratings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{table}.parquet')")
    found = jobs.book_ratings_matched(spark, f"{data_dir}/{folder}", scratch)
    assert Counter(map(tuple, found.collect())) == Counter(con.execute(jobs.BOOK_RATINGS_MATCHED_SQL).fetchall())
    apart = spark.read.parquet(f"{scratch}/match=none")
    assert apart.count() == found.where("book_isbn IS NULL").count() > 0


def test_ways_to_write_an_isbn(spark):
    books = spark.createDataFrame([("1-2X",), ("12X",), ("77x",), ("--",), ("é9",)], "isbn string")
    ratings = spark.createDataFrame([(1, i, 5) for i in ("12X", " 12x", "1-2X", "77X", "-", "", None, "9", "5")],
                                    "user_id long, isbn string, book_rating int")
    found = {r.isbn: (r.book_isbn, r.match) for r in match_ratings(ratings, books).collect()}
    assert found == {"12X": ("12X", "exact"), " 12x": ("1-2X", "plain"), "1-2X": ("1-2X", "exact"), "77X": ("77x", "plain"),
                     "-": (None, "none"), "": (None, "none"), None: (None, "none"), "9": ("é9", "plain"), "5": (None, "none")}


def test_changes_turn_the_old_table_into_the_new(spark):
    schema = "k string, a int, b string"
    old = spark.createDataFrame([("same", 1, None), ("gone", 1, "x"), ("null", None, "x"), ("twice", 1, "x"), ("twice", 1, "x"), (None, 1, "x")], schema)
    new = spark.createDataFrame([("same", 1, None), ("null", 0, "x"), ("twice", 1, "x"), ("come", None, None), (None, 2, "x")], schema)
    changes = table_changes(old, new, "k")
    assert set(map(tuple, changes.collect())) == {("gone", "removed", None, None), ("null", "changed", 0, "x"), ("come", "added", None, None),
                                                  (None, "changed", 2, "x")}
    assert set(map(tuple, apply_changes(old, changes, "k").collect())) == set(map(tuple, new.collect()))
    assert table_changes(new, new, "k").isEmpty()

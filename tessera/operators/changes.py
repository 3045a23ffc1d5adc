"""Differences between two deliveries of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that turn ``old`` into ``new``: the key, ``change``, and the other columns of ``new``.

    ``change`` is ``added``, ``removed`` (other columns null) or ``changed``; equal rows are left
    out. Nulls equal each other and nothing else, in the key too. Where a delivery repeats a
    key, its greatest row counts. Both tables are grouped by key in one shuffle.
    """
    values = [c for c in new.columns if c != key]

    def side(df, name):
        return df.select(F.col(key), F.lit(name).alias("_side"), F.struct(*values).alias("_row"))

    def row_of(name):
        return F.max(F.when(F.col("_side") == name, F.col("_row")))

    both = side(old, "old").union(side(new, "new")).groupBy(key).agg(row_of("old").alias("_old"), row_of("new").alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(key, change.alias("change"), *(F.col(f"_new.{c}").alias(c) for c in values))


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The newer delivery: ``table`` with the rows of ``table_changes`` applied to it."""
    touched = changes.select(F.col(key).alias("_key"))
    kept = table.join(touched, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    return kept.unionByName(changes.where("change != 'removed'").drop("change"))

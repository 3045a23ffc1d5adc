"""Top-k, top-n per group and gap-free global numbering.

``global_row_number`` never funnels rows through one partition: the rows are
range-partitioned and sorted in parallel, numbered inside each partition, and
each partition's offset comes from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_PART_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def asc_nulls_last(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc_nulls_last(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a distributed take-ordered."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | None,
                    rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... inside each group by ``order``; keep ranks up to ``k``.

    With a ``k``, Spark applies the limit per group before the shuffle as well
    (window group limit), so a hot group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                      rank_type: str = "int") -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in one global order.

    ``order`` must make the order total (end it with a unique key) for the
    numbering to be deterministic. The sorted rows are checkpointed to the
    shared checkpoint folder so that the per-partition counts and the numbered
    rows come from the same materialized partitions, even after a lost task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = df.columns
    ordered = (df.orderBy(*order)
               .withColumn("_row_id", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_row_id"), _PART_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a cumulative sum over it is cheap and bounded.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    rank = (F.col("_offset") + local + 1).cast(rank_type)
    return numbered.select(*[F.col(c) for c in cols], rank.alias(rank_col))

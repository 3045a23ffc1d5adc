"""Secondary sort, total order and sorted per-key output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import global_row_number


def secondary_sort(df: DataFrame, key: str, values: Sequence[str],
                   num_partitions: int | None = None) -> DataFrame:
    """All rows of a key in one partition, each partition sorted by key, then values.

    Keys sharing a partition are contiguous, never interleaved.
    """
    parts = (df.repartition(num_partitions, key) if num_partitions
             else df.repartition(key))
    return parts.sortWithinPartitions(key, *values)


def total_sort(df: DataFrame, cols: Sequence[str], seq_col: str = "seq") -> DataFrame:
    """Every row with its 1-based position in one global ascending order of ``cols``."""
    numbered = global_row_number(df, [F.col(c).asc() for c in cols], seq_col, "bigint")
    return numbered.select(seq_col, *df.columns)


def range_sorted(df: DataFrame, key: str, values: Sequence[str],
                 num_partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by key, then values.

    A hot key may span several consecutive partitions; concatenating the
    partitions in order still gives each key's rows in sorted order. The
    partition count is explicit (default: the session's shuffle partitions) so
    that adaptive execution keeps the writers parallel instead of merging them.
    """
    cols = [key, *values]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)

"""Rows that sit at their group's minimum value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_at_minimum(df: DataFrame, key: str, value: str, keep: Sequence[str],
                    drop_zero_minimum: bool = True, ignore_zero: bool = False) -> DataFrame:
    """Every row whose ``value`` equals the minimum non-null ``value`` of its ``key``.

    Ties and repeated rows are all kept. Rows with a null key or value never
    qualify; with ``drop_zero_minimum`` a group whose minimum is 0 is dropped,
    while ``ignore_zero`` instead leaves zero values out before the minimum.
    The minimum is a partial (map-side) aggregate joined back on the key, so a
    hot key is never sorted in one task; the per-key minima are small and
    adaptive execution broadcasts them when their measured size allows.
    """
    rows = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value, *keep)
    if ignore_zero:
        rows = rows.filter(F.col(value) != 0)
    minima = rows.groupBy(key).agg(F.min(value).alias("_min"))
    if drop_zero_minimum:
        minima = minima.filter(F.col("_min") != 0)
    return (rows.join(minima, key)
            .filter(F.col(value) == F.col("_min"))
            .select(key, value, *keep))

"""Time lines of any length per key: latest earlier row, running totals and sessions.

A key with a large share of all rows is cut into slices of time. Each slice is sorted by a
task of its own, and only one small row per slice is carried on to the later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, history: DataFrame, keys: Sequence[str], time: str, history_time: str,
                  value: str) -> DataFrame:
    """Give each row the latest non-null ``value`` of its keys at or before ``time``, and when it was set.

    Of values set at the same time the highest counts. Rows without a match get nulls, and
    all rows stay, repeated ones included. Both tables are merged into one time line per key,
    so no row is paired with more than one other.
    """
    own = F.struct(*(F.col(c) for c in rows.columns))
    kind = rows.select(own.alias("own")).schema["own"].dataType
    known = (history.where(F.col(value).isNotNull()).groupBy(*keys, history_time).agg(F.max(value).alias("_value"))
             .select(*keys, F.col(history_time).alias("_at"), F.lit(0).alias("_turn"),
                     F.struct(F.col("_value").alias("value"), F.col(history_time).alias("at")).alias("_known"),
                     F.lit(None).cast(kind).alias("_own")))
    asked = rows.select(*keys, F.col(time).alias("_at"), F.lit(1).alias("_turn"),
                        F.lit(None).cast(known.schema["_known"].dataType).alias("_known"), own.alias("_own"))
    line = Window.partitionBy(*keys).orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (known.union(asked).withColumn("_last", F.last("_known", ignorenulls=True).over(line)).where("_turn = 1")
            .select("_own.*", F.col("_last.value").alias(value), F.col("_last.at").alias(history_time)))


def running_totals(rows: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """Add, for each of ``values``, its sum over the key's rows up to this one, as ``name_so_far``.

    Times are unique within a key. Months are summed on their own and then moved up by the
    sums of earlier months.
    """
    rows = rows.withColumn("_slice", F.trunc(F.col(time).cast("date"), "month"))
    inside = Window.partitionBy(key, "_slice").orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy(key, "_slice").agg(*(F.sum(v).alias(v) for v in values))
              .select(key, "_slice", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values)))
    return (rows.select("*", *(F.sum(v).over(inside).alias(f"{v}_so_far") for v in values)).join(slices, [key, "_slice"])
            .withColumns({f"{v}_so_far": F.col(f"{v}_so_far") + F.col(f"_{v}") for v in values})
            .drop("_slice", *(f"_{v}" for v in values)))


def sessions(rows: DataFrame, key: str, time: str, gap: Column, counts: dict[str, Column]) -> DataFrame:
    """Join a key's rows into sessions wherever the next comes at most ``gap`` after the one before.

    Returns key, session_start, session_end and the sums ``counts``. Each day is joined on its
    own first; a key's few sessions of a day are then joined across days.
    """
    daily = (rows.select(key, F.col(time).alias("session_start"), F.col(time).alias("session_end"),
                         F.col(time).cast("date").alias("_day"), *(c.cast("long").alias(n) for n, c in counts.items())))
    return _joined(_joined(daily, [key, "_day"], gap, counts), [key], gap, counts)


def _joined(parts: DataFrame, keys: list[str], gap: Column, counts: dict[str, Column]) -> DataFrame:
    line = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    new = F.col("session_start") > F.lag("session_end").over(line) + gap
    number = F.sum(F.coalesce(F.col("_new"), F.lit(False)).cast("int")).over(line.rowsBetween(Window.unboundedPreceding, 0))
    return (parts.withColumn("_new", new).withColumn("_session", number).groupBy(*keys, "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 *(F.sum(n).alias(n) for n in counts)).drop("_session"))

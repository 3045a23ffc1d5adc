"""Shared steps for operators that take documents by id and text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.operators.ranking import global_row_number

def numbered_texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame | None]:
    """Texts with a ``doc_id`` that no two different texts share, and what the ids stand for.

    Usually these are the caller's ids, and the second value is None. Where ids are missing
    or stand for several texts, all texts are numbered by id, nulls first, and by a hash of the
    text; ``original_ids`` translates back. Rows that repeat both have one number.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    if texts.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL").isEmpty():
        # no row is lost; outer joins then read the same shuffled texts as inner ones, which leave out nulls
        return texts.where(F.col("doc_id").isNotNull()), None
    texts = texts.select(F.struct("doc_id", F.xxhash64("text").alias("content")).alias("of"), "text")
    numbers = global_row_number(texts.select("of").distinct(), [F.asc("of")], "doc_id", "long")
    texts = texts.join(numbers, "of").select("doc_id", "text").where(F.col("doc_id").isNotNull())
    return texts, numbers.select("doc_id", F.col("of.doc_id").alias("original"))


def original_ids(rows: DataFrame, numbers: DataFrame | None) -> DataFrame:
    """The rows with the ids that the caller knows."""
    if numbers is None:
        return rows
    return rows.join(numbers, "doc_id").withColumn("doc_id", F.col("original")).drop("original")


def _small(batches: Iterable[pa.RecordBatch], about_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, about_bytes * batch.num_rows // max(1, 2 * batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, about_bytes: int) -> Iterator[pa.Table]:
    """Join batches that are sorted by ``key`` into tables that never split a key.

    Each table holds about ``about_bytes`` bytes, or one key's rows if those are more,
    so memory doesn't depend on how many rows a task receives.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in _small(batches, about_bytes):
        held.append(batch)
        size += batch.nbytes
        if size < about_bytes:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def runs_from_mask(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of true values."""
    edges = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def covered(first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Mask of ``length`` positions that lie in any of the closed ranges."""
    steps = np.zeros(length + 1, np.int32)
    np.add.at(steps, np.minimum(first, length), 1)
    np.add.at(steps, np.minimum(last + 1, length), -1)
    return np.cumsum(steps[:-1]) > 0

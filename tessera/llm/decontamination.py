"""Finding passages of test items in documents, by winnowing.

In every window of words, the run of a few words with the least hash is the window's
fingerprint. A window that stands in a document and in an item has the same fingerprint
in both, so joining fingerprints misses no shared window, although only one run in three
or so is kept. Each meeting is then extended word by word both ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.rolling import GOLDEN, anchored_fragments, gram_hashes, mix, packed_texts, word_hashes, words
from tessera.llm.terms import LETTERS_AND_DIGITS, folded
from tessera.session import checkpoint_root

#: Words of a fingerprint.
GRAM = 5
#: Sizes of the bit table that holds back fingerprints no item has. 2**26 bits are 8 MB; with
#: more items than it can tell apart, more fingerprints of documents go to the join.
LEAST_BITS, MOST_BITS = 16, 26

FINGERPRINTS = "array<struct<fingerprint: long, at: long, before: array<binary>, after: array<binary>>>"


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Count the words of each document that stand in a passage shared with a test item.

    Words are runs of letters, digits and characters from U+0080 on, after lower-casing A-Z.
    A passage is ``window`` consecutive words of an item, or a shorter item as a whole.
    Returns one row per document: doc_id, n_words, n_hit (words inside any occurrence of a
    passage), n_items, items (the ids of the items with occurring passages, as sorted
    strings) and contaminated (n_hit > 0).

    A null text has no words, and an item without words occurs nowhere. An item with a null
    id counts for n_hit, but isn't listed. Documents that repeat an id are judged each on
    their own; items that repeat an id are one item with several texts. Other columns are
    ignored, and empty tables are fine.
    """
    checkpoint_root(docs.sparkSession)
    wanted = _with_fingerprints(items, item_col, item_text_col, window).select(
        F.col("id").cast("string").alias("item"), F.least("n_words", F.lit(window)).alias("need"),
        F.explode("fingerprints").alias("of_item")).select(
        "item", "need", F.col("of_item.fingerprint").alias("fingerprint"), F.col("of_item.before").alias("item_before"),
        F.col("of_item.after").alias("item_after")).distinct().checkpoint()
    short = [r.need for r in wanted.select("need").distinct().collect() if r.need < window]
    found = _with_fingerprints(docs, id_col, text_col, window, short, _bit_table(wanted)).checkpoint()

    before, after = _same_words("before", "item_before"), _same_words("after", "item_after")
    runs = (found.select("row", F.explode("fingerprints").alias("of_doc")).select("row", "of_doc.*")
            .join(wanted, "fingerprint").withColumn("left", before).withColumn("right", after)
            .where((F.col("right") > 0) & (F.col("left") + F.col("right") >= F.col("need")))
            .select("row", "item", (F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right") - 1).alias("last")))
    hit = (runs.select("row", "first", "last").distinct()
           .select("row", F.explode(F.sequence("first", "last")).alias("word")).distinct()
           .groupBy("row").agg(F.count(F.lit(1)).alias("n_hit")))
    listed = (runs.select("row", "item").distinct()
              .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items")))
    items_ = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (found.select("row", "id", "n_words").join(hit, "row", "left").join(listed, "row", "left")
            .select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size(items_).cast("long").alias("n_items"),
                    items_.alias("items"), (n_hit > 0).alias("contaminated")))


def _same_words(ours: str, theirs: str) -> Column:
    """How many words two lists share from their start on."""
    differs = F.array_position(F.zip_with(ours, theirs, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(ours))


def _bit_table(wanted: DataFrame) -> np.ndarray:
    """One bit for each fingerprint of the items, at most ``2 ** MOST_BITS``."""
    n = wanted.count()
    bits = min(MOST_BITS, max(LEAST_BITS, (32 * n).bit_length()))
    place = F.shiftrightunsigned("fingerprint", 64 - bits)
    words_ = (wanted.groupBy(F.shiftright(place, 5).alias("word"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(31)).cast("int"))).alias("bits"))
              .toArrow())
    table = np.zeros(1 << (bits - 5), np.uint32)
    table[words_["word"].to_numpy()] = words_["bits"].to_numpy().astype(np.uint32)
    return table


def _with_fingerprints(rows: DataFrame, id_col: str, text_col: str, window: int, short: list[int] | None = None,
                       table: np.ndarray | None = None) -> DataFrame:
    """Each row with a number of its own, its words counted, and its fingerprints with the words around them.

    Texts of fewer than ``window`` words have one fingerprint, all their words. With
    ``short``, all runs of so many words are fingerprints too. ``table`` holds back those
    that no item has. The result must be checkpointed, which makes the numbers last.
    """
    return rows.select(F.monotonically_increasing_id().alias("row"), rows[id_col].alias("id"),
                       rows[text_col].cast("string").alias("text")).mapInArrow(
        _winnowing(window, short, table),
        f"row long, id {rows.schema[id_col].dataType.simpleString()}, n_words long, fingerprints {FINGERPRINTS}")


def _winnowing(window: int, short: list[int] | None, table: np.ndarray | None):
    def winnowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in packed_texts(batch.column("text")):
                plain = folded(texts, LETTERS_AND_DIGITS)
                starts, ends, bounds = words(plain)
                found, at, length = _fingerprints(word_hashes(plain.data, starts, ends), bounds, window, short)
                if table is not None:
                    place = found >> np.uint64(64 - (len(table).bit_length() + 4))
                    may = table[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32) & np.uint32(1) == 1
                    found, at, length = found[may], at[may], length[may]
                order = np.argsort(at, kind="stable")
                found, at, length = found[order], at[order], length[order]
                text = np.searchsorted(bounds, at, side="right") - 1
                before = [_between(plain.data, starts, ends, max(a - window + n, low), a)[::-1]
                          for a, n, low in zip(at, length, bounds[text])]
                after = [_between(plain.data, starts, ends, a, min(a + max(window, n), high))
                         for a, n, high in zip(at, length, bounds[text + 1])]
                entries = pa.StructArray.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(at - bounds[text]), pa.array(before, pa.list_(pa.binary())),
                     pa.array(after, pa.list_(pa.binary()))], ["fingerprint", "at", "before", "after"])
                offsets = np.searchsorted(text, np.arange(len(texts.rows) + 1)).astype(np.int32)
                part = batch.slice(int(texts.rows[0]), len(texts.rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("id"), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(offsets), entries)], ["row", "id", "n_words", "fingerprints"])
    return winnowed


def _fingerprints(units: np.ndarray, bounds: np.ndarray, window: int, short: list[int] | None):
    """Hashes, first words and lengths of the fingerprints of packed texts."""
    size = np.diff(bounds)
    gram = min(GRAM, window)
    winnowed = anchored_fragments(units, gram_hashes(units, gram), bounds, window)
    at = np.unique(winnowed.anchor)
    parts = [(gram_hashes(units, gram)[at], at, np.full(len(at), gram))]
    for n in range(1, window) if short is None else short:
        if short is None:
            first = bounds[:-1][size == n]
        else:
            first = np.arange(len(units) - n + 1)
            first = first[first + n <= bounds[np.searchsorted(bounds, first, side="right")]]
        parts.append((mix(gram_hashes(units, n)[first] + np.uint64(n) * GOLDEN), first, np.full(len(first), n)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _between(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, last: int) -> list[bytes]:
    """The words from ``first`` to before ``last``."""
    return data[starts[first]:ends[last - 1]].tobytes().split() if last > first else []

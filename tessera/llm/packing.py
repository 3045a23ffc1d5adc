"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tessera.session import checkpoint_root

PIECE_SCHEMA = "doc_id long, source string, copies long, n_words long"
BIN_SCHEMA = ("doc_id long, piece int, first_word long, n_words long, bin_id long, position int, "
              "bin_words long, source string")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   capacity: int = 2048, per_source: int = 4, shard_rows: int = 2000) -> DataFrame:
    """Pack all documents, whole, into bins of ``capacity`` words by conflict-constrained best fit.

    Texts longer than a bin are cut: full pieces fill bins of their own, the rest is
    packed like a short text. A bin takes at most ``per_source`` documents of a source and
    never two copies of one text (equal but for letter case). Each document goes to the
    fullest bin that has room for it and no conflict.

    Documents are dealt at random to shards of about ``shard_rows``, each packed by one
    task, so a source or group of copies of any size is spread over all tasks. Returns one
    row per piece: doc_id, piece, first_word, n_words, bin_id, position (in the bin),
    bin_words (sum over the bin) and source. Reruns give the same bins.

    A document without words has one row with 0 words and no bin. A null source is a
    source like others; repeated rows are packed as often as they occur.
    """
    checkpoint_root(docs.sparkSession)
    pieces = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[source_col].cast("string").alias("source"),
                         docs[text_col].cast("string").alias("text")).mapInArrow(_measured, PIECE_SCHEMA).checkpoint()
    shards = pieces.count() // shard_rows + 1
    return (pieces.withColumn("shard", F.pmod(F.xxhash64(F.lit("shard"), "doc_id", "copies"), F.lit(shards)))
            .groupBy("shard").applyInPandas(_packer(capacity, per_source), BIN_SCHEMA))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and a digest that its copies share."""
    for batch in batches:
        sizes, digests = [], []
        for text in batch.column("text").cast(pa.large_binary()):
            text = text.as_py() or b""
            sizes.append(len(text.split()))
            digests.append(xxhash.xxh3_64_intdigest(text.lower()) - (1 << 63))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array(digests, pa.int64()), pa.array(sizes, pa.int64())],
            ["doc_id", "source", "copies", "n_words"])


class Bins:
    """Open bins in the order of the room they have left, with bitmaps of what they hold."""

    def __init__(self, capacity: int, per_source: int) -> None:
        self.capacity, self.per_source = capacity, per_source
        self.by_room: list[tuple[int, int]] = []
        self.sources: list[int] = []
        self.copies: list[int] = []

    def place(self, size: int, source: int, copies: int) -> int:
        """Put a document into the tightest bin that fits and has no conflict, or a new one."""
        slots = ((1 << self.per_source) - 1) << (source * self.per_source)
        group = 1 << copies
        at = bisect_left(self.by_room, (size, -1))
        while at < len(self.by_room):
            room, bin_no = self.by_room[at]
            free = slots & ~self.sources[bin_no]
            if free and not self.copies[bin_no] & group:
                del self.by_room[at]
                break
            at += 1
        else:
            room, bin_no, free = self.capacity, len(self.sources), slots
            self.sources.append(0)
            self.copies.append(0)
        self.sources[bin_no] |= free & -free
        self.copies[bin_no] |= group
        if room > size:
            insort(self.by_room, (room - size, bin_no))
        return bin_no


def _packer(capacity: int, per_source: int):
    def packed(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "copies", "n_words"], ignore_index=True)
        full = shard["n_words"].to_numpy() // capacity
        rest = shard["n_words"].to_numpy() % capacity
        parts = full + ((rest > 0) | (full == 0))
        row = np.repeat(np.arange(len(shard)), parts)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        size = np.where(piece < full[row], capacity, rest[row])
        source = pd.factorize(shard["source"], use_na_sentinel=False)[0][row]
        copies = pd.factorize(shard["copies"])[0][row]
        bins, bin_no = Bins(capacity, per_source), np.full(len(row), -1)
        for i in np.argsort(-size, kind="stable").tolist():
            if size[i]:
                bin_no[i] = bins.place(int(size[i]), int(source[i]), int(copies[i]))
        out = pd.DataFrame({
            "doc_id": shard["doc_id"].array[row], "piece": piece, "first_word": piece * capacity, "n_words": size,
            "bin_id": pd.array((int(shard["shard"].iloc[0]) << 32) + bin_no, "Int64"),
            "source": shard["source"].array[row]})
        by_bin = out.groupby("bin_id")
        out["position"] = by_bin.cumcount().astype("Int32")
        out["bin_words"] = by_bin["n_words"].transform("sum").astype("Int64")
        out.loc[bin_no < 0, ["bin_id", "position", "bin_words"]] = pd.NA
        return out[["doc_id", "piece", "first_word", "n_words", "bin_id", "position", "bin_words", "source"]]
    return packed

"""Finding repeated windows over a whole corpus without comparing pairs of documents.

Every window of a text belongs to the fragment of its anchor (see ``rolling``), and
equal windows have equal anchors. So it is enough to compare fragments with the same
anchor:

1. cut all texts into fragments; within a batch, settle the later of equal ones at once,
   so that a passage found in a third of all texts reaches the shuffle once a batch;
2. per anchor, settle the later of equal fragments, and drop fragments that nothing
   else resembles;
3. fetch the text of the few that remain, different fragments with the same anchor,
   and hand them to the operator's own comparison.

A passage that very many texts hold, each in its own context, has too many different
fragments at one anchor for one task. Those are cut into single windows that go by a
digest of their text: equal ones meet, once per batch, and the others are spread.

A settled fragment is one whose windows all occur earlier. It travels on beside the
others, so the work is one chain of steps, and a lost executor costs only its own part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.frames import whole_groups
from tessera.llm.rolling import Fragments, PackedTexts, packed_texts

FRAGMENT_SCHEMA = "key long, content long, doc_id long, first int, last int, anchor int, settled boolean"
PIECE_SCHEMA = "key long, doc_id long, first int, last int, anchor int, settled boolean, piece binary"
RUN_SCHEMA = "doc_id long, first int, last int"
#: Bytes of fragments that are compared at once.
COMPARE_BYTES = 3 << 19
#: Fragments at one anchor that are compared together; more are cut into windows.
MOST_TOGETHER = 5000
#: Stands in place of an anchor for a window that goes by its digest.
BY_DIGEST = -1

Cutter = Callable[[PackedTexts], tuple[Fragments, np.ndarray]]
Slicer = Callable[[bytes, np.ndarray, np.ndarray], list[bytes]]
Comparer = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


def repeated_runs(docs: DataFrame, cut: Cutter, slices: Slicer, compare: Comparer,
                  within_text: bool, most_together: int = MOST_TOGETHER) -> DataFrame:
    """Runs of windows (doc_id, first, last: window starts) that occur earlier in the corpus.

    ``docs`` has doc_id and text. ``cut`` deals the windows of packed texts to fragments,
    ``slices`` takes fragments out of a text, and ``compare`` finds the repeated windows
    among different fragments with the same anchor. Earlier means in a text of smaller
    id or, ``within_text``, also further ahead in the same text.
    """
    # Fragments are most of what is shuffled: both ends travel in one number, and what is often zero comes last.
    fragments = (docs.where(F.col("text").isNotNull()).mapInArrow(_cutting(cut, within_text), FRAGMENT_SCHEMA)
                 .select("key", "content", (F.shiftleft(F.col("first").cast("long"), 32) + F.col("last")).alias("ends"),
                         "doc_id", (F.col("anchor") - F.col("first")).alias("offset"), "settled")
                 .repartition("key"))
    place = F.struct("doc_id", "ends") if within_text else F.col("doc_id")
    first, last = F.shiftright("ends", 32).cast("int"), F.col("ends").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")
    same_content = Window.partitionBy("key", "content")
    same_anchor = Window.partitionBy("key")
    open_ = (fragments
             .withColumn("earliest", F.min(place).over(same_content))
             .withColumn("least", F.min("content").over(same_anchor))
             .withColumn("most", F.max("content").over(same_anchor))
             .withColumn("crowded", F.count(F.lit(1)).over(same_anchor) > most_together)
             .withColumn("settled", F.col("settled") | (place > F.col("earliest")))
             .where(F.col("settled") | (F.col("least") != F.col("most"))))
    wanted = open_.groupBy("doc_id").agg(
        F.collect_list(F.struct("key", first.alias("first"), last.alias("last"), (first + F.col("offset")).alias("anchor"),
                                "settled", "crowded")).alias("fragments"))
    pieces = (docs.join(wanted, "doc_id")
              .mapInArrow(_fetching(slices, within_text), PIECE_SCHEMA))
    return (pieces.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_comparing(compare, within_text), RUN_SCHEMA))


def runs_by_text(runs: DataFrame) -> DataFrame:
    """One row per text with its runs; their number is bounded by the text's length."""
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def _cutting(cut: Cutter, within_text: bool):
    def fragments_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            parts = []
            for texts in packed_texts(batch.column("text")):
                found, bounds = cut(texts)
                text = np.searchsorted(bounds, found.first, side="right") - 1
                start = bounds[text]
                parts.append((found.key, found.content, ids[texts.rows[text]], found.first - start,
                              found.last - start, found.anchor - start))
            if parts:
                yield _combined(*map(np.concatenate, zip(*parts)), within_text)
    return fragments_of


def _combined(key, content, doc_id, first, last, anchor, within_text: bool) -> pa.RecordBatch:
    """Settle fragments that have an equal one earlier in the same batch, and join their runs."""
    order = np.lexsort((first, doc_id, content, key))
    key, content, doc_id, first, last, anchor = (x[order] for x in (key, content, doc_id, first, last, anchor))
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (content[1:] != content[:-1])
    head = np.flatnonzero(new)[np.cumsum(new) - 1] if len(new) else np.zeros(0, int)
    settled = doc_id > doc_id[head]
    if within_text:
        settled |= first > first[head]
    later = np.flatnonzero(settled)
    later = later[np.lexsort((first[later], doc_id[later]))]
    d, a, b = doc_id[later], first[later], last[later]
    joins = np.zeros(len(later), bool)
    joins[1:] = (d[1:] == d[:-1]) & (a[1:] == b[:-1] + 1)
    heads = np.flatnonzero(~joins)
    tails = np.append(heads[1:], len(later))[:len(heads)] - 1
    rest = ~settled
    n = len(heads)
    # a settled run needs no partner, so its key only has to spread it over the tasks
    spread = d[heads] * 0x9E3779B97F4A7C1 + a[heads]
    columns = [np.concatenate(x) for x in (
        (key[rest], spread), (content[rest], np.zeros(n, np.int64)), (doc_id[rest], d[heads]),
        (first[rest], a[heads]), (last[rest], b[tails]), (anchor[rest], a[heads]),
        (np.zeros(rest.sum(), bool), np.ones(n, bool)))]
    types = [pa.int64()] * 3 + [pa.int32()] * 3 + [pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types)],
                                      ["key", "content", "doc_id", "first", "last", "anchor", "settled"])


def _windows(text: bytes, slices: Slicer, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of some fragments, and two 64-bit halves of each window's digest."""
    count = last - first + 1
    start = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
    digests = b"".join(hashlib.blake2b(w, digest_size=16).digest() for w in slices(text, start, start))
    return start, np.frombuffer(digests, np.int64).reshape(-1, 2)


def _by_digest(parts: list, within_text: bool, schema: pa.Schema) -> pa.RecordBatch:
    """The windows (document, starts, digests) of one batch, equal ones combined."""
    doc_id = np.repeat([d for d, _, _ in parts], [len(s) for _, s, _ in parts])
    start, digest = np.concatenate([s for _, s, _ in parts]), np.concatenate([h for _, _, h in parts])
    found = _combined(digest[:, 0], digest[:, 1], doc_id, start, start, np.full(len(start), BY_DIGEST), within_text)
    halves = found["content"].to_numpy()
    piece = pa.array([h.tobytes() for h in halves], pa.binary())
    return pa.RecordBatch.from_arrays([piece if name == "piece" else found[name] for name in schema.names], schema=schema)


def _fetching(slices: Slicer, within_text: bool):
    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()),
                        ("anchor", pa.int32()), ("settled", pa.bool_()), ("piece", pa.binary())])

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            ids = batch.column("doc_id").to_numpy()
            lists = batch.column("fragments")
            crowds = []
            for i in range(batch.num_rows):
                own = pa.RecordBatch.from_struct_array(lists[i].values)
                first, last = own["first"].to_numpy(), own["last"].to_numpy()
                settled = own["settled"].to_numpy(zero_copy_only=False)
                crowded = own["crowded"].to_numpy(zero_copy_only=False) & ~settled
                if crowded.any():
                    crowds.append((ids[i], *_windows(texts[i].as_py(), slices, first[crowded], last[crowded])))
                    own = own.filter(pa.array(~crowded))
                    first, last, settled = first[~crowded], last[~crowded], settled[~crowded]
                piece = np.full(len(first), b"", object)
                if not settled.all():
                    piece[~settled] = slices(texts[i].as_py(), first[~settled], last[~settled])
                yield pa.RecordBatch.from_arrays(
                    [own["key"], pa.array(np.full(len(first), ids[i])), own["first"], own["last"],
                     own["anchor"], own["settled"], pa.array(piece, pa.binary())], schema=schema)
            if crowds:
                yield _by_digest(crowds, within_text, schema)
    return pieces_of


def _repeated_windows(table: pa.Table, within_text: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows whose digest stands earlier."""
    digest = np.frombuffer(b"".join(table["piece"].to_pylist()), np.int64)
    found = _combined(table["key"].to_numpy(), digest,
                      *(table[name].to_numpy() for name in ("doc_id", "first", "last", "anchor")), within_text)
    found = found.filter(found["settled"])
    return tuple(found[name].to_numpy() for name in ("doc_id", "first", "last"))


def _comparing(compare: Comparer, within_text: bool):
    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", COMPARE_BYTES):
            settled = table["settled"].to_numpy()
            by_digest = ~settled & (table["anchor"].to_numpy() == BY_DIGEST)
            done, windows, rest = (table.filter(pa.array(own)) for own in (settled, by_digest, ~settled & ~by_digest))
            found = [tuple(done[name].to_numpy() for name in ("doc_id", "first", "last"))]
            if windows.num_rows:
                found.append(_repeated_windows(windows, within_text))
            if rest.num_rows:
                found.append(compare(rest.combine_chunks()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(values).astype(kind))
                 for values, kind in zip(zip(*found), ("int64", "int32", "int32"))], ["doc_id", "first", "last"])
    return runs_of

"""Removal of byte strings that already occur earlier in the corpus.

Fragments that share an anchor are joined and put through a Burrows-Wheeler transform.
A breadth-first backward extension then derives the common prefixes of neighbouring
rotations by increasing length and stops at the minimum length: what it hasn't parted by
then has at least that many bytes in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.frames import covered, numbered_texts, original_ids, runs_from_mask
from tessera.llm.repeats import MOST_TOGETHER, repeated_runs, runs_by_text
from tessera.llm.rolling import BYTE_VALUES, Fragments, PackedTexts, anchored_fragments, byte_gram_hashes

SEED_BYTES = 32
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary"


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                               length: int = 100, most_together: int = MOST_TOGETHER) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Texts are UTF-8 bytes; a string never crosses the end of a text. Earlier means in a
    document of smaller id, or further ahead in the same document; overlapping strings
    count, and all are judged on the input. ``length`` is at least 32. Returns one row per
    document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and
    kept_bytes (the remaining bytes, which may cut a character). Anchors at which more than
    ``most_together`` different fragments meet are compared window by window, with the same
    result.

    A null text is empty. A null id counts as smaller than all others. Different texts with
    one id, or with none, are documents of their own, one after the other. Equal rows with
    one id get equal results; they aren't repeats of each other. Other columns are
    ignored. An empty table gives an empty result.
    """
    if length < SEED_BYTES:
        raise ValueError(f"length must be at least {SEED_BYTES} bytes")
    texts, numbers = numbered_texts(docs, id_col, text_col)
    runs = repeated_runs(texts, _cutter(length), _slicer(length), _comparer(length), within_text=True,
                         most_together=most_together)
    kept = texts.join(runs_by_text(runs), "doc_id", "left").mapInArrow(_remover(length), RESULT_SCHEMA)
    return original_ids(kept, numbers)


def rotation_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all rotations of ``data`` in the order of their first ``depth`` bytes.

    Ranks by 5 bytes are joined to ranks by 10, 20 and so on. Up to 2 million bytes, two
    ranks and the position fit into one number, and numpy sorts plain numbers fastest.
    """
    n = len(data)
    bits = np.uint64(n.bit_length())
    position = np.arange(n, dtype=np.uint64)
    around = np.concatenate((data, np.resize(data, 8)))
    upper = np.ndarray(n, np.uint64, around.data, strides=(1,)).byteswap() >> np.uint64(24)
    lower, width, have = np.zeros(n, np.uint64), np.uint64(0), 5
    while True:
        if 3 * bits <= 64:
            keys = np.sort((((upper << width) | lower) << bits) | position)
            order = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            keys >>= bits
        else:
            keys = (upper << width) | lower
            order = np.argsort(keys)
            keys = keys[order]
        new = np.zeros(n, bool)
        new[1:] = keys[1:] != keys[:-1]
        if have >= depth or new[1:].all():
            return order
        upper = np.empty(n, np.uint64)
        upper[order] = np.cumsum(new)
        step = min(have, depth - have)
        lower, width = np.roll(upper, -step), bits
        have += step


def parted_below(last_column: np.ndarray, length: int) -> np.ndarray:
    """Where neighbouring rotations have fewer than ``length`` bytes in common.

    ``last_column`` is the Burrows-Wheeler transform. Level by level, each interval that
    begins at a newly found border is extended backwards by every byte in it; where an
    extended interval begins, the common prefix is one byte longer than at the border.
    A border is found once, at its own level, so the work doesn't multiply with length.
    """
    n = len(last_column)
    by_byte = np.argsort(last_column, kind="stable")
    extended = np.empty(n, np.int64)  # where the rotation that starts one byte earlier stands
    extended[by_byte] = np.arange(n)
    previous = np.full(n, -1)  # the row above with the same last byte
    same = last_column[by_byte[1:]] == last_column[by_byte[:-1]]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    flags = bytearray(n + 1)
    border = np.frombuffer(flags, bool)
    border[[0, n]] = True
    new = np.zeros(1, np.int64)
    for _ in range(length):
        size = _next_border(flags, border, new) - new
        rows = np.arange(size.sum()) + np.repeat(new - np.cumsum(size) + size, size)
        found = extended[rows[previous[rows] < np.repeat(new, size)]]
        new = np.sort(found[~border[found]])
        if not len(new):
            break
        border[new] = True
    return border[:n]


def _next_border(flags: bytearray, border: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The first border below each row; most are a few rows away, the others are searched for one by one."""
    end = rows + 1
    open_ = np.flatnonzero(~border[end])
    for _ in range(16):
        end[open_] += 1
        open_ = open_[~border[end[open_]]]
    for i in open_.tolist():
        end[i] = flags.find(1, end[i])
    return end


def _cutter(length: int):
    def cut(texts: PackedTexts) -> tuple[Fragments, np.ndarray]:
        found = anchored_fragments(BYTE_VALUES[texts.data], byte_gram_hashes(texts.data), texts.bounds, length)
        return replace(found, anchor=found.first), texts.bounds  # fragments are compared whole, wherever the anchor is
    return cut


def _slicer(length: int):
    def slices(text: bytes, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        return [text[a:b + length] for a, b in zip(first.tolist(), last.tolist())]
    return slices


def _comparer(length: int):
    def compare(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        doc_id, first = table["doc_id"].to_numpy(), table["first"].to_numpy().astype(np.int64)
        windows = table["last"].to_numpy() - first + 1
        data = np.frombuffer(b"".join(table["piece"].to_pylist()), np.uint8)
        begin = np.cumsum(windows + length - 1) - (windows + length - 1)
        order = rotation_order(data, length)
        border = parted_below(data[order - 1], length)
        alone = border & np.append(border[1:], True)
        group = np.cumsum(border)
        rows = np.flatnonzero(~alone)
        at = order[rows]
        piece = np.searchsorted(begin, at, side="right") - 1
        real = at - begin[piece] < windows[piece]  # the others run over the end of their fragment
        at, piece, group = at[real], piece[real], group[rows[real]]
        start = first[piece] + at - begin[piece]
        by_group = np.lexsort((start, doc_id[piece], group))
        head = np.ones(len(at), bool)
        head[1:] = np.diff(group[by_group]) != 0
        top = by_group[np.flatnonzero(head)[np.cumsum(head) - 1]] if len(at) else by_group
        later = by_group[(doc_id[piece[by_group]] != doc_id[piece[top]]) | (start[by_group] != start[top])]
        later = later[np.argsort(at[later])]
        piece, start = piece[later], start[later]
        joins = np.zeros(len(later), bool)
        joins[1:] = (piece[1:] == piece[:-1]) & (start[1:] == start[:-1] + 1)
        heads = np.flatnonzero(~joins)
        return doc_id[piece[heads]], start[heads], start[np.append(heads[1:], len(later))[:len(heads)] - 1]
    return compare


def _remover(length: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept_bytes", pa.binary())])

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column("text").cast(pa.large_binary()), batch.column("runs")
            rows = []
            for i in range(batch.num_rows):
                text = kept = texts[i].as_py() or b""
                spans = 0
                if lists[i].is_valid:
                    runs = pa.RecordBatch.from_struct_array(lists[i].values)
                    gone = covered(runs["first"].to_numpy(), runs["last"].to_numpy() + length - 1, len(text))
                    spans = len(runs_from_mask(gone)[0])
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)
    return removed

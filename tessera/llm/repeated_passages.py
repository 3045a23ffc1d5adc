"""Removal of word passages that an earlier document already holds.

Seed and extend: documents meet at winnowed anchors (runs of eight words), and all
fragments that share an anchor are extended word by word to the left and to the right.
A step splits the fragments into classes that still agree, so a whole group extends at
once and no pairs are formed. Matches of at least ``window`` words are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.frames import covered, numbered_texts, original_ids, runs_from_mask
from tessera.llm.repeats import MOST_TOGETHER, repeated_runs, runs_by_text
from tessera.llm.rolling import (Fragments, PackedTexts, anchored_fragments, gram_hashes, packed_texts, word_hashes,
                                 words)

SEED_WORDS = 8
RESULT_SCHEMA = ("doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 50, most_together: int = MOST_TOGETHER) -> DataFrame:
    """Remove every word covered by a passage that also stands in a document of smaller id.

    A passage is ``window`` consecutive words (at least 8); words are runs of characters
    other than ASCII white space, compared unchanged. Passages are judged on the input,
    not on what is left of it. Returns one row per document: doc_id, n_words, n_removed,
    kept_sha256 (hash of the kept words joined by one space) and kept_text. Anchors at which
    more than ``most_together`` different fragments meet are compared window by window, with
    the same result.

    A null or empty text has no words. A null id counts as smaller than all others.
    Different texts with one id, or with none, are documents of their own, one after the
    other. Equal rows with one id get equal results; they aren't repeats of each other.
    Other columns are ignored. An empty table gives an empty result.
    """
    if window < SEED_WORDS:
        raise ValueError(f"window must be at least {SEED_WORDS} words")
    texts, numbers = numbered_texts(docs, id_col, text_col)
    runs = repeated_runs(texts, _cutter(window), _slicer(window), _extender(window), within_text=False,
                         most_together=most_together)
    kept = texts.join(runs_by_text(runs), "doc_id", "left").mapInArrow(_remover(window), RESULT_SCHEMA)
    return original_ids(kept, numbers)


def _cutter(window: int):
    def cut(texts: PackedTexts) -> tuple[Fragments, np.ndarray]:
        starts, ends, bounds = words(texts)
        units = word_hashes(texts.data, starts, ends)
        return anchored_fragments(units, gram_hashes(units, SEED_WORDS), bounds, window), bounds
    return cut


def _slicer(window: int):
    def slices(text: bytes, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        own = text.split()
        return [b" ".join(own[a:b + window]) for a, b in zip(first.tolist(), last.tolist())]
    return slices


def _classes(*columns: np.ndarray) -> np.ndarray:
    """Number the distinct rows of some integer columns."""
    order = np.lexsort(columns)
    new = np.zeros(len(order), bool)
    for column in columns:
        column = column[order]
        new[1:] |= column[1:] != column[:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _extensions(units: np.ndarray, start: np.ndarray, room: np.ndarray, group: np.ndarray, step: int,
                most: int) -> list[np.ndarray]:
    """Classes of fragments that agree over 0, 1, ... ``most`` words from the seed on, -1 beyond their end."""
    out = [group]
    for i in range(most):
        now = np.full(len(group), -1)
        inside = np.flatnonzero(room > i)
        if len(inside):
            now[inside] = _classes(units[start[inside] + step * i], out[-1][inside])
        out.append(now)
    return out


def _extender(window: int):
    def extend(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        doc_id = table["doc_id"].to_numpy()
        first, last = table["first"].to_numpy().astype(np.int64), table["last"].to_numpy().astype(np.int64)
        offset = table["anchor"].to_numpy() - first
        parts = [], [], []
        base = 0
        for texts in packed_texts(table["piece"], 1 << 30):
            starts, ends, bounds = words(texts)
            for part, value in zip(parts, (word_hashes(texts.data, starts, ends).view(np.int64),
                                           bounds[:-1] + base, np.diff(bounds))):
                part.append(value)
            base += len(starts)
        units, begin, length = map(np.concatenate, parts)
        seed = begin + offset
        group = _classes(table["key"].to_numpy())
        around = window - SEED_WORDS
        left = _extensions(units, seed - 1, offset, group, -1, around)
        right = _extensions(units, seed + SEED_WORDS, length - offset - SEED_WORDS, group, 1, around)
        found = [], [], []
        for i in range(around + 1):
            whole = np.flatnonzero((left[i] >= 0) & (right[around - i] >= 0))
            if not len(whole):
                continue
            a, b, d = left[i][whole], right[around - i][whole], doc_id[whole]
            order = np.lexsort((d, b, a))
            a, b, d = a[order], b[order], d[order]
            new = np.ones(len(order), bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            later = d > d[np.flatnonzero(new)[np.cumsum(new) - 1]]
            at = whole[order[later]]
            for part, value in zip(found, (doc_id[at], first[at] + offset[at] - i, at)):
                part.append(value)
        if not found[0]:
            return (np.zeros(0, np.int64),) * 3
        doc, start, at = map(np.concatenate, found)
        order = np.lexsort((start, at))
        doc, start, at = doc[order], start[order], at[order]
        joins = np.zeros(len(doc), bool)
        joins[1:] = (at[1:] == at[:-1]) & (start[1:] == start[:-1] + 1)
        heads = np.flatnonzero(~joins)
        return doc[heads], start[heads], start[np.append(heads[1:], len(doc))[:len(heads)] - 1]
    return extend


def _remover(window: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept_sha256", pa.string()), ("kept_text", pa.string())])

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column("text").cast(pa.large_binary()), batch.column("runs")
            rows = []
            for i in range(batch.num_rows):
                own = (texts[i].as_py() or b"").split()
                n = len(own)
                if lists[i].is_valid:
                    runs = pa.RecordBatch.from_struct_array(lists[i].values)
                    gone = covered(runs["first"].to_numpy(), runs["last"].to_numpy() + window - 1, n)
                    own = [word for a, b in zip(*runs_from_mask(~gone)) for word in own[a:b + 1]]
                kept = b" ".join(own)
                rows.append((n, n - len(own), hashlib.sha256(kept).hexdigest(), kept.decode()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)
    return removed

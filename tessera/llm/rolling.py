"""Vectorised hashing of packed texts: grams, sliding minima and anchored fragments.

All functions work on numpy arrays that hold the units (bytes or words) of many
texts one after another, so that a task spends its time in numpy and not in a
Python loop over texts. Hashes are 64-bit and wrap around on purpose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
BASE = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Position bits of a sliding minimum. No string of Spark's has more than 2**31 - 1 bytes.
POSITION_BITS = 31
POSITION_MASK = np.uint64((1 << POSITION_BITS) - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    out = values ^ (values >> np.uint64(30))
    out *= MIX_1
    out ^= out >> np.uint64(27)
    out *= MIX_2
    out ^= out >> np.uint64(31)
    return out


BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * GOLDEN)


class _Powers:
    """Powers of BASE and of its inverse, extended when a longer text arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", BASE), ("down", BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


POWERS = _Powers()


@dataclass
class PackedTexts:
    """Some rows' texts as UTF-8 bytes: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    rows: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def packed_texts(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[PackedTexts]:
    """Cut a string column into runs of whole texts of about ``most_bytes`` bytes.

    A null counts as an empty text. A longer text makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(bounds, bounds[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield PackedTexts(np.arange(start, end), data[bounds[start]:bounds[end]], bounds[start:end + 1] - bounds[start])
        start = end


def words(texts: PackedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of bytes other than ASCII white space): starts, ends, and bounds per text."""
    data, bounds = texts.data, texts.bounds
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~WHITE_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = POWERS.upto(len(data) + 1)
    terms = BYTE_VALUES[data]
    terms *= up[:-1]
    terms[WHITE_SPACE[data]] = 0
    sums = np.add.reduceat(terms, starts)
    sums *= down[starts]
    sums += (ends - starts).astype(np.uint64) * GOLDEN
    return mix(sums)


def gram_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive unit values."""
    n = max(0, len(units) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out *= np.uint64(BASE)
        out += units[i:i + n]
    return mix(out)


def byte_gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of every run of 32 consecutive bytes, built from 8-byte words."""
    n = max(0, len(data) - 31)
    if not n:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    eights = np.ndarray(len(data) - 7, np.uint64, data.data, strides=(1,)) * GOLDEN
    eights ^= eights >> np.uint64(32)
    pairs = eights[:-8] * MIX_1
    pairs += eights[8:]
    pairs ^= pairs >> np.uint64(29)
    out = pairs[:-16] * MIX_2
    out += pairs[16:]
    return mix(out)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


@dataclass
class Fragments:
    """Runs of windows that share one anchor.

    The windows of fragment ``i`` start at ``first[i]`` .. ``last[i]``; ``anchor`` is
    where the shared gram stands, ``key`` its hash and ``content`` a hash of all units
    that the windows cover.
    """

    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    content: np.ndarray


def anchored_fragments(units: np.ndarray, grams: np.ndarray, bounds: np.ndarray, window: int) -> Fragments:
    """Deal all windows of ``window`` units within texts to their anchors.

    A window's anchor is its gram of least hash, the leftmost of equal ones. Equal
    windows therefore have equal anchors at equal offsets, wherever they stand, and
    repeats can be found anchor by anchor. ``bounds`` cuts ``units`` into texts.
    """
    gram = len(units) - len(grams) + 1
    lengths = np.diff(bounds)
    if len(units) < window or not (lengths >= window).any():
        none = np.zeros(0, np.int64)
        return Fragments(none, none, none, none, none)
    order = (grams & ~POSITION_MASK) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_minimum(order, window - gram + 1) & POSITION_MASK).astype(np.int64)
    whole = np.zeros(len(units) + 1, np.int8)
    fits = lengths >= window
    np.add.at(whole, bounds[:-1][fits], 1)
    np.add.at(whole, bounds[1:][fits] - window + 1, -1)
    starts = np.flatnonzero(np.cumsum(whole[:-1], dtype=np.int8))
    anchor = anchor[starts]
    change = np.flatnonzero(anchor[1:] != anchor[:-1])
    heads = np.concatenate(([0], change + 1))
    tails = np.concatenate((change, [len(starts) - 1]))
    first, last, at = starts[heads], starts[tails], anchor[heads]
    up, down = POWERS.upto(len(units) + 1)
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * up[:-1], out=sums[1:])
    content = (sums[last + window] - sums[first]) * down[first]
    content += (last - first).astype(np.uint64) * GOLDEN
    return Fragments(at, first, last, grams[at].view(np.int64), mix(content).view(np.int64))

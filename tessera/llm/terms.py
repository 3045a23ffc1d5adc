"""Cutting packed texts into words of chosen characters, lower-cased in A-Z only."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tessera.llm.rolling import PackedTexts, WHITE_SPACE, words

SPACE = 0x20


def folding(digits: bool) -> np.ndarray:
    """For each byte what it counts as: A-Z as a-z, letters, other characters and maybe digits as themselves, the rest as a space."""
    table = np.full(256, SPACE, np.uint8)
    same = [*range(0x61, 0x7B), *range(0x80, 0x100), *(range(0x30, 0x3A) if digits else ())]
    table[same] = same
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


LETTERS = folding(digits=False)
LETTERS_AND_DIGITS = folding(digits=True)


def folded(texts: PackedTexts, table: np.ndarray) -> PackedTexts:
    """The same texts with every separator as a space."""
    return PackedTexts(texts.rows, table[texts.data], texts.bounds)


def encoded_words(texts: PackedTexts) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word's number in the texts' dictionary, the dictionary, and the text that each word stands in."""
    starts, ends, bounds = words(texts)
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    letters = texts.data[~WHITE_SPACE[texts.data]] if len(texts.data) else texts.data
    own = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    own = own.dictionary_encode()
    return own.indices.to_numpy(), own.dictionary, np.repeat(np.arange(len(texts.rows)), np.diff(bounds))

"""Drawing documents that resemble a target text collection.

Features are words and pairs of neighbouring words, hashed into buckets by CRC-32. An
Aho-Corasick automaton holds the distinct words of some texts, each between two
delimiters, with its checksum and length. A scan emits these in text order, and the
checksum of a pair follows from its two words' by arithmetic, without building the pair.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.rolling import packed_texts
from tessera.llm.terms import LETTERS_AND_DIGITS, folded
from tessera.operators.ranking import global_row_number
from tessera.session import checkpoint_root

#: Bytes of text that share an automaton. Larger ones hold more words and leave the processor's cache.
SCAN_BYTES = 1 << 20
#: Bits of a payload that hold a word's length; its checksum stands above them.
LENGTH_BITS = 31
END_OF_TEXT = -1


def resample_by_importance(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           target_text_col: str = "text", buckets: int = 10_000, percent: int = 25, min_words: int = 20,
                           seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, those like the target more often.

    Words are runs of letters, digits and characters from U+0080 on, after lower-casing A-Z.
    A bucket gains floor(1000 * ln(its smoothed share in the target / in the documents)); a
    document's weight is the mean gain of its features, rounded down, or 0 without any. Its
    score adds Gumbel noise drawn from its id and ``seed``, so reruns draw the same. The
    highest scores among documents of ``min_words`` words or more are drawn.

    Returns doc_id, n_features, weight, score and rank (1 for the highest score drawn, null if
    not drawn); ties go to the smaller id. A null text has no words. A null id is hashed as
    an empty string and comes first in a tie; rows that repeat an id have the same noise.
    Other columns are ignored, and empty tables are fine.
    """
    checkpoint_root(docs.sparkSession)
    hashed = hashed_features(docs, id_col, text_col, buckets).checkpoint()
    gains = bucket_gains(bucket_counts(hashed, buckets),
                         bucket_counts(hashed_features(target, None, target_text_col, buckets), buckets))
    weighed = hashed.mapInArrow(_weighing(gains), "doc_id long, n_words long, n_features long, weight long")
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                               1, 8), 16, 10).cast("long")
    gumbel = -F.log(-F.log((noise + 0.5) / F.lit(float(1 << 32))))
    scored = (weighed.withColumn("score", F.col("weight") + F.floor(gumbel * 1000).cast("long"))
              .withColumn("may", F.col("n_words") >= min_words))
    drawn = F.floor(F.lit(percent) * hashed.where(F.col("n_words") >= min_words).agg(F.count(F.lit(1)).alias("n")).scalar() / 100)
    ranked = global_row_number(scored, [F.desc("may"), F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")],
                               rank_type="long")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("may") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def hashed_features(rows: DataFrame, id_col: str | None, text_col: str, buckets: int) -> DataFrame:
    """doc_id, n_words and the bucket of every feature, as packed 4-byte numbers."""
    row_id = F.lit(None) if id_col is None else rows[id_col]
    return rows.select(row_id.cast("long").alias("doc_id"), rows[text_col].cast("string").alias("text")).mapInArrow(
        _hashing(buckets), "doc_id long, n_words long, buckets binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column("buckets"):
                total += np.bincount(np.frombuffer(own.as_buffer(), np.uint32), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = (hashed.select("buckets").mapInArrow(counted, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over its share in the source."""
    n, s, t = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def _weighing(gains: np.ndarray):
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [gains[np.frombuffer(b.as_buffer(), np.uint32)] for b in batch.column("buckets")]
            size = [len(g) for g in own]
            weight = [int(g.sum()) // max(1, n) for g, n in zip(own, size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(size, pa.int64()), pa.array(weight, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])
    return weighed


def _hashing(buckets: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in packed_texts(batch.column("text"), SCAN_BYTES):
                plain = folded(texts, LETTERS_AND_DIGITS)
                data, bounds = plain.data.tobytes(), plain.bounds.tolist()
                # each byte as one character, so that lengths are bytes and any text can be read
                found = scanned([data[a:b].decode("latin-1") for a, b in zip(bounds[:-1], bounds[1:])])
                ends = np.flatnonzero(found == END_OF_TEXT)
                n_words = np.diff(ends, prepend=-1) - 1
                word, pair, first = feature_checksums(found, ends)
                own = [np.concatenate((w, p)).astype(np.uint32).tobytes() for w, p in zip(
                    np.split(word % np.uint32(buckets), np.cumsum(n_words)[:-1]),
                    np.split(pair % np.uint32(buckets), np.searchsorted(first, ends[:-1])))]
                part = batch.slice(int(texts.rows[0]), len(texts.rows))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_words), pa.array(own, pa.binary())],
                                                 ["doc_id", "n_words", "buckets"])
    return hashed


def scanned(texts: list[str]) -> np.ndarray:
    """The payloads of all words in order, and END_OF_TEXT after each text. Words stand between spaces."""
    joined = " " + " \n ".join(texts) + " \n "
    automaton = ahocorasick.Automaton()
    for word in set(joined.split(" ")) - {"", "\n"}:
        automaton.add_word(f" {word} ", zlib.crc32(word.encode("latin-1")) << LENGTH_BITS | len(word))
    automaton.add_word(" \n ", END_OF_TEXT)
    automaton.make_automaton()
    return np.fromiter((payload for _, payload in automaton.iter(joined)), np.int64)


def feature_checksums(found: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every word and of every pair in one text, and where each pair's first word stands."""
    crc, length = (found >> LENGTH_BITS).astype(np.uint32), found & ((1 << LENGTH_BITS) - 1)
    inside = found != END_OF_TEXT
    first = np.flatnonzero(inside[:-1] & inside[1:])
    space = np.full(len(first), zlib.crc32(b" "), np.uint32)
    pair = followed(followed(crc[first], space, np.ones(len(first), np.int64)), crc[first + 1], length[first + 1])
    return crc[inside], pair, first


def followed(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of strings put together, from both parts' checksums and the second part's length."""
    out = first.copy()
    for i in range(int(length.max(initial=0)).bit_length()):
        own = np.flatnonzero(length >> i & 1)
        out[own] = _looked_up(_zeros(i), out[own])
    return out ^ second


def _looked_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0, crc & 255] ^ table[1, crc >> 8 & 255] ^ table[2, crc >> 16 & 255] ^ table[3, crc >> 24]


@cache
def _zeros(power: int) -> np.ndarray:
    """What 2 ** power zero bytes make of a checksum: a table for each of its four bytes."""
    if power:
        half = _zeros(power - 1)
        return _looked_up(half, half)
    table = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table

"""Importance resampling against features built as strings."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tessera.llm.importance_resampling import followed, resample_by_importance

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + pairs]


def plainly(docs, target):
    source, wanted = Counter(), Counter()
    for _, text, *_ in docs:
        source.update(features(text)[1])
    for text, in target:
        wanted.update(features(text)[1])
    s, t = source.total(), wanted.total()
    rows = []
    for doc_id, text, *_ in docs:
        n_words, own = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in own]
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words])
    may = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(may[:25 * len(may) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_against_features_built_as_strings(spark):
    random.seed(13)
    vocabulary = ["ka", "LO", "mié", "x1", "É", "a" * 300, "漢字", "ru-ta"]
    docs = [(i, random.choice([" ", "\n", ". "]).join(random.choices(vocabulary[i % 3:], k=random.randint(0, 60))), 5, "clash")
            for i in range(300)] + [(1000, None, 1, "x"), (1001, "", 1, "x"), (1002, "one", 1, "x"), (1003, "ka lo " * 4000, 1, "x")]
    target = [(" ".join(random.choices(vocabulary[4:], k=30)),) for _ in range(20)] + [(None,)]
    found = resample_by_importance(spark.createDataFrame(docs, "doc_id long, text string, rank int, score string").repartition(5),
                                   spark.createDataFrame(target, "text string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plainly(docs, target)


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (None, "b " * 30), (3, "c " * 30), (3, "c " * 30)], "doc_id long, text string")
    nothing = docs.where("false")
    assert resample_by_importance(nothing, docs).count() == 0
    found = resample_by_importance(docs, nothing).collect()
    assert len(found) == 4 and [r["rank"] for r in found if r["rank"]] == [1]


def test_checksums_of_joined_strings():
    parts = [(b"", b""), (b"a", b""), (b"", b"b" * 9), (b"abc", b"d"), (b"x" * 77, b"yz" * 5000)]
    first, second = (np.array([zlib.crc32(p[i]) for p in parts], np.uint32) for i in (0, 1))
    joined = followed(first, second, np.array([len(b) for _, b in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]

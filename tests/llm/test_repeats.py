"""Repeated passages and substrings against brute force, on invented texts."""

import hashlib
import random

import pytest

from tessera.llm.repeated_passages import remove_repeated_passages
from tessera.llm.repeated_substrings import parted_below, remove_repeated_substrings, rotation_order

ODD = [(1000, None), (1001, ""), (1002, "a " * 300), (1003, "a " * 200), (1005, "ab" * 200), (1006, " \t\n "), (None, "x")]


def invented(seed, vocabulary, length):
    random.seed(seed)
    shared = [random.choices(vocabulary, k=length + random.randint(-2, 20)) for _ in range(5)]
    rows = []
    for i in range(80):
        words = []
        for _ in range(random.randint(0, 8)):
            words += random.choice(shared) if random.random() < 0.5 else random.choices(vocabulary, k=random.randint(1, 30))
        rows.append((i * 3 - 50, " ".join(words)))
    return rows + ODD + [(1004, rows[3][1])]


def passages(rows, window):
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            first[key] = min(first.get(key, i), i)
    for i, text in rows:
        words = (text or "").split()
        gone = [False] * len(words)
        for s in range(len(words) - window + 1):
            if first[tuple(words[s:s + window])] < i:
                gone[s:s + window] = [True] * window
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        yield i, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()


def substrings(rows, length):
    first = {}
    rows = [(i, (text or "").encode()) for i, text in rows]
    for i, data in rows:
        for s in range(len(data) - length + 1):
            key = data[s:s + length]
            first[key] = min(first.get(key, (i, s)), (i, s))
    for i, data in rows:
        gone = [False] * len(data)
        for s in range(len(data) - length + 1):
            if first[data[s:s + length]] < (i, s):
                gone[s:s + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and (j == 0 or not gone[j - 1]) for j, g in enumerate(gone))
        yield i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def by_id(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0] or 0))


#: How many fragments may meet at an anchor: nearly all go window by window, some do, none does.
TOGETHER = (1, 6, 5000)


@pytest.mark.parametrize("together", TOGETHER)
@pytest.mark.parametrize("window,vocabulary", [(9, "a b c d é ff".split()), (50, [f"w{i}" for i in range(500)])])
def test_passages(spark, window, vocabulary, together):
    rows = invented(1, vocabulary, window)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = remove_repeated_passages(docs, window=window, most_together=together).drop("kept_text").collect()
    real = [r for r in rows if r[0] is not None]
    assert by_id(found) == by_id([*passages(real, window), (None, 1, 0, hashlib.sha256(b"x").hexdigest())])


@pytest.mark.parametrize("together", TOGETHER)
@pytest.mark.parametrize("length,vocabulary", [(32, "a b c d é ff".split()), (100, [f"w{i}" for i in range(500)])])
def test_substrings(spark, length, vocabulary, together):
    rows = invented(2, vocabulary, length // 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = remove_repeated_substrings(docs, length=length, most_together=together).drop("kept_bytes").collect()
    real = [r for r in rows if r[0] is not None]
    assert by_id(found) == by_id([*substrings(real, length), (None, 1, 0, 0, hashlib.sha256(b"x").hexdigest())])


def test_transform_finds_all_short_common_prefixes():
    import numpy as np
    data = np.frombuffer(bytes(random.Random(3).choices(b"ab", k=400)), np.uint8)
    twice = np.concatenate((data, data))
    for length in (1, 3, 7, 20):
        order = rotation_order(data, length)
        heads = [twice[i:i + length].tobytes() for i in order]
        assert heads == sorted(heads)
        expected = [True] + [a != b for a, b in zip(heads, heads[1:])]
        assert parted_below(data[order - 1], length).tolist() == expected


def test_same_id_twice_and_other_columns(spark):
    # made up for the test: one row delivered twice, and columns named like the results
    text = " ".join(map(str, range(80)))
    docs = spark.createDataFrame([(1, text, 5, "x"), (1, text, 5, "x")], "doc_id long, text string, n_words int, runs string")
    for docs in (docs.coalesce(1), docs.repartition(2)):
        assert {tuple(r)[:3] for r in remove_repeated_passages(docs).collect()} == {(1, 80, 0)}
        assert {tuple(r)[:3] for r in remove_repeated_substrings(docs).collect()} == {(1, len(text), 0)}


def test_texts_that_share_an_id_or_have_none(spark):
    one, other, own = (" ".join(f"{c}{i}" for i in range(80)) for c in "abc")
    docs = spark.createDataFrame([(2, one), (2, own), (None, other), (None, "x y"), (3, one), (3, other)], "doc_id long, text string")
    for found, unit in ((remove_repeated_passages(docs), "n_words"), (remove_repeated_substrings(docs), "n_bytes")):
        assert sorted((r.doc_id or 0, r[unit] > 10, r.n_removed == r[unit]) for r in found.collect()) == [
            (0, False, False), (0, True, False), (2, True, False), (2, True, False), (3, True, True), (3, True, True)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == remove_repeated_substrings(docs).count() == 0


def test_texts_are_shuffled_once(spark):
    docs = spark.createDataFrame([(i, f"{i} " + "one two three " * 50) for i in range(20)], "doc_id long, text string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        for found in (remove_repeated_passages(docs), remove_repeated_substrings(docs)):
            found.collect()
            assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)

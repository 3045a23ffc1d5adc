"""Exact copies, similar documents and similar vectors against brute force, on invented rows."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from tessera.llm import similar_documents
from tessera.llm.exact_dedup import drop_exact_copies, exact_copies
from tessera.llm.similar_documents import drop_near_duplicates, near_duplicates
from tessera.llm.similar_vectors import nearest_points, shortest_vectors, similar_vectors

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def test_exact_copies(spark):
    texts = [None, "", "A b", "a B", "É", "é", "a b ", "x" * 5000, "X" * 5000, "É"]
    rows = [(i * 3, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(4)
    same = {}
    for i, text, _ in rows:
        same.setdefault((text or "").translate(LOWER), []).append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in same.items() for i in ids}
    assert {r[0]: tuple(r)[1:] for r in exact_copies(docs).collect()} == expected
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.collect()} == {max(ids) for ids in same.values()}


def test_exact_copies_of_nothing_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies(docs).count() == 0
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (4, "a")], "doc_id long, text string")
    assert sorted((r.text_sha256[:4], r.keep_id or 0, r.kept) for r in exact_copies(docs).collect()) == sorted(
        [(hashlib.sha256(t).hexdigest()[:4], k, kept) for t, k, kept in ((b"a", 4, False), (b"a", 4, True), (b"b", 0, True))])


def test_similar_documents(spark):
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é"]
    base = [random.choices(vocabulary, k=random.randint(3, 200)) for _ in range(12)]
    rows = []
    for i in range(200):
        words = list(random.choice(base))
        for _ in range(random.randint(0, 8)):
            words[random.randrange(len(words))] = random.choice(vocabulary)
        rows.append((i * 7 - 100, " ".join(words) if i % 2 else " \n".join(words).upper().replace("É", "é")))
    rows += [(9000, None), (9001, ""), (9002, " "), (9003, "a b"), (9004, "A  B"), (9005, "a b c"), (9006, "a " * 50)]
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    root = groups(sorted(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in near_duplicates(docs, shingle=4).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    kept = drop_near_duplicates(docs, shingle=4)
    assert {r.doc_id for r in kept.collect()} == set(root.values()) and kept.columns == docs.columns


@pytest.mark.parametrize("few_rows", [0, similar_documents.FEW_ROWS])
def test_groups_larger_than_a_block_and_crowded_nodes(spark, monkeypatch, few_rows):
    monkeypatch.setattr(similar_documents, "FEW_ROWS", few_rows)
    random.seed(5)
    base = [[f"w{random.randrange(10 ** 6)}" for _ in range(200)] for _ in range(3)]
    rows = []
    for i in range(240):
        words = list(base[i % 3])
        for _ in range(random.randint(0, 9)):
            words[random.randrange(200)] = f"x{random.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(w[j:j + 5]) for w in [t.split()] for j in range(196)} for i, t in rows}
    root = groups(sorted(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), small_node=4, block_rows=10)
    assert {r.doc_id: r.component_id for r in found.collect()} == root


def test_rows_that_share_an_id_or_have_none(spark):
    one, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"x{i}" for i in range(50))
    rows = [(None, one), (None, other), (None, one), (2, one), (2, other), (5, "alone " * 9), (None, "y z"), (None, "y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == 4
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == sorted(
        [(2, one), (2, other), (5, "alone " * 9), (None, "y z")], key=str)


def test_lattice_points_are_the_nearest():
    around = shortest_vectors()
    assert around.shape == (240, 8)
    at = np.random.default_rng(0).normal(size=(500, 8)) * 3
    point = nearest_points(at)
    distance = ((at - point) ** 2).sum(axis=1)
    assert all((((at - point - v) ** 2).sum(axis=1) >= distance - 1e-9).all() for v in around)


def test_similar_vectors(spark):
    random.seed(7)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 32))
    rows = []
    for i in range(300):
        vector = centres[i % 6] + rng.normal(size=32) * rng.choice([0.05, 0.2, 2.0])
        rows.append((i * 2, (vector * 10.0 ** (i % 3)).tolist(), i % 3))
    rows += [(1001, None, 1), (1003, [0.0] * 32, 1), (1005, [float("nan")] * 32, 1), (1007, rows[0][1], None),
             (1009, rows[0][1], 0), (1011, [None] + rows[0][1][1:], 0), (1013, [], 1), (1015, [1.0, 2.0], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:300] + [rows[304]]}
    label = {i: x for i, _, x in rows}
    links = {i: {j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93} for i in unit}
    n_true = sum(map(len, links.values()))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    found = {r.vec_id: r for r in similar_vectors(vectors).collect()}
    assert found.keys() == label.keys()
    assert all(r.n_links <= len(links.get(i, ())) for i, r in found.items())
    assert sum(r.n_links for r in found.values()) >= 0.95 * n_true > 0
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert all(found[i].kept for i in (1001, 1003, 1005, 1007, 1011, 1013, 1015))


def test_many_equal_vectors(spark):
    near = [1.0, 0.1, 0.0]
    rows = [(i, [2.0, 0.0, 0.0], 1) for i in range(3000)] + [(5000 + i, near, 1) for i in range(10)] + [(9000, [2.0, 0.0, 0.0], 2)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert found == {i: (0, 9000) if i == 9000 else (3009, 0) for i, _, _ in rows}


def test_no_vectors_and_no_documents(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0

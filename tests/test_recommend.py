import itertools
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from tessera.plans import rating_model
from tests.conftest import rows


def _ratings(spark, triples):
    return spark.createDataFrame(triples, "user_id long, movie_id long, rating double")


def _brute_moments(triples):
    by_user = defaultdict(list)
    for u, i, x in triples:
        by_user[u].append((i, x))
    acc = {}
    for items in by_user.values():
        for (i, x), (j, y) in itertools.permutations(items, 2):
            if i >= j:
                continue
            m = acc.setdefault((i, j), [0, None, None, None, None, None])
            m[0] += y is not None
            for k, v in enumerate([x, y, None if x is None else x * x,
                                   None if y is None else y * y,
                                   None if x is None or y is None else x * y], start=1):
                if v is not None:
                    m[k] = (m[k] or 0) + v
    return sorted((i, j, *m) for (i, j), m in acc.items())


def test_rating_model_is_stored_and_keeps_held_out_ratings_apart(spark, scratch):
    data = [(1, 10, 5.0, 1), (1, 11, 1.0, 2), (1, 11, 2.0, 2), (1, 12, 4.0, 2), (1, 13, None, 9), (2, 10, 4.0, 5), (3, 11, 1.0, 1)]
    ratings = spark.createDataFrame(data, "user_id long, movie_id long, rating double, rated_at int")
    marked = rating_model.with_held_out(ratings)
    assert rows(marked, "user_id", "movie_id", "rating", "held_out") == [
        (1, 10, 5.0, False), (1, 11, 2.0, False), (1, 12, 4.0, True), (2, 10, 4.0, False), (3, 11, 1.0, False)]
    rating_model.fit(marked.filter("NOT held_out"), f"{scratch}/model", movie_weight=2, user_weight=1)
    new = spark.createDataFrame([(1, 10), (9, 99)], "user_id long, movie_id long")
    # mean 3; movie 10 is (2 + 1) / 4 above it, 11 is (1 + 2) / 4 below; user 1 adds (1.25 - 0.25) / 3
    got = {r.user_id: r.predicted for r in rating_model.predict(new, f"{scratch}/model").collect()}
    assert got == {1: pytest.approx(3 + 0.75 + 1 / 3), 9: pytest.approx(3.0)}

from collections import Counter

from tessera.plans import friends as plan
from tessera.sources.writers import show_report
from tests.conftest import rows


def _edges(spark, pairs, both=True):
    data = [(a, b) for a, b in pairs] + ([(b, a) for a, b in pairs] if both else [])
    return spark.createDataFrame(data, "src long, dst long")


def test_recommendation_example(spark):
    edges = _edges(spark, [(3, 1800), (3, 20), (20, 1800), (20, 4)])
    got = {(r.f1, r.f2): (r.mutual, r.n, r.score) for r in plan.friend_recommendations(edges).collect()}
    assert got[("4", "1800")] == (1, 1, 1.0)
    assert got[("4", "3")] == (1, 1, 1.0)
    assert got[("20", "1800")][:2] == (1, 3)
    assert got[("3", "1800")][:2] == (1, 3)
    assert got[("3", "20")][:2] == (1, 3)
    assert got[("4", "20")] == (0, 2, 0.0)


def test_candidates_multiset(spark):
    # src 1 lists 2 twice and 3 once; 1 also lists itself.
    edges = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (1, 1)], "src long, dst long")
    got = Counter(tuple(r) for r in plan.friend_candidates(edges, block_size=2).collect())
    assert got == Counter({("2", "1", 0): 2, ("3", "1", 0): 1, ("3", "2", 1): 2,
                           ("2", "1", 1): 2, ("3", "1", 1): 1})


def test_suggestions_exclude_friends(spark):
    edges = _edges(spark, [(1, 2), (1, 3), (2, 3), (3, 4), (2, 5)])
    got = sorted(rows(plan.friend_suggestions(edges, k=10)))
    assert got == [(1, 4, 1, 1), (1, 5, 1, 2), (2, 4, 1, 1), (3, 5, 1, 1), (4, 1, 1, 1), (4, 2, 1, 2),
                   (5, 1, 1, 1), (5, 3, 1, 2)]


def test_adjacency_keeps_repeats(spark):
    edges = spark.createDataFrame([(1, 3), (1, 2), (1, 3), (2, 2)], "src long, dst long")
    assert rows(plan.adjacency_lists(edges)) == [(1, [2, 3, 3]), (2, [2])]


def test_influence_of_a_small_graph(spark):
    # 1 and 2 list each other, both list 3, which lists nobody; 4 is only known by a self-loop
    edges = _edges(spark, [(1, 2), (1, 2), (2, 1), (1, 3), (2, 3), (4, 4)], both=False)
    got = {r.member: (r.n_listed_by, r.influence) for r in plan.member_influence(edges).collect()}
    assert {m: n for m, (n, _) in got.items()} == {1: 1, 2: 1, 3: 2, 4: 0}
    values = {m: x for m, (_, x) in got.items()}
    assert abs(sum(values.values()) - 1) < 1e-9
    idle = values[3] + values[4]
    given = {1: values[2] / 2, 2: values[1] / 2, 3: (values[1] + values[2]) / 2, 4: 0}
    for member, received in given.items():
        assert abs(values[member] / (0.15 / 4 + 0.85 * (received + idle / 4)) - 1) < 1e-4


def test_influence_with_members_that_list_nobody_in_a_shuffled_join(spark):
    edges = _edges(spark, [(1, 2), (2, 1), (1, 3)], both=False)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    expected = rows(plan.member_influence(edges))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large graphs
    try:
        assert [r[:2] for r in rows(plan.member_influence(edges))] == [r[:2] for r in expected] == [(1, 1), (2, 1), (3, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_influence_without_members(spark):
    assert plan.member_influence(_edges(spark, [], both=False)).count() == 0


def test_links_of_pairs_match_the_link_rows(spark):
    edges = _edges(spark, [(1, 2), (1, 2), (1, 1), (1, 3), (2, 3), (3, 1), (4, 1), (4, 5), (4, 6)], both=False)
    expected = Counter()
    for f1, f2, link in plan.friend_candidates(edges).collect():
        expected[int(f2), int(f1), link] += 1
    got = {(r.a, r.b, link): n for r in plan.linked_pairs(edges, block_size=2).collect()
           for link, n in ((1, r.mutual), (0, r.direct)) if n}
    assert got == expected


def test_report_in_an_order_is_stored_as_parquet(spark):
    report = show_report(spark.createDataFrame([(1, "a"), (2, None)], "n long, t string"), 1, ["n"])
    assert rows(report) == [(1, "a"), (2, None)]
    assert all(name.endswith(".parquet") for name in report.inputFiles()) and report.inputFiles()

"""Options that change a report's rule from its default."""

from tessera.plans import enrolment, friends, travel
from tests.conftest import rows


def test_ignore_zero_keeps_routes_with_free_offers(spark):
    df = spark.createDataFrame([("X", 0.0, "a"), ("X", 100.0, "b"), ("X", 100.0, "c")],
                               "route string, air_price double, airline string")
    assert rows(travel.cheapest_flights(df)) == []
    assert rows(travel.cheapest_flights(df, ignore_zero=True)) == [("X", 100.0, "b"), ("X", 100.0, "c")]


def test_sum_denominator_is_a_true_share(spark):
    df = spark.createDataFrame([("A", "d", "M", 1, 1, 0), ("A", "d", "M", 1, 3, 0), ("B", "d", "F", 1, 4, 0)],
                               "state string, district string, gender string, pin_code int, "
                               "ids_generated int, enrolments_rejected int")
    assert rows(enrolment.state_gender_share(df)) == [("A", 400.0)]
    assert rows(enrolment.state_gender_share(df, denominator="sum")) == [("A", 50.0)]


def test_exclude_existing_friends(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (3, 1), (2, 3), (3, 2), (3, 4), (4, 3)],
                                  "src long, dst long")
    pairs = {(r.f1, r.f2) for r in friends.friend_recommendations(edges, exclude_existing=True).collect()}
    assert pairs == {("4", "1"), ("4", "2")}

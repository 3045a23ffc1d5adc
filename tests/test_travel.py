from tessera.plans import travel as plan
from tests.conftest import rows

SCHEMA = "route string, air_price double, airline string, car_price double, car_vendor string, hotel_price double, hotel string"


def test_cheapest_offers_and_bundles(spark):
    df = spark.createDataFrame([
        ("X", 0.0, "a0", 5.0, "c", 5.0, "h"), ("X", 100.0, "a1", 5.0, "c", 5.0, "h"),
        ("Y", 100.0, "a", 20.0, "c", 50.0, "h"), ("Y", 100.0, "a", 20.0, "c", 50.0, "h"),
        ("Y", 120.0, "b", 25.0, "d", None, None), (None, 1.0, "z", 1.0, "z", 1.0, "z")], SCHEMA)
    assert rows(plan.cheapest_flights(df)) == [("Y", 100.0, "a")] * 2
    assert len(plan.cheapest_cars(df).collect()) == 4  # X twice, Y twice
    assert plan.cheapest_bundles(df).filter("route = 'Y'").count() == 8
    assert plan.cheapest_bundles(df).filter("route = 'X'").count() == 0


def _hotels(spark, data):
    return spark.createDataFrame([(h, p) for h, n, p in data for _ in range(n)], "hotel string, hotel_price double")


def test_hotel_rank_sums(spark):
    df = _hotels(spark, [("a", 3, 300.0), ("b", 2, 100.0), ("c", 1, 200.0)])
    ranked = plan.hotel_combined_rank(df).orderBy("rank").collect()
    assert [(r.hotel, r.rank_sum, r.rank) for r in ranked] == [("b", 3, 1), ("a", 4, 2), ("c", 5, 3)]
    df2 = _hotels(spark, [("a", 3, 300.0), ("b", 2, 100.0)])
    assert [r.hotel for r in plan.hotel_combined_rank(df2).orderBy("rank").collect()] == ["a", "b"]


def test_price_rank_puts_null_mean_first(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 0.0)], "hotel string, hotel_price double")
    assert [(r.hotel, r.rank) for r in plan.hotel_price_rank(df).orderBy("rank").collect()] == [
        ("b", 1), ("c", 2), ("a", 3)]


def test_top_k_ties_by_key_with_null_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("b",), (None,)], "destination string")
    assert [tuple(r) for r in plan.top_destinations(df, k=3).collect()] == [("a", 2), ("b", 2), (None, 2)]

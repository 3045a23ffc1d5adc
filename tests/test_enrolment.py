import pytest
from pyspark.sql import functions as F

from tessera.plans import enrolment as plan
from tests.conftest import rows

SCHEMA = "state string, district string, gender string, pin_code int, ids_generated int, enrolments_rejected int"


def _extract(spark):
    return spark.createDataFrame([
        ("A", "d1", "M", 1, 1, 1), ("A", "d1", "M", 1, 3, 2),
        ("A", "d1", "F", 2, 1, 0), ("B", "d2", "M", None, 0, 1)], SCHEMA)


def test_examples(spark):
    df = _extract(spark)
    assert rows(plan.district_gender_counts(df)) == [("d1", 2, 1)]
    assert rows(plan.distinct_pin_codes(df)) == [(3, 2)]
    assert rows(plan.state_gender_share(df)) == [("A", 200.0), ("B", 0.0)]
    assert rows(plan.district_share_in_top_states(df)) == [("A", "d1", 100.0)]
    assert rows(plan.rejections_by_district(df)) == [("d1", "M", 1), ("d2", "M", 1)]


def test_zero_denominator_gives_null(spark):
    df = spark.createDataFrame([("A", "d1", "M", 1, 2, 0)], SCHEMA)
    assert rows(plan.state_gender_share(df)) == [("A", None)]


def test_top_states_null_last(spark):
    df = spark.createDataFrame(
        [(None, "x", "M", 1, 1, 0), ("B", "y", "M", 1, 1, 0), ("A", "z", "M", 1, 1, 0),
         ("C", "w", "M", 1, 1, 0)], SCHEMA)
    assert [r.state for r in plan.top_states_by_share(df).collect()] == ["A", "B", "C"]


def test_approx_within_five_percent(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.1/enrolments.parquet")
    exact = df.agg(F.count_distinct("pin_code")).first()[0]
    approx = plan.approx_distinct_pin_codes(df).first().n_pin_codes
    assert approx == pytest.approx(exact, rel=0.05)


def test_area_totals_join_spellings_and_keep_null_places(spark):
    df = spark.createDataFrame([("Goa", "North ", "x", 3, 1), (" GOA", "north", "x", 1, 0), ("Goa", None, "y", 0, 0),
                                (None, "North", "x", 2, 2)],
                               "state string, district string, sub_district string, ids_generated int, enrolments_rejected int")
    assert rows(plan.area_totals(df)) == [
        ("all", None, None, None, 6, 3, pytest.approx(100 / 3)),
        ("district", "GOA", "NORTH", None, 4, 1, 20.0), ("district", "GOA", None, None, 0, 0, None),
        ("district", None, "NORTH", None, 2, 2, 50.0),
        ("state", "GOA", None, None, 4, 1, 20.0), ("state", None, None, None, 2, 2, 50.0),
        ("sub_district", "GOA", "NORTH", "X", 4, 1, 20.0), ("sub_district", "GOA", None, "Y", 0, 0, None),
        ("sub_district", None, "NORTH", "X", 2, 2, 50.0)]

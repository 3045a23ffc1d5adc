"""Time-line reports against SQL over the tables, and on small rows with ties and borders."""

from datetime import datetime, timedelta

import duckdb
import pytest

from tessera.jobs import timelines as jobs
from tessera.plans import timelines

CASES = [(jobs.tags_with_latest_rating, jobs.TAGS_WITH_LATEST_RATING_SQL), (jobs.overlapping_trips, jobs.OVERLAPPING_TRIPS_SQL),
         (jobs.user_sessions, jobs.USER_SESSIONS_SQL)]
START = datetime(2020, 1, 31, 20)


def at(hours):
    return START + timedelta(hours=hours)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_against_sql(spark, data_dir, job, sql, folder):
    con = duckdb.connect()
    for table in ("movie_tags", "movie_ratings", "travel_bookings", "events"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{table}.parquet')")
    found = job(spark, f"{data_dir}/{folder}")
    expected = con.execute(sql)
    assert found.columns == [c[0] for c in expected.description]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected.fetchall(), key=str)


def test_latest_rating_with_ties_and_later_ones(spark):
    ratings = spark.createDataFrame([(1, 1, 2.0, at(0)), (1, 1, 4.0, at(0)), (1, 1, None, at(1)), (1, 1, 5.0, at(9))],
                                    "user_id long, movie_id long, rating double, rated_at timestamp_ntz")
    tags = spark.createDataFrame([(1, 1, "a", at(-1)), (1, 1, "b", at(0)), (1, 1, None, at(8)), (1, 1, None, at(8)), (1, 2, "c", at(8))],
                                 "user_id long, movie_id long, tag string, tagged_at timestamp_ntz")
    found = timelines.tags_with_latest_rating(tags, ratings).collect()
    assert sorted((r.tag or "", r.rating or 0) for r in found) == [("", 4.0), ("", 4.0), ("a", 0), ("b", 4.0), ("c", 0)]


def test_trips_that_touch_or_span_months(spark):
    trips = [(1, "x", at(0), at(10), 1), (2, "x", at(10), at(12), 2), (3, "x", at(-2000), at(2000), 4), (3, "x", at(-2000), at(2000), 4),
             (4, "y", at(0), at(10), 8), (5, "x", at(5), at(5), 16)]
    found = timelines.overlapping_trips(spark.createDataFrame(
        trips, "booking_id long, destination string, start_ts timestamp_ntz, end_ts timestamp_ntz, n_travellers int")).collect()
    assert {r.booking_id: (r.n_trips, r.n_travellers) for r in found} == {1: (1, 4), 2: (1, 4), 3: (2, 3), 4: (0, 0)}


def test_sessions_across_midnight_and_at_the_limit(spark):
    events = [(i, at(h), 1, "purchase" if h == 4 else "click") for i, h in enumerate([0, 4, 8, 12.5, 40])]
    found = timelines.user_sessions(spark.createDataFrame(events, "event_id long, ts timestamp_ntz, user_id long, event_type string"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(at(0), at(8), 3, 1), (at(12.5), at(12.5), 1, 0), (at(40), at(40), 1, 0)]

"""Time-line jobs over the tables ``movie_tags``, ``movie_ratings``, ``travel_bookings`` and ``events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import timelines as plan
from tessera.sources.readers import read_table

TAGS_WITH_LATEST_RATING_SQL = """
SELECT t.user_id, t.movie_id, t.tag, t.tagged_at, r.rating, r.rated_at
FROM movie_tags t ASOF LEFT JOIN (
  SELECT user_id, movie_id, rated_at, max(rating) AS rating FROM movie_ratings WHERE rating IS NOT NULL GROUP BY ALL) r
ON t.user_id = r.user_id AND t.movie_id = r.movie_id AND t.tagged_at >= r.rated_at
"""
OVERLAPPING_TRIPS_SQL = """
WITH t AS (SELECT DISTINCT booking_id, destination, start_ts, end_ts, n_travellers FROM travel_bookings
  WHERE destination IS NOT NULL AND end_ts > start_ts)
SELECT a.booking_id, a.destination, a.start_ts, a.end_ts, count(b.booking_id) AS n_trips,
  CAST(coalesce(sum(b.n_travellers), 0) AS BIGINT) AS n_travellers
FROM t a LEFT JOIN t b ON a.destination = b.destination AND a.booking_id != b.booking_id
  AND b.start_ts < a.end_ts AND a.start_ts < b.end_ts
GROUP BY ALL
"""
USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 4 HOUR AS is_new FROM e),
n AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM s)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
  count(*) FILTER (event_type = 'purchase') AS n_purchases
FROM n GROUP BY user_id, number
"""


def tags_with_latest_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag with the rating that its user had last given the movie by then."""
    return plan.tags_with_latest_rating(read_table(spark, tables_dir, "movie_tags"), read_table(spark, tables_dir, "movie_ratings"))


def overlapping_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other trips and travellers are at each trip's destination at the same time."""
    return plan.overlapping_trips(read_table(spark, tables_dir, "travel_bookings"))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events in sessions separated by pauses of more than four hours."""
    return plan.user_sessions(read_table(spark, tables_dir, "events"))

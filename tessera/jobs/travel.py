"""Travel booking jobs over the ``travel_bookings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import travel as plan
from tessera.sources.readers import read_positional_csv, read_table
from tessera.sources.writers import show_report

_T = "travel_bookings"


def _top(key_cols: str, where: str = "", k: int = 20) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in key_cols.split(", "))
    return (f"SELECT {key_cols}, CAST(count(*) AS BIGINT) AS n FROM {_T} {where} "
            f"GROUP BY {key_cols} ORDER BY n DESC, {order} LIMIT {k}")


TOP_DESTINATIONS_SQL = _top("destination")
TOP_ORIGINS_SQL = _top("origin")
SEGMENT_DESTINATIONS_SQL = _top("destination", "WHERE segment_code = 1")
SEGMENT_MODES_SQL = _top("travel_mode", "WHERE segment_code = 1")
SEGMENT_DESTINATION_MODES_SQL = _top("destination, travel_mode", "WHERE segment_code = 1")
TOP_AIR_REVENUE_ORIGINS_SQL = f"""
SELECT origin, sum(car_price) AS revenue FROM {_T} WHERE segment_code IN (1, 3, 7)
GROUP BY origin ORDER BY revenue DESC NULLS LAST, origin ASC NULLS LAST LIMIT 20
"""
_HOTELS = f"""
SELECT hotel, CAST(count(*) AS BIGINT) AS n, avg(hotel_price) AS avg_price
FROM {_T} WHERE hotel IS NOT NULL GROUP BY hotel
"""
HOTEL_POPULARITY_RANK_SQL = f"""
SELECT hotel, n, CAST(row_number() OVER (ORDER BY n DESC, hotel ASC) AS INTEGER) AS rank FROM ({_HOTELS}) h
"""
HOTEL_PRICE_RANK_SQL = f"""
SELECT hotel, avg_price, CAST(row_number() OVER (ORDER BY avg_price ASC NULLS FIRST, hotel ASC) AS INTEGER) AS rank
FROM ({_HOTELS}) h
"""
HOTEL_COMBINED_RANK_SQL = f"""
WITH r AS (SELECT hotel,
  CAST(row_number() OVER (ORDER BY n DESC, hotel ASC) + row_number() OVER (ORDER BY avg_price ASC NULLS FIRST, hotel ASC) AS INTEGER) AS rank_sum
  FROM ({_HOTELS}) h)
SELECT hotel, rank_sum, CAST(row_number() OVER (ORDER BY rank_sum ASC, hotel ASC) AS INTEGER) AS rank FROM r
"""
TRIPS_BY_MONTH_SQL = f"SELECT strftime(start_ts, '%m') AS month, CAST(count(*) AS BIGINT) AS n FROM {_T} GROUP BY 1"
TRIPS_BY_DESTINATION_MONTH_SQL = f"""
SELECT destination, CAST(month(start_ts) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS n
FROM {_T} WHERE destination IS NOT NULL GROUP BY 1, 2
"""
AVG_TRIP_DURATION_SQL = f"""
SELECT destination, avg(date_diff('day', CAST(start_ts AS DATE), CAST(end_ts AS DATE))) AS avg_days
FROM {_T} WHERE destination IS NOT NULL GROUP BY destination
"""


def _cheapest(price: str, label: str) -> str:
    return f"""
SELECT b.route, b.{price}, b.{label} FROM {_T} b JOIN (
  SELECT route, min({price}) AS m FROM {_T} WHERE route IS NOT NULL AND {price} IS NOT NULL GROUP BY route
) m ON b.route = m.route AND b.{price} = m.m WHERE m.m <> 0
"""


CHEAPEST_FLIGHTS_SQL = _cheapest("air_price", "airline")
CHEAPEST_CARS_SQL = _cheapest("car_price", "car_vendor")
CHEAPEST_HOTELS_SQL = _cheapest("hotel_price", "hotel")
TRAVEL_BUNDLE_SQL = f"""
SELECT f.route, f.air_price, f.airline, c.car_price, c.car_vendor, h.hotel_price, h.hotel
FROM ({CHEAPEST_FLIGHTS_SQL}) f JOIN ({CHEAPEST_CARS_SQL}) c ON f.route = c.route
JOIN ({CHEAPEST_HOTELS_SQL}) h ON f.route = h.route
"""


def _bookings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, _T)


def _job(fn):
    def run(spark: SparkSession, tables: str) -> DataFrame:
        return fn(_bookings(spark, tables))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


top_destinations = _job(plan.top_destinations)
top_origins = _job(plan.top_origins)
top_air_revenue_origins = _job(plan.top_air_revenue_origins)
segment_destinations = _job(plan.segment_destinations)
segment_modes = _job(plan.segment_modes)
segment_destination_modes = _job(plan.segment_destination_modes)
hotel_popularity_rank = _job(plan.hotel_popularity_rank)
hotel_price_rank = _job(plan.hotel_price_rank)
hotel_combined_rank = _job(plan.hotel_combined_rank)
trips_by_month = _job(plan.trips_by_month)
trips_by_destination_month = _job(plan.trips_by_destination_month)
avg_trip_duration = _job(plan.avg_trip_duration)
cheapest_flights = _job(plan.cheapest_flights)
cheapest_cars = _job(plan.cheapest_cars)
cheapest_hotels = _job(plan.cheapest_hotels)


def read_booking_export(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """The agency's tab-separated export, fields named by position."""
    names = [c for c, _ in plan.BOOKING_COLUMNS]
    types = [t for _, t in plan.BOOKING_COLUMNS]
    return read_positional_csv(spark, path, names, types, sep="\t", null_value=null_value)


def travel_bundle_report(spark: SparkSession, export_path: str, show: int = 0,
                         null_value: str = "") -> DataFrame:
    """Cheapest flight x car x hotel combinations per route from a TSV export."""
    bundles = plan.cheapest_bundles(read_booking_export(spark, export_path, null_value))
    return show_report(bundles, show)

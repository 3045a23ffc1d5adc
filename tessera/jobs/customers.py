"""Customer and price jobs over the table ``travel_bookings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import customers, prices
from tessera.session import scratch_path
from tessera.sources.readers import read_table

CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', booked_at) AS DATE) AS month FROM travel_bookings),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM m),
n AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS n_customers FROM c GROUP BY ALL),
s AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort, months_since, n_customers, cohort_size, n_customers / cohort_size AS share FROM n JOIN s USING (cohort)
"""
HOTEL_PRICE_TREND_SQL = """
WITH b AS (SELECT DISTINCT booking_id, hotel, CAST(booked_at AS DATE) AS day, hotel_price FROM travel_bookings
  WHERE hotel IS NOT NULL AND hotel_price IS NOT NULL)
SELECT d.hotel, d.day, count(*) FILTER (b.day > d.day - 30) AS n_bookings,
  avg(b.hotel_price) FILTER (b.day > d.day - 30) AS mean_price, avg(b.hotel_price) FILTER (b.day <= d.day - 30) AS previous_mean_price
FROM (SELECT DISTINCT hotel, day FROM b) d JOIN b ON b.hotel = d.hotel AND b.day <= d.day AND b.day > d.day - 60
GROUP BY ALL
"""


def customer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of different customers per destination, channel and segment, with all subtotals."""
    return customers.customer_reach(read_table(spark, tables_dir, "travel_bookings"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each starting month book again in each later month."""
    return customers.customer_retention(read_table(spark, tables_dir, "travel_bookings"))


def hotel_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hotel's mean price of the last 30 days beside that of the 30 days before."""
    return prices.hotel_price_trend(read_table(spark, tables_dir, "travel_bookings"))


def destination_price_levels(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Store daily price summaries under ``summaries`` and answer each year's price levels from them."""
    summaries = summaries or scratch_path(spark, "daily-prices")
    prices.store_daily_prices(read_table(spark, tables_dir, "travel_bookings"), summaries)
    return prices.yearly_price_levels(spark, summaries)

"""Customer and price reports against SQL, exact counts and exact price ranks."""

from datetime import datetime, timedelta

import duckdb
import pytest

from tessera.jobs import customers as jobs
from tessera.plans import customers, prices

BOOKING = "booking_id long, customer_id long, hotel string, hotel_price double, booked_at timestamp_ntz"


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW travel_bookings AS SELECT * FROM read_parquet('{data_dir}/{request.param}/travel_bookings.parquet')")
    return f"{data_dir}/{request.param}", con


@pytest.mark.parametrize("job,sql", [(jobs.customer_retention, jobs.CUSTOMER_RETENTION_SQL),
                                     (jobs.hotel_price_trend, jobs.HOTEL_PRICE_TREND_SQL)])
def test_against_sql(spark, tables, job, sql):
    folder, con = tables
    found, expected = job(spark, folder), con.execute(sql)
    assert found.columns == [c[0] for c in expected.description]
    rounded = [sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=str)
               for rows in (map(tuple, found.collect()), expected.fetchall())]
    assert rounded[0] == rounded[1]


def test_reach_is_near_the_exact_number_at_every_level(spark, tables):
    folder, con = tables
    exact = {tuple(r[:4]): r[4] for r in con.execute("""
        SELECT concat_ws(',', CASE WHEN grouping(destination) = 0 THEN 'destination' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END,
          CASE WHEN grouping(segment_code) = 0 THEN 'segment_code' END), destination, channel, segment_code, count(DISTINCT customer_id)
        FROM travel_bookings GROUP BY CUBE (destination, channel, segment_code)""").fetchall()}
    found = {tuple(r)[:4]: r.n_customers for r in jobs.customer_reach(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_price_levels_keep_their_ranks(spark, tables, scratch):
    folder, con = tables
    found = jobs.destination_price_levels(spark, folder, scratch).collect()
    groups = {}
    for destination, year, price in con.execute("SELECT destination, year(booked_at), air_price FROM travel_bookings "
                                                "WHERE destination IS NOT NULL AND air_price IS NOT NULL").fetchall():
        groups.setdefault((destination, year), []).append(price)
    assert {(r.destination, r.year): r.n_prices for r in found} == {k: len(v) for k, v in groups.items()}
    for row in found:
        values = groups[row.destination, row.year]
        slack = max(1, 0.01 * len(values))
        for share, level in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert sum(v < level for v in values) <= share * len(values) + slack
            assert sum(v <= level for v in values) >= share * len(values) - slack


def test_storing_a_month_again_replaces_it_alone(spark, scratch):
    def rows(*prices_and_months):
        return spark.createDataFrame([("x", float(p), datetime(2020, m, 5)) for p, m in prices_and_months],
                                     "destination string, air_price double, booked_at timestamp_ntz")
    prices.store_daily_prices(rows((1, 1), (2, 1), (9, 2)), scratch)
    prices.store_daily_prices(rows((5, 1)), scratch)
    assert [tuple(r) for r in prices.yearly_price_levels(spark, scratch).collect()] == [("x", 2020, 2, 5.0, 5.0, 9.0)]


def test_price_frames_end_exactly(spark):
    start = datetime(2020, 1, 1, 23)
    days = [(0, 10.0), (29, 20.0), (30, 40.0), (30, 40.0), (59, 80.0), (200, 1.0)]
    bookings = [(d, 1, "h", p, start + timedelta(days=d)) for d, p in days] + [(900, 1, None, 5.0, start), (901, 1, "h", None, start)]
    found = prices.hotel_price_trend(spark.createDataFrame(bookings, BOOKING)).orderBy("day").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 10.0, None), (2, 15.0, None), (2, 30.0, 10.0), (2, 60.0, 15.0), (1, 1.0, None)]


def test_retention_counts_a_month_once(spark):
    bookings = [(1, 1, "", 0.0, datetime(2019, 12, 31)), (2, 1, "", 0.0, datetime(2020, 2, 1)), (3, 1, "", 0.0, datetime(2020, 2, 9)),
                (4, 2, "", 0.0, datetime(2019, 12, 1))]
    found = customers.customer_retention(spark.createDataFrame(bookings, BOOKING)).orderBy("months_since").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 2, 2, 1.0), (2, 1, 2, 0.5)]

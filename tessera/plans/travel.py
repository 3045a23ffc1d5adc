"""Reports over travel bookings: frequencies, durations, cheapest offers and hotel ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.minimum import rows_at_minimum
from tessera.operators.ranking import global_row_number, top_k

# Positions of the fields in the agency's tab-separated export.
BOOKING_COLUMNS = [
    ("route", "string"), ("origin", "string"), ("destination", "string"),
    ("travel_mode", "int"), ("segment_code", "int"), ("booking_id", "bigint"),
    ("customer_id", "bigint"), ("n_travellers", "int"), ("channel", "string"),
    ("start_ts", "timestamp_ntz"), ("end_ts", "timestamp_ntz"), ("air_price", "double"),
    ("car_price", "double"), ("hotel_price", "double"), ("airline", "string"),
    ("booked_at", "timestamp_ntz"), ("car_vendor", "string"), ("hotel", "string"),
]


def most_frequent(bookings: DataFrame, keys: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` most frequent key values (null a value), ties by keys ascending, nulls last."""
    counts = bookings.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), *[F.col(c).asc_nulls_last() for c in keys]], k)


def top_destinations(bookings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent destinations."""
    return most_frequent(bookings, ["destination"], k)


def top_origins(bookings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent origins."""
    return most_frequent(bookings, ["origin"], k)


def top_air_revenue_origins(bookings: DataFrame, codes: Sequence[int] = (1, 3, 7), k: int = 20,
                            code_col: str = "segment_code", amount_col: str = "car_price") -> DataFrame:
    """Origins with the highest summed amount over rows whose code is in ``codes``.

    The defaults keep the export's original field positions: the code is the
    5th field and the summed amount the 13th.
    """
    sums = (bookings.filter(F.col(code_col).isin(list(codes)))
            .groupBy("origin").agg(F.sum(amount_col).alias("revenue")))
    return top_k(sums, [F.col("revenue").desc_nulls_last(), F.col("origin").asc_nulls_last()], k)


def _segment(bookings: DataFrame, segment: int) -> DataFrame:
    return bookings.filter(F.col("segment_code") == segment)


def segment_destinations(bookings: DataFrame, segment: int = 1, k: int = 20) -> DataFrame:
    """The ``k`` most frequent destinations among bookings of one segment."""
    return most_frequent(_segment(bookings, segment), ["destination"], k)


def segment_modes(bookings: DataFrame, segment: int = 1, k: int = 20) -> DataFrame:
    """The ``k`` most frequent travel modes among bookings of one segment."""
    return most_frequent(_segment(bookings, segment), ["travel_mode"], k)


def segment_destination_modes(bookings: DataFrame, segment: int = 1, k: int = 20) -> DataFrame:
    """The ``k`` most frequent destination and mode pairs of one segment."""
    return most_frequent(_segment(bookings, segment), ["destination", "travel_mode"], k)


def _hotel_stats(bookings: DataFrame) -> DataFrame:
    return (bookings.filter(F.col("hotel").isNotNull()).groupBy("hotel")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("hotel_price").alias("avg_price")))


def hotel_popularity_rank(bookings: DataFrame) -> DataFrame:
    """``hotel, n, rank`` numbered by bookings descending, then hotel."""
    stats = _hotel_stats(bookings).select("hotel", "n")
    return global_row_number(stats, [F.col("n").desc(), F.col("hotel").asc()])


def hotel_price_rank(bookings: DataFrame) -> DataFrame:
    """``hotel, avg_price, rank`` numbered by mean price ascending (null first), then hotel."""
    stats = _hotel_stats(bookings).select("hotel", "avg_price")
    return global_row_number(stats, [F.col("avg_price").asc_nulls_first(), F.col("hotel").asc()])


def hotel_combined_rank(bookings: DataFrame) -> DataFrame:
    """``hotel, rank_sum, rank``: hotels renumbered by popularity rank + price rank.

    One aggregate feeds all three numberings; no join between the rank tables.
    """
    stats = _hotel_stats(bookings)
    r1 = global_row_number(stats, [F.col("n").desc(), F.col("hotel").asc()], "r1")
    r2 = global_row_number(r1, [F.col("avg_price").asc_nulls_first(), F.col("hotel").asc()], "r2")
    sums = r2.select("hotel", (F.col("r1") + F.col("r2")).cast("int").alias("rank_sum"))
    return global_row_number(sums, [F.col("rank_sum").asc(), F.col("hotel").asc()])


def trips_by_month(bookings: DataFrame) -> DataFrame:
    """Trips per two-digit start month (``01``..``12``), pooled across years."""
    month = F.lpad(F.month("start_ts").cast("string"), 2, "0")
    return (bookings.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n")))


def trips_by_destination_month(bookings: DataFrame) -> DataFrame:
    """Trips per non-null destination and month number of the start."""
    return (bookings.filter(F.col("destination").isNotNull())
            .groupBy("destination", F.month("start_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("n")))


def avg_trip_duration(bookings: DataFrame) -> DataFrame:
    """Mean calendar days from start date to end date per non-null destination."""
    days = F.datediff(F.to_date("end_ts"), F.to_date("start_ts"))
    return (bookings.filter(F.col("destination").isNotNull())
            .groupBy("destination").agg(F.avg(days).alias("avg_days")))


def cheapest_flights(bookings: DataFrame, ignore_zero: bool = False) -> DataFrame:
    """Rows at their route's lowest air price; routes whose lowest price is 0 drop
    out, unless ``ignore_zero`` leaves zero prices out first."""
    return rows_at_minimum(bookings, "route", "air_price", ["airline"], ignore_zero=ignore_zero)


def cheapest_cars(bookings: DataFrame, ignore_zero: bool = False) -> DataFrame:
    """Rows at their route's lowest car price (see ``cheapest_flights``)."""
    return rows_at_minimum(bookings, "route", "car_price", ["car_vendor"], ignore_zero=ignore_zero)


def cheapest_hotels(bookings: DataFrame, ignore_zero: bool = False) -> DataFrame:
    """Rows at their route's lowest hotel price (see ``cheapest_flights``)."""
    return rows_at_minimum(bookings, "route", "hotel_price", ["hotel"], ignore_zero=ignore_zero)


def cheapest_bundles(bookings: DataFrame, ignore_zero: bool = False) -> DataFrame:
    """Every combination of a cheapest flight, car and hotel row of each route.

    Each side is first reduced to its distinct offers with a multiplicity, so
    the joins see one row per distinct offer; the combinations are expanded
    only at the end, as the output requires one row per combination.
    """
    def offers(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
        return df.groupBy("route", *cols).agg(F.count(F.lit(1)).alias(name))

    flights = offers(cheapest_flights(bookings, ignore_zero), ["air_price", "airline"], "_c1")
    cars = offers(cheapest_cars(bookings, ignore_zero), ["car_price", "car_vendor"], "_c2")
    hotels = offers(cheapest_hotels(bookings, ignore_zero), ["hotel_price", "hotel"], "_c3")
    combos = flights.join(cars, "route").join(hotels, "route")
    # One explode per side: each array is as long as that side's copies, and
    # their product is the number of output rows.
    for c in ("_c1", "_c2", "_c3"):
        combos = combos.withColumn(c, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(c))))
    return combos.select("route", "air_price", "airline", "car_price", "car_vendor",
                         "hotel_price", "hotel")

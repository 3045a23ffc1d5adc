"""Price reports: moving means per hotel, and price levels from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "destination string, day date, n_prices bigint, prices binary, month date"


def hotel_price_trend(bookings: DataFrame, days: int = 30) -> DataFrame:
    """Each hotel's mean price over the last ``days`` days beside that of as many days before.

    One row per hotel and day with bookings. Copies of a booking count once, bookings without a
    hotel or price don't count. Prices are summed per day first, so a hotel's time line has at
    most one row per calendar day, however many bookings it gets.
    """
    priced = (bookings.where("hotel IS NOT NULL AND hotel_price IS NOT NULL")
              .select("booking_id", "hotel", F.col("booked_at").cast("date").alias("day"), "hotel_price").dropDuplicates(["booking_id"]))
    daily = priced.groupBy("hotel", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("hotel_price").alias("total"),
                                               F.min("hotel_price").alias("low"), F.max("hotel_price").alias("high"))
    line = Window.partitionBy("hotel").orderBy(F.unix_date("day"))
    now, before = line.rangeBetween(1 - days, 0), line.rangeBetween(1 - 2 * days, -days)

    def mean(frame):  # rounding must not carry a mean past the prices it covers
        exact = F.sum("total").over(frame) / F.sum("n").over(frame)
        return F.when(exact.isNotNull(), F.least(F.greatest(exact, F.min("low").over(frame)), F.max("high").over(frame)))

    return daily.select("hotel", "day", F.sum("n").over(now).alias("n_bookings"), mean(now).alias("mean_price"),
                        mean(before).alias("previous_mean_price"))


def store_daily_prices(bookings: DataFrame, path: str, size: int = 1000) -> None:
    """Store one summary of the air prices per destination and day of booking.

    A summary holds the number of prices and a quantile sketch of a few kilobytes at most. The
    table is kept in months; storing bookings again replaces the months that they fall in, so a
    month must be given whole. ``size`` sets the sketch's precision (1000: ranks within about 0.3%).
    """
    day = F.col("booked_at").cast("date")
    (bookings.where("destination IS NOT NULL AND air_price IS NOT NULL").groupBy("destination", day.alias("day"))
     .agg(F.count(F.lit(1)).alias("n_prices"), F.kll_sketch_agg_double("air_price", size).alias("prices"))
     .withColumn("month", F.trunc("day", "month")).repartition("month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def yearly_price_levels(spark: SparkSession, path: str) -> DataFrame:
    """Low, middle and high air price per destination and year, from the stored summaries alone."""
    def level(share):
        return F.kll_sketch_get_quantile_double("prices", F.lit(share))

    return (spark.read.schema(SUMMARY_SCHEMA).parquet(path).groupBy("destination", F.year("day").alias("year"))
            .agg(F.sum("n_prices").alias("n_prices"), F.kll_merge_agg_double("prices").alias("prices"))
            .select("destination", "year", "n_prices", level(0.1).alias("p10"), level(0.5).alias("p50"), level(0.9).alias("p90")))

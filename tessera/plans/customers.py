"""Reports on how many different customers book, where, and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REACH_DIMENSIONS = ("destination", "channel", "segment_code")


def customer_reach(bookings: DataFrame, precision: int = 14) -> DataFrame:
    """Different customers per destination, channel and segment, with every subtotal.

    ``dims`` names the dimensions that a row is about; the others are null. A null in the data
    is a value of its own. Bookings are read once: each finest group becomes a distinct-count
    sketch of at most ``2**precision`` bytes, and subtotals merge sketches. The standard error
    is about 0.8% at the default precision.
    """
    finest = bookings.groupBy(*REACH_DIMENSIONS).agg(F.hll_sketch_agg("customer_id", precision).alias("customers"))
    dims = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in REACH_DIMENSIONS))
    return (finest.cube(*REACH_DIMENSIONS)
            .agg(dims.alias("dims"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("n_customers"))
            .select("dims", *REACH_DIMENSIONS, "n_customers"))


def customer_retention(bookings: DataFrame) -> DataFrame:
    """Of the customers who first booked in a month, how many booked again in each later month.

    A customer's bookings shrink to the set of months before they are shuffled, so the most
    active customer is one short row.
    """
    months = (bookings.groupBy("customer_id").agg(F.collect_set(F.trunc(F.col("booked_at").cast("date"), "month")).alias("months"))
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = months.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_customers"))
    sizes = active.where("months_since = 0").select("cohort", F.col("n_customers").alias("cohort_size"))
    return (active.join(sizes, "cohort")
            .select("cohort", "months_since", "n_customers", "cohort_size", (F.col("n_customers") / F.col("cohort_size")).alias("share")))

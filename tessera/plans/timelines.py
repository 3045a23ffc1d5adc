"""Reports on what happened before, at the same time as, or shortly after something else."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.timelines import latest_before, running_totals, sessions


def tags_with_latest_rating(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every tag row with the rating that its user had last given the movie by then, if any."""
    return latest_before(tags.select("user_id", "movie_id", "tag", "tagged_at"), ratings, ["user_id", "movie_id"],
                         "tagged_at", "rated_at", "rating")


def overlapping_trips(bookings: DataFrame) -> DataFrame:
    """For every trip, the other trips and travellers at its destination at the same time.

    What overlaps a trip has started before its end and not ended by its start. Both are
    running totals along the destination's time line, so trips are never compared in pairs.
    A trip ends just before ``end_ts``; bookings without a destination or a positive length
    are left out, and copies of a booking count once.
    """
    trips = (bookings.where("destination IS NOT NULL AND end_ts > start_ts").dropDuplicates(["booking_id"])
             .select("booking_id", "destination", "start_ts", "end_ts", F.col("n_travellers").cast("long").alias("people")))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    moments = (trips.select("destination", F.col("start_ts").alias("at"), one.alias("begun"), F.col("people").alias("begun_people"),
                            zero.alias("over"), zero.alias("over_people"))
               .union(trips.select("destination", "end_ts", zero, zero, one, "people"))
               .groupBy("destination", "at").agg(*(F.sum(c).alias(c) for c in ("begun", "begun_people", "over", "over_people"))))
    line = running_totals(moments, "destination", "at", ["begun", "begun_people", "over", "over_people"])
    at_start = line.select("destination", F.col("at").alias("start_ts"), F.col("over_so_far").alias("over"),
                           F.col("over_people_so_far").alias("over_people"))
    # trips that begin at the very end don't overlap
    at_end = line.select("destination", F.col("at").alias("end_ts"), (F.col("begun_so_far") - F.col("begun")).alias("begun"),
                         (F.col("begun_people_so_far") - F.col("begun_people")).alias("begun_people"))
    return (trips.join(at_start, ["destination", "start_ts"]).join(at_end, ["destination", "end_ts"])
            .select("booking_id", "destination", "start_ts", "end_ts", (F.col("begun") - F.col("over") - 1).alias("n_trips"),
                    (F.col("begun_people") - F.col("over_people") - F.col("people")).alias("n_travellers")))


def user_sessions(events: DataFrame, gap_hours: int = 4) -> DataFrame:
    """Each user's events joined into sessions; a pause of more than ``gap_hours`` starts a new one.

    Rows without a user or time are left out, and rows equal in all columns are one event.
    """
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").distinct()
    purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("int")
    return sessions(known, "user_id", "ts", F.expr(f"INTERVAL '{int(gap_hours)}' HOUR"),
                    {"n_events": F.lit(1), "n_purchases": purchase})

"""Predicting how a user will rate a movie.

A rating is explained by the mean of all ratings, how much better than the mean a movie is
rated, and how generous the user is beyond that. Both offsets are pulled towards 0 where
they rest on few ratings. A trained model is a folder of three small tables, so later jobs
can predict without the ratings it was trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_held_out(ratings: DataFrame) -> DataFrame:
    """One row per user and movie, each user's latest marked: ``user_id, movie_id, rating, rated_at, held_out``.

    Rows without a rating are left out. Of several ratings of a movie by one user the latest
    counts, at equal times the highest. A user with a single movie has nothing held out; of
    movies rated last at the same time, the one with the highest id is.
    """
    last = F.max(F.struct("rated_at", "rating")).alias("last")
    once = (ratings.filter(F.col("rating").isNotNull()).groupBy("user_id", "movie_id").agg(last)
            .select("user_id", "movie_id", "last.rating", "last.rated_at"))
    latest = (once.groupBy("user_id").agg(F.max(F.struct("rated_at", "movie_id")).alias("latest"), F.count(F.lit(1)).alias("n"))
              .select("user_id", F.when(F.col("n") > 1, F.col("latest.movie_id")).alias("test_movie")))
    return (once.join(latest, "user_id")
            .select("user_id", "movie_id", "rating", "rated_at", F.col("movie_id").eqNullSafe(F.col("test_movie")).alias("held_out")))


def fit(ratings: DataFrame, path: str, movie_weight: float = 25.0, user_weight: float = 10.0) -> None:
    """Learn from ``user_id, movie_id, rating`` and store the model in ``path``, which must not exist yet.

    The weights are numbers of average ratings that each movie and user is assumed to have
    besides its own.
    """
    spark = ratings.sparkSession
    ratings.agg(F.avg("rating").alias("mean"), F.min("rating").alias("lowest"),
                F.max("rating").alias("highest")).write.parquet(f"{path}/overall")
    above = F.col("rating") - spark.read.parquet(f"{path}/overall").select("mean").scalar()
    (ratings.groupBy("movie_id").agg((F.sum(above) / (F.count("rating") + movie_weight)).alias("movie_offset"))
     .write.parquet(f"{path}/movies"))
    rest = above - F.col("movie_offset")
    (ratings.join(spark.read.parquet(f"{path}/movies"), "movie_id")
     .groupBy("user_id").agg((F.sum(rest) / (F.count("rating") + user_weight)).alias("user_offset"))
     .write.parquet(f"{path}/users"))


def predict(pairs: DataFrame, path: str) -> DataFrame:
    """Add ``predicted`` to rows with ``user_id`` and ``movie_id``, using the model stored in ``path``.

    An unknown movie or user counts as average. Predictions stay within the ratings learned from.
    """
    spark = pairs.sparkSession
    overall = spark.read.parquet(f"{path}/overall")
    known = (pairs.join(spark.read.parquet(f"{path}/movies"), "movie_id", "left")
             .join(spark.read.parquet(f"{path}/users"), "user_id", "left"))
    value = (overall.select("mean").scalar() + F.coalesce("movie_offset", F.lit(0.0)) + F.coalesce("user_offset", F.lit(0.0)))
    inside = F.least(F.greatest(value, overall.select("lowest").scalar()), overall.select("highest").scalar())
    return known.withColumn("predicted", inside).drop("movie_offset", "user_offset")

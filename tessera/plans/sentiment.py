"""Lexicon sentiment of posts.

A post's tokens are its text split at single spaces; each token that equals a
lexicon word exactly (case, punctuation and accents included) adds the word's
score. The lexicon is small reference data: the join is planned as a
broadcast hash join when its measured size is below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import space_tokens
from tessera.operators.ranking import global_row_number


def token_scores(posts: DataFrame, lexicon: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per matching token: ``*keys, score``."""
    tokens = posts.select(*keys, F.explode(space_tokens(F.col("text"))).alias("word"))
    return tokens.join(lexicon.select("word", "score"), "word").select(*keys, "score")


def sentiment_scores(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Summed score per id over all its rows: ``id, score``; ids without a match are absent."""
    return (token_scores(posts, lexicon).groupBy("id")
            .agg(F.sum("score").cast("bigint").alias("score")))


def positive_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Ids whose summed score is above 0: ``id, score``."""
    return sentiment_scores(posts, lexicon).filter(F.col("score") > 0)


def positive_posts_ranked(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``id, score, rank`` with rank 1 for the highest score (ties by id)."""
    return global_row_number(positive_posts(posts, lexicon),
                             [F.col("score").desc(), F.col("id").asc()], "rank")


def hashtag_sentiment(posts: DataFrame, lexicon: DataFrame, tag: str = "#music") -> DataFrame:
    """Positive scores of posts whose text contains ``tag`` (case-sensitive substring).

    Rows are grouped by id and text together: ``id, text, score``.
    """
    tagged = posts.filter(F.col("text").contains(tag))
    return (token_scores(tagged, lexicon, ("id", "text")).groupBy("id", "text")
            .agg(F.sum("score").cast("bigint").alias("score"))
            .filter(F.col("score") > 0))

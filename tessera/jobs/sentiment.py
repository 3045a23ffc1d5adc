"""Post sentiment jobs over the ``tweets`` and ``sentiment_words`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs.sqltext import tokens
from tessera.plans import sentiment
from tessera.sources.readers import read_lexicon, read_posts, read_table
from tessera.sources.writers import write_single_file

SENTIMENT_SCORES_SQL = f"""
WITH t AS (SELECT id, unnest({tokens('text')}) AS word FROM tweets)
SELECT id, CAST(sum(score) AS BIGINT) AS score FROM t JOIN sentiment_words USING (word) GROUP BY id
"""

POSITIVE_POSTS_SQL = f"SELECT id, score FROM ({SENTIMENT_SCORES_SQL}) s WHERE score > 0"

POSITIVE_POSTS_RANKED_SQL = f"""
SELECT id, score, CAST(row_number() OVER (ORDER BY score DESC, id ASC) AS INTEGER) AS rank
FROM ({POSITIVE_POSTS_SQL}) p
"""

HASHTAG_SENTIMENT_SQL = f"""
WITH p AS (SELECT id, text FROM tweets WHERE contains(text, '#music')),
t AS (SELECT id, text, unnest({tokens('text')}) AS word FROM p)
SELECT id, text, CAST(sum(score) AS BIGINT) AS score FROM t JOIN sentiment_words USING (word)
GROUP BY id, text HAVING sum(score) > 0
"""


def _inputs(spark: SparkSession, tables: str):
    posts = read_table(spark, tables, "tweets").select("id", "text")
    return posts, read_table(spark, tables, "sentiment_words")


def tweet_sentiment_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Summed lexicon score of every post with a matching token."""
    return sentiment.sentiment_scores(*_inputs(spark, tables))


def positive_tweets_report(spark: SparkSession, tables: str) -> DataFrame:
    """Posts with a positive lexicon score, ranked from the highest."""
    return sentiment.positive_posts_ranked(*_inputs(spark, tables))


def hashtag_sentiment_report(spark: SparkSession, tables: str, tag: str = "#music") -> DataFrame:
    """Positive scores of posts whose text contains the tag."""
    return sentiment.hashtag_sentiment(*_inputs(spark, tables), tag=tag)


def tweet_sentiment_single_file_export(spark: SparkSession, posts_path: str, lexicon_path: str,
                                       out: str) -> DataFrame:
    """Score JSON posts against a ``word<TAB>score`` lexicon; write positives to one file.

    Lines are ``id<TAB>score``, ascending by score (then id). Returns the
    written rows.
    """
    posts = read_posts(spark, posts_path)
    lexicon = read_lexicon(spark, lexicon_path)
    positive = sentiment.positive_posts(posts, lexicon)
    write_single_file(positive, [F.col("score").asc(), F.col("id").asc()], out, ["id", "score"])
    raw = spark.read.text(out)
    parts = F.split("value", "\t")
    return raw.select(parts[0].cast("bigint").alias("id"), parts[1].cast("bigint").alias("score"))

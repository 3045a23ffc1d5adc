from tessera.plans import sentiment
from tests.conftest import rows


def _inputs(spark):
    lexicon = spark.createDataFrame([("good", 3), ("bad", -2), ("not good", -2)], "word string, score int")
    # Posts made up for the test.
    posts = spark.createDataFrame(
        [(1, "good good bad"), (2, "Good good!"), (3, "not good #musical"), (4, "bad #music"),
         (5, None), (6, "bad good"), (6, "bad good")], "id long, text string")
    return posts, lexicon


def test_scores_examples(spark):
    posts, lexicon = _inputs(spark)
    assert rows(sentiment.sentiment_scores(posts, lexicon)) == [(1, 4), (3, 3), (4, -2), (6, 2)]
    assert rows(sentiment.positive_posts(posts, lexicon)) == [(1, 4), (3, 3), (6, 2)]
    ranked = sentiment.positive_posts_ranked(posts, lexicon).orderBy("rank").collect()
    assert [(r.id, r.rank) for r in ranked] == [(1, 1), (3, 2), (6, 3)]


def test_hashtag_is_a_case_sensitive_substring(spark):
    posts, lexicon = _inputs(spark)
    assert rows(sentiment.hashtag_sentiment(posts, lexicon)) == [(3, "not good #musical", 3)]


def test_zero_sum_posts_keep_a_row(spark):
    lexicon = spark.createDataFrame([("up", 1), ("down", -1)], "word string, score int")
    posts = spark.createDataFrame([(1, "up down"), (2, "nothing here")], "id long, text string")
    assert rows(sentiment.sentiment_scores(posts, lexicon)) == [(1, 0)]

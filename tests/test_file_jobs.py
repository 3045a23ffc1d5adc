"""Jobs that read delimited or JSON files agree with the same report on the tables."""

import pytest

from tessera.jobs import enrolment, friends, sentiment, travel
from tessera.plans import enrolment as enrolment_plan
from tessera.plans import friends as friends_plan
from tessera.plans import sentiment as sentiment_plan
from tessera.plans import travel as travel_plan
from tessera.sources import writers
from tests.conftest import rows

NULL = "\\N"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return lambda name: spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")


def _csv(df, path, **options):
    writers.write_csv(df, path, null_value=NULL, **options)
    return path


def test_pin_codes_from_csv(spark, tables, scratch):
    path = _csv(tables("enrolments"), f"{scratch}/e", header=True)
    got = enrolment.enrolment_pin_code_report(spark, path, null_value=NULL)
    assert rows(got) == rows(enrolment_plan.distinct_pin_codes(tables("enrolments")))


def test_bundles_from_tsv_by_position(spark, tables, scratch):
    path = _csv(tables("travel_bookings"), f"{scratch}/b", sep="\t")
    got = travel.travel_bundle_report(spark, path, null_value=NULL)
    assert rows(got) == rows(travel_plan.cheapest_bundles(tables("travel_bookings")))


def test_friend_scores_from_edge_list(spark, tables, scratch):
    path = _csv(tables("friend_edges"), f"{scratch}/edges", sep=" ")
    got = friends.friend_recommendation_report(spark, path, null_value=NULL)
    assert rows(got) == rows(friends_plan.friend_recommendations(tables("friend_edges")))


def test_single_file_sentiment_from_json_and_lexicon(spark, tables, scratch):
    writers.write_json_lines(tables("tweets").select("id", "text"), f"{scratch}/posts")
    writers.write_text(tables("sentiment_words"), f"{scratch}/lexicon", ["word", "score"], sep="\t")
    got = sentiment.tweet_sentiment_single_file_export(
        spark, f"{scratch}/posts", f"{scratch}/lexicon", f"{scratch}/out")
    want = sentiment_plan.positive_posts(tables("tweets").select("id", "text"), tables("sentiment_words"))
    assert rows(got) == rows(want)

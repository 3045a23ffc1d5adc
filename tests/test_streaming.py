import os

from pyspark.sql import functions as F
from tessera.streaming import hashtags, incremental, sentiment, word_count
from tests.conftest import rows


def _write(path, name, content):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", newline="") as fh:
        fh.write(content)


def test_word_count_stream_resumes_without_recounting(spark, scratch):
    inbox, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    _write(inbox, "a.txt", "x y\ny\n")
    _write(inbox, "b.txt", "z  x")
    word_count.run_word_count_stream(spark, inbox, table, ckpt, max_files_per_trigger=1)
    _write(inbox, "c.txt", "x\r\n")
    counts = dict(word_count.run_word_count_stream(spark, inbox, table, ckpt).collect())
    assert counts == {"x": 3, "y": 2, "z": 1, "": 1}
    # A restart with no new files changes nothing.
    assert dict(word_count.run_word_count_stream(spark, inbox, table, ckpt).collect()) == counts
    latest = max(int(d.split("=")[1]) for d in os.listdir(table) if d.startswith("batch_id="))
    assert dict(spark.read.parquet(f"{table}/batch_id={latest}").collect()) == counts


def test_sentiment_stream_counts_redeliveries_once(spark, scratch):
    lexicon = spark.createDataFrame([("good", 2), ("bad", -1)], "word string, score int")
    inbox, table, ckpt = f"{scratch}/posts", f"{scratch}/scores", f"{scratch}/ckpt"
    # Posts made up for the test; post 1 is delivered twice, in two deliveries.
    _write(inbox, "r1.json", '{"id": 1, "text": "good good #music"}\n{"id": 2, "text": "bad"}\n')
    sentiment.run_sentiment_stream(spark, inbox, lexicon, table, ckpt)
    _write(inbox, "r2.json", '{"id": 1, "text": "good good #music"}\n{"id": 3, "text": "good #Music"}\n')
    got = sentiment.run_sentiment_stream(spark, inbox, lexicon, table, ckpt)
    assert rows(got) == [(1, "good good #music", 4), (2, "bad", -1), (3, "good #Music", 2)]
    tagged = sentiment.read_scores(spark, table, positive_only=True).filter(F.col("text").contains("#music"))
    assert rows(tagged) == [(1, "good good #music", 4)]


def test_index_fed_by_a_stream(spark, scratch):
    store = incremental.InvertedIndexStore(spark, f"{scratch}/index")
    inbox, ckpt = f"{scratch}/inbox", f"{scratch}/ckpt"
    spark.createDataFrame([("a", "cat dog")], "file_path string, content string").write.parquet(f"{inbox}/b0")
    incremental.start_index_stream(spark, f"{inbox}/b*", store, ckpt).awaitTermination()
    spark.createDataFrame([("a", "owl")], "file_path string, content string").write.parquet(f"{inbox}/b1")
    incremental.start_index_stream(spark, f"{inbox}/b*", store, ckpt).awaitTermination()
    assert [(r.term, [(p.file_path, p.tf) for p in r.postings]) for r in store.index().collect()] == [
        ("owl", [("a", 1)])]


def test_rocksdb_state_store(spark, scratch):
    inbox, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    _write(inbox, "a.txt", "a b a")
    word_count.start_word_count_stream(spark, inbox, table, ckpt, rocksdb=True).awaitTermination()
    assert dict(word_count.read_word_counts(spark, table).collect()) == {"a": 2, "b": 1}


def test_state_partitions_stay_with_the_stream(spark, scratch):
    inbox, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    _write(inbox, "a.txt", "a b a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    word_count.start_word_count_stream(spark, inbox, table, ckpt, state_partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = [d for d in os.listdir(f"{ckpt}/state/0") if d.isdigit()]
    assert sorted(state, key=int) == ["0", "1", "2"]
    _write(inbox, "b.txt", "b")
    word_count.start_word_count_stream(spark, inbox, table, ckpt).awaitTermination()
    assert dict(word_count.read_word_counts(spark, table).collect()) == {"a": 2, "b": 2}


def test_incremental_index_file_rewritten_empty(spark, scratch):
    store = incremental.InvertedIndexStore(spark, f"{scratch}/index")
    store.apply_batch(0, spark.createDataFrame([("a", "cat cat"), ("b", "cat")], "file_path string, content string"))
    store.apply_batch(1, spark.createDataFrame([("a", "")], "file_path string, content string"))
    got = {r.term: [(p.file_path, p.tf) for p in r.postings] for r in store.index().collect()}
    assert got == {"cat": [("b", 1)], "": [("a", 1)]}


FILES = "file_path string, content string, version int"


def _postings(store):
    return {r.term: [(p.file_path, p.tf) for p in r.postings] for r in store.index().collect()}


def test_index_forgets_a_file_that_has_no_terms_left(spark, scratch):
    store = incremental.InvertedIndexStore(spark, f"{scratch}/index")
    store.apply_batch(0, spark.createDataFrame([("a", "cat cat", 0)], FILES))
    store.apply_batch(1, spark.createDataFrame([("a", "!!!", 0), ("b", "dog", 0)], FILES))
    assert "cat" not in _postings(store) and _postings(store)["dog"] == [("b", 1)]


def test_index_takes_the_latest_of_two_versions_in_a_batch(spark, scratch):
    store = incremental.InvertedIndexStore(spark, f"{scratch}/index")
    store.apply_batch(0, spark.createDataFrame([("a", "new", 2), ("a", "old", 1)], FILES), version="version")
    assert _postings(store) == {"new": [("a", 1)]}


def test_index_survives_a_stop_in_the_middle_of_a_write(spark, scratch):
    store = incremental.InvertedIndexStore(spark, f"{scratch}/index")
    store.apply_batch(0, spark.createDataFrame([("a", "cat", 0), ("b", "dog", 0)], FILES))
    # made up for the test: half of a batch that was never recorded
    spark.createDataFrame([("owl", "a", 1), (None, "a", 0)], "term string, file_path string, tf bigint").write.parquet(
        f"{scratch}/index/postings/seq=1")
    assert _postings(store) == {"cat": [("a", 1)], "dog": [("b", 1)]}
    store.apply_batch(1, spark.createDataFrame([("a", "emu", 0)], FILES))
    expected = {"emu": [("a", 1)], "dog": [("b", 1)]}
    assert _postings(store) == expected
    store.compact()
    assert _postings(store) == expected
    store.apply_batch(2, spark.createDataFrame([("b", "", 0)], FILES))
    assert "dog" not in _postings(store)


def test_sentiment_state_holds_only_distinct_tagged_posts(spark, scratch):
    # posts made up for the test
    lexicon = spark.createDataFrame([("good", 2)], "word string, score int")
    inbox = f"{scratch}/posts"
    _write(inbox, "a.json", "".join(f'{{"id": {i % 5}, "text": "good {"#music" if i % 5 < 2 else ""}"}}\n' for i in range(20)))
    query = sentiment.start_sentiment_stream(spark, inbox, lexicon, f"{scratch}/table", f"{scratch}/ckpt", "#music")
    query.awaitTermination()
    assert query.recentProgress[0]["stateOperators"][0]["numRowsTotal"] == 2


def test_trending_hashtags_count_late_and_repeated_posts_once(spark, scratch):
    # Posts made up for the test.
    def arrive(name, posts):
        df = spark.createDataFrame(posts, "id long, created_at string, hashtags array<string>")
        df.coalesce(1).write.json(f"{scratch}/inbox/{name}")
        hashtags.start_hashtag_stream(spark, f"{scratch}/inbox/*", f"{scratch}/table", f"{scratch}/checkpoint",
                                      state_partitions=2).awaitTermination()
        return rows(hashtags.trending_hashtags(spark, f"{scratch}/table", k=2).selectExpr("string(day)", "hashtag", "n_posts", "rank"))

    first = arrive("a", [(1, "2018-01-01T10:00:00", ["Music", "MUSIC", None]), (2, "2018-01-02T10:00:00", ["b", "a", "c"])])
    assert first == [("2018-01-01", "music", 1, 1), ("2018-01-02", "a", 1, 1), ("2018-01-02", "b", 1, 2)]
    second = arrive("b", [(1, "2018-01-01T10:00:00", ["music"]), (3, "2018-01-01T23:59:59", ["news", "music"]),
                          (4, "2018-01-02T00:00:00", ["c"]), (5, "2018-01-03T00:00:00", [])])
    assert second == [("2018-01-01", "music", 2, 1), ("2018-01-01", "news", 1, 2), ("2018-01-02", "a", 1, 2),
                      ("2018-01-02", "c", 2, 1)]


def test_word_count_batches_follow_bytes_not_files(spark, scratch):
    inbox, table = f"{scratch}/many", f"{scratch}/many-counts"
    os.makedirs(inbox)
    for i in range(150):
        with open(f"{inbox}/{i}.txt", "w") as out:
            out.write("a b\n")
    word_count.start_word_count_stream(spark, inbox, table, f"{scratch}/many-ckpt", max_bytes_per_trigger=1 << 20).awaitTermination()
    assert dict(word_count.read_word_counts(spark, table).collect()) == {"a": 150, "b": 150}
    assert [name for name in os.listdir(table) if name.startswith("batch_id=")] == ["batch_id=0"]

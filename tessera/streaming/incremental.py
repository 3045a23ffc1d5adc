"""Stored results kept current batch by batch: an inverted index and a leaderboard.

Both stores remember which batches of which stream they have applied, so a batch
delivered again after a restart is skipped. They expect one writer at a time.
They can be fed directly (``apply_batch``) or from a Structured Streaming
query through ``foreachBatch`` (``start_*_stream``), whose own checkpoint then
tracks the input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tessera.plans.movies import best_per_decade, rating_totals, weighted_from_totals
from tessera.plans.text import inverted_index, term_frequencies

CORPUS_SCHEMA = "file_path string, content string"
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"


class _BatchLog:
    """What has been applied: one small Parquet folder per batch, in the order of application.

    A batch is known by its stream and its id within the stream, so streams that each
    count from 0 don't hide each other's batches. Recording is the last step of a batch:
    what a stopped run wrote without recording it doesn't count and is written again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/_applied"

    def rows(self) -> DataFrame:
        schema = "stream string, batch_id bigint, base boolean, seq bigint"
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def holds(self, stream: str, batch_id: int) -> bool:
        same = (F.col("stream") == stream) & (F.col("batch_id") == batch_id)
        return not self.rows().filter(same).isEmpty()

    def latest(self, base: bool = False) -> int:
        """Number of the latest recorded batch (or compaction), -1 if there is none."""
        rows = self.rows()
        found = (rows.filter("base") if base else rows).agg(F.max("seq")).first()[0]
        return -1 if found is None else found

    def record(self, seq: int, stream: str, batch_id: int | None, base: bool = False) -> None:
        (self.spark.range(1).select(F.lit(stream).alias("stream"), F.lit(batch_id).cast("bigint").alias("batch_id"),
                                    F.lit(base).alias("base"))
         .write.mode("overwrite").parquet(f"{self.path}/seq={seq}"))


class InvertedIndexStore:
    """Flat postings ``term, file_path, tf``, appended batch by batch.

    A batch of files (``file_path, content``) writes its own postings and, for every path,
    a marker without a term. Readers take each path's postings from the last batch that
    holds its marker, so a rewritten file replaces its old terms even if it has none left,
    and a batch never touches the postings of other files. ``compact`` gathers the current
    postings in one place when many batches have piled up.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.postings = f"{self.root}/postings"
        self.log = _BatchLog(spark, self.root)

    def apply_batch(self, batch_id: int, docs: DataFrame, stream: str = "", version: str | None = None) -> bool:
        """Merge one batch; returns False when the batch was applied before.

        If a path comes more than once in the batch, the row with the greatest ``version``
        (a column of ``docs``) counts, among equal ones that with the greatest content.
        """
        if self.log.holds(stream, batch_id):
            return False
        seq = self.log.latest() + 1
        order = F.struct(F.col(version) if version else F.lit(0), F.col("content"))
        docs = docs.groupBy("file_path").agg(F.max(order)["content"].alias("content"))
        markers = docs.select(F.lit(None).cast("string").alias("term"), "file_path", F.lit(0).cast("bigint").alias("tf"))
        term_frequencies(docs).select("term", "file_path", "tf").unionByName(markers).write.mode("overwrite").parquet(
            f"{self.postings}/seq={seq}")
        self.log.record(seq, stream, batch_id)
        return True

    def _current(self) -> DataFrame:
        """The postings and markers that count, from the last compaction on."""
        applied = self.log.rows().filter(F.col("seq") >= self.log.latest(base=True)).select("seq")
        schema = "term string, file_path string, tf bigint, seq bigint"
        try:
            stored = self.spark.read.schema(schema).parquet(self.postings).join(applied, "seq", "left_semi")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        newest = stored.filter("term IS NULL").groupBy("file_path").agg(F.max("seq").alias("seq"))
        return stored.join(newest, ["file_path", "seq"], "left_semi")

    def compact(self) -> None:
        """Write the current postings as one batch; later reads start there.

        Nothing is overwritten, so a run that stops on the way leaves the index as it was.
        """
        seq = self.log.latest() + 1
        self._current().select("term", "file_path", "tf").write.mode("overwrite").parquet(f"{self.postings}/seq={seq}")
        self.log.record(seq, "", None, base=True)

    def index(self) -> DataFrame:
        """The current index: ``term, postings`` sorted by path."""
        return inverted_index(self._current().filter("term IS NOT NULL").select("term", "file_path", "tf"))


def start_index_stream(spark: SparkSession, input_dir: str, store: InvertedIndexStore,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Feed ``store`` from Parquet files of ``file_path, content`` records arriving in ``input_dir``."""
    reader = spark.readStream.schema(CORPUS_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(input_dir).select("*", F.col("_metadata.file_modification_time").alias("version"))
    return (files.writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: store.apply_batch(batch_id, df, checkpoint, "version"))
            .trigger(availableNow=True).start())


class LeaderboardStore:
    """Per-movie rating totals kept as versions ``<root>/totals/seq=<number>``.

    Each batch adds its own totals to the latest version and writes the next
    version; the table has one row per rated movie, so a batch costs the size
    of the batch plus the size of the catalogue, never a rescan of all ratings.
    After each batch the leaderboard is republished to
    ``<root>/leaderboard/seq=<number>``.
    """

    def __init__(self, spark: SparkSession, root: str, movies: DataFrame, m: float = 500.0, k: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.movies = movies
        self.m = m
        self.k = k
        self.log = _BatchLog(spark, self.root)

    def totals(self) -> DataFrame | None:
        latest = self.log.latest()
        return None if latest < 0 else self.spark.read.parquet(f"{self.root}/totals/seq={latest}")

    def apply_batch(self, batch_id: int, ratings: DataFrame, stream: str = "") -> bool:
        """Add one batch of rating rows; returns False when it was applied before.

        Batches may come in any order; each counts once.
        """
        if self.log.holds(stream, batch_id):
            return False
        seq = self.log.latest() + 1
        batch = rating_totals(ratings)
        previous = self.totals()
        if previous is not None:
            batch = (previous.unionByName(batch).groupBy("movie_id")
                     .agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                          F.sum("rows").alias("rows")))
        batch.write.mode("overwrite").parquet(f"{self.root}/totals/seq={seq}")
        totals = self.spark.read.parquet(f"{self.root}/totals/seq={seq}")
        (best_per_decade(weighted_from_totals(self.movies, totals, self.m), self.k)
         .write.mode("overwrite").parquet(f"{self.root}/leaderboard/seq={seq}"))
        self.log.record(seq, stream, batch_id)
        return True

    def leaderboard(self, k: int | None = None) -> DataFrame:
        """The best movies per decade over every rating received so far.

        With the store's own ``k`` this reads the copy published by the last
        batch; another ``k`` is computed from the stored totals.
        """
        latest = self.log.latest()
        if latest >= 0 and k in (None, self.k):
            return self.spark.read.parquet(f"{self.root}/leaderboard/seq={latest}")
        totals = self.totals()
        if totals is None:
            totals = self.spark.createDataFrame([], "movie_id bigint, n bigint, total double, rows bigint")
        return best_per_decade(weighted_from_totals(self.movies, totals, self.m), k or self.k)


def start_leaderboard_stream(spark: SparkSession, input_dir: str, store: LeaderboardStore,
                             checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Feed ``store`` from Parquet rating files arriving in ``input_dir``."""
    reader = spark.readStream.schema(RATINGS_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.load(input_dir).writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: store.apply_batch(batch_id, df, checkpoint))
            .trigger(availableNow=True).start())

"""Properties that hold on the full tables whatever the data."""

from pyspark.sql import functions as F
from tessera.plans import friends as plan
from tests.conftest import rows


def test_friend_score_is_one_exactly_without_an_edge(spark, data_dir):
    edges = spark.read.parquet(f"{data_dir}/sf0.01/friend_edges.parquet")
    recs = plan.friend_recommendations(edges)
    linked = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest(F.col("src").cast("string"), F.col("dst").cast("string")).alias("f1"),
        F.least(F.col("src").cast("string"), F.col("dst").cast("string")).alias("f2")).distinct()
    flagged = recs.join(linked.withColumn("edge", F.lit(True)), ["f1", "f2"], "left")
    assert flagged.filter((F.col("score") == 1.0) != F.col("edge").isNull()).count() == 0

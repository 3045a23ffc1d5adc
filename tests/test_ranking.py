from pyspark.sql import functions as F

from tessera.operators.ranking import global_row_number


def test_global_numbering_across_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df = spark.range(5000).select(((F.col("id") * 7919) % 1000).alias("k"), F.col("id"))
        ranked = global_row_number(df, [F.col("k").desc(), F.col("id").asc()], "rank")
        assert ranked.rdd.getNumPartitions() > 1
        got = [(r.k, r.id, r.rank) for r in ranked.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    by_rank = sorted(got, key=lambda t: t[2])
    assert [t[2] for t in by_rank] == list(range(1, 5001))
    assert [(t[0], t[1]) for t in by_rank] == sorted(((k, i) for k, i, _ in got), key=lambda t: (-t[0], t[1]))

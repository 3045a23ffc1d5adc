"""Friend suggestions from an edge list ``src, dst``.

A member's list is every ``dst`` of its rows, repeats included. Link rows:
each edge gives a direct link (0) between src and dst, and each two positions
of one member's list holding different members give a link through a common
friend (1). Pair output orders the two ids as decimal strings, larger first.

Edges are collapsed to one row per (src, dst) with a multiplicity before pairs
are formed; two neighbours with multiplicities a and b stand for a*b link
rows. Long lists are split into blocks, so a hub member listing a large part of
the graph is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.pair_totals import pair_totals
from tessera.operators.pairs import DEFAULT_BLOCK_SIZE, pairs_within
from tessera.operators.ranking import top_n_per_group
from tessera.session import scratch_path


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``src, neighbours``: every dst of each src, ascending, repeats kept."""
    return edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("neighbours"))


def _edge_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c"))


def linked_pairs(edges: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``a, b, mutual, direct`` with ``a < b``: link rows through common friends and edges between the two.

    Each member stands in its own list too, marked as its owner, so the edges to those it
    lists are summed along with the links between them.
    """
    listed = edges.select("src", "dst", F.lit(1).alias("c"), F.lit(0).alias("own"))
    owners = edges.select("src", F.col("src").alias("dst"), F.lit(0).alias("c"), F.lit(1).alias("own")).distinct()
    lists = listed.unionByName(owners).groupBy("src", "dst").agg(F.sum("c").alias("c"), F.max("own").alias("own"))
    return pair_totals(lists, "src", "dst", ["c", "own"], _links, "mutual double, direct double", block_size).select(
        F.col("member_1").alias("a"), F.col("member_2").alias("b"),
        F.col("mutual").cast("bigint").alias("mutual"), F.col("direct").cast("bigint").alias("direct"))


def _links(x, y):
    return {"mutual": (x["c"] * y["c"], None), "direct": (x["own"] * y["c"] + x["c"] * y["own"], None)}


def _friend_pairs(edges: DataFrame, block_size: int) -> DataFrame:
    pairs = pairs_within(_edge_counts(edges), "src", "dst", ["c"], block_size)
    return pairs.select(F.col("dst_1").alias("a"), F.col("dst_2").alias("b"),
                        F.col("c_1").alias("c_a"), F.col("c_2").alias("c_b"))


def _as_text_pair(a, b):
    sa, sb = a.cast("string"), b.cast("string")
    return F.greatest(sa, sb).alias("f1"), F.least(sa, sb).alias("f2")


def _direct(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("src") != F.col("dst")).select(
        *_as_text_pair(F.col("src"), F.col("dst")))


def friend_candidates(edges: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The multiset of link rows ``f1, f2, link`` (ids as strings, f1 > f2)."""
    direct = _direct(edges).withColumn("link", F.lit(0))
    # a listed c_a times and b listed c_b times give c_a * c_b link rows.
    pairs = _friend_pairs(edges, block_size)
    for c in ("c_a", "c_b"):
        pairs = pairs.withColumn(c, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(c))))
    mutual = pairs.select(*_as_text_pair(F.col("a"), F.col("b")), F.lit(1).alias("link"))
    return direct.unionByName(mutual)


def friend_recommendations(edges: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE,
                           exclude_existing: bool = False) -> DataFrame:
    """``f1, f2, mutual, n, score`` with ``score = mutual / n`` over the link rows.

    Counts are summed without expanding the link rows. With ``exclude_existing``
    only pairs without a direct link are kept.
    """
    sums = linked_pairs(edges, block_size)
    if exclude_existing:
        sums = sums.filter(F.col("direct") == 0)
    # A pair is the same pair in either order, so the string order is applied afterwards.
    return (sums.select(*_as_text_pair(F.col("a"), F.col("b")), "mutual", (F.col("mutual") + F.col("direct")).alias("n"))
            .withColumn("score", F.col("mutual").cast("double") / F.col("n").cast("double")))


def friend_suggestions(edges: DataFrame, k: int = 10, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``member, candidate, mutual, rank``: up to ``k`` non-friends per member.

    ``mutual`` counts link-1 rows of the pair; pairs joined by an edge in
    either direction are excluded. Ranking is by mutual descending, then
    candidate id; the per-member limit is applied before the shuffle too.
    """
    fresh = linked_pairs(edges, block_size).filter("direct = 0 AND mutual > 0")
    sides = F.array(F.struct(F.col("a").alias("member"), F.col("b").alias("candidate")),
                    F.struct(F.col("b").alias("member"), F.col("a").alias("candidate")))
    both = fresh.select(F.inline(sides), "mutual")
    return top_n_per_group(both, ["member"],
                           [F.col("mutual").desc(), F.col("candidate").asc()], k)


def member_influence(edges: DataFrame, follow: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """How influential each member is by who lists them: ``member, n_listed_by, influence``.

    A member hands the share ``follow`` of its influence to the members it lists, in equal
    parts; members that list nobody hand it to all, and the rest is spread evenly, so the
    influence of all members sums to 1. Repeated edges count once and self-loops only make
    their member known. Steps are repeated until no member's influence changes by more than
    ``tolerance`` of its size. Each step is a table under the checkpoint folder, so a lost
    executor costs one step.
    """
    spark = edges.sparkSession
    folder = scratch_path(spark, "influence")
    lists = edges.filter("src != dst").select("src", "dst").distinct()
    lists.write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    members = edges.select(F.explode(F.array("src", "dst")).alias("member")).distinct()
    n_lists = lists.groupBy(F.col("src").alias("member")).agg(F.count(F.lit(1)).alias("n_lists"))
    listed_by = lists.groupBy(F.col("dst").alias("member")).agg(F.count(F.lit(1)).alias("n_listed_by"))
    (members.join(n_lists, "member", "left").join(listed_by, "member", "left").na.fill(0)
     .write.parquet(f"{folder}/members"))
    members = spark.read.parquet(f"{folder}/members")
    n = members.count()
    now = members.withColumn("influence", F.lit(1.0 / max(n, 1)))
    idle = members.filter("n_lists = 0").count() / max(n, 1)
    change, step = float(n > 0), 0
    while change > tolerance:
        handed = (lists.join(now.filter("n_lists > 0").select(F.col("member").alias("src"), (F.col("influence") / F.col("n_lists")).alias("part")),
                             "src")
                  .groupBy(F.col("dst").alias("member")).agg(F.sum("part").alias("received")))
        after = ((1 - follow + follow * idle) / n) + follow * F.coalesce("received", F.lit(0.0))
        (now.withColumnRenamed("influence", "before").join(handed, "member", "left")
         .select("member", "n_lists", "n_listed_by", "before", after.alias("influence"))
         .write.parquet(f"{folder}/step={step}"))
        now = spark.read.parquet(f"{folder}/step={step}")
        change, idle = now.agg(F.max(F.abs(F.col("influence") / F.col("before") - 1)),
                               F.coalesce(F.sum(F.when(F.col("n_lists") == 0, F.col("influence"))), F.lit(0.0))).first()
        now, step = now.drop("before"), step + 1
    return now.select("member", "n_listed_by", "influence")

"""Friend-graph jobs over the ``friend_edges`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import friends as plan
from tessera.sources.readers import read_edges, read_table
from tessera.sources.writers import show_report

FRIEND_ADJACENCY_SQL = "SELECT src, list(dst ORDER BY dst) AS neighbours FROM friend_edges GROUP BY src"

_POSITIONS = "SELECT src, dst, row_number() OVER (PARTITION BY src) AS pos FROM friend_edges"

FRIEND_CANDIDATES_SQL = f"""
WITH e AS ({_POSITIONS})
SELECT greatest(CAST(src AS VARCHAR), CAST(dst AS VARCHAR)) AS f1,
       least(CAST(src AS VARCHAR), CAST(dst AS VARCHAR)) AS f2, CAST(0 AS INTEGER) AS link
FROM friend_edges WHERE src <> dst
UNION ALL
SELECT greatest(CAST(a.dst AS VARCHAR), CAST(b.dst AS VARCHAR)),
       least(CAST(a.dst AS VARCHAR), CAST(b.dst AS VARCHAR)), CAST(1 AS INTEGER)
FROM e a JOIN e b ON a.src = b.src AND a.pos < b.pos AND a.dst <> b.dst
"""

FRIEND_RECOMMENDATION_SQL = f"""
SELECT f1, f2, CAST(sum(link) AS BIGINT) AS mutual, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(link) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS score
FROM ({FRIEND_CANDIDATES_SQL}) c GROUP BY f1, f2
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH e AS ({_POSITIONS}),
m AS (SELECT least(a.dst, b.dst) AS a, greatest(a.dst, b.dst) AS b, CAST(count(*) AS BIGINT) AS mutual
      FROM e a JOIN e b ON a.src = b.src AND a.pos < b.pos AND a.dst <> b.dst GROUP BY 1, 2),
f AS (SELECT * FROM m WHERE NOT EXISTS (
      SELECT 1 FROM friend_edges x WHERE least(x.src, x.dst) = m.a AND greatest(x.src, x.dst) = m.b)),
b AS (SELECT a AS member, b AS candidate, mutual FROM f UNION ALL SELECT b, a, mutual FROM f)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY member ORDER BY mutual DESC, candidate ASC) AS INTEGER) AS rank
  FROM b) r WHERE rank <= 10
"""


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "friend_edges")


def friend_adjacency_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Every member's sorted list of listed friends."""
    return plan.adjacency_lists(_edges(spark, tables))


def friend_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Direct and common-friend link rows between members."""
    return plan.friend_candidates(_edges(spark, tables))


def member_influence(spark: SparkSession, tables: str) -> DataFrame:
    """Every member's influence by how many influential members list them."""
    return plan.member_influence(_edges(spark, tables))


def friend_suggestions_top_k(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Up to ten suggested friends per member; written sorted by member to ``out`` when given."""
    top = plan.friend_suggestions(_edges(spark, tables))
    if out is None:
        return top
    top.repartitionByRange("member").sortWithinPartitions("member", "rank").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def friend_recommendation_report(spark: SparkSession, edges_path: str, show: int = 0,
                                 null_value: str = "") -> DataFrame:
    """Pair scores from a space-separated edge list, printed by score then n."""
    report = plan.friend_recommendations(read_edges(spark, edges_path, null_value))
    return show_report(report, show, [F.col("score").desc(), F.col("n").desc()])

"""Comparing rows within groups of any size, and joining linked rows to components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tessera.session import checkpoint_root


def in_blocks(rows: DataFrame, key: str, row_id: str, size: str, block_rows: int) -> DataFrame:
    """Split large groups into blocks, and send each row to every pair of blocks with its own.

    Adds ``bucket`` (rows to be compared share it) and ``side``: 0 or 1 where two different
    blocks meet and only rows of different sides need comparing, 2 within one block. A
    bucket holds about twice ``block_rows`` rows at most, however large the group is.
    """
    blocks = F.ceil(F.col(size) / F.lit(block_rows))
    return (rows.withColumn("own", F.pmod(F.xxhash64(row_id), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("bucket", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("side", F.when(F.col("own") == F.col("other"), 2)
                        .otherwise((F.col("own") > F.col("other")).cast("int")))
            .drop("own", "other"))


def linked_roots(links: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row of each row's component."""
    root = np.arange(len(links))
    links = links | np.eye(len(links), dtype=bool)
    while True:
        least = np.where(links, root[None, :], len(links)).min(axis=1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges (a, b): one row (node, component) per node but the least.

    Component is the least node. Alternates two steps: every node hands its larger, then
    its smaller neighbours to the least node it knows. Edges never grow in number, a node
    with very many neighbours is only ever aggregated, and a handful of rounds suffice.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = edges.distinct().checkpoint(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).where("a != b").distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now

"""Near-duplicate vectors by lattice hashing.

Random projections to eight dimensions are decoded to the nearest point of the E8
lattice, the densest packing there, in several independent tables. A vector stands in the
cell of its point and also looks into the next nearest cells. Vectors that meet in a cell
are verified by their cosine.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.frames import whole_groups
from tessera.llm.groups import components, in_blocks, linked_roots
from tessera.llm.rolling import BASE, mix
from tessera.session import checkpoint_root

BLOCK_ROWS = 1000
COMPARE_BYTES = 8 << 20
#: Parts that the copies of one vector are split into.
SALTS = 32
#: Stands for a null id while vectors are compared; real ids must be larger.
NULL_ID = -(1 << 63)


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, as rows: what parts a lattice point from its neighbours."""
    whole = [v for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    half = [v for v in itertools.product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array(whole + half)


def nearest_points(at: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point to each row of eight coordinates.

    E8 is all integer points with an even sum, and the same moved by one half.
    """
    best = None
    for shift in (0.0, 0.5):
        moved = at - shift
        point = np.rint(moved)
        error = moved - point
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        worst = np.abs(error[odd]).argmax(axis=1)
        point[odd, worst] += np.where(error[odd, worst] < 0, -1, 1)
        point += shift
        distance = ((at - point) ** 2).sum(axis=1)
        if best is None:
            best, least = point, distance
        else:
            best = np.where((distance < least)[:, None], point, best)
    return best


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", cosine: float = 0.93, tables: int = 10, probes: int = 4,
                    cell: float = 1.1) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``, and group them.

    Returns one row per vector: vec_id, n_links (other vectors linked to it directly),
    component_id (the smallest vec_id that can be reached over links) and kept
    (vec_id = component_id). All links are verified in double precision. Each of the
    ``tables`` finds a pair that isn't met elsewhere with its own chance, and smaller
    ``cell`` sizes, in units of a projected coordinate's spread, need more tables.

    A vector that is null or zero, or has null or non-finite components, or a null label,
    is linked with nothing; vectors of different length aren't compared. A null id counts
    as smaller than all others. Rows that repeat an id are linked like other copies and
    then reported once, with their links summed. An empty table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.coalesce(vectors[id_col].cast("long"), F.lit(NULL_ID)).alias("vec_id"),
                          vectors[vector_col].cast("array<double>").alias("vector"),
                          vectors[label_col].cast("string").alias("label"))
    sound = rows.where("vector IS NOT NULL AND label IS NOT NULL")
    placed = (sound.mapInArrow(_placer(tables, probes, cell), "vec_id long, unit binary, homes array<long>, visits array<long>")
              .withColumn("key", F.concat_ws(" ", F.md5("unit"), F.col("homes")[0].cast("string")))
              .withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS))).checkpoint())
    # equal vectors are linked without comparison: the first stands for all, and counts as many
    copies = (placed.groupBy("key", "salt").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .groupBy("key").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.collect_list("salt").alias("salts"))
              .select("key", "first", "n", F.explode("salts").alias("salt")))
    members = placed.join(copies, ["key", "salt"]).checkpoint()
    distinct = members.where(F.col("vec_id") == F.col("first")).dropDuplicates(["key"])
    stands = distinct.select("vec_id", "n", "unit", "homes", "visits", F.posexplode(F.concat("homes", "visits")).alias("at", "cell"))
    # a cell needs someone at home and someone to meet
    used = (stands.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.min("at").alias("at_home"))
            .where(F.col("size") > 1).where(F.col("at_home") < tables).drop("at_home"))
    rows_by_cell = in_blocks(stands.join(used, "cell"), "cell", "vec_id", "size", BLOCK_ROWS)
    found = (rows_by_cell.select("bucket", "side", "cell", "vec_id", "n", "unit", "homes", "visits")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_linker(cosine, tables, probes), "vec_id long, root long, n_links long").checkpoint())
    others = found.groupBy(F.col("vec_id").alias("found")).agg(F.sum("n_links").alias("others"))
    links = (members.join(others, F.col("first") == F.col("found"), "left").groupBy("vec_id")
             .agg(F.sum(F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))
                        .union(members.select("vec_id", "first")))
    public = {c: F.nullif(F.col(c), F.lit(NULL_ID)).alias(c) for c in ("vec_id", "component_id")}
    return (rows.select("vec_id").distinct().join(links, "vec_id", "left")
            .join(groups, F.col("vec_id") == F.col("node"), "left")
            .withColumn("component_id", F.coalesce("component", "vec_id"))
            .select(public["vec_id"], F.coalesce("n_links", F.lit(0)).alias("n_links"), public["component_id"],
                    (F.col("vec_id") == F.col("component_id")).alias("kept")))


def _placer(tables: int, probes: int, cell: float):
    """Each sound vector at unit length, its cell in every table, and the cells it visits."""
    around = shortest_vectors()

    def hashed(points: np.ndarray, salt: np.ndarray) -> np.ndarray:
        out = salt.copy()
        for i in range(8):
            out = out * np.uint64(BASE) + (2 * points[..., i]).astype(np.int64).view(np.uint64)
        return mix(out)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            lengths = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            begin = np.cumsum(lengths) - lengths
            labels = np.array([hash_of(x) for x in batch.column("label").to_pylist()], np.uint64)
            ids = batch.column("vec_id").to_numpy()
            for length in np.unique(lengths[lengths > 0]).tolist():
                own = np.flatnonzero(lengths == length)
                unit = flat[begin[own][:, None] + np.arange(length)]
                with np.errstate(all="ignore"):
                    unit = unit / np.abs(unit).max(axis=1, keepdims=True)  # no overflow in the squares
                    unit /= np.sqrt((unit ** 2).sum(axis=1, keepdims=True))
                good = np.isfinite(unit).all(axis=1)
                own, unit = own[good], unit[good]
                if not len(own):
                    continue
                homes, visits = [], []
                salt = mix(labels[own] + np.uint64(length))
                for table in range(tables):
                    ways = np.random.default_rng([table, length]).standard_normal((length, 8))
                    at = unit @ ways / cell
                    point = nearest_points(at)
                    table_salt = mix(salt + np.uint64(table + 1))
                    homes.append(hashed(point, table_salt))
                    near = np.argpartition(-((at - point) @ around.T), probes, axis=1)[:, :probes]
                    visits.append(hashed(point[:, None, :] + around[near], np.repeat(table_salt[:, None], probes, 1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own]), pa.array([u.tobytes() for u in unit], pa.binary()),
                     pa.array(list(np.stack(homes, 1).view(np.int64)), pa.list_(pa.int64())),
                     pa.array(list(np.concatenate(visits, 1).view(np.int64)), pa.list_(pa.int64()))],
                    ["vec_id", "unit", "homes", "visits"])
    return placed


def hash_of(label: str) -> int:
    value = 0
    for byte in label.encode():
        value = (value * BASE + byte + 1) % (1 << 64)
    return value


def _linker(cosine: float, tables: int, probes: int):
    """Verify the pairs of each cell; every link counts only in the first cell where its ends meet."""
    def first_meeting(homes, visits, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        meeting = np.zeros(len(a), np.int64)
        open_ = np.ones(len(a), bool)
        for table in range(tables):
            own_a, own_b = homes[a, table], homes[b, table]
            seen_a = visits[a, table * probes:(table + 1) * probes]
            seen_b = visits[b, table * probes:(table + 1) * probes]
            for at, met in ((own_a, own_a == own_b), (own_a, (seen_b == own_a[:, None]).any(axis=1)),
                            (own_b, (seen_a == own_b[:, None]).any(axis=1))):
                now = open_ & met
                meeting[now] = at[now]
                open_ &= ~now
        return meeting

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", COMPARE_BYTES):
            table = table.combine_chunks()
            ids, side, cell, copies = (table[c].to_numpy() for c in ("vec_id", "side", "cell", "n"))
            homes = np.stack(table["homes"].to_numpy())
            visits = np.stack(table["visits"].to_numpy())
            cuts = np.flatnonzero(np.diff(table["bucket"].to_numpy())) + 1
            units = table["unit"].to_pylist()
            parts = [], [], []
            for a, b in zip(np.append(0, cuts), np.append(cuts, len(ids))):
                unit = np.stack([np.frombuffer(u) for u in units[a:b]])
                links = unit @ unit.T >= cosine
                np.fill_diagonal(links, False)
                if not links.any():
                    continue
                at_home = (homes[a:b] == cell[a:b, None]).any(axis=1)
                links &= at_home[:, None] | at_home[None, :]
                root = linked_roots(links)
                links &= (side[a:b, None] != side[None, a:b]) | (side[a:b, None] == 2)
                x, y = np.nonzero(np.triu(links))
                # the two ends of a pair may come in either order, so fix it for the rule of the first meeting
                swap = ids[a + x] > ids[a + y]
                x, y = np.where(swap, y, x), np.where(swap, x, y)
                first = first_meeting(homes, visits, a + x, a + y) == cell[a]
                x, y = x[first], y[first]
                count = np.bincount(np.append(x, y), copies[a + np.append(y, x)], b - a).astype(np.int64)
                for part, value in zip(parts, (ids[a:b], ids[a:b][root], count)):
                    part.append(value)
            if parts[0]:
                vec, root, count = map(np.concatenate, parts)
                some = (count > 0) | (vec != root)
                yield pa.RecordBatch.from_arrays([pa.array(vec[some]), pa.array(root[some]), pa.array(count[some])],
                                                 ["vec_id", "root", "n_links"])
    return linked

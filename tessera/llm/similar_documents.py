"""Near-duplicate documents by a chosen-path set similarity join.

Each document keeps its minwise tokens: the shingle that comes first in each of some random
orders. In many independent trees, a node branches its documents by one of these tokens,
chosen by the path that led to the node, until it is small. Documents that differ part on
the way. Small nodes are compared exhaustively, first by the tokens they have in common;
groups of likely near copies are then compared on their full sets.

Two documents that share four fifths of their shingles stay together in one tree of three
levels with probability 0.8 ** 3, so 24 trees miss them less than once in ten million.
Where a node is crowded, the documents that are nearly equal to its first one are joined to
it and leave, and the others branch further. Every fourth node branches twice then, which
makes up for the pairs that each level parts; a few such pairs in a thousand are missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.frames import whole_groups
from tessera.llm.groups import components, linked_roots
from tessera.llm.rolling import BASE, GOLDEN, mix, packed_texts, word_hashes, words
from tessera.session import checkpoint_root

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Minwise tokens of a document, and how many two documents must share to be compared in full. A pair
#: with four fifths of its shingles in common shares 51 on average, and fewer than 35 once in a million times.
TOKENS = 64
LIKELY = 35
#: Common tokens of two documents so alike that what is a near copy of one is likely one of the other.
COPIES = 58
#: Documents of a node that are compared exhaustively, and levels that a crowded node branches further.
SMALL_NODE = 200
MORE_LEVELS = 4
#: Rows of a group that are compared at once, and bytes of sets that a task holds.
BLOCK_ROWS = 1000
COMPARE_BYTES = 16 << 20
#: Rows that are sent to every task rather than shuffling all texts or tokens to them, of some 50 bytes each.
FEW_ROWS = 1 << 18
#: Parts that the documents with one and the same set are split into.
SALTS = 32


def shingle_sets(texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of packed texts, text by text, and the bounds between texts."""
    data = LOWER[texts.data]
    starts, ends, bounds = words(texts)
    units = word_hashes(data, starts, ends)
    n_words = np.diff(bounds)
    width = np.minimum(n_words, shingle)
    count = np.where(n_words > 0, n_words - width + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    first = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + bounds[:-1][text]
    padded = np.concatenate((units, np.zeros(shingle, np.uint64)))
    hashes = np.zeros(len(text), np.uint64)
    for i in range(shingle):
        hashes = hashes * np.uint64(BASE) + np.where(i < width[text], padded[first + i], GOLDEN)
    hashes = mix(hashes)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80, trees: int = 24, depth: int = 3, small_node: int = SMALL_NODE,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group documents whose sets of word shingles overlap by ``percent`` or more.

    Texts are compared after lower-casing A-Z; words are separated by ASCII white space. A
    text of fewer than ``shingle`` words has one shingle, all its words. Two documents are
    linked if 100 x common shingles >= percent x all shingles of both, counted on the full
    sets. Returns one row per document: doc_id, n_shingles, component_id (the smallest
    doc_id that can be reached over links) and kept (true for one row of each group, that
    of the smallest doc_id).

    Documents without text or words are linked with nothing. Rows are documents of their
    own, also if they share an id or have none; a null id comes after all others. An empty
    table gives an empty result. Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle, percent, trees, depth, small_node, block_rows).select(
        "doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80,
                         trees: int = 24, depth: int = 3, small_node: int = SMALL_NODE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, one document of each group, with all columns."""
    groups = _grouped(docs, id_col, text_col, shingle, percent, trees, depth, small_node, block_rows)
    kept = (groups.groupBy("doc_id", "content").agg(F.sum(F.col("kept").cast("int")).alias("n_kept"), F.count(F.lit(1)).alias("n"))
            .where("n_kept > 0").select(F.struct("doc_id", "content", "n_kept", "n").alias("of")).checkpoint())

    def chosen(rows: DataFrame) -> DataFrame:
        same = docs[id_col].cast("long").eqNullSafe(rows["of.doc_id"]) & (F.xxhash64(docs[text_col].cast("string")) == rows["of.content"])
        return docs.join(rows, same, "left_semi")

    # where rows repeat both id and text, only one of them stays
    repeated = kept.where("of.n > of.n_kept")
    if repeated.isEmpty():
        return chosen(kept)
    return chosen(kept.where("of.n = of.n_kept")).union(chosen(repeated).dropDuplicates([id_col, text_col]))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, percent: int, trees: int, depth: int,
             small_node: int, block_rows: int) -> DataFrame:
    checkpoint_root(docs.sparkSession)
    text = docs[text_col].cast("string")
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), F.xxhash64(text).alias("content"), text.alias("text"))
    sets = (texts.mapInArrow(_signer(shingle), "doc_id long, content long, n_shingles long, digest binary, tokens array<int>")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    # documents with the same set need no comparison: the first one stands for all
    own = sets.where("n_shingles > 0").withColumn("salt", F.pmod("row", F.lit(SALTS)))
    firsts = (own.groupBy("digest", "salt").agg(F.min("row").alias("first"))
              .groupBy("digest").agg(F.min("first").alias("first"), F.collect_list("salt").alias("salts"))
              .select("digest", "first", F.explode("salts").alias("salt")))
    alike = own.join(firsts, ["digest", "salt"]).select("row", "first", "doc_id", "content", "tokens").checkpoint()
    distinct = alike.where("row = first").select("row", "doc_id", "content", "tokens")

    likely = components(_likely_pairs(distinct.select("row", "tokens"), trees, depth, small_node))
    likely = likely.union(likely.select("component", "component").distinct())
    sizes = likely.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = (distinct.select("row", "doc_id", "content").join(likely, F.col("row") == F.col("node"))
               .join(sizes, "component").select("component", "size", "row", "doc_id", "content").checkpoint())
    links = _linked(members, texts, shingle, percent, block_rows)
    groups = components(alike.select(F.col("row").alias("a"), F.col("first").alias("b")).union(links))
    placed = (sets.join(groups, F.col("row") == F.col("node"), "left")
              .select("row", "doc_id", "content", "n_shingles", F.coalesce("component", "row").alias("component")))
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    # a group's rows are brought together by partial aggregates; the winner goes back by a join that only grouped rows take part in
    grouped = groups.select("component").distinct()
    best = (placed.join(grouped, "component", "left_semi").groupBy("component").agg(F.min(rank).alias("best"))
            .select(F.col("component").alias("of"), "best"))
    return (placed.join(best, placed["component"] == best["of"], "left")
            .select("doc_id", "content", "n_shingles", F.when(F.col("best").isNull(), F.col("doc_id"))
                    .otherwise(F.col("best.doc_id")).alias("component_id"),
                    F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept")))


def _likely_pairs(distinct: DataFrame, trees: int, depth: int, small_node: int) -> DataFrame:
    """Pairs (a, b) that connect all documents with about as many common tokens as near copies have."""
    def branch(node):
        order = F.pmod(F.xxhash64(F.lit("order"), node), F.lit(TOKENS)).cast("int")
        return F.xxhash64(node, F.get("tokens", order))

    at = distinct.withColumn("node", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))))
    for _ in range(depth):
        at = at.withColumn("node", branch(F.col("node")))
    at, small = at.select("node", "row"), None
    # one byte of each token travels with the rows of crowded nodes; different tokens share it once in 256 times
    marks = F.transform("tokens", lambda token: (token.bitwiseAND(F.lit(255)) - 128).cast("byte"))
    common = F.size(F.filter(F.zip_with("marks", "first_marks", lambda a, b: a == b), lambda same: same))
    twice = F.when(F.pmod(F.xxhash64(F.lit("twice"), "node"), F.lit(4)) == 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    onward = F.transform(twice, lambda child: branch(F.xxhash64("node", child)))
    pairs = distinct.sparkSession.createDataFrame([], "a long, b long")
    for level in range(MORE_LEVELS + 1):
        sizes = at.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).where("n > 1")
        met = at.join(sizes, "node").checkpoint()
        # near copies meet in many trees: each set of rows is compared once
        own = (met.where(F.col("n") <= small_node).groupBy("node").agg(F.sort_array(F.collect_list("row")).alias("rows"))
               .select("rows"))
        small = own if small is None else small.union(own)
        crowded = met.where(F.col("n") > small_node)
        n_crowded = 0 if level == MORE_LEVELS else crowded.count()
        if not n_crowded:
            break
        # there are far fewer first rows than rows, as each stands for a crowded node
        heads = crowded.select(F.col("first").alias("row")).distinct()
        n_heads = n_crowded // max(1, small_node)
        heads = (distinct.join(_sent(heads, n_heads), "row")
                 .select(F.col("row").alias("first"), marks.alias("first_marks")))
        held = (distinct.join(_sent(crowded.select("row", "node", "first"), n_crowded), "row")
                .select("row", "first", marks.alias("marks"), onward.alias("onward")).join(_sent(heads, n_heads), "first")
                .select("row", "first", "onward", common.alias("common")).checkpoint())
        pairs = pairs.union(held.where(F.col("common") >= LIKELY).select("row", "first"))
        at = held.where(F.col("common") < COPIES).select(F.explode("onward").alias("node"), "row")
    nodes = small.distinct().select(F.xxhash64("rows").alias("node"), F.explode("rows").alias("row"))
    compared = (nodes.join(distinct, "row").select("node", "row", "tokens").repartition("node").sortWithinPartitions("node")
                .mapInArrow(_likely, "a long, b long"))
    # what stays together over so many levels is alike: all are compared in full
    return compared.union(pairs.distinct()).union(crowded.select(F.col("row").alias("a"), F.col("first").alias("b")))


def _sent(rows: DataFrame, count: int) -> DataFrame:
    """Rows to join with a large table: few are sent to its tasks, many are shuffled along with it."""
    return F.broadcast(rows) if count <= FEW_ROWS else rows


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each node's documents by their tokens; the pairs returned connect those that are alike."""
    for table in whole_groups(batches, "node", COMPARE_BYTES):
        node, row = table["node"].to_numpy(), table["row"].to_numpy()
        tokens = table["tokens"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
        cuts = np.flatnonzero(np.diff(node)) + 1
        left, right = [], []
        for a, b in zip(np.append(0, cuts), np.append(cuts, len(node))):
            own = tokens[a:b]
            common = np.zeros((b - a, b - a), np.int16)
            for column in own.T:
                common += column[:, None] == column[None, :]
            left.append(row[a:b])
            right.append(row[a:b][linked_roots(common >= LIKELY)])
        left, right = np.concatenate(left), np.concatenate(right)
        yield pa.RecordBatch.from_arrays([pa.array(left[left != right]), pa.array(right[left != right])], ["a", "b"])


def _linked(members: DataFrame, texts: DataFrame, shingle: int, percent: int, block_rows: int) -> DataFrame:
    """Links (a, b) of rows with similar full sets, enough to connect every group.

    A group of up to ``block_rows`` rows is compared at once. A larger one is cut into blocks
    that are each compared with the group's first row. Rows connected with it need no
    comparison with each other any more, so only the others then meet all blocks.
    """
    n_members = members.count()

    def compared(rows: DataFrame) -> DataFrame:
        rows = _sent(rows, n_members)
        held = texts.join(rows, rows["doc_id"].eqNullSafe(texts["doc_id"]) & (rows["content"] == texts["content"])).select(
            "buckets", "row", "text")
        return (held.mapInArrow(_setter(shingle), "buckets array<long>, row long, shingles binary")
                .select(F.explode("buckets").alias("bucket"), "row", "shingles")
                .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_linker(percent), "a long, b long"))

    links = compared(members.where(F.col("size") <= block_rows).withColumn("buckets", F.array("component")))
    large = members.where(F.col("size") > block_rows)
    if large.isEmpty():
        return links
    block = F.pmod(F.xxhash64("row"), F.col("blocks"))
    large = large.withColumn("blocks", F.ceil(F.col("size") / F.lit(block_rows)))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)

    def bucket(theirs, ours):
        return F.xxhash64("component", theirs, ours)

    one = F.lit(-1).cast("long")
    with_first = compared(large.withColumn("buckets", F.when(
        F.col("row") == F.col("component"), F.transform(every, lambda b: bucket(one, b))).otherwise(F.array(bucket(one, block))))).checkpoint()
    reached = components(with_first)
    far = (large.join(reached, F.col("row") == F.col("node"), "left")
           .where(F.coalesce(reached["component"], F.col("row")) != large["component"]).select(large["component"], "row"))
    parts = far.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).alias("parts"))
    rest = (large.join(parts, "component").join(far.select("row", F.lit(True).alias("is_far")), "row", "left")
            .withColumn("buckets", F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: bucket(p, block)))
            .withColumn("buckets", F.when(F.col("is_far"), F.array_union("buckets", F.transform(
                every, lambda b: bucket(F.pmod(F.xxhash64("row"), F.col("parts")), b)))).otherwise(F.col("buckets"))))
    return links.union(with_first).union(compared(rest))


def _signer(shingle: int):
    """Each document's set size, a digest of its whole set, and its minwise tokens."""
    factors = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in packed_texts(batch.column("text")):
                hashes, bounds = shingle_sets(texts, shingle)
                size = np.diff(bounds)
                some = np.flatnonzero(size)
                tokens = np.zeros((len(size), TOKENS), np.int32)
                if len(some):
                    for i, factor in enumerate(factors):
                        least = np.minimum.reduceat(hashes * factor, bounds[:-1][some])
                        tokens[some, i] = (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                digest = [hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:])]
                part = batch.slice(int(texts.rows[0]), len(size))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("content"), pa.array(size), pa.array(digest, pa.binary()),
                     pa.FixedSizeListArray.from_arrays(pa.array(tokens.ravel()), TOKENS).cast(pa.list_(pa.int32()))],
                    ["doc_id", "content", "n_shingles", "digest", "tokens"])
    return signed


def _setter(shingle: int):
    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in packed_texts(batch.column("text")):
                hashes, bounds = shingle_sets(texts, shingle)
                sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                part = batch.slice(int(texts.rows[0]), len(sets))
                yield pa.RecordBatch.from_arrays([part.column("buckets"), part.column("row"), pa.array(sets, pa.binary())],
                                                 ["buckets", "row", "shingles"])
    return with_sets


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of matrices over slices of the shingles."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[shingle] > 1
    owner, shingle = owner[shared], (np.cumsum(uses > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(64, (8 << 20) // max(1, len(sets)))
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, step):
        a, b = np.searchsorted(shingle, (start, start + step))
        has = np.zeros((len(sets), step), np.float32)
        has[owner[a:b], shingle[a:b] - start] = 1
        common += has @ has.T
    return common


def _linker(percent: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", COMPARE_BYTES):
            bucket, row = table["bucket"].to_numpy(), table["row"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            parts = [], []
            for a, b in zip(np.append(0, cuts), np.append(cuts, len(bucket))):
                if b - a < 2:
                    continue
                common = common_counts(sets[a:b])
                size = np.array([len(s) for s in sets[a:b]])
                links = 100 * common >= percent * (size[:, None] + size[None, :] - common)
                own = row[a:b]
                parts[0].append(own)
                parts[1].append(own[linked_roots(links)])
            if parts[0]:
                left, right = map(np.concatenate, parts)
                true = left != right
                yield pa.RecordBatch.from_arrays([pa.array(left[true]), pa.array(right[true])], ["a", "b"])
    return linked

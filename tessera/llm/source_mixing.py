"""Mixing the sources of a corpus to target weights.

The points of a golden-ratio sequence, mapped through the sources' cumulative targets,
say which source fills each slot of the mix, so that every stretch of it is close to the
target shares. A source's r-th slot takes the r-th block of its shuffled words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.llm.rolling import packed_texts, words
from tessera.session import checkpoint_root

GOLDEN_RATIO = 0.6180339887498949
#: Rows of one source that are numbered by one task.
RUN_ROWS = 20_000


def word_counts(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """doc_id, source and size: the number of words between ASCII white space (null text: 0)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(words(texts)[2]) for texts in packed_texts(batch.column("text"))]
            sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(sizes)],
                                             ["doc_id", "source", "size"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[source_col].cast("string").alias("source"),
                       docs[text_col].cast("string").alias("text")).mapInArrow(
        counted, "doc_id long, source string, size long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """One row per source: source_no, source, source_size and target.

    Sources in code point order, null last, take the ``weights`` in turn and share the
    sum of all sizes by them. No target exceeds ``max_epochs`` times its source's size;
    what a source can't take is shared by the others. Targets are then weight times one
    common level: the highest that results from holding the k scarcest sources at their limit.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_scarcity = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (F.pmod(F.col("source_no"), F.lit(len(weights))) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs))))
    at_limit = F.coalesce(F.sum("limit").over(by_scarcity.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_scarcity.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - at_limit) / open_weight
    return (sources.withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source_no", "source", "source_size", "target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, block_words: int = 1000) -> DataFrame:
    """The mix as a schedule: which words of which document stand in which slot.

    Returns slot, doc_id, epoch (0 for a document's first use), first_word and n_words; a
    source's words in the schedule sum to its target, rounded down. Slots follow the
    golden-ratio sequence; the few blocks for which it leaves a source no slot come last.
    Documents without words aren't in it. Reruns give the same schedule.

    Rows that share an id and source are one document of their joint size. A null id or
    source is a value like others. An empty table gives an empty schedule.
    """
    return _plan(word_counts(docs, id_col, text_col, source_col), weights, max_epochs, block_words)[1]


def taken_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, block_words: int = 1000) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns doc_id, source, size, source_size, target and taken. See ``mix_sources``.
    """
    placed, schedule = _plan(word_counts(docs, id_col, text_col, source_col), weights, max_epochs, block_words)
    taken = schedule.groupBy(F.col("doc_id").alias("id"), F.col("source_no").alias("no")).agg(
        F.sum("n_words").alias("taken"))
    return (placed.join(taken, placed["doc_id"].eqNullSafe(taken["id"]) & (placed["source_no"] == taken["no"]), "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def _plan(sizes: DataFrame, weights, max_epochs: int, block_words: int) -> tuple[DataFrame, DataFrame]:
    """Documents with their place in their source's shuffled words, and the schedule."""
    checkpoint_root(sizes.sparkSession)
    sizes = sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, max_epochs).checkpoint()
    n_docs, n_words = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shuffled = F.xxhash64(F.lit("order"), "doc_id")
    placed = _running(
        sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("turn", shuffled), "size", "begin",
        F.floor((F.col("turn") / F.lit(2.0 ** 64) + 0.5) * F.lit(n_docs // RUN_ROWS + 1)), ["turn", "doc_id"])

    uses = (placed.where("size > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
            .withColumn("start", F.col("epoch") * F.col("source_size") + F.col("begin"))
            .withColumn("end", F.least(F.col("start") + F.col("size"), F.floor("target")))
            .where("start < end"))
    block = F.lit(block_words)
    parts = (uses.withColumn("block", F.explode(F.sequence(
                 F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))
             .withColumn("from", F.greatest("start", F.col("block") * block))
             .withColumn("to", F.least("end", (F.col("block") + 1) * block)))

    slots = _slots(targets, -(-n_words // block_words))
    schedule = (parts.join(slots, ["source_no", "block"], "left")
                .select(F.coalesce("slot", F.lit(-(-n_words // block_words)) + F.col("block")).alias("slot"), "source_no",
                        "doc_id", "epoch", (F.col("from") - F.col("start")).alias("first_word"),
                        (F.col("to") - F.col("from")).alias("n_words")))
    return placed, schedule


def _slots(targets: DataFrame, n_slots: int) -> DataFrame:
    """source_no, block and slot: the source's ``block``-th slot in the golden-ratio sequence."""
    spark = targets.sparkSession
    up_to = Window.orderBy("source_no")
    total = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bounds = (targets.where("target > 0")
              .withColumn("high", F.sum("target").over(up_to) / F.sum("target").over(total)))
    ladder = bounds.agg(F.sort_array(F.collect_list(F.struct("high", "source_no"))).alias("ladder"))
    point = F.pmod((F.col("slot") + 0.5) * F.lit(GOLDEN_RATIO), F.lit(1.0))
    steps = F.col("ladder")
    # the last source also takes a point that rounding leaves above the sum of all shares
    source = F.coalesce(F.element_at(F.filter(steps, lambda s: s["high"] > F.col("point")), 1),
                        F.element_at(steps, -1))["source_no"]
    slots = (spark.range(n_slots).withColumnRenamed("id", "slot").withColumn("point", point)
             .withColumn("ladder", ladder.scalar()).withColumn("source_no", source).withColumn("one", F.lit(1)))
    return _running(slots, "one", "block", F.floor(F.col("slot") / F.lit(RUN_ROWS)), ["slot"]).select(
        "source_no", "block", "slot")


def _running(rows: DataFrame, value: str, name: str, run: Column, order: list[str]) -> DataFrame:
    """Sum of ``value`` over the rows of the same source that come before, as column ``name``.

    ``run`` numbers stretches of the order. Each is summed on its own and then moved up by
    the sums of earlier stretches, so one source's rows are spread over many tasks.
    """
    rows = rows.withColumn("run", run)
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("source_no", "run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy("source_no", "run").agg(F.sum(value).alias("of_run"))
            .withColumn("before", F.coalesce(F.sum("of_run").over(earlier), F.lit(0))).drop("of_run"))
    return (rows.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(runs, ["source_no", "run"])
            .withColumn(name, F.col(name) + F.col("before")).drop("before", "run"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, block_words: int = 1000) -> DataFrame:
    """The rows of ``docs``, with all columns, as often as the mix takes them and in its order.

    The rows are sorted by the slot in which their first word stands, so every stretch of the
    result is close to the target shares. A document that the end of its source's share cuts
    is taken whole if at least half of it is in the mix. See ``mix_sources`` for the options.
    """
    placed, schedule = _plan(word_counts(docs, id_col, text_col, source_col), weights, max_epochs, block_words)
    uses = schedule.groupBy(F.col("doc_id").alias("id"), F.col("source_no").alias("no"), "epoch").agg(
        F.min("slot").alias("slot"), F.sum("n_words").alias("used"))
    uses = (placed.join(uses, placed["doc_id"].eqNullSafe(uses["id"]) & (placed["source_no"] == uses["no"]))
            .where(2 * F.col("used") >= F.col("size")).select(F.struct("doc_id", "source", "slot", "epoch").alias("use")))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[id_col].cast("long").alias("id"),
                       docs[source_col].cast("string").alias("name"))
    return (rows.join(uses, F.col("id").eqNullSafe(F.col("use.doc_id")) & F.col("name").eqNullSafe(F.col("use.source")))
            .orderBy("use.slot", "use.epoch", F.xxhash64("id"), "id").select("row.*"))

"""How far the sources of each language differ in their use of words.

Every task folds its documents into stripes: for each term of a language, in how many
documents it stands and how often each source uses it. Stripes are spilled when a task
holds many and merged by term, so words travel as counts, never one by one. The merged
stripes of the frequent terms give all divergences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.llm.rolling import packed_texts
from tessera.llm.terms import LETTERS, encoded_words, folded
from tessera.session import checkpoint_root

#: Bytes of text that are counted at once, and entries that a task holds before it spills them.
COUNT_BYTES = 8 << 20
MOST_ENTRIES = 2_000_000
#: Shares are whole numbers of billionths.
WHOLE = 1_000_000_000
#: Entries of the matrices that one step of the comparison uses.
COMPARE_ENTRIES = 1 << 20
#: Parts that the terms of one language are compared in.
SALTS = 64

KEYS = ["lang", "term", "source"]
STRIPES = "lang string, term string, docs long, sources array<string>, counts array<long>"
FINDINGS = "lang string, source string, part string, item string, value long"


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = 10, top_terms: int = 10, most_entries: int = MOST_ENTRIES) -> DataFrame:
    """Compare each source with the others of its language, and name the terms that set it apart.

    Terms are runs of letters (all characters from U+0080 on included) after lower-casing
    A-Z; a language's vocabulary is its terms that stand in ``min_docs`` of its documents or
    more. A share is 1 + floor(10**9 * (uses + 2) / (uses of all terms + 2 * terms)), the
    divergence of two shares p and q is floor((p - q)**2 / (p + q)), both in whole numbers.

    Returns lang, source, part, item, value and rank. Part ``pair`` has every other source of
    the language with the divergence summed over its vocabulary, part ``term`` the
    ``top_terms`` terms that the source uses more than the language does. Ranks start at 1
    with the largest value; equal values go by item.

    A null text, language or source counts as an empty one. A source without frequent terms
    is compared too. Repeated rows all count. An empty table gives an empty result, and
    other columns are ignored. A task spills its stripes at ``most_entries`` counts.
    """
    checkpoint_root(docs.sparkSession)
    text, lang, source = (F.coalesce(docs[c].cast("string"), F.lit("")) for c in (text_col, lang_col, source_col))
    stripes = docs.select(text.alias("text"), lang.alias("lang"), source.alias("source")).mapInArrow(
        _folding(most_entries), STRIPES)
    merged = (stripes.repartition("lang", "term")
              .select("lang", "term", "docs", F.posexplode(F.arrays_zip("sources", "counts")))
              .groupBy("lang", "term", "col.sources")
              # a stripe's documents count once, with its first source
              .agg(F.sum("col.counts").alias("n"), F.sum(F.when(F.col("pos") == 0, F.col("docs"))).alias("docs"))
              .groupBy("lang", "term")
              .agg(F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("sources", "n"))).alias("stripe"))
              # the empty term stands for the documents themselves, so it names all sources
              .where((F.col("term") == "") | (F.col("docs") >= min_docs))
              .select("lang", "term", F.col("stripe.sources").alias("sources"), F.col("stripe.n").alias("counts"))
              .checkpoint())
    terms, groups = merged.where("term != ''"), merged.where("term = ''")
    totals = (terms.select("lang", F.explode(F.arrays_zip("sources", "counts")))
              .groupBy("lang", "col.sources").agg(F.sum("col.counts").alias("n")))
    sources = (groups.select("lang", F.explode("sources").alias("sources"))
               .join(totals, ["lang", "sources"], "left").groupBy("lang")
               .agg(F.sort_array(F.collect_list(F.struct("sources", F.coalesce("n", F.lit(0)).alias("n")))).alias("all"))
               .join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")), "lang", "left")
               .select("lang", F.col("all.sources").alias("names"), F.col("all.n").alias("totals"), "n_terms"))
    # a language's terms meet its sources in many tasks, not in one
    salted = sources.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    found = (terms.withColumn("salt", F.pmod(F.xxhash64("term"), F.lit(SALTS)).cast("int"))
             .join(salted, ["lang", "salt"]).sortWithinPartitions("lang", "term")
             .mapInArrow(_compared(top_terms), FINDINGS).checkpoint())
    no_difference = (sources.select("lang", "names", F.explode("names").alias("source"))
                     .select("lang", "source", F.lit("pair").alias("part"), F.explode("names").alias("item"),
                             F.lit(0).cast("long").alias("value")).where("item != source"))
    pairs = (found.where("part = 'pair'").union(no_difference)
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    return (pairs.withColumn("rank", _rank())
            .union(found.where("part = 'term'").withColumn("rank", _rank()).where(F.col("rank") <= top_terms)))


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def _folding(most_entries: int):
    """A task's stripes. Each source's documents are counted with the empty term as well."""
    def folded_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            n_sources = len(source.dictionary)
            group = lang.indices.to_numpy().astype(np.int64) * n_sources + source.indices.to_numpy()
            for texts in packed_texts(batch.column("text"), COUNT_BYTES):
                term, dictionary, text = encoded_words(folded(texts, LETTERS))
                n_texts, own = len(texts.rows), group[texts.rows]
                # number len(dictionary) is the empty term, once in every text
                term = np.concatenate((term, np.full(n_texts, len(dictionary))))
                text = np.concatenate((text, np.arange(n_texts)))
                uses, n = np.unique(term.astype(np.int64) * n_texts + text, return_counts=True)
                n_groups = len(lang.dictionary) * n_sources
                key, place = np.unique(uses // n_texts * n_groups + own[uses % n_texts], return_inverse=True)
                counted = pa.table({
                    "lang": lang.dictionary.take(pa.array(key % n_groups // n_sources)),
                    "term": pa.concat_arrays([dictionary, pa.array([""])]).take(pa.array(key // n_groups)),
                    "source": source.dictionary.take(pa.array(key % n_sources)),
                    "docs": np.bincount(place, minlength=len(key)),
                    "n": np.bincount(place, n, len(key)).astype(np.int64)})
                held = counted if held is None else _merged(pa.concat_tables([held, counted]))
                if held.num_rows > most_entries:
                    yield from _as_stripes(held)
                    held = None
        if held is not None:
            yield from _as_stripes(held)
    return folded_stripes


def _merged(entries: pa.Table) -> pa.Table:
    return entries.group_by(KEYS).aggregate([("docs", "sum"), ("n", "sum")]).rename_columns([*KEYS, "docs", "n"])


def _as_stripes(entries: pa.Table) -> Iterator[pa.RecordBatch]:
    """One row per language and term, with its sources and their counts side by side."""
    entries = entries.sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks()
    if not entries.num_rows:
        return
    lang, term, source, docs, n = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in entries.columns)
    new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate(([True], new)))
    offsets = pa.array(np.append(first, len(term)).astype(np.int32))
    stripes = pa.table({"lang": lang.take(pa.array(first)), "term": term.take(pa.array(first)),
                        "docs": np.add.reduceat(docs.to_numpy(), first),
                        "sources": pa.ListArray.from_arrays(offsets, source),
                        "counts": pa.ListArray.from_arrays(offsets, n)})
    yield from stripes.to_batches(max_chunksize=10_000)


def shares(uses: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(WHOLE * (uses + 2) / total), by long division so that no product leaves 64 bits."""
    rest, share = uses + 2, np.zeros(np.broadcast_shapes(uses.shape, total.shape), np.int64)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest = rest % total
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compared(top_terms: int):
    """Divergences of some terms: summed for each pair of sources, and each source's largest against its language."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").dictionary_encode().indices.to_numpy()
            cuts = np.flatnonzero(np.diff(lang)) + 1
            for a, b in zip(np.append(0, cuts), np.append(cuts, len(lang))):
                step = max(1, COMPARE_ENTRIES // len(batch.column("names")[int(a)].values))
                for start in range(a, b, step):
                    yield _findings(batch.slice(start, min(step, b - start)), top_terms)
    return compared


def _findings(rows: pa.RecordBatch, top_terms: int) -> pa.RecordBatch:
    """Findings of terms of one language, which are sorted."""
    names, totals = (rows.column(c)[0].values for c in ("names", "totals"))
    n_terms, totals = rows.column("n_terms")[0].as_py(), totals.to_numpy()
    sources, counts = rows.column("sources"), rows.column("counts")
    uses = np.zeros((rows.num_rows, len(names)), np.int64)
    row = np.repeat(np.arange(rows.num_rows), pc.list_value_length(sources).to_numpy())
    uses[row, pc.index_in(sources.flatten(), names).to_numpy()] = counts.flatten().to_numpy()
    own = shares(uses, totals + 2 * n_terms)
    common = shares(uses.sum(axis=1), totals.sum() + 2 * n_terms)
    source, part, item, value = [], [], [], []
    for i in range(len(names)):
        others = np.delete(np.arange(len(names)), i)
        source.append(np.full(len(others), i))
        part.append(np.full(len(others), "pair"))
        item.append(names.take(pa.array(others)))
        value.append(divergence(own[:, i:i + 1], own).sum(axis=0)[others])
        higher = np.flatnonzero((uses[:, i] > 0) & (own[:, i] > common))
        distance = divergence(own[higher, i], common[higher])
        first = np.argsort(-distance, kind="stable")[:top_terms]
        source.append(np.full(len(first), i))
        part.append(np.full(len(first), "term"))
        item.append(rows.column("term").take(pa.array(higher[first])))
        value.append(distance[first])
    source = names.take(pa.array(np.concatenate(source)))
    return pa.RecordBatch.from_arrays(
        [pa.array([rows.column("lang")[0].as_py()] * len(source), pa.string()), source,
         pa.array(np.concatenate(part).tolist(), pa.string()), pa.concat_arrays(item), pa.array(np.concatenate(value))],
        ["lang", "source", "part", "item", "value"])

"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

BUCKET_BITS = 16
#: Characters that are scored at once.
PACK_CHARS = 1 << 19
UNDETERMINED = "und"


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def packed_grams(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed 2- and 3-grams of some texts at a time.

    Yields the number of texts, the buckets, the text that each gram belongs to, and each
    text's number of letters. Letters are lower-cased, everything else counts as a space,
    and each text is followed by two spaces, so grams never join two texts.
    """
    start = 0
    while start < len(texts):
        own, size = [], 0
        while start < len(texts) and (not own or size < PACK_CHARS):
            own.append((texts[start] or "").lower() + "  ")
            size += len(own[-1])
            start += 1
        codes = np.frombuffer("".join(own).encode("utf-32-le", "surrogatepass"), np.uint32)
        text = np.repeat(np.arange(len(own)), [len(t) for t in own])
        is_letter = letters()[codes]
        codes = np.where(is_letter, codes, np.uint32(32))
        pair = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        triple = pair[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
        some = is_letter[:-2] | is_letter[1:-1]
        buckets = np.concatenate((pair[:-1][some], triple[some])) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
        yield len(own), buckets, np.tile(text[:-2][some], 2), np.bincount(text[is_letter], minlength=len(own))


@dataclass
class LanguageModel:
    """Languages with the log-probability of every n-gram bucket in each."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray

    def score(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """The most likely language of each text and its probability."""
        for n, buckets, text, n_letters in packed_grams(texts):
            totals = np.tile(self.log_priors, (n, 1))
            for i in range(len(self.languages)):
                totals[:, i] += np.bincount(text, self.log_probs[i, buckets], n)
            best = totals.argmax(axis=1) if self.languages else np.zeros(n, int)
            for i in range(n):
                if not n_letters[i] or not self.languages:
                    yield UNDETERMINED, 0.0
                else:
                    yield self.languages[best[i]], float(1 / np.exp(totals[i] - totals[i, best[i]]).sum())


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       id_col: str = "doc_id", sample_rows: int = 5000) -> LanguageModel:
    """Count n-grams over about ``sample_rows`` rows of each language, chosen by a hash of their id.

    Rows without a language are left out. The driver receives one count per language and
    bucket, at most 65,536 a language.
    """
    rows = labelled.where(labelled[lang_col].isNotNull()).select(
        labelled[lang_col].cast("string").alias("lang"), labelled[text_col].cast("string").alias("text"),
        labelled[id_col].alias("id"))
    totals = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if many := {lang: sample_rows / n for lang, n in totals.items() if n > sample_rows}:
        share = F.create_map(*(F.lit(x) for pair in many.items() for x in pair))
        rows = rows.where(F.xxhash64(F.lit("sample"), "id") / F.lit(2.0 ** 64) + 0.5 < F.coalesce(share[F.col("lang")], F.lit(2.0)))
    counts = (rows.select("lang", "text").mapInArrow(_counted, "lang string, bucket int, n long, docs long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).toArrow())
    lang, bucket = np.array(counts["lang"].to_pylist(), object), counts["bucket"].to_numpy()
    languages = sorted(set(lang))
    table = np.ones((len(languages), 1 << BUCKET_BITS))
    docs = np.ones(len(languages))
    for i, name in enumerate(languages):
        own = (lang == name) & (bucket >= 0)
        table[i, bucket[own]] += counts["n"].to_numpy()[own]
        docs[i] += totals[name]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)), np.log(docs / docs.sum()))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns doc_id, lang_pred (a language of the model) and score (its probability among
    the model's languages, 0 to 1). A text that is null or has no letter gets ``und`` and 0.
    Ids are passed on as they are, nulls and repeats included; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.score(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")).mapInArrow(
        predicted, "doc_id long, lang_pred string, score double")


def fold(id_col: Column, folds: int) -> Column:
    """A row's fold by its id, the same in every run: crc32 of the id's digits, modulo ``folds``."""
    return F.pmod(F.crc32(id_col.cast("string").cast("binary")), F.lit(folds))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts per language of one task; bucket -1 carries the number of texts."""
    counts: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = np.array(batch.column("text").to_pylist(), object)
        for lang in set(langs):
            own = texts[langs == lang].tolist()
            docs[lang] = docs.get(lang, 0) + len(own)
            count = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            for _, buckets, _, _ in packed_grams(own):
                count += np.bincount(buckets, minlength=len(count))
    for lang, count in counts.items():
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(some) + 1)), pa.array(np.append(some, -1).astype(np.int32)),
             pa.array(np.append(count[some], 0)), pa.array(np.append(np.zeros(len(some), np.int64), docs[lang]))],
            ["lang", "bucket", "n", "docs"])

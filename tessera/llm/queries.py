"""The operators applied to whole tables of a folder: documents, labels, embeddings, benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.decontamination import find_contamination
from tessera.llm.exact_dedup import exact_copies
from tessera.llm.importance_resampling import resample_by_importance
from tessera.llm.language_id import fit_language_model, fold, identify_languages
from tessera.llm.packing import pack_documents
from tessera.llm.repeated_passages import remove_repeated_passages
from tessera.llm.repeated_substrings import remove_repeated_substrings
from tessera.llm.similar_documents import near_duplicates
from tessera.llm.similar_vectors import similar_vectors
from tessera.llm.source_divergence import source_divergence
from tessera.llm.source_mixing import taken_words
from tessera.llm.toxicity import fit_toxicity_model, score_toxicity

#: Which copy of each text stays, in plain SQL.
EXACT_COPIES_SQL = """
WITH rows AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
    AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM rows WINDOW same AS (PARTITION BY text_sha256)
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; every fourth fold is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from every document."""
    return taken_words(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages of 50 words that an earlier one holds."""
    kept = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 words."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their 4-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=4)


def documents_without_repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that start earlier in the corpus."""
    kept = remove_repeated_substrings(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; the labels of every third fold are held out from learning."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of its exact copies stays, for every document."""
    return exact_copies(_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return similar_vectors(_table(spark, tables_dir, "embeddings"))


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return source_divergence(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in a passage of ten words shared with the benchmark."""
    found = find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")


def documents_like_the_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, those whose words resemble the benchmark's more often."""
    return resample_by_importance(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))

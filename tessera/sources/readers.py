"""Readers. Each returns a DataFrame with named, typed columns.

Delimited readers take an explicit schema, so no inference pass runs over the
input; Catalyst prunes unused columns and pushes filters into the scan where
the format allows it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Timestamps in delimited files are written and read with microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

LEXICON_SCHEMA = "word string, score int"
POST_SCHEMA = "id bigint, text string"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of every file under ``path``: ``text``.

    Lines end at LF, CRLF or CR; a final line end adds no line.
    """
    return (spark.read.option("recursiveFileLookup", True).text(path)
            .withColumnRenamed("value", "text"))


def read_documents(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """One row per file under ``path``: ``file_path, text`` with the whole content.

    ``relative_to`` strips a root prefix from the file URIs, so paths come out
    as they are known to the corpus (``shelf/doc.txt`` rather than a full URI).
    """
    df = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    # The metadata path is a URI: undo its percent-escapes (a literal "+" stays).
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    if relative_to is not None:
        root = relative_to.rstrip("/")
        if "://" in root and not root.startswith("file:"):
            prefix = "^" + re.escape(root) + "/"
        else:
            # Local files come back as file:/path or file:///path.
            bare = root[len("file:"):].lstrip("/") if root.startswith("file:") else root.lstrip("/")
            prefix = "^file:(//)?/" + re.escape(bare) + "/"
        file_path = F.regexp_replace(file_path, prefix, "")
    return df.select(file_path.alias("file_path"), F.col("value").alias("text"))


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True,
             sep: str = ",", null_value: str = "", by_name: bool = False,
             multi_line: bool = False) -> DataFrame:
    """Delimited text with quoted fields (``"a, b"``; ``""`` inside quotes is a quote).

    ``null_value`` is the field text that stands for null. With the default
    empty marker an empty field cannot be told from an empty string; files
    written with a distinct marker (such as ``\\N``) keep both.

    A schema is applied to the fields by position. With ``by_name`` (and a
    header) the schema's columns are instead looked up by their header names,
    in any order, and fields that do not parse as their type become null.

    ``multi_line`` lets quoted fields hold line breaks; each file is then read by one task.
    """
    if by_name and header:
        wanted = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        raw = _csv_reader(spark, header, sep, null_value, multi_line).csv(path)
        return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in wanted.fields])
    return _csv_reader(spark, header, sep, null_value, multi_line).schema(schema).csv(path)


def _csv_reader(spark: SparkSession, header: bool, sep: str, null_value: str, multi_line: bool):
    reader = spark.read.option("lineSep", "\n") if multi_line else spark.read
    return (reader
            .option("nullValue", null_value)
            .option("header", header)
            .option("sep", sep)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("timestampFormat", TIMESTAMP_FORMAT))


def read_positional_csv(spark: SparkSession, path: str, columns: Sequence[str],
                        types: Sequence[str] | None = None, sep: str = ",",
                        null_value: str = "") -> DataFrame:
    """Headerless delimited text; the fields are named by position."""
    types = types or ["string"] * len(columns)
    schema = ", ".join(f"`{c}` {t}" for c, t in zip(columns, types))
    return read_csv(spark, path, schema, header=False, sep=sep, null_value=null_value)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str, header: bool = False,
             null_value: str = "") -> DataFrame:
    """Tab-separated text, with or without a header line."""
    return read_csv(spark, path, schema, header=header, sep="\t", null_value=null_value)


def read_titles(spark: SparkSession, path: str, id_type: str = "bigint",
                null_value: str = "") -> DataFrame:
    """Pipe-separated ``id|title|...`` lines without header; the first two fields."""
    df = read_csv(spark, path, f"item_id {id_type}, title string, _rest string", header=False,
                  sep="|", null_value=null_value)
    return df.select("item_id", "title")


def read_edges(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """A space-separated edge list ``src dst``."""
    return read_csv(spark, path, "src bigint, dst bigint", header=False, sep=" ", null_value=null_value)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Lexicon lines ``word<TAB>score``."""
    return (spark.read.option("sep", "\t").option("quote", "\u0000")
            .schema(LEXICON_SCHEMA).csv(path))


def read_posts(spark: SparkSession, path: str, schema: str = POST_SCHEMA) -> DataFrame:
    """JSON Lines posts; only the declared fields are read, by name."""
    return spark.read.schema(schema).json(path)

"""Importing delimited files whose column types nobody declared."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a quoted empty field while reading, to tell it from an unquoted one (null).
EMPTY_FIELD = "\u0001empty\u0001"
#: Types in the order in which they are tried, with the form that all values must have.
FORMS = {
    "bigint": r"^[+-]?\d+\z",
    "double": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z",
    "timestamp": r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?\z",
}
REPORT_SCHEMA = "table_name string, column_name string, position int, column_type string, n_rows bigint, n_values bigint"


def read_untyped_csv(spark: SparkSession, path: str) -> DataFrame:
    """All fields as strings, under their header names.

    Quoted fields may hold line breaks, so each file is read by one task. An empty field is
    null, a quoted empty one the empty string.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("lineSep", "\n")
           .option("quote", '"').option("escape", '"').option("emptyValue", EMPTY_FIELD)
           .option("maxCharsPerColumn", -1).csv(path))
    return raw.select(*[F.when(raw[f"`{c}`"] == EMPTY_FIELD, "").otherwise(raw[f"`{c}`"]).alias(c) for c in raw.columns])


def _typed(value: Column, kind: str) -> Column:
    return value if kind == "string" else value.try_cast("timestamp_ntz" if kind == "timestamp" else kind)


def infer_types(raw: DataFrame) -> tuple[int, dict[str, tuple[str, int]]]:
    """Number of rows, and each column's type and number of values, found in one pass over all rows.

    A column has the first of the types bigint, double and timestamp that fits all its
    values, else string; one without values is a string.
    """
    counts = [F.count(F.lit(1))]
    for name in raw.columns:
        value = F.col(f"`{name}`")
        counts.append(F.count(value))
        counts += [F.count_if(value.rlike(form) & _typed(value, kind).isNotNull()) for kind, form in FORMS.items()]
    n_rows, *found = raw.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first()
    types, width = {}, 1 + len(FORMS)
    for i, name in enumerate(raw.columns):
        n_values, *fits = found[i * width:(i + 1) * width]
        types[name] = next((kind for kind, n in zip(FORMS, fits) if n_values and n == n_values), "string"), n_values
    return n_rows, types


def import_csv_tables(spark: SparkSession, paths: Mapping[str, str], out: str) -> DataFrame:
    """Write each CSV folder as the typed Parquet table ``<out>/<name>`` and report what was found.

    Returns one row per table and column: ``table_name, column_name, position, column_type,
    n_rows, n_values``.
    """
    report = []
    for table, path in paths.items():
        raw = read_untyped_csv(spark, path)
        n_rows, types = infer_types(raw)
        raw.select(*[_typed(F.col(f"`{c}`"), kind).alias(c) for c, (kind, _) in types.items()]).write.parquet(f"{out}/{table}")
        report += [(table, name, i, kind, n_rows, n) for i, (name, (kind, n)) in enumerate(types.items(), 1)]
    return spark.createDataFrame(report, REPORT_SCHEMA)

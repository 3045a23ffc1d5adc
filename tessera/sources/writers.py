"""Writers. Only these functions run actions; operators stay lazy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, scratch_path
from tessera.sources.readers import TIMESTAMP_FORMAT


def render(cols: Sequence[Column | str], sep: str = "\t") -> Column:
    """One text line from several fields; nulls render as empty fields."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.concat_ws(sep, *parts)


def write_text(df: DataFrame, path: str, cols: Sequence[Column | str] | None = None,
               sep: str = "\t", mode: str = "overwrite") -> None:
    """One line per row, fields joined by ``sep``; one part file per partition."""
    cols = list(cols) if cols is not None else df.columns
    df.select(render(cols, sep).alias("value")).write.mode(mode).text(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line; safe for values that contain line breaks."""
    df.write.mode(mode).json(path)


def write_single_file(df: DataFrame, order: Sequence[Column | str], path: str,
                      cols: Sequence[Column | str] | None = None, sep: str = "\t",
                      mode: str = "overwrite") -> None:
    """The rows sorted by ``order`` in exactly one part file.

    The rows are sorted by range in parallel and numbered; one task then only puts the
    finished lines in the order of their numbers and writes them. Meant for results
    that fit one file, such as a filtered report.
    """
    cols = list(cols) if cols is not None else df.columns
    checkpoint_root(df.sparkSession)
    lines = (df.orderBy(*order).select(render(cols, sep).alias("value"), F.monotonically_increasing_id().alias("place"))
             .checkpoint())
    lines.repartition(1).sortWithinPartitions("place").select("value").write.mode(mode).text(path)


def write_partitioned(df: DataFrame, key: str, path: str, cols: Sequence[Column | str],
                      sep: str = "\t", mode: str = "overwrite") -> None:
    """One folder ``key=value`` per key value; lines hold the other fields."""
    (df.select(F.col(key), render(cols, sep).alias("value"))
     .write.mode(mode).partitionBy(key).text(path))


def write_csv(df: DataFrame, path: str, header: bool = False, sep: str = ",",
              mode: str = "overwrite", null_value: str = "") -> None:
    """Delimited output; fields holding the separator or quotes are quoted.

    Empty strings are written as ``""`` and nulls as ``null_value``.
    """
    (df.write.mode(mode)
     .option("nullValue", null_value)
     .option("header", header).option("sep", sep)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path))


def show_report(df: DataFrame, n: int, order: Sequence[Column | str] = ()) -> DataFrame:
    """Print the first ``n`` rows in ``order`` and return the same rows.

    The result is stored in the shared checkpoint folder first, so the print
    and the caller's later use read one materialized copy instead of running
    the report twice. With an ``order`` of its own the print doesn't need the
    rows as they come, and they are stored as Parquet, which is far smaller.
    """
    if not n:
        return df
    if order:
        folder = scratch_path(df.sparkSession, "report")
        df.write.parquet(folder)
        saved = df.sparkSession.read.schema(df.schema).parquet(folder)
        saved.orderBy(*order).show(n, truncate=False)
        return saved
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    saved.show(n, truncate=False)
    return saved

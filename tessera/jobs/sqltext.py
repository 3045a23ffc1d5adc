"""SQL fragments shared by the expected-result queries (DuckDB dialect)."""

from __future__ import annotations


def tokens(x: str, sep: str = " ") -> str:
    """Split at single ``sep``: inner empties kept, trailing dropped; null gives none."""
    return (f"(CASE WHEN {x} IS NULL THEN []::VARCHAR[] WHEN {x} = '' THEN [''] "
            f"WHEN rtrim({x}, '{sep}') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({x}, '{sep}'), '{sep}') END)")


def lines(x: str) -> str:
    """Lines of a whole text at LF, CRLF or CR; a final line end adds no line."""
    return (f"(CASE WHEN {x} IS NULL OR {x} = '' THEN []::VARCHAR[] "
            f"ELSE string_split_regex(regexp_replace({x}, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END)")


def normalized(x: str) -> str:
    """Punctuation and suffixes followed by a space blanked, then lower-cased."""
    return (f"lower(regexp_replace({x}, '[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]|(''s|ly|ed|ing|ness) ', ' ', 'g'))")


def sliced_title(t: str) -> str:
    return (f"(CASE WHEN {t} IS NULL THEN NULL "
            f"WHEN starts_with({t}, '\"') AND length({t}) >= 7 THEN substring({t}, 1, length({t}) - 7) "
            f"WHEN NOT starts_with({t}, '\"') AND length({t}) >= 6 THEN substring({t}, 1, length({t}) - 6) "
            f"ELSE {t} END)")


def decade(t: str) -> str:
    year = (f"(CASE WHEN starts_with({t}, '\"') AND length({t}) >= 7 "
            f"THEN TRY_CAST(trim(substring({t}, length({t}) - 5, 4)) AS DOUBLE) "
            f"WHEN NOT starts_with({t}, '\"') AND length({t}) >= 6 "
            f"THEN TRY_CAST(trim(substring({t}, length({t}) - 4, 4)) AS DOUBLE) END)")
    return (f"(CASE WHEN {year} IS NOT NULL AND NOT isnan({year}) AND abs({year}) < 1e15 "
            f"THEN CAST(floor({year} / 10) * 10 AS BIGINT) END)")


def pearson(n="n", sx="sx", sy="sy", sxx="sxx", syy="syy", sxy="sxy") -> str:
    nd = f"CAST({n} AS DOUBLE)"
    den = f"(({nd} * {sxx} - {sx} * {sx}) * ({nd} * {syy} - {sy} * {sy}))"
    return (f"(CASE WHEN {den} > 0 THEN least(greatest(({nd} * {sxy} - {sx} * {sy}) / sqrt({den}), -1.0), 1.0) END)")


def shrunk(corr: str, n: str, shrink: float) -> str:
    return f"({corr} * CAST({n} AS DOUBLE) / (CAST({n} AS DOUBLE) + {float(shrink)!r}))"


def weighted(n: str, mean: str, prior: str, m: float = 500.0) -> str:
    nd = f"CAST({n} AS DOUBLE)"
    return f"(({nd} / ({nd} + {m!r})) * {mean} + ({m!r} / ({m!r} + {nd})) * {prior})"


def co_rating_moments(table: str, user: str, item: str, rating: str) -> str:
    """Brute-force pair moments: every two rows of a user with item1 < item2."""
    return (f"SELECT a.{item} AS item1, b.{item} AS item2, "
            f"count(CAST(b.{rating} AS DOUBLE)) AS n, "
            f"sum(CAST(a.{rating} AS DOUBLE)) AS sx, sum(CAST(b.{rating} AS DOUBLE)) AS sy, "
            f"sum(CAST(a.{rating} AS DOUBLE) * CAST(a.{rating} AS DOUBLE)) AS sxx, "
            f"sum(CAST(b.{rating} AS DOUBLE) * CAST(b.{rating} AS DOUBLE)) AS syy, "
            f"sum(CAST(a.{rating} AS DOUBLE) * CAST(b.{rating} AS DOUBLE)) AS sxy "
            f"FROM {table} a JOIN {table} b ON a.{user} = b.{user} AND a.{item} < b.{item} "
            f"GROUP BY a.{item}, b.{item}")

"""Tokenizing and normalizing text with built-in string expressions.

Tokens follow the rule of splitting a string at every single separator while
keeping leading and inner empty tokens and dropping trailing ones: an empty
string gives one empty token, a string made only of separators gives none,
``" a"`` gives ``["", "a"]`` and ``"a  b "`` gives ``["a", "", "b"]``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation (anything that is not an ASCII word character or ASCII white
# space), or one of the suffixes 's, ly, ed, ing, ness when followed by a space.
NORMALIZE_PATTERN = r"[^\w\s]|('s|ly|ed|ing|ness) "

# A line ends at LF, CRLF or CR.
LINE_BREAK = "\r\n|\r|\n"



def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(c: Column | str, sep: str = " ") -> Column:
    """Split at each single ``sep``; keep leading/inner empties, drop trailing ones.

    A null string gives an empty array.
    """
    c = _col(c)
    esc = re.escape(sep)
    trimmed = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    return (F.when(c.isNull(), _empty())
            .when(c == "", F.array(F.lit("")))
            .when(trimmed == "", _empty())
            .otherwise(F.split(trimmed, esc, -1)))


def split_all(c: Column | str, sep: str = "|") -> Column:
    """Split at each ``sep`` keeping every empty entry, trailing ones included."""
    c = _col(c)
    return F.when(c.isNull(), _empty()).otherwise(F.split(c, re.escape(sep), -1))


def text_lines(c: Column | str) -> Column:
    """Lines of a whole text: split at LF, CRLF or CR.

    A final line end adds no line and an empty text has no lines, as when the
    text is read line by line from a file.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, f"(?:{LINE_BREAK})\\z", "")
    return (F.when(c.isNull() | (c == ""), _empty())
            .otherwise(F.split(stripped, LINE_BREAK, -1)))


def normalize(c: Column | str, pattern: str = NORMALIZE_PATTERN) -> Column:
    """Blank punctuation and suffixes followed by a space, then lower-case.

    ``HOURS laptop's buying now`` becomes ``hours laptop s buy now``. The
    suffix rule is applied before lower-casing, so only lower-case suffixes go.
    """
    return F.lower(F.regexp_replace(_col(c), pattern, " "))


def space_tokens(c: Column | str) -> Column:
    """Tokens of a string split at single spaces (see module docstring)."""
    return split_keep_inner(c, " ")

"""Column expressions against plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import normalize, space_tokens, text_lines


def split_spaces(s):
    """Split at single spaces; drop trailing empty tokens; "" gives [""]."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lines_of(s):
    if s == "":
        return []
    parts = re.split(r"\r\n|\r|\n", s)
    if re.search(r"(\r\n|\r|\n)\Z", s):
        parts.pop()
    return parts


def normalized(s):
    return re.sub(r"[^\w\s]|('s|ly|ed|ing|ness) ", " ", s, flags=re.ASCII).lower()


texts = st.lists(st.text(alphabet=st.sampled_from(list(" \t\r\nabIN'.,-é😀gsly")), max_size=30)
                 | st.text(max_size=30), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r.y for r in df.select("i", expr(F.col("x")).alias("y")).orderBy("i").collect()]


@SETTINGS
@given(texts)
def test_tokens_match_python(spark, values):
    assert _eval(spark, values, space_tokens) == [split_spaces(v) for v in values]


@SETTINGS
@given(texts)
def test_lines_match_python(spark, values):
    assert _eval(spark, values, text_lines) == [lines_of(v) for v in values]


@SETTINGS
@given(texts)
def test_normalizer_matches_python(spark, values):
    assert _eval(spark, values, normalize) == [normalized(v) for v in values]

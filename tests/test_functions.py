import math

import pytest
from pyspark.sql import functions as F
from tessera.functions.text import normalize, space_tokens, split_all, split_keep_inner, text_lines


def _eval(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_space_tokens_keep_inner_and_leading_drop_trailing(spark):
    got = _eval(spark, ["a  b ", " a", "", "  ", None, "a\tb c"], space_tokens)
    assert got == [["a", "", "b"], ["", "a"], [""], [], [], ["a\tb", "c"]]


def test_pipe_splits(spark):
    keep = _eval(spark, ["A|B", "A||B|", "", "|||", None], lambda c: split_keep_inner(c, "|"))
    assert keep == [["A", "B"], ["A", "", "B"], [""], [], []]
    every = _eval(spark, ["a||b|", " a | b", None], lambda c: split_all(c, "|"))
    assert every == [["a", "", "b", ""], [" a ", " b"], []]


def test_text_lines(spark):
    got = _eval(spark, ["a\r\nb\rc\nd", "a\n", "a\n\n", "", "\n", "x"], text_lines)
    assert got == [["a", "b", "c", "d"], ["a"], ["a", ""], [], [""], ["x"]]


@pytest.mark.parametrize("raw, expected", [
    ("HOURS laptop's buying now", "hours laptop s buy now"),
    ("buying", "buying"),
    ("buying, now", "buying  now"),
    ("BUYING now", "buying now"),
    ("king red fly x", "k r f x"),
    ("café x", "caf  x"),
])
def test_normalize_examples(spark, raw, expected):
    assert _eval(spark, [raw], normalize) == [expected]

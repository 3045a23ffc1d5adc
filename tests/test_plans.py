"""Physical-plan properties that matter at scale."""

import inspect

import pytest

from tessera.__main__ import report_jobs
from tessera.jobs import  sentiment

#: Jobs that need no more than a folder of tables.
JOBS = {name: job for name, job in report_jobs().items()
        if [p for p, v in inspect.signature(job).parameters.items() if v.default is v.empty] == ["spark", "tables"]}


def _executed(df):
    df.collect()  # runs this query execution, so the adaptive plan is final
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_rows_and_no_pairwise_joins(spark, data_dir, name):
    plan = JOBS[name](spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    for marker in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = sentiment.hashtag_sentiment_report(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,text:string>" in plan
    assert "StringContains(text,#music)" in plan

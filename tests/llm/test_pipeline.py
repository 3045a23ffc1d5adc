"""The pipeline and the table queries on the small tables."""

import duckdb
import pytest

import corpus_pipeline
from tessera.llm import queries


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages_keep_the_columns_of_documents(spark, data_dir, tmp_path, tables):
    folder = f"{data_dir}/{tables}"
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == source.columns
        if name != "source mix":
            assert 0.5 * before < docs.count() <= before
            before = docs.count()


def test_exact_copies_against_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = sorted(map(tuple, queries.exact_copies_of_documents(spark, folder).collect()))
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        assert found == sorted(db.execute(queries.EXACT_COPIES_SQL).fetchall())

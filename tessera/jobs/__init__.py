"""Entry points: load tables from a folder of Parquet files and run one report.

Every function here takes ``(spark, tables_dir)`` (plus options) and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results as SQL over
the tables registered as views under their own names; the tests run them in
DuckDB and compare.
"""

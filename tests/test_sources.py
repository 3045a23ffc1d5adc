import glob
import os

from pyspark.sql import functions as F

from tessera.sources import csv_import, readers, writers


def test_csv_round_trip_keeps_quotes_spaces_and_nulls(spark, scratch):
    # Titles made up for the test, with the awkward characters real ones carry.
    df = spark.createDataFrame([(1, '"Quoted, with comma (1999)"', "A|B"), (2, "Trailing (2001) ", None),
                                (3, "", "(no genres listed)")], "movie_id long, title string, genres string")
    writers.write_csv(df, f"{scratch}/m", header=True, null_value="\\N")
    back = readers.read_csv(spark, f"{scratch}/m", "movie_id long, title string, genres string",
                            null_value="\\N")
    assert sorted(back.collect()) == sorted(df.collect())
    # With the default empty marker, an empty string reads back as null.
    writers.write_csv(df, f"{scratch}/d", header=True)
    plain = readers.read_csv(spark, f"{scratch}/d", "movie_id long, title string, genres string")
    assert plain.filter("movie_id = 3").first().title is None


def test_positional_tsv_edges_titles_and_lexicon(spark, scratch):
    df = spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long")
    writers.write_csv(df, f"{scratch}/e", sep=" ")
    assert sorted(readers.read_edges(spark, f"{scratch}/e").collect()) == sorted(df.collect())
    titles = spark.createDataFrame([(7, "A | B"), (8, "C")], "item_id long, title string")
    writers.write_csv(titles, f"{scratch}/t", sep="|")
    assert sorted(readers.read_titles(spark, f"{scratch}/t").collect()) == sorted(titles.collect())
    lex = spark.createDataFrame([("don't", -2), ('"quoted"', 1), ("not good", -1)], "word string, score int")
    writers.write_text(lex, f"{scratch}/l", sep="\t")
    assert sorted(readers.read_lexicon(spark, f"{scratch}/l").collect()) == sorted(lex.collect())
    tsv = spark.createDataFrame([(1, 2, 3.5)], "user_id long, movie_id long, rating double")
    writers.write_csv(tsv, f"{scratch}/r", sep="\t")
    assert readers.read_tsv(spark, f"{scratch}/r", "user_id long, movie_id long, rating double").collect() == tsv.collect()


def test_lines_and_documents(spark, scratch):
    os.makedirs(f"{scratch}/docs/sub")
    with open(f"{scratch}/docs/a.txt", "w", newline="") as fh:
        fh.write("one\r\ntwo\rthree\n")
    with open(f"{scratch}/docs/sub/b.txt", "w", newline="") as fh:
        fh.write("four")
    lines = sorted(r.text for r in readers.read_lines(spark, f"{scratch}/docs").collect())
    assert lines == ["four", "one", "three", "two"]
    docs = dict(readers.read_documents(spark, f"{scratch}/docs", relative_to=f"{scratch}/docs").collect())
    assert docs == {"a.txt": "one\r\ntwo\rthree\n", "sub/b.txt": "four"}


def test_posts_json_reads_declared_fields(spark, scratch):
    path = f"{scratch}/p"
    os.makedirs(path)
    with open(f"{path}/x.json", "w") as fh:
        fh.write('{"id": 5, "text": "hi", "lang": "en"}\n{"id": 6}\n')
    assert sorted(readers.read_posts(spark, path).collect()) == [(5, "hi"), (6, None)]


def test_single_file_and_partitioned_sinks(spark, scratch):
    df = spark.range(100).select((F.col("id") % 7).alias("k"), F.col("id").alias("v")).repartition(5)
    writers.write_single_file(df, ["v"], f"{scratch}/one", ["k", "v"])
    parts = glob.glob(f"{scratch}/one/part-*")
    assert len(parts) == 1
    values = [int(line.split("\t")[1]) for line in open(parts[0])]
    assert values == list(range(100))
    writers.write_partitioned(df, "k", f"{scratch}/by", ["v"])
    assert len(glob.glob(f"{scratch}/by/k=*")) == 7


def test_csv_by_name_ignores_column_order(spark, scratch):
    df = spark.createDataFrame([("x", 2, 1.5), ("y", None, 2.0)], "name string, n int, v double")
    writers.write_csv(df.select("v", "name", "n"), f"{scratch}/c", header=True)
    back = readers.read_csv(spark, f"{scratch}/c", "name string, n int", by_name=True)
    assert back.columns == ["name", "n"]
    assert sorted(back.collect()) == [("x", 2), ("y", None)]


def test_document_paths_keep_special_characters(spark, scratch):
    os.makedirs(f"{scratch}/docs/sub dir")
    with open(f"{scratch}/docs/sub dir/a b+c%d.txt", "w") as fh:
        fh.write("x")
    docs = dict(readers.read_documents(spark, f"{scratch}/docs", relative_to=f"{scratch}/docs").collect())
    assert docs == {"sub dir/a b+c%d.txt": "x"}


def test_untyped_import_infers_types_and_keeps_text(spark, scratch):
    # Values made up for the test: line breaks, quotes, outer spaces, and an empty string beside a null.
    df = spark.createDataFrame(
        [(1, 2.5, "a\r\nb\nc", "", "007", None, "9223372036854775808", " "), (-2, None, ' "x", y ', None, "+1", None, "1", "z")],
        "n int, `x.y` double, t string, e string, d string, none string, big string, s string")
    stamped = df.withColumn("at", F.lit("2018-01-02 03:04:05.000006").cast("timestamp_ntz"))
    writers.write_csv(stamped, f"{scratch}/in", header=True)
    report = csv_import.import_csv_tables(spark, {"made_up": f"{scratch}/in"}, f"{scratch}/out").collect()
    assert [(r.column_name, r.column_type, r.n_rows, r.n_values) for r in report] == [
        ("n", "bigint", 2, 2), ("x.y", "double", 2, 1), ("t", "string", 2, 2), ("e", "string", 2, 1), ("d", "bigint", 2, 2),
        ("none", "string", 2, 0), ("big", "double", 2, 2), ("s", "string", 2, 2), ("at", "timestamp", 2, 2)]
    back = spark.read.parquet(f"{scratch}/out/made_up")
    assert sorted(back.select("n", "t", "e", "s", "at").collect()) == sorted(stamped.select("n", "t", "e", "s", "at").collect())


def test_csv_with_line_breaks_in_fields(spark, scratch):
    df = spark.createDataFrame([(1, "two\nlines"), (2, "one")], "id long, title string")
    writers.write_csv(df, f"{scratch}/t", header=True)
    assert sorted(readers.read_csv(spark, f"{scratch}/t", "id long, title string", multi_line=True).collect()) == sorted(df.collect())

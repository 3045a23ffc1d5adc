from tessera.__main__ import main


def test_run_writes_the_report(spark, data_dir, scratch):
    out = f"{scratch}/top"
    assert main(["run", "top_destinations", "--tables", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 20
    assert main(["run", "no_such_report", "--tables", data_dir]) == 2

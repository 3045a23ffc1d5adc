import datetime as dt
import glob
import os

from tessera.jobs import sorting as jobs
from tessera.plans import sorting as plan
from tessera.sources.writers import write_csv


def _posts(spark, n_hot=60):
    base = dt.datetime(2016, 1, 1)
    # Handles and times made up for the test; "hot" holds most rows.
    data = [("hot", base + dt.timedelta(minutes=(i * 37) % 101), i) for i in range(n_hot)]
    data += [(f"user{k}", base + dt.timedelta(hours=k % 3), 1000 + k) for k in range(20)]
    data += [("user1", base, 1001)]  # an exact repeat
    return spark.createDataFrame(data, "user_handle string, created_at timestamp_ntz, id long")


def test_secondary_sort_groups_and_orders(spark):
    parts = plan.secondary_sort(_posts(spark), "user_handle", ["created_at", "id"], 4)
    seen = {}
    for pid, part in enumerate(parts.rdd.glom().collect()):
        keys = [(r.user_handle, r.created_at, r.id) for r in part]
        assert keys == sorted(keys)
        for handle in {k[0] for k in keys}:
            assert seen.setdefault(handle, pid) == pid


def test_total_sort_numbers_every_row(spark):
    posts = _posts(spark)
    out = plan.total_sort(posts, ["user_handle", "created_at", "id"]).orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(1, posts.count() + 1))
    keys = [(r.user_handle, r.created_at, r.id) for r in out]
    assert keys == sorted(keys)


def test_sorted_partitioned_export_files_in_name_order(spark, scratch, tmp_path):
    tables = str(tmp_path / "tables")
    _posts(spark).write.parquet(f"{tables}/tweets.parquet")
    out = f"{scratch}/by-handle"
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        written = jobs.sorted_partitioned_export(spark, tables, out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert written.count() == _posts(spark).count()
    hot_files = sorted(glob.glob(os.path.join(out, "user_handle=hot", "part-*")))
    assert len(hot_files) >= 2  # the hot handle spans several writers
    lines = [line.rstrip("\n") for f in hot_files for line in open(f)]
    keys = [(t, int(i)) for t, i in (line.split(",") for line in lines)]
    assert keys == sorted(keys) and len(keys) == 60


def test_secondary_sort_export_round_trip(spark, scratch):
    posts = _posts(spark)
    write_csv(posts, f"{scratch}/in")
    out = jobs.secondary_sort_export(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/csv", 3)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, posts.collect()))
    for f in glob.glob(f"{scratch}/out/part-*"):
        keys = [line.rstrip("\n").split(",") for line in open(f)]
        assert keys == sorted(keys)
    files_of = {}
    for f in glob.glob(f"{scratch}/out/part-*"):
        for line in open(f):
            files_of.setdefault(line.split(",")[0], set()).add(f)
    assert len(files_of) == 21 and all(len(fs) == 1 for fs in files_of.values())
    assert spark.read.csv(f"{scratch}/csv").count() == posts.count()


def test_export_keeps_wall_clock_times_in_any_session_zone(spark, scratch):
    # 02:30 on 13 March 2016 does not exist in Los Angeles (clocks skip an hour).
    posts = spark.createDataFrame([("h", dt.datetime(2016, 3, 13, 2, 30, 0, 123456), 1)],
                                  "user_handle string, created_at timestamp_ntz, id long")
    write_csv(posts, f"{scratch}/in")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        out = jobs.secondary_sort_export(spark, f"{scratch}/in", f"{scratch}/out").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in out] == [("h", dt.datetime(2016, 3, 13, 2, 30, 0, 123456), 1)]

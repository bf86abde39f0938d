"""The replay-safe keyed table over several batches, with a replayed batch."""

from pyspark.sql import functions as F

from lakemill.streaming.state_table import VersionedTable


def _add(old, batch):
    sums = batch.groupBy("k").agg(F.sum("v").alias("v"))
    if old is None:
        return sums
    j = old.alias("o").join(sums.alias("s"), "k", "full")
    return j.select("k", (F.coalesce("o.v", F.lit(0)) + F.coalesce("s.v", F.lit(0))).alias("v"))


def test_batches_replays_and_untouched_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), _add, ["k"], buckets=8)
    b0 = spark.createDataFrame([(k, 1) for k in range(20)], "k long, v long")
    b1 = spark.createDataFrame([(1, 5), (2, 5), (100, 7)], "k long, v long")
    table(b0, 0)
    table(b1, 1)
    table(b1, 1)  # the same batch delivered again
    b2 = spark.createDataFrame([(None, 3), (None, 4)], "k long, v long")
    table(b2, 2)
    got = {r.k: r.v for r in table.read().collect()}
    want = {k: 1 for k in range(20)}
    want.update({1: 6, 2: 6, 100: 7, None: 7})
    assert got == want
    # a fresh writer over the same folder resumes from the last committed version
    again = VersionedTable(spark, str(tmp_path / "t"), _add, ["k"], buckets=8)
    again(spark.createDataFrame([(3, 1)], "k long, v long"), 3)
    assert {r.k: r.v for r in again.read().collect()}[3] == 2


def test_bucket_count_is_kept_by_the_table(spark, tmp_path):
    first = VersionedTable(spark, str(tmp_path / "t"), _add, ["k"], buckets=4)
    first(spark.createDataFrame([(k, 1) for k in range(10)], "k long, v long"), 0)
    later = VersionedTable(spark, str(tmp_path / "t"), _add, ["k"], buckets=32)
    later(spark.createDataFrame([(k, 1) for k in range(10)], "k long, v long"), 1)
    assert {r.k: r.v for r in later.read().collect()} == {k: 2 for k in range(10)}


def test_every_bucket_is_written_by_its_own_task(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), _add, ["k"], buckets=8)
    table(spark.createDataFrame([(k, 1) for k in [None, *range(200)]], "k long, v long"), 0)
    tasks = {f.parent.name: f.name.split("-")[1] for f in tmp_path.rglob("part-*.parquet")}
    assert len(tasks) == len(set(tasks.values())) == 8
    assert table.read().count() == 201

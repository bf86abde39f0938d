"""Operators on small rows built here, including odd rows (NULLs, ties, repeats)."""

import time
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemill.functions import udfs
from lakemill.operators import changes, drift, frames, quality
from lakemill.operators.policies import Policy, mask, redact
from lakemill.operators.relational import group_argmax, latest_per_key, with_group_total
from lakemill.sources import files
from lakemill.streaming import sources as ssrc


def test_csv_readers_and_json(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("name,price\nwidget,16.99\ngadget,n/a\n")
    strings = files.csv_strings(spark, str(path))
    assert dict(strings.dtypes) == {"name": "string", "price": "string"}
    typed = files.csv_typed(spark, str(path), "name string, price double").orderBy("name").collect()
    assert [(r.name, r.price) for r in typed] == [("gadget", None), ("widget", 16.99)]
    inferred = files.csv_inferred(spark, str(tmp_path / "t.csv"))
    assert inferred.count() == 2
    (tmp_path / "j.json").write_text('{"a": 1, "b": "x"}\n{"a": 2}\n')
    rows = files.json_lines(spark, str(tmp_path / "j.json"), "a int, b string").orderBy("a").collect()
    assert [(r.a, r.b) for r in rows] == [(1, "x"), (2, None)]


def test_sql_with_params(spark):
    spark.createDataFrame([(1,), (5,), (9,)], "v int").createOrReplaceTempView("param_demo")
    out = files.sql_with_params(spark, "SELECT count(*) AS n FROM IDENTIFIER(:t) WHERE v > :low",
                                {"t": "param_demo", "low": 3})
    assert out.first().n == 2


def test_clean_names_map_values_row_ids(spark):
    df = spark.createDataFrame([(1, "a")], "`unit price` int, `in/out` string")
    assert frames.clean_column_names(df).columns == ["unit_price", "in_out"]
    with pytest.raises(ValueError):
        frames.clean_column_names(spark.createDataFrame([(1, 2)], "`a b` int, a_b int"))
    codes = spark.createDataFrame([("Thur",), ("Sun",), (None,)], "day string")
    out = [r.d for r in codes.select(frames.map_values("day", {"Thur": 4, "Sun": 7}).alias("d")).collect()]
    assert out == [4, 7, None]
    ids = frames.add_row_id(spark.range(50).repartition(4), "rid")
    assert ids.columns[0] == "rid" and ids.select("rid").distinct().count() == 50


def test_slices_unions_and_means(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(10)], "x int, g int")
    assert [r.x for r in frames.slice_rows(df, ["x"], 2, 5).collect()] == [2, 3, 4]
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert sorted(r.x for r in frames.union_distinct(a, b).collect()) == [1, 2, 3]
    tagged = frames.union_all([a, spark.createDataFrame([(4, "z")], "x int, y string")], tag="src",
                              labels=["first", "second"])
    assert tagged.count() == 4 and tagged.filter("src = 'second' AND y = 'z'").count() == 1
    means = {r.g: r.x for r in frames.group_mean_all(df, ["g"]).collect()}
    assert means == {0: 4.0, 1: 5.0}


def test_random_columns_repeat_for_key_and_seed(spark):
    df = spark.range(200).withColumnRenamed("id", "k")
    spec = {"u": ("uniform", 10.0, 20.0), "c": ("choice", ["a", "b", "c"]), "f": ("coin", 0.3)}
    one = frames.random_columns(df, "k", 7, spec).orderBy("k").collect()
    two = frames.random_columns(df.repartition(5), "k", 7, spec).orderBy("k").collect()
    assert one == two
    assert all(10 <= r.u < 20 and r.c in "abc" for r in one)
    assert 0.15 < np.mean([r.f for r in one]) < 0.45


def test_row_filter_function_hides_null_and_expensive_rows(spark):
    udfs.register_sql_function(spark, "price_ok", "p DOUBLE", "BOOLEAN", "p <= 500")
    prices = spark.createDataFrame([(500.0,), (500.01,), (None,)], "p double")
    visible = prices.filter(F.coalesce(F.expr("price_ok(p)"), F.lit(False))).collect()
    assert [r.p for r in visible] == [500.0]
    policy = Policy(row_predicate=lambda: F.col("p") <= 500, columns={"who": mask})
    rows = prices.withColumn("who", F.lit(None).cast("string"))
    assert [(r.p, r.who) for r in policy.apply(rows, member=False).collect()] == [(500.0, "*********")]
    assert policy.apply(rows, member=True).count() == 3
    assert spark.range(1).select(redact(F.lit(7), False).alias("r")).first().r == "REDACTED"


def test_python_function_in_sql_computes_on_demand_feature(spark):
    udfs.register_python_function(spark, "spend_change", lambda a, b: None if a is None or b is None else b - a,
                                  "double")
    assert spark.sql("SELECT spend_change(3.0, 1.0) AS d").first().d == -2.0
    f = udfs.scalar_udf(lambda s: None if s is None else s.upper())
    out = spark.createDataFrame([("sat",), (None,)], "d string").select(f("d").alias("u")).collect()
    assert [r.u for r in out] == ["SAT", None]


def test_apply_rows_pandas_api_and_batch_predict(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0)], "a double, b double")
    doubled = udfs.apply_rows(df, lambda p: p.assign(c=p.a * 2), "a double, b double, c double")
    assert sorted(r.c for r in doubled.collect()) == [2.0, 6.0]
    summed = udfs.pandas_on_spark(df, lambda p: p.assign(s=p.a + p.b))
    assert sorted(r.s for r in summed.collect()) == [3.0, 7.0]

    class Linear:  # a fitted model with a predict method, made up for the test
        def predict(self, x):
            return x @ np.array([1.0, 10.0])

    preds = udfs.batch_predict(df, Linear(), ["a", "b"]).orderBy("a").collect()
    assert [r.prediction for r in preds] == [21.0, 43.0]


def test_latest_per_key_ties_and_null_keys(spark):
    rows = [
        (1, "x", datetime(2024, 1, 1), "f1"), (1, "y", datetime(2024, 1, 2), "f1"),
        (1, "z", datetime(2024, 1, 2), "f0"), (None, "n", datetime(2024, 1, 1), "f1"),
        (None, "n", datetime(2024, 1, 1), "f1"), (None, "m", datetime(2024, 1, 1), "f1"),
    ]
    df = spark.createDataFrame(rows, "k long, v string, landed_at timestamp, file_name string")
    out = sorted((r.k or 0, r.v) for r in latest_per_key(df, ["k"]).collect())
    # key 1: latest landing, then the greater file name; NULL keys: only exact repeats merge
    assert out == [(0, "m"), (0, "n"), (1, "y")]


def test_group_total_and_argmax_with_null_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 2.0), (None, 2.0), ("b", None)], "g string, v double")
    totals = {(r.g, r.v): r.t for r in with_group_total(df, ["g"], "v", "t").collect()}
    assert totals[("a", 1.0)] == 4.0 and totals[(None, 2.0)] == 4.0 and totals[("b", None)] is None
    best = sorted((r.g or "-", r.v) for r in group_argmax(df, ["g"], "v").collect())
    assert best == [("-", 2.0), ("-", 2.0), ("a", 3.0)]


def test_merge_clauses_in_order(spark):
    target = spark.createDataFrame([(7, 1.5), (8, 2.5), (9, 3.5)], "k int, bill double")
    source = spark.createDataFrame([(9, None, True), (7, 40.0, False), (5, 6.0, False)],
                                   "k int, bill double, delete_row boolean")
    merged = changes.merge_rows(target, source, ["k"], ["bill"], F.col("delete_row"))
    assert sorted((r.k, r.bill) for r in merged.collect()) == [(5, 6.0), (7, 40.0), (8, 2.5)]
    with pytest.raises(changes.MergeConflict):
        changes.merge_rows(target, source.unionByName(source), ["k"], ["bill"], F.col("delete_row"))


def test_delete_keeps_null_outcomes(spark):
    df = spark.createDataFrame([(6.0,), (2.0,), (None,)], "size double")
    assert changes.delete_where(df, F.col("size") == 6).count() == 2


def test_change_feed_round_trip(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d"), (3, None)], "k int, v string")
    feed = changes.change_feed(old, new, ["k"], ["v"])
    assert sorted((r.k, r.change_type) for r in feed.collect()) == [(2, "update"), (4, "insert")]
    applied = changes.merge_rows(old, feed, ["k"], ["v"], F.col("change_type") == "delete")
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, new.collect()))


def test_sliding_window_puts_an_event_in_two_windows(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 12, 7), 1, 10.0)], "ts timestamp, r int, bill double")
    out = df.groupBy(F.window("ts", "10 minutes", "5 minutes"), "r").agg(F.sum("bill").alias("s"))
    starts = sorted(r.window.start.strftime("%H:%M") for r in out.collect())
    assert starts == ["12:00", "12:05"]


def test_js_distance_known_answers(spark):
    # f is the same on both sides, g disjoint
    rows = [(side, v, g) for side, g in (("a", 0.0), ("b", 10.0)) for v in (1.0, 0.0, 1.0)]
    hist = drift.shared_histograms(spark.createDataFrame(rows, "side string, f double, g double"), ["f", "g"])
    js = {r.feature: r.js for r in drift.js_distance(hist, ["feature"]).collect()}
    assert js["f"] == pytest.approx(0.0, abs=1e-12) and js["g"] == pytest.approx(1.0)


def test_rule_counts_and_blocking_rules(spark):
    df = spark.createDataFrame([(1, 5), (None, -1), (3, None)], "id int, q int")
    counts = {r.rule: r.failed_rows for r in quality.rule_failures(
        df, {"id": F.col("id").isNotNull(), "q": F.col("q") > 0}).collect()}
    assert counts == {"id": 1, "q": 2}
    with pytest.raises(quality.RuleViolation):
        quality.assert_rules(df, {"q": F.col("q") > 0})
    assert quality.flag_quarantine(df, []).filter("is_quarantined").count() == 0


def test_rate_stream_union_and_progress(spark):
    a = ssrc.rate_stream(spark, 5, micro_batch=True)
    b = ssrc.rate_stream(spark, 3, micro_batch=True)
    q = ssrc.union_streams(a, b).writeStream.format("memory").queryName("rate_union").trigger(
        processingTime="200 milliseconds").start()
    try:
        deadline = time.time() + 60
        while len(q.recentProgress) < 3 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        q.stop()
    prog = ssrc.progress_rows(spark, q).collect()
    assert any(r.input_rows == 8 for r in prog)


def test_idle_counts_emit_after_processing_time_timeout(spark, tmp_path):
    src = tmp_path / "src"
    spark.createDataFrame([(1,), (1,), (2,)], "k long").write.parquet(str(src))
    stream = spark.readStream.schema("k long").parquet(str(src))
    q = ssrc.idle_counts(stream, "k", timeout_ms=1000).writeStream.format("memory").queryName(
        "idle_out").outputMode("append").trigger(processingTime="500 milliseconds").start()
    try:
        deadline = time.time() + 60
        while spark.table("idle_out").count() < 2 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        q.stop()
    assert sorted((r.key, r["count"]) for r in spark.table("idle_out").collect()) == [(1, 2), (2, 1)]

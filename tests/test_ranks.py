"""Running counts stay exact and spread over many buckets, however the values lie."""

import pytest
from pyspark.sql import functions as F

from lakemill.operators.ranks import counts_per_value, cumulative_counts, place_in_buckets


@pytest.mark.parametrize("outlier", [1e18, -1e300])
def test_an_outlier_leaves_many_filled_buckets(spark, outlier):
    rows = spark.range(20_000).select(F.lit("x").alias("g"), (F.col("id") / 7).alias("v")).union(
        spark.createDataFrame([("x", outlier), ("y", 3.0)], "g string, v double"))
    counts = counts_per_value(rows, ["g"], "v", {"n": F.lit(1)})
    sizes = [r["count"] for r in place_in_buckets(counts, ["g"], "v", ["n"], 256).filter("g = 'x'").groupBy("_b").count().collect()]
    assert len(sizes) > 150 and max(sizes) < 20_000 / 20


def test_running_counts(spark):
    values = [float(i * i % 997) for i in range(3_000)] + [1e12, -5.0, -5.0]
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 2.0)], "g string, v double")
    for buckets in (4, 50, 1024):
        got = cumulative_counts(counts_per_value(rows, ["g"], "v", {"n": F.lit(1)}), ["g"], "v", ["n"], buckets).filter("g = 'a'").orderBy("v").collect()
        distinct = sorted(set(values))
        assert [r.v for r in got] == distinct
        assert [r.next_value for r in got] == [*distinct[1:], None]
        assert [r.cum_n for r in got] == [sum(x <= v for x in values) for v in distinct]
        assert {r.total_n for r in got} == {len(values)}

import pytest

from lakemill.operators.quality import RuleViolation
from lakemill.plans import parts
from lakemill.sources import sinks
from tests.compare import assert_matches_sql
from tests.conftest import duck


def test_demand_table_matches_sql_and_describes_itself(spark, mid_dir):
    table = parts.parts_table_from_spec(spark, mid_dir)
    assert_matches_sql(table, duck(mid_dir), parts.PARTS_SQL)
    name = f"{parts.DATABASE}.part_demand"
    described = {r.col_name: r.comment for r in sinks.describe_table(spark, name).collect()}
    assert described["units"] == "Units ordered, NULL if never ordered"
    assert {(r["tag"], r["value"]) for r in sinks.table_tags(spark, name).collect()} >= {("subject", "demand"), ("part_id.role", "key")}


def test_not_null_columns_are_enforced(spark, tmp_path):
    spec = {"table": "strict", "columns": [{"name": "code", "type": "string", "nullable": False}]}
    rows = spark.createDataFrame([("A",), (None,)], "code string")
    with pytest.raises(RuleViolation):
        sinks.table_from_spec(spark, spec, str(tmp_path / "t"), rows, database="spec_test", replace=True)


def test_existing_table_is_kept_unless_replaced(spark, tmp_path):
    spec = {"table": "kept", "columns": [{"name": "x", "type": "int"}]}
    first = spark.createDataFrame([(1,)], "x int")
    sinks.table_from_spec(spark, spec, str(tmp_path / "a"), first, database="spec_test", replace=True)
    again = sinks.table_from_spec(spark, spec, str(tmp_path / "b"), spark.createDataFrame([(2,), (3,)], "x int"),
                                  database="spec_test", replace=False)
    assert [r.x for r in again.collect()] == [1]


def test_insert_describe_and_clustered_write(spark, tmp_path):
    spec = {"table": "inserted", "comment": "made-up rows for the test",
            "columns": [{"name": "k", "type": "int", "nullable": False, "comment": "key"},
                        {"name": "v", "type": "string"}]}
    sinks.table_from_spec(spark, spec, str(tmp_path / "t"), spark.createDataFrame([(1, "a")], "k int, v string"),
                          database="spec_test", replace=True)
    sinks.insert_into(spark, "spec_test.inserted", spark.createDataFrame([("b", 2)], "v string, k int"))
    assert sorted((r.k, r.v) for r in spark.table("spec_test.inserted").collect()) == [(1, "a"), (2, "b")]
    described = {r.col_name: r.comment for r in sinks.describe_table(spark, "spec_test.inserted").collect()}
    assert described["k"] == "key"
    sinks.tag_table(spark, "spec_test.inserted", {"owner_team": "retail"}, column="v")
    assert {r.tag: r.value for r in sinks.table_tags(spark, "spec_test.inserted").collect()}["v.owner_team"] == "retail"
    # one hot key value next to many small ones; partition merging is off so
    # that the range partitions of this small frame stay visible as files
    rows = spark.createDataFrame([(0 if i % 3 == 0 else i, i) for i in range(3000)], "k int, v int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_clustered(rows, str(tmp_path / "c"), ["k"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = spark.read.parquet(str(tmp_path / "c"))
    assert back.count() == 3000
    files = [f for f in (tmp_path / "c").iterdir() if f.name.endswith(".parquet")]
    hot = [f for f in files if spark.read.parquet(str(f)).filter("k = 0").count() > 0]
    assert len(hot) > 1


def test_partitioned_write_spreads_a_hot_value(spark, tmp_path):
    rows = spark.createDataFrame([("hot" if i % 2 else f"d{i % 7}", i) for i in range(4000)], "day string, v int")
    # partition merging is off so that this small frame behaves like a large one
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_partitioned(rows, str(tmp_path / "p"), ["day"], rows_per_file=500)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = spark.read.parquet(str(tmp_path / "p"))
    assert sorted(map(tuple, back.select("day", "v").collect())) == sorted(map(tuple, rows.collect()))
    hot_files = [f for f in (tmp_path / "p" / "day=hot").iterdir() if f.name.endswith(".parquet")]
    small_files = [f for f in (tmp_path / "p" / "day=d0").iterdir() if f.name.endswith(".parquet")]
    assert len(hot_files) >= 2 and len(small_files) == 1

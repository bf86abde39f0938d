"""Tables stored as a folder of parts give streamed jobs the same rows as single files."""

import pytest

from lakemill.operators.quality import RuleViolation
from lakemill.sources.sinks import table_from_spec


@pytest.fixture(scope="module")
def parts_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ["sales_records", "production_records", "product_catalog", "tip_events", "restaurants"]:
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_refused_rows_leave_the_old_table(spark, tmp_path):
    spec = {"table": "kept_parts", "columns": [{"name": "id", "type": "bigint", "nullable": False}]}
    good, bad = spark.range(3), spark.sql("SELECT CAST(NULL AS BIGINT) AS id")
    table_from_spec(spark, spec, str(tmp_path / "a"), good, "replaces")
    with pytest.raises(RuleViolation):
        table_from_spec(spark, spec, str(tmp_path / "b"), bad, "replaces", replace=True)
    assert spark.table("replaces.kept_parts").count() == 3

"""A table of the demand for parts, created from its JSON specification."""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators.quality import flag_quarantine
from lakemill.session import workspace
from lakemill.sources.sinks import table_from_spec
from lakemill.session import table_path

DATABASE = "lakemill_demand"


def parts_spec() -> dict:
    return json.loads(resources.files("lakemill.plans").joinpath("specs/parts.json").read_text())


def part_demand(spark: SparkSession, folder: str) -> DataFrame:
    """One row per part: its type, and the lines, units and latest shipment of its orders."""
    ordered = spark.read.parquet(table_path(folder, "lineitem")).groupBy(F.col("l_partkey").alias("p_partkey")).agg(
        F.count("*").alias("lines"), F.sum("l_quantity").alias("units"), F.max("l_shipdate").alias("last_shipped"))
    return spark.read.parquet(table_path(folder, "part")).join(ordered, "p_partkey", "left").select(
        F.col("p_partkey").alias("part_id"), F.col("p_type").alias("part_type"),
        F.coalesce("lines", F.lit(0)).alias("order_lines"), "units", "last_shipped")


def parts_table_from_spec(spark: SparkSession, folder: str, replace: bool = True) -> DataFrame:
    """Create or replace the demand table from its specification and load it.

    Parts missing a NOT NULL column are kept out of the table and written to
    a table of rejected rows instead, so the constrained write can proceed.
    """
    ws = workspace(spark, "parts_table", folder)
    spec = parts_spec()
    required = [c["name"] for c in spec["columns"] if not c.get("nullable", True)]
    rows = flag_quarantine(part_demand(spark, folder), required).persist()
    try:
        rows.filter("is_quarantined").drop("is_quarantined").write.mode("overwrite").parquet(f"{ws}/rejected")
        return table_from_spec(spark, spec, f"{ws}/part_demand", rows.filter("NOT is_quarantined").drop("is_quarantined"),
                               database=DATABASE, replace=replace)
    finally:
        rows.unpersist()


PARTS_SQL = """
SELECT p_partkey AS part_id, ANY_VALUE(p_type) AS part_type, COUNT(l_partkey) AS order_lines,
       CAST(SUM(l_quantity) AS DOUBLE) AS units, CAST(MAX(l_shipdate) AS TIMESTAMP) AS last_shipped
FROM part LEFT JOIN lineitem ON l_partkey = p_partkey
WHERE p_partkey IS NOT NULL AND p_type IS NOT NULL
GROUP BY p_partkey
"""

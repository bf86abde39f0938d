"""Writing tables: overwrite, append, partitioned and clustered layouts, and
tables created from a JSON specification with comments, tags, properties,
NOT NULL columns and clustering keys."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemill.operators.quality import refuse_nulls

TAG_PREFIX = "tag."


def write_overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], rows_per_file: int = 1_000_000) -> None:
    """One folder per value of ``by``, with files of about ``rows_per_file`` rows.

    One aggregate counts the rows of every partition value - a table with one
    row per folder being written.  Each value is then given as many writers
    as its size needs, by a hash of the row, so a value holding a large share
    of the rows is written by many tasks and a small value by one, instead of
    every task writing a small file for every value.
    """
    by = list(by)
    sizes = df.groupBy(*by).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("int").alias("_spread"))
    left, right = df.alias("_rows"), sizes.alias("_sizes")
    spread = left.join(right, [F.col(f"_rows.{c}").eqNullSafe(F.col(f"_sizes.{c}")) for c in by]).select(
        *[F.col(f"_rows.{c}").alias(c) for c in df.columns], F.col("_sizes._spread").alias("_spread"))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_spread"))
    (spread.withColumn("_writer", salt).repartition(*[F.col(c) for c in by], F.col("_writer"))
     .drop("_spread", "_writer").write.mode("overwrite").partitionBy(*by).parquet(path))


def clustered(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows with near keys in the same partitions, sorted within them.

    A hash of the whole row is a second range key, so one key value holding
    a large share of the rows is cut over several partitions instead of
    landing in one.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartitionByRange(*[F.col(c) for c in by], spread).sortWithinPartitions(*by)


def write_clustered(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Keep rows with near keys in the same files, so the Parquet min/max
    statistics let readers skip files for filters on ``by``."""
    clustered(df, by).write.mode("overwrite").parquet(path)


def schema_from_spec(spec: Mapping) -> T.StructType:
    """Struct type of the specification's columns, comments kept as metadata."""
    fields = []
    for c in spec["columns"]:
        meta = {"comment": c["comment"]} if c.get("comment") else {}
        fields.append(T.StructField(c["name"], _type(c["type"]), c.get("nullable", True), meta))
    return T.StructType(fields)


def _type(name: str) -> T.DataType:
    simple = {
        "int": T.IntegerType(), "integer": T.IntegerType(), "bigint": T.LongType(), "long": T.LongType(),
        "double": T.DoubleType(), "float": T.FloatType(), "string": T.StringType(),
        "timestamp": T.TimestampType(), "date": T.DateType(), "boolean": T.BooleanType(),
    }
    return simple[name.lower()]


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_properties(spec: Mapping) -> dict[str, str]:
    """Table properties plus tags, stored as prefixed properties."""
    props = {k: str(v) for k, v in spec.get("properties", {}).items()}
    props.update({f"{TAG_PREFIX}{k}": str(v) for k, v in spec.get("tags", {}).items()})
    for c in spec["columns"]:
        props.update({f"{TAG_PREFIX}{c['name']}.{k}": str(v) for k, v in c.get("tags", {}).items()})
    if spec.get("cluster_by"):
        props["clustering_columns"] = ",".join(spec["cluster_by"])
    return props


def table_from_spec(
    spark: SparkSession, spec: Mapping | str, path: str, rows: DataFrame | None = None,
    database: str = "default", replace: bool = False,
) -> DataFrame:
    """Create (or, with ``replace``, recreate) a catalog table from a specification.

    Rows, when given, are cast to the declared types, refused if a NOT NULL
    column holds NULL, clustered on the clustering keys and written to
    ``path``; the catalog entry carries the comments, properties and tags.
    """
    if isinstance(spec, str):
        spec = json.loads(spec)
    schema = schema_from_spec(spec)
    name = f"{database}.{spec['table']}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    exists = spark.catalog.tableExists(name)
    if exists and not replace:
        return spark.table(name)
    data = rows if rows is not None else spark.createDataFrame([], schema)
    data = data.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    required = [f.name for f in schema.fields if not f.nullable]
    refuse_nulls(data, required)  # first, so that refused rows don't cost the old table
    if exists:
        spark.sql(f"DROP TABLE {name}")
    ordered = clustered(data, spec["cluster_by"]) if spec.get("cluster_by") else data
    ordered.write.mode("overwrite").parquet(path)
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema,
                              description=spec.get("comment"))
    props = table_properties(spec)
    if props:
        body = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in props.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({body})")
    return spark.table(name)


def tag_table(spark: SparkSession, table: str, tags: Mapping[str, str], column: str | None = None) -> None:
    """Attach key/value tags to a table or one of its columns."""
    prefix = f"{TAG_PREFIX}{column}." if column else TAG_PREFIX
    body = ", ".join(f"{_quote(prefix + k)} = {_quote(str(v))}" for k, v in tags.items())
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({body})")


def table_tags(spark: SparkSession, table: str) -> DataFrame:
    """Tags of a table and its columns as rows (key, value)."""
    props = spark.sql(f"SHOW TBLPROPERTIES {table}")
    return props.filter(F.col("key").startswith(TAG_PREFIX)).select(
        F.expr(f"substring(key, {len(TAG_PREFIX) + 1})").alias("tag"), "value")


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Columns, types, comments and table details."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}")


def insert_into(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append rows to an existing catalog table, matching columns by name."""
    rows.select(*spark.table(table).columns).write.insertInto(table)

"""Incremental loading of landed app-ping files, widening the table schema.

Each landed JSON file is loaded once: a file stream source remembers the
files it has read in its checkpoint.  Before each run the schema is widened
with any column that newly landed files carry, so later files may add
columns; rows of older files read NULL there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakemill.streaming import files
from lakemill.streaming.ingest import read_landed, run_to_table

PING_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ping", T.IntegerType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "recursiveFileLookup": "true",
}
OUTPUT_COLUMNS = ["user_id", "ping", "time", "device", "file_name"]


def widened_schema(
    spark: SparkSession, landing: str, known: T.StructType, sampling_ratio: float = 1.0
) -> T.StructType:
    """``known`` plus, at the end, every column the landed files carry beyond it."""
    reader = spark.read.options(**JSON_OPTIONS).option("samplingRatio", sampling_ratio)
    seen = reader.json(landing).schema
    names = {f.name for f in known.fields}
    extra = [f for f in seen.fields if f.name not in names and not f.name.startswith("_")]
    return T.StructType(known.fields + extra)


def load_landed_pings(
    spark: SparkSession, landing: str, table: str, checkpoint: str, sampling_ratio: float = 1.0
) -> DataFrame:
    """Append every not-yet-loaded landed ping file to ``table`` and read it back."""
    known = spark.read.parquet(table).schema if files.committed(spark, table) or files.exists(
        spark, f"{table}/_spark_metadata") else PING_SCHEMA
    schema = widened_schema(spark, landing, known, sampling_ratio)
    stream = read_landed(spark, landing, schema, fmt="json", options=JSON_OPTIONS)
    run_to_table(stream, table, checkpoint)
    return spark.read.option("mergeSchema", "true").parquet(table)

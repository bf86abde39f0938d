"""Reading delimited text and JSON files, and running parameterized SQL.

Numbers read from text are cast on load: a column left as text sorts
alphabetically and averages to nothing.  Declared schemas are preferred to
inference, which needs an extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header line; every column is text."""
    return spark.read.option("header", True).option("sep", sep).csv(path)


def csv_typed(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """CSV with a header line read with a declared schema; unparsable cells become NULL."""
    return (spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
            .schema(schema).csv(path))


def csv_inferred(spark: SparkSession, path: str, sep: str = ",", sampling_ratio: float = 1.0) -> DataFrame:
    """Delimited text with types inferred from (a sample of) the data."""
    return (spark.read.option("header", True).option("sep", sep).option("inferSchema", True)
            .option("samplingRatio", sampling_ratio).csv(path))


def json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def sql_with_params(spark: SparkSession, text: str, args: Mapping[str, object]) -> DataFrame:
    """Run SQL whose values (and, through ``IDENTIFIER(:name)``, table names)
    are bound at run time rather than pasted into the text."""
    return spark.sql(text, args=dict(args))

"""Python functions in Spark queries, for logic the built-in functions cannot express.

Built-in column functions stay inside generated JVM code; these forms cross
into Python workers and cost serialization, so they move data in Arrow
batches rather than one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scalar_udf(fn: Callable, return_type: T.DataType | str = T.StringType()) -> Callable[..., Column]:
    """A per-value Python function, exchanged with the JVM in Arrow batches.
    NULL inputs reach the function as None."""
    return F.udf(fn, returnType=return_type, useArrow=True)


def register_sql_function(spark: SparkSession, name: str, params: str, return_type: str, body: str) -> None:
    """A SQL-bodied temporary function, e.g. ``price_ok(p DOUBLE) RETURNS BOOLEAN RETURN p <= 500``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {return_type} RETURN {body}")


def register_python_function(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType | str) -> None:
    """A Python function callable by name from SQL text."""
    spark.udf.register(name, F.udf(fn, returnType=return_type, useArrow=True))


def apply_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Apply a pandas function to every batch of whole rows."""
    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            yield fn(pdf)
    return df.mapInPandas(batches, schema)


def pandas_on_spark(df: DataFrame, fn: Callable) -> DataFrame:
    """Run pandas-style code on a distributed frame and return a Spark DataFrame."""
    return fn(df.pandas_api()).to_spark()


def batch_predict(df: DataFrame, model, columns: list[str], name: str = "prediction") -> DataFrame:
    """Score every row with a fitted Python model that has ``predict``.

    The model is shipped to the workers once per task with the function, and
    rows arrive as Arrow batches of the feature columns.
    """
    @F.pandas_udf(T.DoubleType())
    def predict(*cols: pd.Series) -> pd.Series:
        x = pd.concat(cols, axis=1).to_numpy(dtype=float)
        return pd.Series(model.predict(x), dtype="float64")

    return df.withColumn(name, predict(*[F.col(c) for c in columns]))

"""Stream sources and query introspection: a clock source, unions of
streams, per-batch progress, and idle-period counts in processing time."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def rate_stream(spark: SparkSession, rows_per_second: int = 10, micro_batch: bool = False) -> DataFrame:
    """A clock stream of ``(timestamp, value)``; ``micro_batch`` gives a fixed
    number of rows per batch, which makes tests repeatable."""
    if micro_batch:
        return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_second).load()
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()


def union_streams(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union two streams by column name."""
    return a.unionByName(b)


def progress_rows(spark: SparkSession, query) -> DataFrame:
    """One row per recent micro-batch: batch id, input rows and rows per second."""
    rows = [(p.get("batchId"), p.get("numInputRows"), p.get("inputRowsPerSecond"),
             p.get("processedRowsPerSecond"), p.get("timestamp")) for p in query.recentProgress]
    return spark.createDataFrame(rows, "batch_id long, input_rows long, input_rows_per_second double, "
                                       "processed_rows_per_second double, at string")


IDLE_OUTPUT = T.StructType([T.StructField("key", T.LongType()), T.StructField("count", T.LongType())])
IDLE_STATE = T.StructType([T.StructField("count", T.LongType())])


def _count_until_idle(idle_ms: int):
    """Adds a key's new rows to its count; a call without new rows, after the key fell idle, closes the count."""
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before, idle = state.getOption[0] if state.exists else 0, state.hasTimedOut
        if idle:
            state.remove()
        else:
            state.update((before + sum(map(len, batches)),))
            state.setTimeoutDuration(idle_ms)
        closed = [(key[0], before)] if idle else []
        yield pd.DataFrame(closed, columns=["key", "count"]).astype("int64")
    return step


def idle_counts(stream: DataFrame, key: str, timeout_ms: int = 10_000) -> DataFrame:
    """Rows per key, emitted only after ``timeout_ms`` of processing time
    without new rows for the key; the count then starts again.

    State is one number per active key and is dropped at the timeout.
    """
    return stream.select(stream[key].cast("long").alias("key")).groupBy("key").applyInPandasWithState(
        _count_until_idle(timeout_ms), IDLE_OUTPUT, IDLE_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)

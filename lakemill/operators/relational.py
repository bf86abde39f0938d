"""Relational building blocks: latest row per key, top-k, group extremes,
group totals, frequency counts and repeat counts.

Group-level results that are put back on every row (a group's total, its
maximum) are computed with a partial aggregate and joined back, instead of a
window over the raw rows: a window partitioned by a low-cardinality key would
put a whole group, possibly a third of the table, into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_first: Sequence[str] = ("landed_at", "file_name"),
    row_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the greatest ``order_first`` columns, then the
    greatest remaining columns compared in table order, NULL lowest.

    Rows with a NULL key are not merged with each other; only exact repeats
    among them collapse to one (``row_columns`` names the columns that make
    two rows repeats; by default all of them).  The choice is a ``max`` over a struct, an
    aggregate that Spark combines on the map side before the shuffle, so a
    key holding a large share of the rows does not overload one task.
    """
    keys = list(keys)
    columns = df.columns
    others = [c for c in columns if c not in keys and c not in order_first]
    ordering = [*order_first, *others]
    packed = F.struct(*[F.col(c).alias(c) for c in ordering])
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = (
        df.filter(has_key)
        .groupBy(*keys)
        .agg(F.max(packed).alias("_latest"))
        .select(*keys, *[F.col("_latest")[c].alias(c) for c in ordering])
        .select(*columns)
    )
    unkeyed = df.filter(~has_key).dropDuplicates(list(row_columns or columns))
    return keyed.unionByName(unkeyed)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total order (Spark plans this as a top-k sort)."""
    return df.orderBy(*order).limit(k)


def with_group_total(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Put the sum of ``value`` over each group (NULL keys form a group) on every row."""
    totals = df.groupBy(*keys).agg(F.sum(value).alias(name))
    cond = [df[k].eqNullSafe(totals[k]) for k in keys]
    return df.join(totals, on=cond, how="left").drop(*[totals[k] for k in keys])


def group_argmax(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows holding the largest non-NULL ``value`` of their group; ties kept."""
    best = df.groupBy(*keys).agg(F.max(value).alias("_best"))
    cond = [df[k].eqNullSafe(best[k]) for k in keys] + [df[value] == best["_best"]]
    return df.join(best, on=cond, how="left_semi")


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value, largest first, ties by value."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(column).asc())
    )


def repeat_counts(df: DataFrame) -> DataFrame:
    """Rows, distinct rows over all columns (NULLs equal) and the difference.

    One aggregation: the count of each distinct row is computed first, then
    summed, so no second pass over the raw rows is needed.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeats", F.col("total_rows") - F.col("distinct_rows"))


def unpivot(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str
) -> DataFrame:
    """Long form: one row per input row and column, the value cast to double."""
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(list(ids), list(columns), name, value)

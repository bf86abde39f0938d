"""Column and row helpers: name cleaning, recoding, row ids, positional
slices, unions, per-group means and seeded random columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.columns import hash_unit


def clean_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces and slashes in column names with underscores, in one pass;
    refuse names that would collide."""
    names = [re.sub(r"[ /]", "_", c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"cleaned column names collide: {names}")
    return df.toDF(*names)


def map_values(c: Column | str, mapping: Mapping) -> Column:
    """Recode through a dictionary; values not in it become NULL."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, F.col(c) if isinstance(c, str) else c)


def add_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Put a unique (not consecutive) id first.  The id depends on the
    partitioning, so write the result out before using the id as a key."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def slice_rows(df: DataFrame, order: Sequence[Column | str], start: int, stop: int,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Rows ``start`` (inclusive) to ``stop`` (exclusive) in a total order."""
    out = df.orderBy(*order).offset(start).limit(stop - start)
    return out.select(*columns) if columns else out


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union by position with repeats removed."""
    return a.union(b).distinct()


def union_all(frames: Sequence[DataFrame], tag: str | None = None,
              labels: Sequence[str] | None = None) -> DataFrame:
    """Union by name, repeats kept, missing columns NULL; ``tag`` names a
    column holding each row's source label."""
    out = None
    for i, f in enumerate(frames):
        if tag:
            f = f.withColumn(tag, F.lit(labels[i] if labels else str(i)))
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out


def group_mean_all(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean of every numeric column per group."""
    kinds = ("int", "bigint", "double", "float", "smallint", "tinyint")
    numeric = [c for c, t in df.dtypes if c not in keys and (t in kinds or t.startswith("decimal"))]
    return df.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in numeric])


def random_columns(df: DataFrame, key: str, seed: int, spec: Mapping[str, tuple]) -> DataFrame:
    """Add seeded random columns that repeat for the same key and seed.

    ``spec`` maps a new column to ``("uniform", low, high)``,
    ``("choice", [values...])`` or ``("coin", p)``.
    """
    cols = {}
    for i, (name, (kind, *args)) in enumerate(spec.items()):
        u = hash_unit(F.col(key), f"{seed}:{i}")
        if kind == "uniform":
            low, high = args
            cols[name] = F.lit(low) + u * F.lit(high - low)
        elif kind == "choice":
            values = args[0]
            cols[name] = F.element_at(F.array(*[F.lit(v) for v in values]),
                                      (F.floor(u * len(values)) + 1).cast("int"))
        elif kind == "coin":
            cols[name] = u < F.lit(args[0])
        else:
            raise ValueError(f"unknown random column kind {kind}")
    return df.withColumns(cols)

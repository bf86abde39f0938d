"""Table history as data: versions, states, change feeds, restores and merges.

A table's history is kept as change rows stamped with a version.  Version
``k`` is the k-th distinct change time.  The state at a version is the
latest row per key among rows up to it, so time travel, change feeds and
restores are ordinary queries over the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.operators.relational import latest_per_key


class MergeConflict(ValueError):
    """Raised when two source rows match the same target row."""


def with_versions(history: DataFrame, time_col: str = "landed_at") -> DataFrame:
    """Add ``version``: the rank of the row's change time among distinct times.

    Only the distinct change times are ranked - one value per landing - so
    the single-partition window is over a small table, and the versions are
    joined back to the rows.
    """
    times = history.select(time_col).distinct()
    numbered = times.select(
        time_col, F.row_number().over(Window.orderBy(time_col)).cast("bigint").alias("version"))
    return history.join(numbered, time_col)


def state_at(versioned: DataFrame, keys: Sequence[str], version: int | Column) -> DataFrame:
    """The table at ``version``: latest row per key among rows up to it."""
    upto = versioned.filter(F.col("version") <= version)
    return latest_per_key(upto, keys)


def same_values(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> Column:
    """True when all columns are equal, NULL equal to NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & a[c].eqNullSafe(b[c])
    return cond


def change_feed(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Inserted, updated and deleted rows between two states of a keyed table.

    Values are the new ones, or the old ones for deletes; applying the feed
    to ``old`` gives ``new``.
    """
    o = old.select(*keys, *values, F.lit(True).alias("_in_old"))
    n = new.select(*keys, *values, F.lit(True).alias("_in_new"))
    j = o.alias("o").join(n.alias("n"), on=list(keys), how="full")
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    kind = (
        F.when(F.col("_in_old").isNull(), "insert")
        .when(F.col("_in_new").isNull(), "delete")
        .when(changed, "update")
    )
    out = j.select(
        *keys, kind.alias("change_type"),
        *[F.when(F.col("_in_new").isNull(), F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c)
          for c in values],
    )
    return out.filter(F.col("change_type").isNotNull())


def restore_changes(
    current: DataFrame, target: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Change rows that bring ``current`` back to ``target``.

    Keys that differ become updates carrying the target's values; keys absent
    from the target become deletes with NULL values.
    """
    feed = change_feed(current, target, keys, values)
    return feed.select(
        *keys, "change_type",
        *[F.when(F.col("change_type") == "delete", F.lit(None)).otherwise(F.col(c)).alias(c)
          for c in values],
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; a NULL outcome keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    delete_when: Column,
    check_unique: bool = True,
) -> DataFrame:
    """Merge ``source`` into ``target`` with ordered clauses.

    1. matched and ``delete_when`` true: the target row is deleted;
    2. other matched rows take the source values;
    3. unmatched source rows are inserted, even when ``delete_when`` is true;
    4. unmatched target rows stay.
    """
    if check_unique:
        repeated = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
        if repeated:
            raise MergeConflict("two source rows match the same target row")
    s = source.select(*keys, *values, F.coalesce(delete_when, F.lit(False)).alias("_delete"),
                      F.lit(True).alias("_in_s"))
    t = target.select(*keys, *values, F.lit(True).alias("_in_t"))
    j = t.alias("t").join(s.alias("s"), on=list(keys), how="full")
    keep = ~(F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull() & F.col("_delete"))
    from_source = F.col("_in_s").isNotNull()
    return j.filter(keep).select(
        *keys,
        *[F.when(from_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in values],
    )

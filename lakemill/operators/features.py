"""Feature tables: keyed publication, lookups into training and scoring sets,
upserts that widen the schema, and on-demand features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.operators.quality import RuleViolation, primary_key_violations

KEY_PROPERTY = "primary_key"


def check_unique_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a key repeats or is NULL."""
    bad = primary_key_violations(df, keys).limit(1).count()
    if bad:
        raise RuleViolation(f"feature table key {list(keys)} repeats or is NULL")


def publish_feature_table(df: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Write a feature table, refusing a repeated key; its key columns are
    recorded next to the data."""
    # the rows are checked and written from one computation
    df = df.persist()
    try:
        check_unique_key(df, keys)
        df.write.mode("overwrite").parquet(path)
    finally:
        df.unpersist()
    spark = df.sparkSession
    spark.createDataFrame([(",".join(keys),)], f"{KEY_PROPERTY} string").write.mode("overwrite").json(
        f"{path}/_keys")
    return spark.read.parquet(path)


@dataclass
class FeatureLookup:
    """Features of a table joined by key; by default all non-key columns."""

    table: DataFrame
    keys: list[str]
    features: list[str] | None = None
    rename: dict[str, str] = field(default_factory=dict)

    def columns(self) -> list[str]:
        return self.features or [c for c in self.table.columns if c not in self.keys]


def training_set(spine: DataFrame, lookups: Sequence[FeatureLookup], exclude: Sequence[str] = ()) -> DataFrame:
    """The spine with every lookup's features left-joined by key.

    Spine columns pass through; feature columns named in ``exclude`` are
    left out.  Each lookup is one equi-join on its keys.
    """
    out = spine
    for lk in lookups:
        cols = [c for c in lk.columns() if c not in exclude]
        side = lk.table.select(*lk.keys, *[F.col(c).alias(lk.rename.get(c, c)) for c in cols])
        out = out.join(side, lk.keys, "left")
    return out


def upsert_features(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the source replace rows of the target with the same key; other
    target rows stay.  Columns are the union, so new features are added and
    rows that lack them read NULL."""
    cols = list(dict.fromkeys([*target.columns, *source.columns]))
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True).select(*cols)


def merge_feature_table(path: str, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into the feature table stored at ``path``, widening its columns.

    The merged rows are written beside the table first, as a table can't be
    read and replaced at once.
    """
    merging = f"{path.rstrip('/')}_merging"
    upsert_features(source.sparkSession.read.parquet(path), source, keys).write.mode("overwrite").parquet(merging)
    return publish_feature_table(source.sparkSession.read.parquet(merging), keys, path)


def scoring_set(requests: DataFrame, lookup: FeatureLookup) -> DataFrame:
    """Requests with all features of ``lookup``; a value that a request carries itself wins over the stored one."""
    features = lookup.columns()
    carried = [c for c in features if c in requests.columns]
    asked = requests.withColumnsRenamed({c: f"_carried_{c}" for c in carried})
    found = training_set(asked, [lookup])
    return found.withColumns({c: F.coalesce(F.col(f"_carried_{c}"), F.col(c)) for c in carried}).drop(*[f"_carried_{c}" for c in carried])


def on_demand(df: DataFrame, name: str, fn: Callable[..., Column], inputs: Sequence[str]) -> DataFrame:
    """Add a feature computed at lookup time from other columns."""
    return df.withColumn(name, fn(*[F.col(c) for c in inputs]))

"""Point-in-time (as-of) lookups.

Spark has no as-of join.  Each key's versions are turned into validity
intervals [valid_from, valid_to), which are disjoint, so every probe row
matches at most one interval.  To keep the join an equi-join that never
pairs a probe with all versions of its key, both sides also carry a coarse
time bucket; an interval is repeated once per bucket it overlaps.  A key
holding a large share of the probes is split by Spark's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _bucket(ts, bucket_days: int):
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY * bucket_days)).cast("bigint")


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    version_time: str,
    bucket_days: int = 30,
) -> DataFrame:
    """Left join each probe to the version of its key current at ``probe_time``.

    ``versions`` must hold one row per key and ``version_time``.  Returned
    columns: the probe's columns plus the version's non-key columns, NULL
    when no version had started by the probe time.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(version_time)
    intervals = versions.withColumn("_valid_to", F.lead(version_time).over(w))
    # open intervals end at the latest probe; one scalar read through the driver
    horizon = probes.agg(F.max(probe_time)).first()[0]
    last = F.col(version_time) if horizon is None else F.greatest(F.lit(horizon), F.col(version_time))
    intervals = intervals.withColumn("_end", F.coalesce(F.col("_valid_to"), last))
    intervals = intervals.filter(F.col(version_time) <= F.col("_end")).withColumn(
        "_b",
        F.explode(F.sequence(_bucket(F.col(version_time), bucket_days),
                             _bucket(F.col("_end"), bucket_days))),
    ).drop("_end")
    p = probes.withColumn("_b", _bucket(F.col(probe_time), bucket_days))
    value_cols = [c for c in versions.columns if c not in keys]
    cond = [p[k] == intervals[k] for k in keys] + [
        p["_b"] == intervals["_b"],
        intervals[version_time] <= p[probe_time],
        intervals["_valid_to"].isNull() | (p[probe_time] < intervals["_valid_to"]),
    ]
    joined = p.join(intervals, on=cond, how="left")
    return joined.select(*[p[c] for c in probes.columns], *[intervals[c] for c in value_cols])

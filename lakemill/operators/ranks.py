"""Exact ranks, quantiles and distribution functions at scale.

Statistics such as exact quantiles, the Kolmogorov-Smirnov distance, rank
sums and the area under the ROC curve need, for every distinct value, the
number of values at or below it.  A window ordered over a whole feature
would sort that feature on a single task.  Instead:

1. rows are reduced to counts per (group, value) - a partial aggregate;
2. some of each group's distinct values, drawn by their hash, cut it into
   about ``buckets`` buckets of similar size, however its values are spread;
3. bucket totals (a small table) give each bucket the count of all values
   in earlier buckets;
4. running sums are taken within (group, bucket) partitions, which spread
   over many tasks, and shifted by the bucket's offset.

The result carries, per distinct value, its counts, the cumulative counts
up to and including it, the group totals and the next larger value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def counts_per_value(
    df: DataFrame, keys: Sequence[str], value: str, weights: dict[str, Column]
) -> DataFrame:
    """One row per group and non-NULL, non-NaN value with summed weights."""
    v = F.col(value)
    return (
        df.filter(v.isNotNull() & ~F.isnan(v.cast("double")))
        .groupBy(*keys, value)
        .agg(*[F.sum(w).cast("bigint").alias(name) for name, w in weights.items()])
    )


def place_in_buckets(
    counts: DataFrame, keys: Sequence[str], value: str, weights: Sequence[str], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add ``total_<w>`` and ``_b``, a bucket number that grows with ``value`` within a group.

    Whether a value is a cut depends on its hash and its group's size alone,
    so a task that is run again places its rows as before.
    """
    v = F.col(value).cast("double")
    totals = counts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(w).alias(f"total_{w}") for w in weights])
    sized = counts.join(totals, on=list(keys))
    drawn = F.pmod(F.xxhash64(v), F.ceil(F.col("_n") / buckets)) == 0
    # the cuts in blocks: a value is compared with the first cut of each block, then with those of one block
    width = math.isqrt(buckets)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("_cuts") - 1) / width).cast("int")),
                         lambda i: F.slice("_cuts", i * width + 1, width))
    cuts = sized.filter(drawn).groupBy(*keys).agg(F.sort_array(F.collect_set(v)).alias("_cuts")).select(
        *keys, blocks.alias("_blocks")).withColumn("_firsts", F.transform("_blocks", lambda b: b[0]))

    def not_above(array: Column) -> Column:
        return F.size(F.filter(array, lambda cut: cut <= v))

    placed = sized.join(cuts, on=list(keys), how="left").withColumn("_block", F.coalesce(not_above(F.col("_firsts")), F.lit(0)))
    within = F.when(F.col("_block") > 0, not_above(F.get("_blocks", F.col("_block") - 1))).otherwise(0)
    return placed.withColumn("_b", F.col("_block") * (width + 1) + within).drop("_n", "_blocks", "_firsts", "_block")


def cumulative_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    weights: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``cum_<w>`` (inclusive running count), ``total_<w>`` and ``next_value``.

    ``counts`` holds one row per group and distinct value (see
    :func:`counts_per_value`).
    """
    keys = list(keys)
    placed = place_in_buckets(counts, keys, value, weights, buckets)
    per_bucket = placed.groupBy(*keys, "_b").agg(
        F.min(value).alias("_bmin"), *[F.sum(w).alias(f"_bt_{w}") for w in weights]
    )
    over_buckets = Window.partitionBy(*keys).orderBy("_b")
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, "_b",
        F.lead("_bmin").over(over_buckets).alias("_next_bmin"),
        *[F.coalesce(F.sum(f"_bt_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
    )
    within = Window.partitionBy(*keys, "_b").orderBy(value)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = placed.join(offsets, on=[*keys, "_b"]).select(
        *keys, value, *weights,
        *[(F.col(f"_off_{w}") + F.sum(w).over(running)).alias(f"cum_{w}") for w in weights],
        *[F.col(f"total_{w}") for w in weights],
        F.coalesce(F.lead(value).over(within), F.col("_next_bmin")).alias("next_value"),
    )
    return out


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``p * (n - 1)``.

    One row per group with one column per entry of ``probs``; NULLs and NaN
    are skipped.  The median of an even count is the mean of the two middle
    values.
    """
    counts = counts_per_value(df, keys, value, {"n": F.lit(1)})
    cum = cumulative_counts(counts, keys, value, ["n"], buckets)
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("total_n") - 1)
        lo_idx, hi_idx = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min(F.when(F.col("cum_n") > lo_idx, F.col(value))).alias(f"_{name}_lo"),
            F.min(F.when(F.col("cum_n") > hi_idx, F.col(value))).alias(f"_{name}_hi"),
            F.first(pos - lo_idx).alias(f"_{name}_frac"),
        ]
    res = cum.groupBy(*keys).agg(*aggs)
    return res.select(
        *keys,
        *[
            (F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
            for n in probs
        ],
    )


def describe(long: DataFrame, keys: Sequence[str], value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, median and max per group."""
    v = F.col(value)
    clean = long.filter(v.isNotNull() & ~F.isnan(v))
    basic = clean.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )
    q = exact_quantiles(clean, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, buckets)
    return basic.join(q, on=list(keys), how="left")

"""Two-sample drift statistics computed on Spark.

Inputs are long tables: grouping columns (a feature, and possibly a slice
or period), a ``side`` column ('a' for the baseline, 'b' for the current
window) and a numeric ``value``.  Rows are first reduced to counts per
value or per bin, so the work is a few aggregations whatever the size of
the windows; only one row per group remains for the p-value.  NULL and NaN
values are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.stats import chi2_p, ks_p, normal_p
from lakemill.operators.ranks import counts_per_value, cumulative_counts

SIDE_A, SIDE_B = "a", "b"


def _clean(long: DataFrame, value: str = "value") -> DataFrame:
    v = F.col(value)
    return long.filter(v.isNotNull() & ~F.isnan(v))


def shared_histograms(rows: DataFrame, features: Sequence[str], by: Sequence[str] = (), bins: int = 20) -> DataFrame:
    """Equal-width histogram of both sides of each of ``features`` over their joint range.

    ``rows`` has a ``side`` and a column per feature.  ``bin = min(floor((x -
    lo) / (hi - lo) * bins), bins - 1)``, or 0 when the range is a single
    value; every bin is listed, empty ones with 0.

    Values get their bins in the wide rows, so only counts are shuffled.  The
    ranges of the groups named by ``by`` are sent to every task: there must be
    few groups, such as the months and slices of a report.
    """
    by = list(by)
    value = {c: F.when(~F.isnan(c), F.col(c).cast("double")) for c in features}
    ranges = rows.groupBy(*by).agg(F.struct(*[
        F.struct(F.min(v).alias("lo"), F.max(v).alias("hi")).alias(c) for c, v in value.items()]).alias("_range"))
    if by:
        ranged = rows.join(F.broadcast(ranges), by)
    else:
        ranged = rows.withColumn("_range", ranges.scalar())

    def bin_of(c: str) -> Column:
        lo, hi = F.col("_range")[c]["lo"], F.col("_range")[c]["hi"]
        return F.when(value[c].isNotNull(), F.when(hi <= lo, 0).otherwise(
            F.least(F.floor((value[c] - lo) / (hi - lo) * bins), F.lit(bins - 1))).cast("int"))

    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), bin_of(c).alias("bin")) for c in features]))
    counts = ranged.select(*by, "side", cells.alias("cell")).groupBy(*by, "cell.feature", "cell.bin").agg(
        F.count_if(F.col("side") == SIDE_A).alias("count_a"), F.count_if(F.col("side") == SIDE_B).alias("count_b"))
    limits = ranges.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col("_range")[c]["lo"].alias("lo"), F.col("_range")[c]["hi"].alias("hi"))
        for c in features])).alias("limit")).select(*by, "limit.*").filter("lo is not null")
    every_bin = limits.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    width = (F.col("hi") - F.col("lo")) / bins
    return every_bin.join(counts, [*by, "feature", "bin"], "left").select(
        *by, "feature", "bin",
        (F.col("lo") + F.col("bin") * width).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_high"),
        F.coalesce("count_a", F.lit(0)).cast("bigint").alias("count_a"),
        F.coalesce("count_b", F.lit(0)).cast("bigint").alias("count_b"),
    )


def _shares(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = hist.groupBy(*keys).agg(F.sum("count_a").alias("n_a"), F.sum("count_b").alias("n_b"))
    return hist.join(totals, list(keys)).withColumns(
        {"p": F.col("count_a") / F.col("n_a"), "q": F.col("count_b") / F.col("n_b")}
    )


def _xlog2(x, y):
    return F.when(x > 0, x * F.log2(x / y)).otherwise(F.lit(0.0))


def js_distance(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Jensen-Shannon distance (base 2) of the bin shares; NULL for an empty side."""
    s = _shares(hist, keys)
    m = (F.col("p") + F.col("q")) / 2
    out = s.groupBy(*keys).agg(
        F.sum(_xlog2(F.col("p"), m) + _xlog2(F.col("q"), m)).alias("_d"),
        F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"),
    )
    js = F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), F.sqrt(F.greatest(F.col("_d") / 2, F.lit(0.0))))
    return out.select(*keys, js.alias("js"))


def kl_divergence(hist: DataFrame, keys: Sequence[str], floor: float = 1e-4) -> DataFrame:
    """sum q ln(q / p) with both shares floored at ``floor``; NULL for an empty side."""
    s = _shares(hist, keys)
    p = F.greatest(F.col("p"), F.lit(floor))
    q = F.greatest(F.col("q"), F.lit(floor))
    out = s.groupBy(*keys).agg(
        F.sum(q * F.log(q / p)).alias("_kl"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    return out.select(*keys, F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), F.col("_kl")).alias("kl"))


def _cumulative(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = counts_per_value(
        long, keys, "value",
        {"a": (F.col("side") == SIDE_A).cast("int"), "b": (F.col("side") == SIDE_B).cast("int")},
    )
    return cumulative_counts(counts, keys, "value", ["a", "b"])


def ks_test(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Kolmogorov-Smirnov D, the sizes and the large-sample p-value per group."""
    return _ks(_cumulative(long, keys), keys)


def ks_test_of_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As :func:`ks_test`, from one row per group and ``value`` with how often each side has it, ``a`` and ``b``."""
    return _ks(cumulative_counts(counts, keys, "value", ["a", "b"]), keys)


def _ks(cum: DataFrame, keys: Sequence[str]) -> DataFrame:
    fa = F.col("cum_a") / F.col("total_a")
    fb = F.col("cum_b") / F.col("total_b")
    out = cum.groupBy(*keys).agg(
        F.max(F.abs(fa - fb)).alias("d"),
        F.first("total_a").alias("n"), F.first("total_b").alias("m"),
    )
    ok = (F.col("n") > 0) & (F.col("m") > 0)
    z = F.col("d") * F.sqrt(F.col("n") * F.col("m") / (F.col("n") + F.col("m")))
    return out.select(
        *keys, F.when(ok, F.col("d")).alias("statistic"), "n", "m",
        F.when(ok, ks_p(z)).alias("p_value"),
    )


def wasserstein(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Area between the two empirical distribution functions."""
    cum = _cumulative(long, keys)
    fa = F.col("cum_a") / F.col("total_a")
    fb = F.col("cum_b") / F.col("total_b")
    step = F.col("next_value") - F.col("value")
    out = cum.groupBy(*keys).agg(
        F.sum(F.when(F.col("next_value").isNotNull(), F.abs(fa - fb) * step)).alias("_w"),
        F.first("total_a").alias("n"), F.first("total_b").alias("m"),
    )
    return out.select(
        *keys,
        F.when((F.col("n") > 0) & (F.col("m") > 0), F.coalesce(F.col("_w"), F.lit(0.0))).alias("statistic"),
    )


def mann_whitney(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mann-Whitney U of side a, with the tie-corrected normal p-value."""
    cum = _cumulative(long, keys)
    t = F.col("a") + F.col("b")
    midrank = (F.col("cum_a") + F.col("cum_b")) - t + (t + 1) / 2.0
    out = cum.groupBy(*keys).agg(
        F.sum(F.col("a") * midrank).alias("r_a"),
        F.sum(t.cast("double") ** 3 - t).alias("ties"),
        F.first("total_a").cast("double").alias("n"), F.first("total_b").cast("double").alias("m"),
    )
    n, m = F.col("n"), F.col("m")
    u = F.col("r_a") - n * (n + 1) / 2
    sigma = F.sqrt(n * m / 12 * ((n + m + 1) - F.col("ties") / ((n + m) * (n + m - 1))))
    ok = (n > 0) & (m > 0) & (sigma > 0)
    z = (F.abs(u - n * m / 2) - 0.5) / sigma
    return out.select(
        *keys, F.when(ok, u).alias("u"),
        F.when(ok, F.least(F.lit(1.0), 2 * normal_p(z))).alias("p_value"),
    )


def chi2_contingency(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pearson chi-squared test of a 2 x k table of category counts.

    Categories seen on either side; absent ones count 0.  With two
    categories (one degree of freedom) Yates' continuity correction moves
    each count toward its expectation by at most 0.5.
    """
    keys = list(keys)
    clean = _clean(long)
    cells = clean.groupBy(*keys, "value").agg(
        F.count_if(F.col("side") == SIDE_A).alias("o_a"), F.count_if(F.col("side") == SIDE_B).alias("o_b"))
    totals = cells.groupBy(*keys).agg(
        F.sum("o_a").alias("n_a"), F.sum("o_b").alias("n_b"), F.count(F.lit(1)).alias("k"))
    j = cells.join(totals, keys)
    c = F.col("o_a") + F.col("o_b")
    n = F.col("n_a") + F.col("n_b")
    yates = F.col("k") == 2

    def term(o, e):
        diff = F.abs(o - e)
        adj = F.when(yates, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
        return F.when(e > 0, adj * adj / e).otherwise(F.lit(0.0))

    e_a = F.col("n_a") * c / n
    e_b = F.col("n_b") * c / n
    out = j.groupBy(*keys).agg(
        F.sum(term(F.col("o_a"), e_a) + term(F.col("o_b"), e_b)).alias("statistic"),
        F.first("k").alias("k"),
    )
    p = F.when(F.col("k") <= 1, F.lit(1.0)).otherwise(chi2_p(F.col("statistic"), F.col("k") - 1))
    return out.select(*keys, "statistic", p.alias("p_value"), "k")


def wilcoxon_signed_rank(pairs: DataFrame, keys: Sequence[str], a: str, b: str, continuity: float = 0.5) -> DataFrame:
    """Wilcoxon signed-rank test of paired values ``a`` and ``b`` per group.

    Differences of zero are dropped; absolute differences get mid-ranks from
    counts per distinct value; ``w_plus`` is the rank sum of positive
    differences.  The p-value is the two-sided normal approximation with a
    tie correction and a ``continuity`` correction.
    """
    keys = list(keys)
    d = pairs.select(*keys, (F.col(a) - F.col(b)).alias("_d")).filter(
        F.col("_d").isNotNull() & ~F.isnan("_d") & (F.col("_d") != 0))
    counts = counts_per_value(
        d.withColumn("value", F.abs("_d")), keys, "value",
        {"pos": (F.col("_d") > 0).cast("int"), "all": F.lit(1)},
    )
    cum = cumulative_counts(counts, keys, "value", ["pos", "all"])
    t = F.col("all")
    midrank = F.col("cum_all") - t + (t + 1) / 2.0
    out = cum.groupBy(*keys).agg(
        F.sum(F.col("pos") * midrank).alias("w_plus"),
        F.first("total_all").cast("double").alias("n"),
        F.sum(t.cast("double") ** 3 - t).alias("ties"),
    )
    n = F.col("n")
    mean = n * (n + 1) / 4
    sigma = F.sqrt(n * (n + 1) * (2 * n + 1) / 24 - F.col("ties") / 48)
    z = (F.abs(F.col("w_plus") - mean) - continuity) / sigma
    return out.select(
        *keys, "w_plus", n.cast("bigint").alias("n"),
        F.when(sigma > 0, F.least(F.lit(1.0), 2 * normal_p(z))).alias("p_value"),
    )

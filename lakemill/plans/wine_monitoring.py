"""Data-quality and drift monitoring of the wine samples.

All comparisons contrast a baseline window A (January and February 2024)
with a current window B (May and June 2024), unless stated otherwise.
Repeated rows of one ``wine_id`` are copies and count once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.functions.columns import is_missing, utc_month, utc_timestamp
from lakemill.functions.stats import chi2_p, fisher_p
from lakemill.operators import drift
from lakemill.operators.ranks import counts_per_value, cumulative_counts, describe
from lakemill.sources.tables import WINE_MEASUREMENTS, read_table

NUMERIC = WINE_MEASUREMENTS
CATEGORICAL = ["is_red", "quality"]
WINDOW_A = ("2024-01-01", "2024-03-01")
WINDOW_B = ("2024-05-01", "2024-07-01")
BINS = 20


def wines(spark: SparkSession, folder: str) -> DataFrame:
    """Wine samples, one row per wine_id."""
    return read_table(spark, folder, "wine_samples").dropDuplicates(["wine_id"])


def in_window(window: tuple[str, str]) -> Column:
    start, end = window
    ts = F.col("sample_ts")
    return (ts >= utc_timestamp(start)) & (ts < utc_timestamp(end))


def two_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of windows A and B with a ``side`` column."""
    w = wines(spark, folder)
    side = F.when(in_window(WINDOW_A), F.lit("a")).when(in_window(WINDOW_B), F.lit("b"))
    return w.withColumn("side", side).filter(F.col("side").isNotNull())


def long_features(df: DataFrame, ids: list[str], features: list[str]) -> DataFrame:
    """One row per input row and feature: ``feature`` and ``value`` (double)."""
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in features])
    return wide.unpivot(ids, features, "feature", "value")


def _numeric_long(spark: SparkSession, folder: str) -> DataFrame:
    return long_features(two_windows(spark, folder), ["side"], NUMERIC)


# --- histograms and distances -------------------------------------------------

def wine_shared_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histograms of each measurement over the joint range of A and B."""
    return drift.shared_histograms(two_windows(spark, folder), NUMERIC, bins=BINS)


def wine_drift_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """JS distance per measurement, chi-squared per category, and the change in
    the number of missing cells between the windows."""
    rows = wines(spark, folder)
    return compare_windows(rows.filter(in_window(WINDOW_A)), rows.filter(in_window(WINDOW_B)))


def compare_windows(a: DataFrame, b: DataFrame) -> DataFrame:
    """The drift tests of :func:`wine_drift_monitor` for any two sets of wines, which must have the same columns."""
    if sorted(a.dtypes) != sorted(b.dtypes):
        different = sorted({c for c, _ in set(a.dtypes) ^ set(b.dtypes)})
        raise ValueError(f"the two windows have different columns: {different}")
    both = a.withColumn("side", F.lit("a")).unionByName(b.withColumn("side", F.lit("b")))
    hist = drift.shared_histograms(both, NUMERIC, bins=BINS)
    js = drift.js_distance(hist, ["feature"]).select(
        "feature", F.lit("js").alias("test"), F.col("js").alias("statistic"),
        F.lit(None).cast("double").alias("p_value"), (F.col("js") >= 0.2).alias("drifted"))
    chi = drift.chi2_contingency(long_features(both, ["side"], CATEGORICAL), ["feature"]).select(
        "feature", F.lit("chi2").alias("test"), "statistic", "p_value",
        (F.col("p_value") < 0.05 / len(CATEGORICAL)).alias("drifted"))
    data_cols = [c for c in both.columns if c != "side"]
    types = dict(both.dtypes)
    cells = sum((is_missing(c, types[c]).cast("int") for c in data_cols), F.lit(0))
    nulls = both.agg(
        (F.sum(F.when(F.col("side") == "b", cells).otherwise(0))
         - F.sum(F.when(F.col("side") == "a", cells).otherwise(0))).cast("double").alias("statistic")
    ).select(F.lit("all").alias("feature"), F.lit("nulls").alias("test"), "statistic",
             F.lit(None).cast("double").alias("p_value"), F.lit(None).cast("boolean").alias("drifted"))
    return js.unionByName(chi).unionByName(nulls)


def wine_drift_kl(spark: SparkSession, folder: str) -> DataFrame:
    """KL divergence of B from A per measurement on the shared bins."""
    hist = drift.shared_histograms(two_windows(spark, folder), NUMERIC, bins=BINS)
    return drift.kl_divergence(hist, ["feature"]).select("feature", F.col("kl").alias("statistic"))


def wine_drift_ks(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """Two-sample KS test per measurement with a Bonferroni-corrected flag."""
    ks = drift.ks_test(_numeric_long(spark, folder), ["feature"])
    return ks.select("feature", "statistic", "p_value",
                     (F.col("p_value") <= alpha / len(NUMERIC)).alias("drifted"))


def wine_drift_wasserstein(spark: SparkSession, folder: str) -> DataFrame:
    """Wasserstein distance per measurement between A and B."""
    return drift.wasserstein(_numeric_long(spark, folder), ["feature"])


def wine_drift_rank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Mann-Whitney rank-sum test per measurement between A and B."""
    return drift.mann_whitney(_numeric_long(spark, folder), ["feature"])


# --- summaries ------------------------------------------------------------------

SUMMARY_STATS = [("count", "n"), ("mean", "mean"), ("std", "stddev"), ("min", "min"),
                 ("25%", "q1"), ("50%", "median"), ("75%", "q3"), ("max", "max")]


def wine_summary_change(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage change of each summary statistic of each measurement."""
    d = describe(_numeric_long(spark, folder), ["feature", "side"], "value")
    stats = d.select("feature", "side", F.explode(F.array(*[
        F.struct(F.lit(name).alias("statistic"), F.col(c).cast("double").alias("v"))
        for name, c in SUMMARY_STATS])).alias("s")).select("feature", "side", "s.statistic", "s.v")
    a = stats.filter(F.col("side") == "a").select("feature", "statistic", F.col("v").alias("value_a"))
    b = stats.filter(F.col("side") == "b").select("feature", "statistic", F.col("v").alias("value_b"))
    j = a.join(b, ["feature", "statistic"], "full")
    return j.withColumn(
        "pct_change",
        100 * F.abs((F.col("value_a") - F.col("value_b")) / (F.col("value_a") + F.lit(1e-100))))


def wine_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of missing values per column in A and in B."""
    both = two_windows(spark, folder)
    types = dict(both.dtypes)
    cols = [c for c in both.columns if c != "side"]
    aggs = []
    for side in ("a", "b"):
        on = F.col("side") == side
        aggs.append(F.count_if(on).alias(f"_rows_{side}"))
        aggs += [F.count_if(on & is_missing(c, types[c])).alias(f"_{side}_{i}") for i, c in enumerate(cols)]
    counts = both.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            (100.0 * F.col(f"_a_{i}") / F.col("_rows_a")).alias("pct_null_a"),
            (100.0 * F.col(f"_b_{i}") / F.col("_rows_b")).alias("pct_null_b"),
        )
        for i, c in enumerate(cols)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def wine_feature_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and feature: missing rate, distinct values, mode and its share."""
    w = wines(spark, folder).withColumn("period", utc_month("sample_ts"))
    long = long_features(w, ["period"], [*NUMERIC, *CATEGORICAL])
    per_value = long.groupBy("period", "feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    present = F.col("value").isNotNull() & ~F.isnan("value")
    best = F.min(F.when(present, F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("v"))))
    out = per_value.groupBy("period", "feature").agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.when(~present, F.col("cnt")).otherwise(0)).alias("missing"),
        F.count_if(present).alias("distinct_values"),
        best.alias("best"),
    )
    non_null = F.col("rows") - F.col("missing")
    return out.select(
        "period", "feature",
        (F.col("missing") / F.col("rows")).alias("missing_rate"),
        "distinct_values",
        F.col("best.v").alias("mode"),
        F.when(non_null > 0, -F.col("best.neg") / non_null).alias("mode_share"),
    )


def wine_profile_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Column statistics for all rows and per colour, over all time and per month.

    One cube aggregation computes all four combinations of slice and period
    in a single pass, with one aggregate column per feature and statistic;
    only the small result is turned into long form.
    """
    w = wines(spark, folder).select(
        F.col("is_red").cast("string").alias("slice_value"),
        utc_month("sample_ts").alias("period"), *NUMERIC)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(NUMERIC):
        v = F.when(~F.isnan(c), F.col(c))
        aggs += [
            F.count_if(F.col(c).isNull() | F.isnan(c)).alias(f"nc{i}"), F.avg(v).alias(f"mu{i}"),
            F.stddev_samp(v).alias(f"sd{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    cube = w.cube("slice_value", "period").agg(
        F.grouping("slice_value").alias("_all"), *aggs)
    feats = [
        F.struct(F.lit(c).alias("feature"), F.col(f"nc{i}").alias("null_count"),
                 F.col(f"mu{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(NUMERIC)
    ]
    return cube.select(
        F.when(F.col("_all") == 1, F.lit(":all")).otherwise(F.lit("is_red")).alias("slice_key"),
        F.when(F.col("_all") == 1, F.lit(None)).otherwise(F.col("slice_value")).alias("slice_value"),
        "period", "rows", F.explode(F.array(*feats)).alias("f"),
    ).select("slice_key", "slice_value", "period", "f.feature", "rows", "f.null_count",
             "f.mean", "f.stddev", "f.min", "f.max")


OBSERVED_MONTHS = [date(2024, 3, 1), date(2024, 4, 1), date(2024, 5, 1), date(2024, 6, 1)]


def wine_drift_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """JS distance and KS statistic of each month and colour against the baseline
    window A of the same colour."""
    w = wines(spark, folder)
    months = F.array(*[F.lit(m) for m in OBSERVED_MONTHS])
    month = utc_month("sample_ts")
    keys = ["period", "is_red", "feature"]
    # a wine of the baseline meets every month's range, one of an observed month only its own
    sides = F.when(in_window(WINDOW_A), F.transform(months, lambda m: F.struct(m.alias("period"), F.lit("a").alias("side")))).when(
        month.isin(*OBSERVED_MONTHS), F.array(F.struct(month.alias("period"), F.lit("b").alias("side"))))
    placed = w.select(F.explode(sides).alias("s"), "is_red", *NUMERIC).select("s.*", "is_red", *NUMERIC)
    js = drift.js_distance(drift.shared_histograms(placed, NUMERIC, ["period", "is_red"], BINS), keys)

    # each value is counted once for the baseline and for every month before the months are told apart
    used = w.withColumn("period", F.when(~in_window(WINDOW_A), month)).filter(in_window(WINDOW_A) | month.isin(*OBSERVED_MONTHS))
    seen = counts_per_value(long_features(used, ["period", "is_red"], NUMERIC), ["is_red", "feature"], "value", {
        "a": F.col("period").isNull().cast("int"),
        **{f"b{i}": F.coalesce((F.col("period") == F.lit(m)).cast("int"), F.lit(0)) for i, m in enumerate(OBSERVED_MONTHS)}})
    per_month = F.explode(F.array(*[F.struct(F.lit(m).alias("period"), F.col(f"b{i}").alias("b")) for i, m in enumerate(OBSERVED_MONTHS)]))
    counts = seen.select("is_red", "feature", "value", "a", per_month.alias("m")).select(
        "m.period", "is_red", "feature", "value", "a", "m.b").filter("a + b > 0")
    ks = drift.ks_test_of_counts(counts, keys).select(*keys, F.col("statistic").alias("ks"))
    grid = (w.select("is_red").distinct()
            .withColumn("period", F.explode(months))
            .withColumn("feature", F.explode(F.array(*[F.lit(c) for c in NUMERIC]))))
    return grid.join(js, keys, "left").join(ks, keys, "left").select(*keys, "js", "ks")


# --- PSI ---------------------------------------------------------------------------

def wine_psi_monitor(
    spark: SparkSession, folder: str, keep_missing: bool = False, top_n: int = 5
) -> DataFrame:
    """PSI, largest and summed share differences between February and June 2024.

    Numeric features are binned on decile edges of the base period (nearest
    rank); categorical ones keep their ``top_n`` most frequent base values
    and fold the rest into 'other'.
    """
    w = wines(spark, folder)
    feb = in_window(("2024-02-01", "2024-03-01"))
    jun = in_window(("2024-06-01", "2024-07-01"))
    sided = w.withColumn("side", F.when(feb, "a").when(jun, "b")).filter(F.col("side").isNotNull())
    num = long_features(sided.filter("side = 'a'"), [], NUMERIC)
    cum = cumulative_counts(counts_per_value(num, ["feature"], "value", {"n": F.lit(1)}), ["feature"], "value", ["n"])
    edges = cum.groupBy("feature").agg(F.array(*[
        F.min(F.when(F.col("cum_n") >= F.ceil(F.lit(k) * F.col("total_n") / 10), F.col("value")))
        for k in range(1, 10)]).alias("values"))

    top = counts_per_value(long_features(sided.filter("side = 'a'"), [], CATEGORICAL), ["feature"], "value", {"n": F.lit(1)})
    # ranks only the distinct base values of the two categorical features
    ranked = top.withColumn("_r", F.row_number().over(Window.partitionBy("feature").orderBy(F.col("n").desc(), "value")))
    kept = ranked.filter(F.col("_r") <= top_n).groupBy("feature").agg(F.collect_list("value").alias("values"))

    # nine edges or top_n values per feature go into one map, and the wide rows get their bins from it
    known = edges.unionByName(kept).agg(F.map_from_entries(F.collect_list(F.struct("feature", "values"))))
    mapped = sided.withColumn("_known", known.scalar())

    def bin_of(c: str) -> Column:
        v = F.col(c).cast("double")
        of_feature = F.coalesce(F.col("_known")[c], F.array().cast("array<double>"))
        if c in NUMERIC:
            name = F.size(F.filter(of_feature, lambda e: e < v)).cast("string")
        else:
            name = F.when(F.array_contains(of_feature, v), v.cast("string")).otherwise("other")
        return F.when(v.isNotNull() & ~F.isnan(v), name).otherwise(F.lit("missing") if keep_missing else F.lit(None))

    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), bin_of(c).alias("bin")) for c in [*NUMERIC, *CATEGORICAL]]))
    binned = mapped.select("side", cells.alias("cell")).select("side", "cell.*").filter(F.col("bin").isNotNull())
    counts = binned.groupBy("feature", "bin").agg(
        F.count_if(F.col("side") == "a").alias("c_a"), F.count_if(F.col("side") == "b").alias("c_b"))
    totals = counts.groupBy("feature").agg(F.sum("c_a").alias("n_a"), F.sum("c_b").alias("n_b"))
    s = counts.join(totals, "feature").select(
        "feature",
        F.coalesce(F.col("c_a") / F.nullif(F.col("n_a"), F.lit(0)), F.lit(0.0)).alias("p"),
        F.coalesce(F.col("c_b") / F.nullif(F.col("n_b"), F.lit(0)), F.lit(0.0)).alias("q"),
    )
    pf = F.greatest(F.col("p"), F.lit(1e-4))
    qf = F.greatest(F.col("q"), F.lit(1e-4))
    out = s.groupBy("feature").agg(
        F.sum((qf - pf) * F.log(qf / pf)).alias("psi"),
        F.max(F.abs(F.col("p") - F.col("q"))).alias("jlh"),
        F.sum(F.abs(F.col("p") - F.col("q"))).alias("distance"),
    )
    band = F.when(F.col("psi") < 0.1, "none").when(F.col("psi") < 0.2, "moderate").otherwise("significant")
    return out.withColumn("band", band)


# --- label association and goodness of fit -------------------------------------------

def wine_label_association(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each feature with the good-quality label, and a
    2 x 2 table with Fisher's exact test for colour."""
    w = wines(spark, folder).withColumn("good", (F.col("quality") >= 7).cast("int"))
    feats = [*NUMERIC, "is_red"]
    aggs = [F.corr(F.when(~F.isnan(c), F.col(c)), F.col("good").cast("double")).alias(f"r{i}")
            for i, c in enumerate(feats)]
    aggs += [F.count_if((F.col("is_red") == i) & (F.col("good") == j)).alias(f"n{i}{j}")
             for i in (0, 1) for j in (0, 1)]
    wide = w.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"),
                     F.when(~F.isnan(F.col(f"r{i}")), F.col(f"r{i}")).alias("correlation"),
                     F.lit(c == "is_red").alias("_colour"))
            for i, c in enumerate(feats)]
    long = wide.select("n00", "n01", "n10", "n11", F.explode(F.array(*rows)).alias("r"))
    colour = F.col("r._colour")
    return long.select(
        "r.feature", "r.correlation",
        *[F.when(colour, F.col(n)).alias(n) for n in ("n00", "n01", "n10", "n11")],
        F.when(colour, fisher_p(F.col("n00"), F.col("n01"), F.col("n10"), F.col("n11"))).alias("fisher_p"),
    )


def wine_quality_goodness_of_fit(spark: SparkSession, folder: str) -> DataFrame:
    """One-way chi-squared test of B's quality counts against A's distribution."""
    both = two_windows(spark, folder)
    cells = both.groupBy("quality").agg(
        F.count_if(F.col("side") == "a").alias("c_a"), F.count_if(F.col("side") == "b").alias("o"))
    seen = cells.filter(F.col("c_a") > 0)
    totals = seen.agg(F.sum("c_a").alias("n_a"), F.sum("o").alias("n_b"), F.count(F.lit(1)).alias("k"))
    # the totals are a single row, put next to every category
    j = seen.withColumn("_one", F.lit(1)).join(totals.withColumn("_one", F.lit(1)), "_one")
    e = F.col("n_b") * F.col("c_a") / F.col("n_a")
    stat = j.groupBy("k").agg(F.sum((F.col("o") - e) ** 2 / e).alias("statistic"))
    dof = (F.col("k") - 1).cast("int")
    return stat.select(
        "statistic", dof.alias("dof"),
        F.when(dof <= 0, F.lit(1.0)).otherwise(chi2_p(F.col("statistic"), dof)).alias("p_value"))


# --- SQL statements of the same results ------------------------------------------------

_WIN = """
w AS (SELECT * FROM (SELECT DISTINCT ON (wine_id) * FROM wine_samples ORDER BY wine_id)),
sided AS (
  SELECT *, CASE WHEN sample_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND sample_ts < TIMESTAMPTZ '2024-03-01 00:00:00+00' THEN 'a'
                 WHEN sample_ts >= TIMESTAMPTZ '2024-05-01 00:00:00+00' AND sample_ts < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'b' END AS side
  FROM w),
long AS (
  SELECT side, feature, value FROM (
    UNPIVOT (SELECT side, {cols} FROM sided WHERE side IS NOT NULL)
    ON {names} INTO NAME feature VALUE value) WHERE NOT isnan(value))
"""


def _win_sql(features: list[str]) -> str:
    return _WIN.format(cols=", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in features), names=", ".join(features))


_HIST = f"""
{_win_sql(NUMERIC)},
b AS (SELECT feature, MIN(value) AS lo, MAX(value) AS hi FROM long GROUP BY feature),
binned AS (SELECT l.feature, l.side,
             CASE WHEN hi - lo <= 0 THEN 0 ELSE LEAST(FLOOR((value - lo) / (hi - lo) * 20), 19) END AS bin
           FROM long l JOIN b USING (feature)),
counts AS (SELECT feature, bin, COUNT(*) FILTER (WHERE side = 'a') AS count_a,
                  COUNT(*) FILTER (WHERE side = 'b') AS count_b FROM binned GROUP BY ALL),
hist AS (
  SELECT b.feature, CAST(r.range AS INTEGER) AS bin, lo + r.range * ((hi - lo) / 20) AS bin_low,
         lo + (r.range + 1) * ((hi - lo) / 20) AS bin_high,
         COALESCE(count_a, 0) AS count_a, COALESCE(count_b, 0) AS count_b
  FROM b CROSS JOIN range(20) r LEFT JOIN counts c ON c.feature = b.feature AND c.bin = r.range)
"""

SHARED_HISTOGRAMS_SQL = f"WITH {_HIST} SELECT * FROM hist"

DRIFT_KL_SQL = f"""
WITH {_HIST},
s AS (SELECT feature, GREATEST(count_a / SUM(count_a) OVER (PARTITION BY feature), 1e-4) AS p,
             GREATEST(count_b / SUM(count_b) OVER (PARTITION BY feature), 1e-4) AS q FROM hist)
SELECT feature, SUM(q * LN(q / p)) AS statistic FROM s GROUP BY feature
"""

_CUM = f"""
{_win_sql(NUMERIC)},
c AS (SELECT feature, value, COUNT(*) FILTER (WHERE side = 'a') AS a, COUNT(*) FILTER (WHERE side = 'b') AS b
      FROM long GROUP BY ALL),
cum AS (SELECT feature, value,
          SUM(a) OVER w / SUM(a) OVER (PARTITION BY feature) AS fa,
          SUM(b) OVER w / SUM(b) OVER (PARTITION BY feature) AS fb,
          SUM(a) OVER (PARTITION BY feature) AS n, SUM(b) OVER (PARTITION BY feature) AS m,
          LEAD(value) OVER (PARTITION BY feature ORDER BY value) AS next_value
        FROM c WINDOW w AS (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

DRIFT_WASSERSTEIN_SQL = f"""
WITH {_CUM}
SELECT feature, COALESCE(SUM(ABS(fa - fb) * (next_value - value)), 0) AS statistic FROM cum GROUP BY feature
"""

DRIFT_KS_SQL = f"""
WITH {_CUM},
d AS (SELECT feature, MAX(ABS(fa - fb)) AS statistic, ANY_VALUE(n) AS n, ANY_VALUE(m) AS m FROM cum GROUP BY feature),
z AS (SELECT *, statistic * SQRT(n * m / (n + m)) AS z FROM d),
p AS (SELECT feature, statistic,
        CASE WHEN z < 0.2 THEN 1.0 ELSE LEAST(1.0, GREATEST(0.0,
          2 * (SELECT SUM(POWER(-1, k - 1) * EXP(-2 * k * k * z.z * z.z)) FROM range(1, 101) t(k)))) END AS p_value
      FROM z)
SELECT feature, statistic, p_value, p_value <= 0.05 / 11 AS drifted FROM p
"""

SUMMARY_CHANGE_SQL = f"""
WITH {_win_sql(NUMERIC)},
st AS (SELECT feature, side, CAST(COUNT(value) AS DOUBLE) AS "count", AVG(value) AS mean, STDDEV_SAMP(value) AS std,
              MIN(value) AS "min", QUANTILE_CONT(value, 0.25) AS "25%", QUANTILE_CONT(value, 0.5) AS "50%",
              QUANTILE_CONT(value, 0.75) AS "75%", MAX(value) AS "max"
       FROM long GROUP BY feature, side),
lst AS (UNPIVOT st ON "count", mean, std, "min", "25%", "50%", "75%", "max" INTO NAME statistic VALUE v)
SELECT a.feature, a.statistic, a.v AS value_a, b.v AS value_b,
       100 * ABS((a.v - b.v) / (a.v + 1e-100)) AS pct_change
FROM lst a JOIN lst b ON a.feature = b.feature AND a.statistic = b.statistic AND a.side = 'a' AND b.side = 'b'
"""

_ALL_COLUMNS = ["wine_id", "sample_ts", *NUMERIC, "is_red", "quality"]

NULL_RATES_SQL = "WITH " + _win_sql(NUMERIC) + " " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       100.0 * COUNT(*) FILTER (WHERE side = 'a' AND ({c} IS NULL{' OR isnan(' + c + ')' if c in NUMERIC or c == 'is_red' else ''})) / COUNT(*) FILTER (WHERE side = 'a') AS pct_null_a,
       100.0 * COUNT(*) FILTER (WHERE side = 'b' AND ({c} IS NULL{' OR isnan(' + c + ')' if c in NUMERIC or c == 'is_red' else ''})) / COUNT(*) FILTER (WHERE side = 'b') AS pct_null_b
       FROM sided WHERE side IS NOT NULL""" for c in _ALL_COLUMNS)

FEATURE_HEALTH_SQL = """
WITH w AS (SELECT * FROM (SELECT DISTINCT ON (wine_id) * FROM wine_samples ORDER BY wine_id)),
base AS (SELECT CAST(date_trunc('month', sample_ts) AS DATE) AS period, """ + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in [*NUMERIC, *CATEGORICAL]) + """ FROM w),
long AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS (value FOR feature IN (""" + ", ".join([*NUMERIC, *CATEGORICAL]) + """))),
clean AS (SELECT period, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM long),
per AS (SELECT period, feature, value, COUNT(*) AS cnt FROM clean GROUP BY ALL),
agg AS (SELECT period, feature, SUM(cnt) AS rows, SUM(cnt) FILTER (WHERE value IS NULL) AS missing,
               COUNT(value) AS distinct_values,
               ARG_MIN(value, (-cnt, value)) FILTER (WHERE value IS NOT NULL) AS mode,
               MAX(cnt) FILTER (WHERE value IS NOT NULL) AS mode_count
        FROM per GROUP BY period, feature)
SELECT period, feature, COALESCE(missing, 0) / rows AS missing_rate, distinct_values, mode,
       mode_count / (rows - COALESCE(missing, 0)) AS mode_share
FROM agg
"""

PROFILE_BY_SLICE_SQL = """
WITH w AS (SELECT * FROM (SELECT DISTINCT ON (wine_id) * FROM wine_samples ORDER BY wine_id)),
base AS (SELECT wine_id, CAST(is_red AS VARCHAR) AS slice_value,
                 CAST(date_trunc('month', sample_ts) AS DATE) AS period, """ + ", ".join(NUMERIC) + """ FROM w),
long AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS (value FOR feature IN (""" + ", ".join(NUMERIC) + """))),
g AS (
  SELECT slice_value, period, feature, GROUPING(slice_value) AS all_slices, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE value IS NULL OR isnan(value)) AS null_count,
         AVG(value) FILTER (WHERE NOT isnan(value)) AS mean, STDDEV_SAMP(value) FILTER (WHERE NOT isnan(value)) AS stddev,
         MIN(value) FILTER (WHERE NOT isnan(value)) AS "min", MAX(value) FILTER (WHERE NOT isnan(value)) AS "max"
  FROM long GROUP BY GROUPING SETS ((feature), (feature, slice_value), (feature, period), (feature, slice_value, period)))
SELECT CASE WHEN all_slices = 1 THEN ':all' ELSE 'is_red' END AS slice_key,
       CASE WHEN all_slices = 1 THEN NULL ELSE slice_value END AS slice_value,
       period, feature, rows, null_count, mean, stddev, "min", "max"
FROM g
"""

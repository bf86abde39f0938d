"""Batch jobs over the restaurant tip table: summaries, shares and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators import ranks
from lakemill.operators.relational import repeat_counts, unpivot, value_counts, with_group_total
from lakemill.sources.tables import read_table

NUMERIC_TIP_COLUMNS = ["total_bill", "tip", "size"]


def tips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tip_events")


def tip_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, median and max per column."""
    long = unpivot(tips(spark, folder), [], NUMERIC_TIP_COLUMNS, "column_name", "value")
    out = ranks.describe(long, ["column_name"], "value")
    return out.select("column_name", "n", "mean", "stddev", "min", "q1", "median", "q3", "max")


def tip_stats_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: mean bill, exact median tip, largest party and number of tips."""
    t = tips(spark, folder)
    basic = t.groupBy("day").agg(
        F.avg("total_bill").alias("mean_bill"),
        F.max("size").alias("max_size"),
        F.count(F.lit(1)).alias("tips"),
    )
    median = ranks.exact_quantiles(t, ["day"], "tip", {"median_tip": 0.5})
    return basic.join(median, on=basic["day"].eqNullSafe(median["day"]), how="left").select(
        basic["day"], "mean_bill", "median_tip", "max_size", "tips")


def approx_median_bill(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median bill per restaurant; always one of its bills.

    ``percentile_approx`` keeps a bounded summary per group, so it merges on
    the map side like any other aggregate; its rank error is at most
    ``n / accuracy``.
    """
    return tips(spark, folder).groupBy(F.col("restaurant_id").cast("bigint").alias("restaurant_id")).agg(
        F.percentile_approx("total_bill", 0.5, accuracy).alias("median_bill"),
        F.count(F.lit(1)).alias("tips"),
    )


def tips_per_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each day value occurs, largest first."""
    return value_counts(tips(spark, folder), "day", "tips")


def dinner_tip_ratio(spark: SparkSession, folder: str, share: float = 0.1) -> DataFrame:
    """Dinner averages per sex, flagging groups tipping above ``share`` of the bill."""
    dinner = tips(spark, folder).filter(F.col("time") == "Dinner")
    avg = dinner.groupBy("sex").agg(
        F.avg("tip").alias("average_tip"), F.avg("total_bill").alias("average_total_bill"))
    return avg.withColumn("ten_percent", F.lit(share) * F.col("average_total_bill")).withColumn(
        "tip_more_than_10_percent", F.col("average_tip") > F.col("ten_percent"))


def repeated_tip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and repeats of the tip table."""
    return repeat_counts(tips(spark, folder))


def day_bill_share(spark: SparkSession, folder: str) -> DataFrame:
    """Every tip row with its day's total bills and its share of that total."""
    t = tips(spark, folder).select("tip_id", "day", "total_bill")
    withtot = with_group_total(t, ["day"], "total_bill", "day_total")
    return withtot.select(
        "tip_id", "day", "total_bill", "day_total",
        F.try_divide(F.col("total_bill"), F.nullif(F.col("day_total"), F.lit(0.0))).alias("share"),
    )


def party_label(size) -> F.Column:
    """alone, couple, small group, or large group for everything else (NULL too)."""
    return (
        F.when(size == 1, "alone")
        .when(size == 2, "couple")
        .when(size == 3, "small group")
        .otherwise("large group")
    )


def party_size_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each tip by its party size."""
    return tips(spark, folder).select("tip_id", "size", party_label(F.col("size")).alias("party"))


TIP_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev,
       MIN({c}) AS min, QUANTILE_CONT({c}, 0.25) AS q1, QUANTILE_CONT({c}, 0.5) AS median,
       QUANTILE_CONT({c}, 0.75) AS q3, MAX({c}) AS max FROM tip_events"""
    for c in NUMERIC_TIP_COLUMNS
)

TIP_STATS_BY_DAY_SQL = """
SELECT day, AVG(total_bill) AS mean_bill, MEDIAN(tip) AS median_tip, MAX(size) AS max_size,
       COUNT(*) AS tips
FROM tip_events GROUP BY day
"""

TIPS_PER_DAY_SQL = """
SELECT day, COUNT(*) AS tips FROM tip_events WHERE day IS NOT NULL GROUP BY day
ORDER BY tips DESC, day
"""

DINNER_TIP_RATIO_SQL = """
SELECT sex, AVG(tip) AS average_tip, AVG(total_bill) AS average_total_bill,
       0.1 * AVG(total_bill) AS ten_percent, AVG(tip) > 0.1 * AVG(total_bill) AS tip_more_than_10_percent
FROM tip_events WHERE time = 'Dinner' GROUP BY sex
"""

REPEATED_TIP_ROWS_SQL = """
SELECT COUNT(*) AS total_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM tip_events)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM tip_events)) AS repeats
FROM tip_events
"""

DAY_BILL_SHARE_SQL = """
SELECT tip_id, day, total_bill, SUM(total_bill) OVER (PARTITION BY day) AS day_total,
       CASE WHEN SUM(total_bill) OVER (PARTITION BY day) = 0 THEN NULL
            ELSE total_bill / SUM(total_bill) OVER (PARTITION BY day) END AS share
FROM tip_events
"""

PARTY_SIZE_SQL = """
SELECT tip_id, size, CASE WHEN size = 1 THEN 'alone' WHEN size = 2 THEN 'couple'
                          WHEN size = 3 THEN 'small group' ELSE 'large group' END AS party
FROM tip_events
"""


def per_restaurant_tip_models(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of tip on bill for every restaurant at once.

    The fit of each restaurant comes from its covariance and variance, which
    are ordinary aggregates: a restaurant with a large share of the tips is
    combined on the map side like any other group.
    """
    t = tips(spark, folder).dropDuplicates(["tip_id"]).filter(
        F.col("total_bill").isNotNull() & F.col("tip").isNotNull())
    fits = t.groupBy(F.col("restaurant_id").cast("bigint").alias("restaurant_id")).agg(
        F.covar_pop("total_bill", "tip").alias("_cxy"), F.var_pop("total_bill").alias("_vx"),
        F.avg("total_bill").alias("_mx"), F.avg("tip").alias("_my"),
        F.count(F.lit(1)).alias("rows"), F.count_distinct("total_bill").alias("_distinct"),
    ).filter(F.col("_distinct") >= 2)
    slope = F.col("_cxy") / F.col("_vx")
    return fits.select("restaurant_id", slope.alias("slope"),
                       (F.col("_my") - slope * F.col("_mx")).alias("intercept"), "rows")


PER_RESTAURANT_MODELS_SQL = """
SELECT CAST(restaurant_id AS BIGINT) AS restaurant_id, REGR_SLOPE(tip, total_bill) AS slope,
       REGR_INTERCEPT(tip, total_bill) AS intercept, COUNT(*) AS rows
FROM (SELECT DISTINCT ON (tip_id) * FROM tip_events) WHERE tip IS NOT NULL AND total_bill IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT total_bill) >= 2
"""


def tip_rate_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip as a share of the bill per party label and time of day, over
    bills above zero, with the number of such tips."""
    t = tips(spark, folder).filter(F.col("total_bill") > 0)
    return t.groupBy(party_label(F.col("size")).alias("party"), "time").agg(
        F.avg(F.col("tip") / F.col("total_bill")).alias("tip_rate"),
        F.count(F.lit(1)).alias("tips"),
    )


TIP_RATE_BY_PARTY_SQL = """
SELECT CASE WHEN size = 1 THEN 'alone' WHEN size = 2 THEN 'couple' WHEN size = 3 THEN 'small group'
            ELSE 'large group' END AS party, time, AVG(tip / total_bill) AS tip_rate, COUNT(*) AS tips
FROM tip_events WHERE total_bill > 0 GROUP BY 1, 2
"""


def income_by_cuisine(spark: SparkSession, folder: str) -> DataFrame:
    """Bills, tips and their count per restaurant cuisine.

    Tips are summed per restaurant first, so the join to the restaurant
    table moves one row per restaurant rather than one per tip; tips of no
    known restaurant (id 0 or missing) drop out.
    """
    per_restaurant = tips(spark, folder).groupBy(F.col("restaurant_id").cast("bigint").alias("id")).agg(
        F.sum("total_bill").alias("income"), F.sum("tip").alias("tips_total"), F.count(F.lit(1)).alias("tips"))
    restaurants = read_table(spark, folder, "restaurants").select("id", "cuisine")
    return per_restaurant.join(restaurants, "id").groupBy("cuisine").agg(
        F.sum("income").alias("income"), F.sum("tips_total").alias("tips_total"),
        F.sum("tips").cast("bigint").alias("tips"))


INCOME_BY_CUISINE_SQL = """
SELECT r.cuisine, SUM(t.total_bill) AS income, SUM(t.tip) AS tips_total, COUNT(*) AS tips
FROM tip_events t JOIN restaurants r ON CAST(t.restaurant_id AS BIGINT) = r.id
GROUP BY r.cuisine
"""

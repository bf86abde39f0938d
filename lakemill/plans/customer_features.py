"""Customer spend features: trailing 30- and 60-day sums, an upsert that
adds a feature, and a batch lookup with an on-demand feature."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.functions.columns import normalized_customer
from lakemill.operators.features import (
    FeatureLookup, merge_feature_table, on_demand, publish_feature_table, training_set,
)
from lakemill.operators.relational import latest_per_key
from lakemill.session import workspace
from lakemill.sources.tables import read_table

DEFAULT_AS_OF = "2024-07-01T00:00:00+00:00"
FEATURES = ["transactions_sum_amount_in_last_30d", "transactions_sum_amount_in_last_60d", "difference_60_30"]


def qualifying_sales(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """Latest row per sales_id with every needed field present; ``more`` names further columns to keep."""
    return _complete_sales(latest_per_key(
        read_table(spark, folder, "sales_records").filter(F.col("sales_id").isNotNull()), ["sales_id"]), *more)


def _complete_sales(latest: DataFrame, *more: str) -> DataFrame:
    needed = ["product_id", "customer_id", "sale_date", "quantity_sold", "sale_price_per_unit"]
    return latest.na.drop(subset=needed).select(
        normalized_customer("customer_id").alias("customer_id"), "sale_date",
        (F.col("quantity_sold") * F.col("sale_price_per_unit")).alias("amount"), *more)


def spend_features(sales: DataFrame, as_of: str = DEFAULT_AS_OF, with_count: bool = False) -> DataFrame:
    """Trailing 30- and 60-day spend per customer at ``as_of``, and their difference."""
    end = datetime.fromisoformat(as_of)
    if end.tzinfo is None:
        end = end.replace(tzinfo=timezone.utc)
    t = F.col("sale_date")
    in30 = (t > F.lit(end - timedelta(days=30))) & (t <= F.lit(end))
    in60 = (t > F.lit(end - timedelta(days=60))) & (t <= F.lit(end))
    aggs = [
        F.coalesce(F.sum(F.when(in30, F.col("amount"))), F.lit(0.0)).alias(FEATURES[0]),
        F.coalesce(F.sum(F.when(in60, F.col("amount"))), F.lit(0.0)).alias(FEATURES[1]),
    ]
    if with_count:
        aggs.append(F.count_if(in60).alias("sales_60d"))
    out = sales.groupBy("customer_id").agg(*aggs)
    return out.withColumn(FEATURES[2], F.col(FEATURES[1]) - F.col(FEATURES[0])).select(
        "customer_id", *FEATURES, *(["sales_60d"] if with_count else []))


def customer_spend_features(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish the customer spend feature table keyed by customer_id."""
    ws = workspace(spark, "customer_spend_features", folder, as_of)
    return publish_feature_table(spend_features(qualifying_sales(spark, folder), as_of),
                                 ["customer_id"], f"{ws}/features")


def customer_feature_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert features as of July into the June table, adding sales_60d."""
    ws = workspace(spark, "customer_feature_upsert", folder)
    sales = qualifying_sales(spark, folder).cache()
    publish_feature_table(spend_features(sales, "2024-06-01T00:00:00+00:00"), ["customer_id"], f"{ws}/features")
    source = spend_features(sales, DEFAULT_AS_OF, with_count=True)
    merged = merge_feature_table(f"{ws}/features", source, ["customer_id"])
    return merged.select("customer_id", *FEATURES, "sales_60d")


SNAPSHOTS = [f"2024-{month:02}-01T00:00:00+00:00" for month in (3, 4, 5, 6)]


def next_spend_training_set(spark: SparkSession, folder: str, snapshots: list[str] = SNAPSHOTS) -> DataFrame:
    """Per snapshot and active customer: trailing spend as known then, and the spend of the next 30 days.

    A feature sees only rows that had landed by the snapshot, so later
    corrections never change it; the target sees all rows.
    """
    sales = read_table(spark, folder, "sales_records").filter(F.col("sales_id").isNotNull())
    times = F.array(*[F.lit(datetime.fromisoformat(t)) for t in snapshots])
    days = lambda n: F.make_dt_interval(F.lit(n))
    at, t, amount = F.col("snapshot_ts"), F.col("sale_date"), F.col("amount")
    landed = sales.withColumn("snapshot_ts", F.explode(F.filter(times, lambda s: F.col("landed_at") <= s)))
    known = _complete_sales(latest_per_key(landed, ["sales_id", "snapshot_ts"]), "snapshot_ts")
    features = known.filter((t > at - days(60)) & (t <= at)).groupBy("snapshot_ts", "customer_id").agg(
        F.coalesce(F.sum(F.when(t > at - days(30), amount)), F.lit(0.0)).alias(FEATURES[0]), F.sum(amount).alias(FEATURES[1]))
    following = qualifying_sales(spark, folder).withColumn(
        "snapshot_ts", F.explode(F.filter(times, lambda s: (t > s) & (t <= s + days(30)))))
    target = following.groupBy("snapshot_ts", "customer_id").agg(F.sum(amount).alias("spend_next_30d"))
    return features.join(target, ["snapshot_ts", "customer_id"], "left").na.fill(0.0, ["spend_next_30d"])


def customer_feature_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored features for every shopper, with the difference computed at lookup."""
    table = customer_spend_features(spark, folder)
    requests = read_table(spark, folder, "shoppers").select(normalized_customer("customer_id").alias("customer_id"))
    found = training_set(requests, [FeatureLookup(table, ["customer_id"], FEATURES[:2])])
    return on_demand(found, FEATURES[2], lambda a, b: b - a, FEATURES[:2]).select("customer_id", *FEATURES)


def _features_sql(as_of: str, with_count: bool = False) -> str:
    count = (f", COUNT(*) FILTER (WHERE sale_date > TIMESTAMPTZ '{as_of}' - INTERVAL 60 DAY "
             f"AND sale_date <= TIMESTAMPTZ '{as_of}') AS sales_60d") if with_count else ""
    return f"""
  SELECT customer_id,
    COALESCE(SUM(amount) FILTER (WHERE sale_date > TIMESTAMPTZ '{as_of}' - INTERVAL 30 DAY AND sale_date <= TIMESTAMPTZ '{as_of}'), 0) AS transactions_sum_amount_in_last_30d,
    COALESCE(SUM(amount) FILTER (WHERE sale_date > TIMESTAMPTZ '{as_of}' - INTERVAL 60 DAY AND sale_date <= TIMESTAMPTZ '{as_of}'), 0) AS transactions_sum_amount_in_last_60d
    {count}
  FROM q GROUP BY customer_id"""


_QUALIFYING_SQL = """
q AS (
  SELECT upper(trim(customer_id)) AS customer_id, sale_date, quantity_sold * sale_price_per_unit AS amount FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sales_id ORDER BY landed_at DESC, file_name DESC,
        product_id DESC NULLS LAST, sale_date DESC NULLS LAST, quantity_sold DESC NULLS LAST,
        sale_price_per_unit DESC NULLS LAST, customer_id DESC NULLS LAST,
        sales_region_id DESC NULLS LAST, salesperson_id DESC NULLS LAST) AS rn
    FROM sales_records WHERE sales_id IS NOT NULL)
  WHERE rn = 1 AND product_id IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL
    AND quantity_sold IS NOT NULL AND sale_price_per_unit IS NOT NULL)
"""

# trailing spend from the rows landed by each snapshot, and the next 30 days' spend from all rows
NEXT_SPEND_SQL = """
WITH snapshots AS (SELECT unnest([TIMESTAMPTZ '2024-03-01 00:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00',
                                  TIMESTAMPTZ '2024-05-01 00:00:00+00', TIMESTAMPTZ '2024-06-01 00:00:00+00']) AS t),
cut AS (SELECT t, t AS known_at FROM snapshots UNION ALL SELECT t, TIMESTAMPTZ '2100-01-01 00:00:00+00' FROM snapshots),
q AS (
  SELECT t, known_at, upper(trim(customer_id)) AS customer_id, sale_date, quantity_sold * sale_price_per_unit AS amount FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY t, known_at, sales_id ORDER BY landed_at DESC, file_name DESC,
        product_id DESC NULLS LAST, sale_date DESC NULLS LAST, quantity_sold DESC NULLS LAST,
        sale_price_per_unit DESC NULLS LAST, customer_id DESC NULLS LAST,
        sales_region_id DESC NULLS LAST, salesperson_id DESC NULLS LAST) AS rn
    FROM sales_records JOIN cut ON landed_at <= known_at WHERE sales_id IS NOT NULL)
  WHERE rn = 1 AND product_id IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL
    AND quantity_sold IS NOT NULL AND sale_price_per_unit IS NOT NULL),
f AS (
  SELECT t, customer_id, COALESCE(SUM(amount) FILTER (WHERE sale_date > t - INTERVAL 30 DAY), 0) AS s30, SUM(amount) AS s60
  FROM q WHERE known_at = t AND sale_date > t - INTERVAL 60 DAY AND sale_date <= t GROUP BY t, customer_id),
y AS (
  SELECT t, customer_id, SUM(amount) AS spend FROM q
  WHERE known_at > t AND sale_date > t AND sale_date <= t + INTERVAL 30 DAY GROUP BY t, customer_id)
SELECT f.t AS snapshot_ts, f.customer_id, s30 AS transactions_sum_amount_in_last_30d, s60 AS transactions_sum_amount_in_last_60d,
       COALESCE(spend, 0) AS spend_next_30d
FROM f LEFT JOIN y USING (t, customer_id)
"""

SPEND_FEATURES_SQL = f"""
WITH {_QUALIFYING_SQL}, f AS ({_features_sql('2024-07-01 00:00:00+00')})
SELECT *, transactions_sum_amount_in_last_60d - transactions_sum_amount_in_last_30d AS difference_60_30 FROM f
"""

FEATURE_UPSERT_SQL = f"""
WITH {_QUALIFYING_SQL},
old AS ({_features_sql('2024-06-01 00:00:00+00')}),
new AS ({_features_sql('2024-07-01 00:00:00+00', True)})
SELECT customer_id, transactions_sum_amount_in_last_30d, transactions_sum_amount_in_last_60d,
       transactions_sum_amount_in_last_60d - transactions_sum_amount_in_last_30d AS difference_60_30, sales_60d FROM new
UNION ALL
SELECT customer_id, transactions_sum_amount_in_last_30d, transactions_sum_amount_in_last_60d,
       transactions_sum_amount_in_last_60d - transactions_sum_amount_in_last_30d, NULL FROM old
WHERE customer_id NOT IN (SELECT customer_id FROM new)
"""

FEATURE_LOOKUP_SQL = f"""
WITH {_QUALIFYING_SQL}, f AS ({_features_sql('2024-07-01 00:00:00+00')})
SELECT r.customer_id, f.transactions_sum_amount_in_last_30d, f.transactions_sum_amount_in_last_60d,
       f.transactions_sum_amount_in_last_60d - f.transactions_sum_amount_in_last_30d AS difference_60_30
FROM (SELECT upper(trim(customer_id)) AS customer_id FROM shoppers) r LEFT JOIN f USING (customer_id)
"""

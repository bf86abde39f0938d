"""What the sales and production feeds say over time: stock shortages and
restated revenue.

Both jobs first reduce the feeds to few rows per product and day, or per sale
and month of landing, so the ordered windows that follow hold a bounded number
of rows even for a product or sale with a large share of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.functions.columns import utc_date, utc_month
from lakemill.operators.relational import latest_per_key
from lakemill.sources.tables import read_table


def shortages(changes: DataFrame) -> DataFrame:
    """Spells of negative stock from ``product_id``, ``day`` and ``quantity`` of each change.

    Stock starts from 0.  A spell lasts until the first day that ends with
    stock of 0 or more, which is its ``back_on``; NULL if there is none yet.
    """
    by_day = Window.partitionBy("product_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    short = F.col("stock") < 0
    stock = changes.groupBy("product_id", "day").agg(F.sum("quantity").alias("quantity")).select(
        "product_id", "day", F.sum("quantity").over(so_far).alias("stock"), F.lead("day").over(by_day).alias("next_day"))
    starts = short & ~F.coalesce(F.lag(short).over(by_day), F.lit(False))
    spells = stock.withColumn("starts", starts).withColumn("spell", F.count_if("starts").over(so_far))
    return spells.filter(short).groupBy("product_id", "spell").agg(
        F.min("day").alias("first_day"), F.max_by("next_day", "day").alias("back_on"),
        F.min("stock").cast("bigint").alias("lowest_stock")).drop("spell")


def product_shortages(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell in which more of a product had been sold than produced."""
    def moves(table: str, key: str, time: str, quantity: Column) -> DataFrame:
        rows = latest_per_key(read_table(spark, folder, table).filter(F.col(key).isNotNull()), [key])
        return rows.select("product_id", utc_date(time).alias("day"), quantity.alias("quantity")).na.drop()

    produced = moves("production_records", "record_id", "production_date", F.col("quantity_produced"))
    sold = moves("sales_records", "sales_id", "sale_date", -F.col("quantity_sold"))
    return shortages(produced.unionByName(sold))


def restated_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per month as known at its close and today, and why the two differ.

    Only the last version of a sale within each month of landing can be the
    one known at a month's close, so one such row per sale and month is kept.
    """
    # the first close at or after the row landed
    known_from = F.add_months(utc_month(F.timestamp_micros(F.unix_micros("landed_at") - 1)), 1)
    versions = latest_per_key(
        sales.filter(F.col("sales_id").isNotNull()).withColumn("known_from", F.coalesce(known_from, F.lit("9999-12-01").cast("date"))),
        ["sales_id", "known_from"])
    of_sale = Window.partitionBy("sales_id")
    by_landing = of_sale.orderBy(F.col("landed_at").asc_nulls_first())
    month = utc_month("sale_date")
    close = F.add_months(month, 1)
    replaced_from = F.lead("known_from").over(by_landing)
    seen = versions.select(
        "product_id", month.alias("month"), (F.col("quantity_sold") * F.col("sale_price_per_unit")).alias("amount"),
        replaced_from.isNull().alias("current"), (F.min("known_from").over(of_sale) > close).alias("late"),
        ((F.col("known_from") <= close) & F.coalesce(replaced_from > close, F.lit(True))).alias("reported"))

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0.0))

    current, late = F.col("current"), F.col("late")
    sums = seen.na.drop().filter(current | F.col("reported")).groupBy("month").agg(
        total(F.col("reported")).alias("reported"), total(current & late).alias("late"), total(current).alias("current"))
    # adding 0 turns a rounded -0.0 into 0.0
    return sums.select("month", *[(F.round(value, 2) + 0.0).alias(name) for name, value in {
        "reported_revenue": F.col("reported"), "late_revenue": late,
        "corrections": current - F.col("reported") - late, "current_revenue": current}.items()])


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue at its close against today's, split into late sales and corrections."""
    return restated_revenue(read_table(spark, folder, "sales_records"))


_LATEST_SALE = """landed_at DESC NULLS LAST, file_name DESC NULLS LAST, product_id DESC NULLS LAST, sale_date DESC NULLS LAST,
  quantity_sold DESC NULLS LAST, sale_price_per_unit DESC NULLS LAST, customer_id DESC NULLS LAST,
  sales_region_id DESC NULLS LAST, salesperson_id DESC NULLS LAST"""

# stock on every calendar day, not only on days with changes
PRODUCT_SHORTAGES_SQL = f"""
WITH s AS (SELECT * FROM sales_records WHERE sales_id IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY sales_id ORDER BY {_LATEST_SALE}) = 1),
p AS (SELECT * FROM production_records WHERE record_id IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY landed_at DESC, file_name DESC, product_id DESC NULLS LAST,
        production_date DESC NULLS LAST, quantity_produced DESC NULLS LAST, plant DESC NULLS LAST) = 1),
moves AS (SELECT product_id, CAST(sale_date AS DATE) AS day, -quantity_sold AS q FROM s
          UNION ALL SELECT product_id, CAST(production_date AS DATE), quantity_produced FROM p),
m AS (SELECT * FROM moves WHERE product_id IS NOT NULL AND day IS NOT NULL AND q IS NOT NULL),
days AS (SELECT product_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
         FROM (SELECT DISTINCT product_id FROM m), (SELECT MIN(day) AS lo, MAX(day) AS hi FROM m)),
stock AS (SELECT days.product_id, days.day, SUM(COALESCE(q, 0)) OVER (PARTITION BY days.product_id ORDER BY days.day) AS stock
          FROM days LEFT JOIN (SELECT product_id, day, SUM(q) AS q FROM m GROUP BY ALL) d USING (product_id, day)),
runs AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY day) AS INTEGER) AS run FROM stock WHERE stock < 0),
spells AS (SELECT product_id, MIN(day) AS first_day, MAX(day) + 1 AS back_on, MIN(stock) AS lowest FROM runs GROUP BY product_id, run)
SELECT product_id, first_day, CASE WHEN back_on <= (SELECT MAX(day) FROM m) THEN back_on END AS back_on, CAST(lowest AS BIGINT) AS lowest_stock
FROM spells
"""

# the latest version of every sale, chosen anew for every month's close
REVENUE_RESTATEMENT_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', sale_date) AS DATE) AS month FROM sales_records WHERE sale_date IS NOT NULL),
cuts AS (SELECT month, CAST(month + INTERVAL 1 MONTH AS TIMESTAMPTZ) AS closed FROM months),
whole AS (SELECT * FROM sales_records WHERE sales_id IS NOT NULL),
firsts AS (SELECT sales_id, MIN(landed_at) AS first_landed FROM whole GROUP BY sales_id),
at_close AS (SELECT month, w.* FROM whole w JOIN cuts ON landed_at <= closed
             QUALIFY ROW_NUMBER() OVER (PARTITION BY month, sales_id ORDER BY {_LATEST_SALE}) = 1),
today AS (SELECT * FROM whole QUALIFY ROW_NUMBER() OVER (PARTITION BY sales_id ORDER BY {_LATEST_SALE}) = 1),
r AS (SELECT month, SUM(quantity_sold * sale_price_per_unit) AS v FROM at_close
      WHERE CAST(date_trunc('month', sale_date) AS DATE) = month AND product_id IS NOT NULL
        AND quantity_sold IS NOT NULL AND sale_price_per_unit IS NOT NULL GROUP BY month),
c AS (SELECT month, SUM(quantity_sold * sale_price_per_unit) AS v,
             SUM(quantity_sold * sale_price_per_unit) FILTER (WHERE first_landed > closed) AS late
      FROM today JOIN firsts USING (sales_id) JOIN cuts ON CAST(date_trunc('month', sale_date) AS DATE) = month
      WHERE product_id IS NOT NULL AND quantity_sold IS NOT NULL AND sale_price_per_unit IS NOT NULL GROUP BY month)
SELECT month, ROUND(COALESCE(r.v, 0), 2), ROUND(COALESCE(late, 0), 2),
       ROUND(COALESCE(c.v, 0) - COALESCE(r.v, 0) - COALESCE(late, 0), 2), ROUND(COALESCE(c.v, 0), 2)
FROM r FULL JOIN c USING (month)
"""

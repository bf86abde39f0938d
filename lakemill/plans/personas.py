"""Shopper personas: favourite manufacturer and category of every shopper, and
how the members of a persona differ from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from lakemill.plans.customer_features import FEATURES, qualifying_sales, spend_features
from lakemill.plans.retail import current_products
from lakemill.session import workspace
from lakemill.sources.tables import read_table

ATTRIBUTES = ["city", "favourite_manufacturer", "favourite_category"]


def spends_more_now() -> Column:
    """Shoppers who spent more in the last 30 days than in the 30 days before."""
    return F.round(FEATURES[0], 2) > F.round(FEATURES[2], 2)


def favourites(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer the manufacturer and the category with the most spent on them; ties go to the smallest text."""
    # one row per customer and product before the join, however often a product sells
    spent = sales.groupBy("customer_id", "product_id").agg(F.sum("amount").alias("amount")).join(products, "product_id")
    kinds = {"favourite_manufacturer": F.col("manufacturer"), "favourite_category": F.lower(F.trim("category"))}
    choices = F.array(*[F.struct(F.lit(name).alias("kind"), value.alias("value")) for name, value in kinds.items()])
    totals = spent.select("customer_id", "amount", F.explode(choices).alias("choice")).select("customer_id", "choice.*", "amount").filter(
        "value is not null").groupBy("customer_id", "kind", "value").agg(F.round(F.sum("amount"), 2).alias("amount"))
    best = F.struct((-F.col("amount")).alias("less"), "value")
    return totals.groupBy("customer_id").agg(*[F.min(F.when(F.col("kind") == name, best))["value"].alias(name) for name in kinds])


def compare_persona(shoppers: DataFrame, member: Column, attributes: list[str] = ATTRIBUTES) -> DataFrame:
    """Per value of each attribute: how many members and others have it, and their shares of either group."""
    sides = shoppers.withColumn("member", F.coalesce(member, F.lit(False)))
    counts = sides.unpivot(["member"], attributes, "attribute", "value").groupBy("attribute", "value").agg(
        F.count_if("member").alias("persona_customers"), F.count_if(~F.col("member")).alias("other_customers"))
    sizes = counts.groupBy("attribute").agg(F.sum("persona_customers").alias("members"), F.sum("other_customers").alias("others"))
    return counts.join(sizes, "attribute").select(
        "attribute", "value", "persona_customers", "other_customers",
        (F.col("persona_customers") / F.nullif("members", F.lit(0))).alias("persona_share"),
        (F.col("other_customers") / F.nullif("others", F.lit(0))).alias("other_share"))


def customer_persona_insights(spark: SparkSession, folder: str, member: Column | None = None) -> DataFrame:
    """Write every shopper's attributes, export the persona's customer ids and compare its members with all others.

    ``member`` is a condition on the attribute table; by default shoppers who spend more now.
    """
    ws = workspace(spark, "customer_persona_insights", folder)
    member = spends_more_now() if member is None else member
    # favourites and spend both read the sales; kept on disk, the latest row of every sale is sorted out once
    sales = qualifying_sales(spark, folder, "product_id").persist(StorageLevel.DISK_ONLY)
    try:
        attributes = read_table(spark, folder, "shoppers").select("customer_id", "city").join(
            favourites(sales, current_products(spark, folder)), "customer_id", "left").join(spend_features(sales), "customer_id", "left")
        attributes.write.mode("overwrite").parquet(f"{ws}/attributes")
    finally:
        sales.unpersist()
    stored = spark.read.parquet(f"{ws}/attributes")
    stored.filter(member).select("customer_id").write.mode("overwrite").parquet(f"{ws}/persona")
    return compare_persona(stored, member)


PERSONA_SQL = """
WITH q AS (
  SELECT upper(trim(customer_id)) AS customer_id, product_id, sale_date, quantity_sold * sale_price_per_unit AS amount FROM (
    SELECT * FROM sales_records WHERE sales_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY sales_id ORDER BY landed_at DESC, file_name DESC,
        product_id DESC NULLS LAST, sale_date DESC NULLS LAST, quantity_sold DESC NULLS LAST,
        sale_price_per_unit DESC NULLS LAST, customer_id DESC NULLS LAST,
        sales_region_id DESC NULLS LAST, salesperson_id DESC NULLS LAST) = 1)
  WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL
    AND quantity_sold IS NOT NULL AND sale_price_per_unit IS NOT NULL),
p AS (SELECT product_id, manufacturer, lower(trim(category)) AS category FROM product_catalog
      QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY landed_at DESC, file_name DESC, product_name DESC NULLS LAST,
        category DESC NULLS LAST, manufacturer DESC NULLS LAST, list_price DESC NULLS LAST) = 1),
m AS (SELECT customer_id, manufacturer AS v FROM q JOIN p USING (product_id) WHERE manufacturer IS NOT NULL GROUP BY customer_id, manufacturer
      QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY round(SUM(amount), 2) DESC, manufacturer) = 1),
c AS (SELECT customer_id, category AS v FROM q JOIN p USING (product_id) WHERE category IS NOT NULL GROUP BY customer_id, category
      QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY round(SUM(amount), 2) DESC, category) = 1),
f AS (SELECT customer_id,
        COALESCE(SUM(amount) FILTER (WHERE sale_date > TIMESTAMPTZ '2024-06-01 00:00:00+00'), 0) AS s30, SUM(amount) AS s60
      FROM q WHERE sale_date > TIMESTAMPTZ '2024-05-02 00:00:00+00' AND sale_date <= TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY customer_id),
s AS (SELECT city, m.v AS manufacturer, c.v AS category, COALESCE(round(s30, 2) > round(s60 - s30, 2), FALSE) AS member
      FROM shoppers LEFT JOIN m USING (customer_id) LEFT JOIN c USING (customer_id) LEFT JOIN f USING (customer_id)),
long AS (SELECT 'city' AS attribute, city AS value, member FROM s UNION ALL SELECT 'favourite_manufacturer', manufacturer, member FROM s
         UNION ALL SELECT 'favourite_category', category, member FROM s)
SELECT attribute, value, COUNT(*) FILTER (WHERE member), COUNT(*) FILTER (WHERE NOT member),
       COUNT(*) FILTER (WHERE member) / NULLIF((SELECT COUNT(*) FROM s WHERE member), 0),
       COUNT(*) FILTER (WHERE NOT member) / NULLIF((SELECT COUNT(*) FROM s WHERE NOT member), 0)
FROM long GROUP BY attribute, value
"""

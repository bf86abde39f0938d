"""Bronze, silver and gold tables for the sales, production and catalog feeds.

Bronze keeps every landed row with its source file and ingest time.  Silver
flags rows that lack a required key and splits them into valid and
quarantined tables.  Gold holds sales statistics per product over the valid
sales.  The change-data variant first keeps only the latest row per key.

Every stage is incremental: bronze and silver are stream queries with their
own checkpoints, so a rerun loads only files that arrived since the last run,
and gold is an overwrite computed from all valid rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemill.operators.quality import flag_quarantine
from lakemill.operators.relational import latest_per_key
from lakemill.session import workspace
from lakemill.sources import tables
from lakemill.streaming.ingest import read_landed, run_for_each_batch, run_to_table, with_lineage
from lakemill.streaming.state_table import VersionedTable


@dataclass(frozen=True)
class Feed:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    key: str


FEEDS = (
    Feed("sales_records", tables.SALES, ("sales_id", "product_id"), "sales_id"),
    Feed("production_records", tables.PRODUCTION, ("record_id", "product_id"), "record_id"),
    Feed("product_catalog", tables.CATALOG, ("product_id",), "product_id"),
)

LINEAGE = T.StructType(
    [T.StructField("input_file", T.StringType()), T.StructField("ingest_timestamp", T.TimestampType())]
)

GOLD_COLUMNS = [
    "product_id", "total_sales_amount", "average_sale_price", "total_quantity_sold",
    "max_sale_price", "min_sale_price", "number_of_sales",
]


def sales_statistics(sales: DataFrame) -> DataFrame:
    """Per product: amount, unweighted mean price, quantity, price range, sale count.

    A single hash aggregate on ``product_id``; every function is algebraic, so
    Spark combines rows on the map side and a product holding a large share
    of the sales costs one partial row per task, not a hot shuffle partition.
    """
    return sales.groupBy("product_id").agg(
        F.sum(F.col("quantity_sold") * F.col("sale_price_per_unit")).alias("total_sales_amount"),
        F.avg("sale_price_per_unit").alias("average_sale_price"),
        F.sum("quantity_sold").cast("bigint").alias("total_quantity_sold"),
        F.max("sale_price_per_unit").alias("max_sale_price"),
        F.min("sale_price_per_unit").alias("min_sale_price"),
        F.count("sales_id").alias("number_of_sales"),
    )


def _bronze_schema(feed: Feed) -> T.StructType:
    return T.StructType(feed.schema.fields + LINEAGE.fields)


CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "recursiveFileLookup": "true",
    "multiLine": "true",
}


def load_bronze(
    spark: SparkSession, source: str, glob: str | None, feed: Feed, ws: str,
    fmt: str = "parquet", options: dict[str, str] | None = None,
) -> str:
    """Append newly landed files of one feed to its bronze table."""
    path = f"{ws}/bronze/{feed.name}"
    stream = read_landed(spark, source, feed.schema, fmt=fmt, glob=glob, options=options)
    run_to_table(with_lineage(stream), path, f"{ws}/_checkpoints/bronze_{feed.name}")
    return path


def load_silver(spark: SparkSession, bronze: str, feed: Feed, ws: str) -> tuple[str, str]:
    """Stream new bronze rows into the valid and quarantined silver tables.

    The two sinks are separate queries with separate checkpoints, so either
    can be restarted on its own; every bronze row lands in exactly one.
    """
    flagged = flag_quarantine(
        spark.readStream.schema(_bronze_schema(feed)).parquet(bronze), feed.required
    )
    valid = f"{ws}/silver/{feed.name}_valid"
    invalid = f"{ws}/silver/{feed.name}_quarantined"
    run_to_table(flagged.filter(~F.col("is_quarantined")), valid,
                 f"{ws}/_checkpoints/silver_valid_{feed.name}")
    run_to_table(flagged.filter(F.col("is_quarantined")), invalid,
                 f"{ws}/_checkpoints/silver_quarantined_{feed.name}")
    return valid, invalid


def load_silver_latest(spark: SparkSession, bronze: str, feed: Feed, ws: str) -> tuple[str, str]:
    """Keep the latest row per key of the feed, then split it by quarantine.

    New bronze rows are folded into a keyed replica batch by batch; an older
    change never replaces a newer one, whatever order files arrive in, and a
    replayed batch recomputes the same replica version.
    """
    feed_columns = [f.name for f in feed.schema.fields]

    def merge(old: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch if old is None else old.unionByName(batch)
        return latest_per_key(rows, [feed.key], row_columns=feed_columns)

    replica = VersionedTable(spark, f"{ws}/silver/{feed.name}_latest", merge, [feed.key])
    stream = spark.readStream.schema(_bronze_schema(feed)).parquet(bronze)
    run_for_each_batch(stream, replica, f"{ws}/_checkpoints/silver_latest_{feed.name}")
    latest = replica.read()
    if latest is None:
        latest = spark.createDataFrame([], _bronze_schema(feed))
    flagged = flag_quarantine(latest, feed.required)
    valid = f"{ws}/silver/{feed.name}_valid"
    invalid = f"{ws}/silver/{feed.name}_quarantined"
    flagged.filter(~F.col("is_quarantined")).write.mode("overwrite").parquet(valid)
    flagged.filter(F.col("is_quarantined")).write.mode("overwrite").parquet(invalid)
    return valid, invalid


def publish_gold(spark: SparkSession, valid_sales: str, ws: str) -> DataFrame:
    gold = f"{ws}/gold/sales_statistics"
    sales_statistics(spark.read.parquet(valid_sales)).write.mode("overwrite").parquet(gold)
    return spark.read.parquet(gold).select(*GOLD_COLUMNS)


def _run(spark: SparkSession, folder: str, latest: bool, job: str, landed_csv: bool = False) -> DataFrame:
    ws = workspace(spark, job, folder)

    def one_feed(feed: Feed) -> str:
        if landed_csv:
            bronze = load_bronze(spark, f"{folder}/{feed.name}", "*.csv", feed, ws, "csv", CSV_OPTIONS)
        else:
            source, names = tables.stream_source(spark, folder, feed.name)
            bronze = load_bronze(spark, source, names, feed, ws)
        silver = load_silver_latest if latest else load_silver
        valid, _ = silver(spark, bronze, feed, ws)
        return valid

    # the feeds are independent; their stream queries share the cluster
    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        valid = dict(zip([f.name for f in FEEDS], pool.map(one_feed, FEEDS)))
    return publish_gold(spark, valid["sales_records"], ws)


def sales_medallion(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds to bronze, quarantine to silver, and per-product sales statistics as gold."""
    return _run(spark, folder, latest=False, job="sales_medallion")


def medallion_from_landing(spark: SparkSession, landing: str, latest: bool = False) -> DataFrame:
    """The medallion pipeline over CSV feeds landed as ``landing/<feed>/*.csv``.

    Each feed's files carry a header and the feed's columns in declared order;
    rerunning picks up only files that arrived since the last run.
    """
    return _run(spark, landing, latest=latest, job="medallion_landing_latest" if latest else "medallion_landing", landed_csv=True)


def sales_medallion_cdc(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`sales_medallion`, keeping only the latest row per key before quarantine."""
    return _run(spark, folder, latest=True, job="sales_medallion_cdc")


SALES_STATISTICS_SQL = """
SELECT product_id,
       CAST(SUM(quantity_sold * sale_price_per_unit) AS DOUBLE) AS total_sales_amount,
       AVG(sale_price_per_unit) AS average_sale_price,
       CAST(SUM(quantity_sold) AS BIGINT) AS total_quantity_sold,
       MAX(sale_price_per_unit) AS max_sale_price,
       MIN(sale_price_per_unit) AS min_sale_price,
       COUNT(sales_id) AS number_of_sales
FROM sales_records
WHERE sales_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_id
"""

LATEST_SALES_STATISTICS_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY sales_id
      ORDER BY landed_at DESC, file_name DESC, product_id DESC NULLS LAST,
               sale_date DESC NULLS LAST, quantity_sold DESC NULLS LAST,
               sale_price_per_unit DESC NULLS LAST, customer_id DESC NULLS LAST,
               sales_region_id DESC NULLS LAST, salesperson_id DESC NULLS LAST) AS rn
  FROM sales_records
  WHERE sales_id IS NOT NULL
)
SELECT product_id,
       CAST(SUM(quantity_sold * sale_price_per_unit) AS DOUBLE) AS total_sales_amount,
       AVG(sale_price_per_unit) AS average_sale_price,
       CAST(SUM(quantity_sold) AS BIGINT) AS total_quantity_sold,
       MAX(sale_price_per_unit) AS max_sale_price,
       MIN(sale_price_per_unit) AS min_sale_price,
       COUNT(sales_id) AS number_of_sales
FROM ranked
WHERE rn = 1 AND product_id IS NOT NULL
GROUP BY product_id
"""

"""Sales statistics from CSV feeds whose columns move and grow from file to file.

Spark's CSV reader gives one set of columns to all files it reads.  Here every
file is read as plain cells, and its own header, which is one of its rows, says
which cell belongs to which column.  Each micro-batch writes its own part of
every table, so a batch that is repeated after a failure replaces its part.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from lakemill.operators.quality import flag_quarantine
from lakemill.plans.medallion import FEEDS, GOLD_COLUMNS, Feed, sales_statistics
from lakemill.session import workspace
from lakemill.streaming.ingest import read_landed, run_for_each_batch, with_lineage

# columns that a file can have at most
WIDEST = 100
CELLS = T.StructType([T.StructField(f"cell_{i}", T.StringType()) for i in range(WIDEST)])
# One column more than is read: for columns picked from a schema Spark fills up shorter rows,
# while a row shorter than a schema read whole costs it an error message each.
READ = T.StructType([*CELLS, T.StructField("beyond", T.StringType())])
CSV_OPTIONS = {"header": "false", "multiLine": "true", "columnPruning": "true", "escape": '"', "recursiveFileLookup": "true"}
# columns of the feeds that describe a file; the files themselves lack them
OF_FILE = ("file_name", "landed_at")
TABLES = ("bronze", "valid", "quarantined")


def with_cells(rows: DataFrame, feed: Feed) -> DataFrame:
    """Every row as one array of its cells up to the last filled one, and whether the row is a header.

    A header is the row that names all required columns.
    """
    names = CELLS.fieldNames()
    cells = F.array(*names)
    filled = F.greatest(*[F.when(F.col(name).isNotNull(), place) for place, name in enumerate(names, 1)])
    named = F.lit(True)
    for column in feed.required:
        named = named & F.array_contains(cells, column)
    return rows.select(
        F.slice(cells, F.lit(1), F.coalesce(filled, F.lit(0))).alias("_cells"), F.coalesce(named, F.lit(False)).alias("_header"),
        "input_file", "ingest_timestamp")


def by_header(rows: DataFrame, feed: Feed) -> DataFrame:
    """Rows of :func:`with_cells` as columns, matched by the header of each row's file.

    Columns of the feed get their types and are null for files without them;
    other columns that headers name are added as text.
    """
    headers = rows.filter("_header").select("input_file", F.filter("_cells", lambda c: c.isNotNull()).alias("_names")).cache()
    known = {f.name: f.dataType for f in feed.schema.fields if f.name not in OF_FILE}
    added = [r[0] for r in headers.select(F.explode("_names").alias("name")).distinct().orderBy("name").collect() if r[0] not in known]
    width = F.size("_names")
    padded = F.concat("_cells", F.array_repeat(F.lit(None).cast("string"), width))
    value = F.map_from_arrays("_names", F.slice(padded, F.lit(1), width))
    matched = rows.filter("not _header").join(headers, "input_file").withColumn("_row", value)
    return matched.select(
        *[F.col("_row")[c].cast(t).alias(c) for c, t in known.items()], *[F.col("_row")[c].alias(c) for c in added],
        "input_file", "ingest_timestamp")


def load_feed(spark: SparkSession, landing: str, feed: Feed, folder: str) -> dict[str, str]:
    """Load newly landed files of a feed into its bronze table, and split their rows by quarantine; the tables' paths."""
    paths = {name: f"{folder}/{name}/{feed.name}" for name in TABLES}

    def load(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        # matching reads the rows twice, first for their headers; kept on disk, they are parsed once
        batch = batch.persist(StorageLevel.DISK_ONLY)
        try:
            by_header(batch, feed).write.mode("overwrite").parquet(f"{paths['bronze']}/{part}")
        finally:
            batch.unpersist()
        flagged = flag_quarantine(batch.sparkSession.read.parquet(f"{paths['bronze']}/{part}"), feed.required)
        flagged.filter("not is_quarantined").write.mode("overwrite").parquet(f"{paths['valid']}/{part}")
        flagged.filter("is_quarantined").write.mode("overwrite").parquet(f"{paths['quarantined']}/{part}")

    stream = with_lineage(read_landed(spark, f"{landing}/{feed.name}", READ, fmt="csv", glob="*.csv", options=CSV_OPTIONS)).drop("beyond")
    run_for_each_batch(with_cells(stream, feed), load, f"{folder}/_checkpoints/{feed.name}")
    return paths


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """A table of :func:`load_feed`, with the columns of all its files."""
    return spark.read.option("mergeSchema", "true").parquet(path).drop("batch")


def gold_from_landed_csv(spark: SparkSession, landing: str) -> DataFrame:
    """Load ``landing/<feed>/**.csv`` and publish sales statistics per product.

    ``sales_regions`` counts the different regions of a product's valid sales.
    """
    folder = workspace(spark, "landed_csv", landing)
    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        tables = dict(zip([f.name for f in FEEDS], pool.map(lambda feed: load_feed(spark, landing, feed, folder), FEEDS)))
    sales = read_parts(spark, tables["sales_records"]["valid"])
    regions = sales.select("product_id", "sales_region_id").distinct().groupBy("product_id").agg(
        F.count("sales_region_id").alias("sales_regions"))
    sales_statistics(sales).join(regions, "product_id").write.mode("overwrite").parquet(f"{folder}/gold")
    return spark.read.parquet(f"{folder}/gold").select(*GOLD_COLUMNS, "sales_regions")

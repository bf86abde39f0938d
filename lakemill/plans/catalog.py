"""The product catalog's change history: time travel, history, change feeds,
restores, deletes, merges, a streamed replica and point-in-time prices.

The catalog feed is a history: every landing adds product versions.  Version
``k`` is the k-th distinct ``landed_at``; the state at a version keeps the
latest row per product up to it.  Operations that change the catalog
(restore, delete, merge) append their change rows to the job's history as a
new version, from which their results are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators import changes
from lakemill.operators.relational import latest_per_key
from lakemill.operators.temporal import as_of_join
from lakemill.session import workspace
from lakemill.sources.tables import read_table, read_stream
from lakemill.streaming.ingest import run_for_each_batch
from lakemill.streaming.state_table import VersionedTable

KEYS = ["product_id"]
VALUES = ["product_name", "category", "manufacturer", "list_price"]


def versioned_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return changes.with_versions(read_table(spark, folder, "product_catalog"))


def latest_version(versioned: DataFrame) -> int:
    return versioned.agg(F.max("version")).first()[0] or 0


def _state(versioned: DataFrame, v: int) -> DataFrame:
    return changes.state_at(versioned, KEYS, v)


def catalog_history(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The catalog feed and all versions that ``job`` appended; ``change_type`` tells deletes."""
    landed = versioned_catalog(spark, folder).select(*KEYS, *VALUES, "landed_at", "file_name", "version", F.lit("update").alias("change_type"))
    changed = spark.read.schema(landed.schema).parquet(f"{workspace(spark, job, folder)}/catalog_changes")
    return landed.unionByName(changed)


def catalog_at(history: DataFrame, version: int) -> DataFrame:
    """The catalog as :func:`catalog_history` has it at ``version``."""
    return _state(history, version).filter("change_type <> 'delete'").select(*KEYS, *VALUES)


def _append_changes(spark: SparkSession, folder: str, job: str, rows: DataFrame, versioned: DataFrame, version: int) -> DataFrame:
    """Append change rows as ``version``, one landing after the last; a repeated run writes the same version again."""
    last = versioned.agg(F.max("landed_at")).first()[0]
    rows.select(
        *KEYS, *VALUES, (F.lit(last) + F.expr("interval 1 microsecond")).cast("timestamp").alias("landed_at"), F.lit(job).alias("file_name"),
        F.lit(version).cast("bigint").alias("version"), "change_type",
    ).write.mode("overwrite").parquet(f"{workspace(spark, job, folder)}/catalog_changes")
    return catalog_history(spark, folder, job)


def catalog_as_of_version(spark: SparkSession, folder: str, v: int | None = None) -> DataFrame:
    """The catalog as it stood at version ``v`` (default: half the latest)."""
    versioned = versioned_catalog(spark, folder).cache()
    if v is None:
        v = latest_version(versioned) // 2
    return _state(versioned, v).select(*KEYS, *VALUES, "version")


def catalog_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per version: landing time, rows, products added and products changed."""
    versioned = versioned_catalog(spark, folder)
    per_version = versioned.groupBy("version", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
    pairs = versioned.select("product_id", "version").distinct()
    first = pairs.groupBy("product_id").agg(F.min("version").alias("_first"))
    kinds = pairs.join(first, "product_id").groupBy("version").agg(
        F.count_if(F.col("version") == F.col("_first")).alias("new_products"),
        F.count_if(F.col("version") > F.col("_first")).alias("changed_products"),
    )
    return per_version.join(kinds, "version", "left").select(
        "version", "landed_at", "rows",
        F.coalesce("new_products", F.lit(0)).alias("new_products"),
        F.coalesce("changed_products", F.lit(0)).alias("changed_products"),
    )


def catalog_restore_version(spark: SparkSession, folder: str, v: int | None = None) -> DataFrame:
    """Change rows of a new version that bring the latest state back to ``v``."""
    versioned = versioned_catalog(spark, folder).cache()
    last = latest_version(versioned)
    if v is None:
        v = last // 2
    rows = changes.restore_changes(_state(versioned, last), _state(versioned, v), KEYS, VALUES)
    history = _append_changes(spark, folder, "catalog_restore", rows, versioned, last + 1)
    return history.filter(F.col("version") == last + 1).select(*KEYS, "change_type", *VALUES, "version")


def catalog_change_feed(
    spark: SparkSession, folder: str, a: int | None = None, b: int | None = None
) -> DataFrame:
    """Inserted, updated and deleted products between versions ``a`` and ``b``."""
    versioned = versioned_catalog(spark, folder).cache()
    last = latest_version(versioned)
    a = last // 2 if a is None else a
    b = last if b is None else b
    return changes.change_feed(_state(versioned, a), _state(versioned, b), KEYS, VALUES).select(
        *KEYS, "change_type", *VALUES)


def catalog_delete_where(spark: SparkSession, folder: str, threshold: float = 200.0) -> DataFrame:
    """The current catalog without products priced above ``threshold``."""
    versioned = versioned_catalog(spark, folder).cache()
    last = latest_version(versioned)
    current = _state(versioned, last).select(*KEYS, *VALUES)
    doomed = F.col("list_price") > F.lit(threshold)
    deletes = current.filter(F.coalesce(doomed, F.lit(False))).select(
        *KEYS, F.lit("delete").alias("change_type"), *[F.lit(None).cast(t).alias(c) for c, t in
                                                     [("product_name", "string"), ("category", "string"),
                                                      ("manufacturer", "string"), ("list_price", "double")]])
    return catalog_at(_append_changes(spark, folder, "catalog_delete", deletes, versioned, last + 1), last + 1)


def catalog_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the changes after version floor(V/2) into the state at that version."""
    versioned = versioned_catalog(spark, folder).cache()
    last = latest_version(versioned)
    m = last // 2
    target = _state(versioned, m).select(*KEYS, *VALUES)
    source = latest_per_key(versioned.filter(F.col("version") > m), KEYS).select(*KEYS, *VALUES)
    merged = changes.merge_rows(target, source, KEYS, VALUES, F.col("list_price").isNull())
    feed = changes.change_feed(_state(versioned, last), merged, KEYS, VALUES)
    return catalog_at(_append_changes(spark, folder, "catalog_merge", feed, versioned, last + 1), last + 1)


REPLICA_COLUMNS = [*KEYS, *VALUES, "landed_at"]


def catalog_replica_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a keyed replica current from the catalog's change stream.

    Each micro-batch is folded into the replica by keeping the latest row per
    product, so an older change never overwrites a newer one; a replayed
    batch recomputes the same replica version.
    """
    ws = workspace(spark, "catalog_replica", folder)

    def merge(old: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch if old is None else old.unionByName(batch)
        return latest_per_key(rows, KEYS)

    replica = VersionedTable(spark, f"{ws}/replica", merge, KEYS)
    run_for_each_batch(read_stream(spark, folder, "product_catalog"), replica, f"{ws}/_checkpoint")
    return replica.read().select(*REPLICA_COLUMNS)


def sale_list_price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sale with its product's list price as known at sale time."""
    sales = read_table(spark, folder, "sales_records")
    spine = sales.select("sales_id", "product_id", "sale_date").filter(
        F.col("sales_id").isNotNull() & F.col("product_id").isNotNull() & F.col("sale_date").isNotNull()
    ).distinct()
    catalog = read_table(spark, folder, "product_catalog")
    # one row per product and landing time: the catalog row kept at that time
    versions = latest_per_key(catalog, ["product_id", "landed_at"], order_first=("file_name",))
    priced = as_of_join(spine, versions.select("product_id", "landed_at", "list_price"),
                        ["product_id"], "sale_date", "landed_at")
    return priced.select(
        "sales_id", "product_id", "sale_date",
        F.col("list_price").alias("list_price_at_sale"),
        F.col("landed_at").alias("catalog_landed_at"),
    )


_VERSIONED_SQL = """
versioned AS (
  SELECT c.*, v.version FROM product_catalog c JOIN (
    SELECT landed_at, ROW_NUMBER() OVER (ORDER BY landed_at) AS version
    FROM (SELECT DISTINCT landed_at FROM product_catalog)) v USING (landed_at))
"""


def _state_sql(name: str, version_expr: str) -> str:
    return f"""
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY landed_at DESC, file_name DESC,
        product_name DESC NULLS LAST, category DESC NULLS LAST, manufacturer DESC NULLS LAST,
        list_price DESC NULLS LAST) AS rn
    FROM versioned WHERE version <= {version_expr}) WHERE rn = 1)
"""


_HALF = "(SELECT MAX(version) // 2 FROM versioned)"
_LAST = "(SELECT MAX(version) FROM versioned)"

CATALOG_AS_OF_SQL = f"""
WITH {_VERSIONED_SQL}, {_state_sql('st', _HALF)}
SELECT product_id, product_name, category, manufacturer, list_price, CAST(version AS BIGINT) AS version FROM st
"""

CATALOG_HISTORY_SQL = f"""
WITH {_VERSIONED_SQL},
pairs AS (SELECT DISTINCT product_id, version FROM versioned),
firsts AS (SELECT product_id, MIN(version) AS f FROM pairs GROUP BY product_id)
SELECT CAST(v.version AS BIGINT) AS version, v.landed_at, v.rows,
       (SELECT COUNT(*) FROM pairs p JOIN firsts USING (product_id) WHERE p.version = v.version AND p.version = f) AS new_products,
       (SELECT COUNT(*) FROM pairs p JOIN firsts USING (product_id) WHERE p.version = v.version AND p.version > f) AS changed_products
FROM (SELECT version, landed_at, COUNT(*) AS rows FROM versioned GROUP BY version, landed_at) v
"""

_FEED_SQL = """
SELECT COALESCE(b.product_id, a.product_id) AS product_id,
  CASE WHEN a.product_id IS NULL THEN 'insert' WHEN b.product_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
  CASE WHEN b.product_id IS NULL THEN a.product_name ELSE b.product_name END AS product_name,
  CASE WHEN b.product_id IS NULL THEN a.category ELSE b.category END AS category,
  CASE WHEN b.product_id IS NULL THEN a.manufacturer ELSE b.manufacturer END AS manufacturer,
  CASE WHEN b.product_id IS NULL THEN a.list_price ELSE b.list_price END AS list_price
FROM sa a FULL OUTER JOIN sb b ON a.product_id = b.product_id
WHERE a.product_id IS NULL OR b.product_id IS NULL
   OR a.product_name IS DISTINCT FROM b.product_name OR a.category IS DISTINCT FROM b.category
   OR a.manufacturer IS DISTINCT FROM b.manufacturer OR a.list_price IS DISTINCT FROM b.list_price
"""

CATALOG_CHANGE_FEED_SQL = f"""
WITH {_VERSIONED_SQL}, {_state_sql('sa', _HALF)}, {_state_sql('sb', _LAST)}
{_FEED_SQL}
"""

CATALOG_RESTORE_SQL = f"""
WITH {_VERSIONED_SQL}, {_state_sql('sa', _LAST)}, {_state_sql('sb', _HALF)},
feed AS ({_FEED_SQL})
SELECT product_id, change_type,
  CASE WHEN change_type = 'delete' THEN NULL ELSE product_name END AS product_name,
  CASE WHEN change_type = 'delete' THEN NULL ELSE category END AS category,
  CASE WHEN change_type = 'delete' THEN NULL ELSE manufacturer END AS manufacturer,
  CASE WHEN change_type = 'delete' THEN NULL ELSE list_price END AS list_price,
  CAST({_LAST} + 1 AS BIGINT) AS version
FROM feed
"""

CATALOG_DELETE_SQL = f"""
WITH {_VERSIONED_SQL}, {_state_sql('st', _LAST)}
SELECT product_id, product_name, category, manufacturer, list_price FROM st
WHERE NOT COALESCE(list_price > 200, FALSE)
"""

CATALOG_MERGE_SQL = f"""
WITH {_VERSIONED_SQL}, {_state_sql('tgt', _HALF)},
src AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY landed_at DESC, file_name DESC,
        product_name DESC NULLS LAST, category DESC NULLS LAST, manufacturer DESC NULLS LAST,
        list_price DESC NULLS LAST) AS rn
    FROM versioned WHERE version > {_HALF}) WHERE rn = 1)
SELECT COALESCE(s.product_id, t.product_id) AS product_id,
  CASE WHEN s.product_id IS NOT NULL THEN s.product_name ELSE t.product_name END AS product_name,
  CASE WHEN s.product_id IS NOT NULL THEN s.category ELSE t.category END AS category,
  CASE WHEN s.product_id IS NOT NULL THEN s.manufacturer ELSE t.manufacturer END AS manufacturer,
  CASE WHEN s.product_id IS NOT NULL THEN s.list_price ELSE t.list_price END AS list_price
FROM tgt t FULL OUTER JOIN src s ON t.product_id = s.product_id
WHERE NOT (t.product_id IS NOT NULL AND s.product_id IS NOT NULL AND s.list_price IS NULL)
"""

CATALOG_REPLICA_SQL = f"""
WITH {_VERSIONED_SQL}, {_state_sql('st', _LAST)}
SELECT product_id, product_name, category, manufacturer, list_price, landed_at FROM st
"""

SALE_PRICE_AS_OF_SQL = """
WITH spine AS (SELECT DISTINCT sales_id, product_id, sale_date FROM sales_records
               WHERE sales_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL),
cand AS (
  SELECT s.sales_id, s.product_id, s.sale_date, c.list_price, c.landed_at,
         ROW_NUMBER() OVER (PARTITION BY s.sales_id, s.product_id, s.sale_date
             ORDER BY c.landed_at DESC, c.file_name DESC, c.product_name DESC NULLS LAST,
                      c.category DESC NULLS LAST, c.manufacturer DESC NULLS LAST,
                      c.list_price DESC NULLS LAST) AS rn
  FROM spine s JOIN product_catalog c ON c.product_id = s.product_id AND c.landed_at <= s.sale_date)
SELECT s.sales_id, s.product_id, s.sale_date, c.list_price AS list_price_at_sale,
       c.landed_at AS catalog_landed_at
FROM spine s LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c
  ON s.sales_id = c.sales_id AND s.product_id = c.product_id AND s.sale_date = c.sale_date
"""

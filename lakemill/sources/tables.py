"""Declared schemas of the raw feeds and readers for stored tables.

Every feed is read with a declared schema: no inference pass over the data,
and a file that drifts from the schema yields NULLs rather than a silently
different table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakemill.session import table_path
from lakemill.streaming import files

_TS = T.TimestampType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES = _schema(
    ("sales_id", _L), ("product_id", _L), ("sale_date", _TS), ("quantity_sold", _L),
    ("sale_price_per_unit", _D), ("customer_id", _S), ("sales_region_id", _L),
    ("salesperson_id", _L), ("file_name", _S), ("landed_at", _TS),
)
PRODUCTION = _schema(
    ("record_id", _L), ("product_id", _L), ("production_date", _TS),
    ("quantity_produced", _L), ("plant", _S), ("file_name", _S), ("landed_at", _TS),
)
CATALOG = _schema(
    ("product_id", _L), ("product_name", _S), ("category", _S), ("manufacturer", _S),
    ("list_price", _D), ("file_name", _S), ("landed_at", _TS),
)
SHOPPERS = _schema(
    ("customer_id", _S), ("first_name", _S), ("last_name", _S), ("email", _S),
    ("city", _S), ("signup_ts", _TS),
)
RESTAURANTS = _schema(("id", _L), ("name", _S), ("cuisine", _S))
TIPS = _schema(
    ("tip_id", _L), ("ts", _TS), ("received_at", _TS), ("restaurant_id", _D),
    ("total_bill", _D), ("tip", _D), ("sex", _S), ("smoker", _S), ("day", _S),
    ("time", _S), ("size", _D),
)
PINGS = _schema(
    ("user_id", _S), ("ping", _I), ("time", _TS), ("device", _S), ("file_name", _S),
    ("landed_at", _TS),
)
REFERRALS = _schema(
    ("prev_title", _S), ("curr_title", _S), ("link_type", _S), ("n", _S), ("month", _S),
)
WINE_MEASUREMENTS = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]
WINE = _schema(
    ("wine_id", _L), ("sample_ts", _TS), *[(c, _D) for c in WINE_MEASUREMENTS],
    ("is_red", _D), ("quality", _I),
)
SCORING_LOG = _schema(
    ("request_id", _L), ("model_name", _S), ("model_version", _I), ("ts", _TS),
    ("wine_id", _L), ("score", _D), ("prediction", _D), ("label", _D),
)
PASSENGERS = _schema(
    ("passenger_id", _L), ("survived", _I), ("pclass", _S), ("name", _S), ("sex", _S),
    ("age", _D), ("sibsp", _I), ("parch", _I), ("ticket", _S), ("fare", _D),
    ("cabin", _S), ("embarked", _S),
)
PASSENGER_FINANCES = _schema(
    ("passenger_id", _L), ("monthly_income", _D), ("savings", _D),
)
DOCUMENTS = _schema(
    ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L),
)
BENCHMARK = _schema(("item_id", _L), ("text", _S))
EMBEDDINGS = _schema(
    ("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I),
)

SCHEMAS: dict[str, T.StructType] = {
    "sales_records": SALES,
    "production_records": PRODUCTION,
    "product_catalog": CATALOG,
    "shoppers": SHOPPERS,
    "restaurants": RESTAURANTS,
    "tip_events": TIPS,
    "user_pings": PINGS,
    "referrals": REFERRALS,
    "wine_samples": WINE,
    "scoring_log": SCORING_LOG,
    "passengers": PASSENGERS,
    "passenger_finances": PASSENGER_FINANCES,
    "documents": DOCUMENTS,
    "benchmark": BENCHMARK,
    "embeddings": EMBEDDINGS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the stored Parquet table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


# Files per micro-batch when a job does not say otherwise.  With no limit a
# backlog is one batch, so the watermark cannot pass rows of files yet unread.
MAX_FILES_PER_TRIGGER: int | None = None


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds the stored table ``name``, and which file names there belong to it.

    A table stored as a folder of parts is read as that folder.  Spark takes
    no single file as a stream, so for one the folder around it is watched.
    """
    path = table_path(folder, name)
    return (path, None) if files.is_folder(spark, path) else (folder, f"{name}.parquet")


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the stored table ``name`` from ``folder`` as a stream of new files.

    The stream source watches the folder and picks only the files of this
    table, so a table stored as one file or as a folder of parts both work.
    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    limit = max_files_per_trigger or MAX_FILES_PER_TRIGGER
    if limit:
        reader = reader.option("maxFilesPerTrigger", limit)
    source, names = stream_source(spark, folder, name)
    return (reader.option("pathGlobFilter", names) if names else reader).parquet(source)

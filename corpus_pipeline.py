"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last returns the packed pieces.  ``run``
writes every stage's result as a Parquet table and reads it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm import decontamination, near_duplicates, packing, sanitization, toxicity
from lakemill.llm import words as W
from lakemill.session import checkpoint_root, table_path

MOST_TOXIC = 0.7


def _named_by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of id and text as ``doc_id``, which tells rows without an id or with the same one apart."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``rejected`` names as :func:`_named_by_row` does."""
    names = W.stored(rejected.select(F.col("doc_id").alias("rejected_row")).distinct())
    return docs.join(names, F.xxhash64(docs["doc_id"], docs["text"]) == names["rejected_row"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic stays below ``MOST_TOXIC``.

    Each row is judged by its own text, also where ids are missing or repeated.
    """
    model = toxicity.fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return _without(docs, toxicity.score(_named_by_row(docs), model).where(F.col("score") >= MOST_TOXIC))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal or nearly equal texts."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold passages of benchmark items to a notable part; each row is judged by its own text."""
    found = decontamination.find_benchmark_words(_named_by_row(docs), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _without(docs, found.where(decontamination.is_contaminated()))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it replaced in their texts."""
    clean = sanitization.sanitize(docs).withColumn("text", F.col("clean_text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    folder = f"{checkpoint_root(spark)}/lakemill/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

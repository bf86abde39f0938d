"""Document chunks, chunk vectors, nearest embeddings and retrieval of
passages for benchmark questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators import retrieval
from lakemill.sources.tables import read_table


def _spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the files give fewer splits than cores:
    regular-expression work on long texts is CPU-bound per row."""
    target = spark.sparkContext.defaultParallelism * 2
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def document_chunks(spark: SparkSession, folder: str, size: int = 500) -> DataFrame:
    """Pieces of at most ``size`` characters cut at white space."""
    docs = _spread(spark, read_table(spark, folder, "documents").select("doc_id", "text"))
    return retrieval.chunk_documents(docs, size)


def chunk_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A TF-IDF vector (hashed terms) per chunk; no pretrained encoder is used."""
    vectors, _ = retrieval.lexical_vectors(document_chunks(spark, folder))
    return vectors.select("doc_id", "chunk_no", "embedding")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors by cosine similarity for every embedding."""
    return retrieval.nearest_neighbors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", k)


def retrieval_context(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each benchmark question, its ``k`` most similar chunks' passages in rank order."""
    chunks = document_chunks(spark, folder).cache()
    questions = read_table(spark, folder, "benchmark")
    hits = retrieval.lexical_search(chunks, ["doc_id", "chunk_no"], questions, "item_id", k)
    hits = hits.join(chunks, ["doc_id", "chunk_no"])
    ordered = hits.groupBy("item_id").agg(F.array_sort(F.collect_list(
        F.struct("rank", "doc_id", "text"))).alias("h"))
    found = ordered.select("item_id", F.col("h.doc_id").alias("doc_ids"), F.col("h.text").alias("passages"))
    empty = questions.select("item_id").join(found.select("item_id"), "item_id", "left_anti").select(
        "item_id", F.array().cast("array<bigint>").alias("doc_ids"), F.array().cast("array<string>").alias("passages"))
    return found.unionByName(empty)


NEAREST_EMBEDDINGS_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e,
                  sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS n
           FROM embeddings),
nz AS (SELECT * FROM v WHERE n > 0),
pairs AS (SELECT a.vec_id, b.vec_id AS neighbor_id, list_dot_product(a.e, b.e) / (a.n * b.n) AS similarity
          FROM nz a JOIN nz b ON a.vec_id <> b.vec_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY vec_id ORDER BY similarity DESC, neighbor_id) AS rank FROM pairs)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbor_id, similarity FROM r WHERE rank <= 5
"""

"""Text retrieval: chunking, lexical vectors, exact nearest neighbours.

Nearest neighbours are exact.  Vectors are cut into blocks; every pair of
blocks meets in one task, where a matrix product gives the similarities and
only each row's best ``k`` leave the task.  The final top ``k`` per row is
chosen among those few candidates, so no row is ever emitted per pair and
every task holds at most two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# A piece starts at a non-space character and is the longest run of at most
# `size` characters followed by white space or the end; a word longer than
# `size` is cut at exactly `size` characters.
CHUNK_PATTERN = r"(?sU)\S.{{0,{rest}}}(?=\s|$)|\S{{{size}}}"


def chunk_documents(docs: DataFrame, size: int = 500, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of at most ``size`` characters, cut at white space."""
    pattern = CHUNK_PATTERN.format(rest=size - 1, size=size)
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(pattern), 0)
    return docs.select(id_col, F.posexplode(pieces).alias("chunk_no", "text")).select(
        id_col, F.col("chunk_no").cast("int"), F.regexp_replace("text", r"(?U)\s+$", "").alias("text"))


def tokens(text: F.Column) -> F.Column:
    """Lower-cased word tokens (letters and digits, any script)."""
    return F.filter(F.split(F.lower(text), r"(?U)[^\w]+"), lambda t: F.length(t) > 0)


def lexical_vectors(chunks: DataFrame, features: int = 1 << 18) -> tuple[DataFrame, object]:
    """TF-IDF vectors of the chunks (hashed terms); returns the rows and the IDF model."""
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features)
    with_tf = tf.transform(chunks.withColumn("_tokens", tokens(F.col("text"))))
    idf = IDF(inputCol="_tf", outputCol="embedding").fit(with_tf)
    return idf.transform(with_tf).drop("_tokens", "_tf"), idf


# similarities that a task holds at once
PAIRS_AT_ONCE = 4_000_000
# blocks of vectors, while none has more than this many bytes
BLOCKS, BLOCK_BYTES = 16, 1 << 28


def _best_of(q: pd.DataFrame, d: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` rows of ``d`` most similar to each row of ``q``, without those of its own id."""
    qv, dv = (np.vstack(x["vec"].to_numpy()).astype(np.float64) for x in (q, d))
    qid, did, qn, dn = q["id"].to_numpy(), d["id"].to_numpy(), q["norm"].to_numpy(), d["norm"].to_numpy()
    width = max(1, len(did) // 256)
    groups = len(did) // width
    step = max(1, PAIRS_AT_ONCE // len(did))
    for start in range(0, len(qid), step):
        here = slice(start, start + step)
        sims = (qv[here] / qn[here, None]) @ (dv / dn[:, None]).T
        sims[(qid[here, None] == did[None, :]) | ~np.isfinite(sims)] = -np.inf
        # k groups of rows have a maximum of at least `least`, and so have k rows
        least = np.full(len(sims), -2.0)
        if groups >= k:
            tops = sims[:, :groups * width].reshape(len(sims), groups, width).max(axis=2)
            least = np.maximum(least, np.partition(tops, groups - k, axis=1)[:, groups - k] - 1e-12)
        row, col = np.nonzero(sims >= least[:, None])
        # a matrix product rounds by position; computed pair by pair, equal vectors are equally similar
        exact = np.empty(len(row))
        for at in range(0, len(row), 100_000):
            r, c = row[at:at + 100_000] + start, col[at:at + 100_000]
            exact[at:at + 100_000] = (qv[r] * dv[c]).sum(axis=1) / (qn[r] * dn[c])
        order = np.lexsort((did[col], -exact, row))
        row, col, exact = row[order], col[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield pd.DataFrame({"id": qid[row[best] + start], "neighbor_id": did[col[best]], "similarity": exact[best]})


def nearest_neighbors(vectors: DataFrame, id_col: str, vec_col: str, k: int = 5,
                      block_rows: int = 1024) -> DataFrame:
    """The ``k`` most cosine-similar other rows of every row; ties to the smaller id.

    Rows of norm 0 have no neighbours and are nobody's neighbour.  Small
    tables have blocks of ``block_rows``; larger ones have larger blocks, not
    more of them, so what is shuffled grows with the table and not with its square.
    """
    v = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec"))
    v = v.withColumn("norm", F.sqrt(F.aggregate(F.col("vec").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x)))
    v = v.filter(F.col("norm") > 0)
    size = v.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("vec") * 8).alias("bytes")).first()
    blocks = max(1, min(BLOCKS, math.ceil(size["rows"] / block_rows)), math.ceil((size["bytes"] or 0) / BLOCK_BYTES))
    v = v.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    # each two blocks meet once, and each block meets itself
    met = v.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.select("id", "vec", "norm", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("neighbor_id", T.LongType()),
                           T.StructField("similarity", T.DoubleType())])

    def best(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        a, b = (rows[rows["block"] == x] for x in key)
        if a.empty or b.empty:
            return pd.DataFrame({"id": [], "neighbor_id": [], "similarity": []})
        both = [(a, b)] if key[0] == key[1] else [(a, b), (b, a)]
        return pd.concat([found for q, d in both for found in _best_of(q, d, k)])

    cand = met.groupBy("a", "b").applyInPandas(best, schema)
    w = Window.partitionBy("id").orderBy(F.col("similarity").desc(), F.col("neighbor_id"))
    ranked = cand.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(F.col("id").alias(id_col), "rank", "neighbor_id", "similarity")


# queries whose weights reach the workers at once, and corpus rows scored at once
QUERIES_AT_ONCE = 500
ROWS_AT_ONCE = 1000


def lexical_search(
    corpus: DataFrame, corpus_ids: Sequence[str], queries: DataFrame, query_id: str,
    k: int = 5, k1: float = 1.2, b: float = 0.75, text_col: str = "text",
) -> DataFrame:
    """The exact top ``k`` corpus rows per query by BM25 score over all its terms.

    The queries' term weights go to every worker, a block of queries at a
    time, and each task scores its corpus rows against them and keeps the
    best ``k`` for each query.  So no term is too common to count, nothing
    is shuffled but the terms' frequencies and the tasks' best rows, and every query gets ``k``
    rows if there are as many.  Ties go to the smaller corpus ids.
    """
    ids = list(corpus_ids)
    spark = corpus.sparkSession
    docs = corpus.select(*ids, tokens(F.coalesce(F.col(text_col), F.lit(""))).alias("_tok")).cache()
    sizes = docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("_tok")).alias("avgdl")).first()
    n_docs, avgdl = sizes["n"], sizes["avgdl"] or 1.0
    asked = queries.select(query_id, F.explode(tokens(F.col(text_col))).alias("term")).groupBy(
        query_id, "term").agg(F.count(F.lit(1)).alias("qtf")).cache()
    df = docs.select(F.explode(F.array_distinct("_tok")).alias("term")).join(asked.select("term").distinct(), "term", "left_semi").groupBy(
        "term").agg(F.count(F.lit(1)).alias("df"))
    weights = asked.join(df, "term").select(query_id, "term", (F.col("qtf") * F.log(
        1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))).alias("weight")).cache()

    schema = T.StructType([queries.schema[query_id], *[corpus.schema[c] for c in ids], T.StructField("score", T.DoubleType())])
    names = [r[0] for r in queries.select(query_id).distinct().collect()]
    found = spark.createDataFrame([], schema)
    for start in range(0, len(names), QUERIES_AT_ONCE):
        block = names[start:start + QUERIES_AT_ONCE]
        rows = weights.where(F.col(query_id).isin(block)).toPandas()
        terms = pd.Index(rows["term"].unique())
        matrix = np.zeros((len(terms), len(block)))
        matrix[terms.get_indexer(rows["term"]), pd.Index(block).get_indexer(rows[query_id])] = rows["weight"]
        shared = spark.sparkContext.broadcast((pa.array(terms, pa.string()), matrix, pa.array(block, to_arrow_type(queries.schema[query_id].dataType))))
        found = found.unionByName(docs.mapInArrow(_best_rows(shared, ids, query_id, k, k1, b, avgdl), schema))
    w = Window.partitionBy(query_id).orderBy(F.col("score").desc(), *ids)
    return found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _best_rows(shared, ids: list[str], query_id: str, k: int, k1: float, b: float, avgdl: float):
    """The best ``k`` rows of a task for each query of a block."""

    def scores(batch: pa.RecordBatch) -> np.ndarray:
        terms, matrix, _ = shared.value
        lists = batch["_tok"]
        length = lists.value_lengths().to_numpy()
        term = pc.index_in(lists.flatten(), value_set=terms)
        known = term.is_valid().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(length)), length)[known]
        pair, tf = np.unique(row * max(len(terms), 1) + term.drop_null().to_numpy(), return_counts=True)
        row, term = np.divmod(pair, max(len(terms), 1))
        part = tf * (k1 + 1) / (tf + k1 * (1 - b + b * length[row] / avgdl))
        found = np.zeros((len(length), matrix.shape[1]))
        edges = np.searchsorted(row, np.arange(len(length) + 1))
        for i in np.flatnonzero(np.diff(edges)):
            here = slice(edges[i], edges[i + 1])
            found[i] = part[here] @ matrix[term[here]]
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, held = None, None  # ids of the rows among the best of any query, and their scores
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                rows, new = pa.Table.from_batches([batch]).select(ids), scores(batch)
                if kept is not None:
                    rows, new = pa.concat_tables([kept, rows]), np.concatenate([held, new])
                order = pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in ids], null_placement="at_start")
                new = new[order.to_numpy()]
                best = np.argsort(-new, axis=0, kind="stable")[:k]  # ties stay in the order of ids
                used, at = np.unique(best, return_inverse=True)
                kept, held, at = rows.take(order).take(pa.array(used)), new[used], at.reshape(best.shape)
        if kept is not None:
            _, _, names = shared.value
            query = np.tile(np.arange(at.shape[1]), at.shape[0])
            result = kept.take(pa.array(at.ravel())).combine_chunks()
            yield pa.record_batch([names.take(pa.array(query)), *(result[c].combine_chunks() for c in ids), pa.array(held[at.ravel(), query])],
                                  [query_id, *ids, "score"])

    return run

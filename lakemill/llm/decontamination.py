"""Find passages of evaluation benchmarks in documents.

A benchmark item is cut into windows of consecutive words.  A document holds
an item if it contains one of its windows word for word.  The search is a
prefix-filtered join of shingle sets:

1. Each document keeps only the stretches made up of benchmark shingles, at
   least as long as the shortest window.  A bit map of bounded size tells
   benchmark shingles from others; it may let others pass, never drop one.
2. A window that occurs has all its shingles in some stretch, so its rarest
   one is enough to join on.
3. The shingle's places in window and stretch bound where the window can lie;
   the words there are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm import words as W

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Each different window of ``items`` (``item_id``, ``text``) with the items it is from.

    An item of fewer words than ``size`` is one window; one without words has none.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = items.select("item_id", F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    cut = split.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def _shingles(words: F.Column, size: int) -> F.Column:
    """Runs of ``size`` words, or all words if there are fewer."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(words, i, size), " "))


def _shingle_map(windows: DataFrame, size: int) -> tuple[np.ndarray, list[int], int]:
    """Bit map of the windows' shingles, the shingles' lengths, and the shortest window's length."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.blocks(batches, "shingle"):
            split = W.split(batch["shingle"], W.alphanumeric_bytes())
            found = W.spans(split.sums(), split.first[:-1], split.first[1:])
            yield pa.record_batch({"hash": pa.array(np.unique(found).view(np.int64))})

    shape = windows.agg(F.min(F.size("window")), F.collect_set(F.least(F.size("window"), F.lit(size)))).first()
    shingles = windows.select(F.explode(_shingles(F.col("window"), size)).alias("shingle"))
    marks = W.mark(shingles.mapInArrow(hashes, "hash long"), "hash")
    return marks, sorted(shape[1] or []), shape[0] or 1


def _stretches(docs: DataFrame, windows: DataFrame, size: int) -> tuple[DataFrame, list[int]]:
    """Per document its number of words and the stretches that consist of benchmark shingles; the shingles' lengths."""
    marks, sizes, shortest = _shingle_map(windows, size)
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = W.alphanumeric_bytes(), shared.value
        for batch in W.blocks(batches):
            split = W.split(batch["text"], table)
            covered, sums = np.zeros(len(split) + 1, np.int64), split.sums()
            for n in sizes:
                start, hashes = W.windows(split, n, sums)
                start = start[W.marked(known, hashes)]
                covered[start] += 1  # each word starts at most one run of n words
                covered[start + n] -= 1
            inside = np.cumsum(covered)[:-1] > 0
            rows = split.rows()
            edge = np.ones(len(rows), bool)
            edge[1:] = rows[1:] != rows[:-1]
            begins = inside & (edge | ~np.concatenate([[False], inside[:-1]]))
            ends = inside & (np.concatenate([edge[1:], [True]]) | ~np.concatenate([inside[1:], [False]]))
            begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            long = ends - begins >= shortest
            found: list[list[list[str]]] = [[] for _ in range(batch.num_rows)]
            for a, b in zip(begins[long], ends[long]):
                found[rows[a]].append(split.strings(a, b))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": pa.array(split.counts(), pa.int64()),
                "stretches": pa.array(found, pa.list_(pa.list_(pa.string())))})

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, stretches array<array<string>>"), sizes


def find_benchmark_words(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    and ``item_ids`` lists the items with an occurring window, sorted as
    text.  Null and empty texts have no words and no hits; repeated rows and
    ids get a row each; without items nothing is hit.  Other columns of
    either table are ignored.
    """
    windows = W.stored(benchmark_windows(items.select("item_id", "text"), window))
    stretches, sizes = _stretches(docs, windows, shingle)
    scanned = W.stored(stretches.withColumn("row", F.monotonically_increasing_id()))

    # shingles with their place and the words around them, wide enough for any window over them
    words = F.col("words")
    places = (scanned.select("row", F.posexplode("stretches").alias("part", "words"))
              .select("row", "part", "words", F.explode(F.sequence(F.lit(0), F.size(words) - 1)).alias("at"))
              .select("row", "part", "at", F.explode(F.array_distinct(F.transform(
                  F.array(*[F.lit(n) for n in sizes or [shingle]]),
                  lambda n: F.array_join(F.slice(words, F.col("at") + 1, n), " ")))).alias("shingle"),
                  F.greatest(F.col("at") - window + 1, F.lit(0)).alias("from"),
                  F.slice(words, F.greatest(F.col("at") - window + 2, F.lit(1)), 2 * window - 1).alias("near")))
    counts = places.groupBy("shingle").agg(F.count("*").alias("n"))
    tokens = windows.select("window", "item_ids", F.posexplode(_shingles(F.col("window"), shingle)).alias("offset", "shingle"))
    rarest = (tokens.join(counts, "shingle", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("key"),
                   F.first("item_ids").alias("item_ids"))
              .where("key.n > 0").select("window", "item_ids", "key.offset", "key.shingle"))

    start = F.col("at") - F.col("offset")
    found = (places.join(rarest, "shingle").where(start >= F.col("from"))
             .where(F.slice("near", start - F.col("from") + 1, F.size("window")) == F.col("window"))
             .select("row", F.struct("part", start.alias("start"), (start + F.size("window")).alias("end")).alias("hit"), "item_ids"))
    none = F.struct(F.lit(-1).alias("part"), F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(total: F.Column, hit: F.Column) -> F.Column:
        reached = F.when(total["part"] == hit["part"], F.greatest(total["end"], hit["start"])).otherwise(hit["start"])
        return F.struct(hit["part"].alias("part"), F.greatest(reached, hit["end"]).alias("end"),
                        (total["n"] + F.greatest(hit["end"] - reached, F.lit(0))).alias("n"))

    hits = found.groupBy("row").agg(
        F.aggregate(F.array_sort(F.collect_set("hit")), none, add, lambda total: total["n"]).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))).cast("array<string>")).alias("item_ids"))
    return scanned.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated() -> F.Column:
    """One word in twenty, or more, stands in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))

"""Remove passages that an earlier document already holds.

A window is a run of consecutive words.  A document's word goes if it lies in
a window whose words also stand in a document with a smaller id.  Comparing
every window with every other would shuffle the corpus many times over, so
the search narrows in three steps, all exact:

1. Each window is known by the least hash among its short word runs, its
   anchor.  Neighbouring windows mostly share an anchor and form one stretch,
   so some five rows per hundred words are shuffled.  Equal windows have equal
   anchors; an anchor of one document alone needs no further look.
2. Equal stretches hold equal windows: all but the first document's copy go.
3. Where an anchor stands in different stretches, as at the edges of a shared
   passage, the windows of one copy of each are compared.

All grouping is by hashes with partial aggregation, and the joins are plain
equi-joins whose hot keys Spark can split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm import words as W

WINDOW_WORDS = 50
ANCHOR_WORDS = 12


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` neighbours."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _stretches(docs: DataFrame, window: int, anchor: int, shared: np.ndarray | None = None, mixed: np.ndarray | None = None) -> DataFrame:
    """Runs of windows with a common anchor: where they start, how many they are, and a hash of their words.

    The maps ``shared`` and ``mixed`` say which anchors' stretches to give,
    and for which of them to list the hash of every window.
    """
    maps = docs.sparkSession.sparkContext.broadcast((shared, mixed))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, (shared, mixed) = W.non_space_bytes(), maps.value
        for batch in W.blocks(batches):
            split = W.split(batch["text"], table)
            sums = split.sums()
            start, hashes = W.windows(split, window, sums)
            if not len(start):
                continue
            at = np.arange(len(split) - anchor + 1)
            key = _least(W.spans(sums, at, at + anchor), window - anchor + 1)[start]
            new = np.ones(len(start), bool)
            new[1:] = (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)
            first = np.flatnonzero(new)
            n = np.diff(np.append(first, len(start)))
            if shared is not None:
                kept = W.marked(shared, key[first])
                first, n = first[kept], n[kept]
            begin, key = start[first], key[first]
            row = split.rows()[begin]
            listed = np.where(W.marked(mixed, key), n, 0) if mixed is not None else np.zeros(len(n), np.int64)
            step = np.arange(listed.sum()) - np.repeat(np.cumsum(listed) - listed, listed)
            windows = hashes[np.repeat(first, listed) + step]
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(row)), "text_hash": batch["text_hash"].take(pa.array(row)),
                "anchor": pa.array(key.view(np.int64)),
                "stretch": pa.array(W.spans(sums, begin, begin + n + window - 1).view(np.int64)),
                "start": pa.array((begin - split.first[row]).astype(np.int32)), "n": pa.array(n.astype(np.int32)),
                "windows": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(listed)), pa.int32()), pa.array(windows.view(np.int64)))})

    return docs.mapInArrow(scan, "doc_id long, text_hash long, anchor long, stretch long, start int, n int, windows array<long>")


def repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Places of repeated windows: ``doc_id``, ``text_hash`` and ``places``, a list of first word and window count."""
    shared = W.stored(_stretches(docs, window, anchor).groupBy("anchor").agg(
        (F.min("stretch") != F.max("stretch")).alias("mixed"), (F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .where("shared").drop("shared"))
    # scanning the texts again costs less than keeping or shuffling the stretches of unshared anchors
    again = _stretches(docs, window, anchor, W.mark(shared, "anchor"), W.mark(shared.where("mixed"), "anchor"))
    repeated = W.stored(again.join(shared, "anchor"))
    firsts = W.stored(repeated.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first_id")))

    copies = repeated.join(firsts, ["anchor", "stretch"])
    parts = copies.where("mixed and doc_id = first_id").select(
        "anchor", "doc_id", "text_hash", "start", F.posexplode("windows").alias("step", "window"))
    holders = W.stored(parts.groupBy("anchor", "window").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
                       .where("holder < last").drop("last"))
    some = parts.join(holders, ["anchor", "window"]).where("holder < doc_id").select(
        "doc_id", "text_hash", (F.col("start") + F.col("step")).alias("start"), F.lit(1).alias("n"))
    whole = copies.where("doc_id > first_id").select("doc_id", "text_hash", "start", "n")
    return whole.union(some).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "n")).alias("places"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words kept, joined by one space.

    Words are runs without ASCII white space.  Null and empty texts have no
    words.  Repeated rows get a row each, and rows with the same id count as
    one document.  A row without an id is kept whole and takes no part in the
    search.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_hash"))
    places = W.stored(repeated_words(docs.where("doc_id is not null"), window, anchor))
    marks = W.mark(places, "text_hash")
    maps = docs.sparkSession.sparkContext.broadcast(marks)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.blocks(batches):
            totals, removed, texts = [], [], []
            for text, found in zip(batch["text"].cast(pa.binary()), batch["places"]):
                words = (text.as_py() or b"").split()
                totals.append(len(words))
                if found.is_valid:
                    covered = np.zeros(len(words) + 1, np.int64)
                    start, n = (np.asarray(found.values.field(f)).astype(np.int64) for f in ("start", "n"))
                    np.add.at(covered, start, 1)
                    np.add.at(covered, start + n + window - 1, -1)
                    keep = np.cumsum(covered[:-1]) == 0
                    words = [words[i] for i in np.flatnonzero(keep)]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(totals, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string())})

    def pass_unmarked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return remove(b.filter(pa.array(~W.marked(maps.value, np.asarray(b["text_hash"])))) for b in batches)

    # only texts that may have repeats are shuffled to meet their places
    result = "doc_id long, n_words long, n_removed long, text string"
    with_repeats = W.choose(docs, "text_hash", marks).join(places, ["doc_id", "text_hash"], "left")
    others = docs.withColumn("places", F.lit(None).cast(places.schema["places"].dataType))
    return with_repeats.select("doc_id", "text", "places").mapInArrow(remove, result).union(others.mapInArrow(pass_unmarked, result))

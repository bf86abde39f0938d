"""Group documents whose texts are equal or nearly so.

Texts are compared as sets of word shingles.  Each text gets a ProbMinHash
sketch: every shingle sends arrivals at random times, the more often it stands
in the text the sooner, each to a random register, and a register keeps the
shingle that came first.  Two sketches agree in a register about as often as
their shingles overlap.  Texts that agree in all registers of a band are
compared exactly.

Equal texts are one node from the start.  In a band's bucket all nodes are
first compared with one leader, the node that shares the most buckets with
others: among edited copies of one text that is the least edited one, which is
linked to most of them.  Then all pairs in a bucket that are not linked yet,
directly or over others, are compared too.  So no link is lost, and a group of
any size costs few comparisons per member unless many stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm import words as W

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_REGISTERS = 4
# nodes and different shingles compared at once
BLOCK_NODES = 256
BLOCK_SHINGLES = 4096


def _shingle_sets(split: W.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of occurrences of each text's different shingles, ordered by text.

    A text of fewer words than ``size`` has one shingle of all its words.
    """
    sums, count = split.sums(), split.counts()
    start, hashes = W.windows(split, size, sums)
    short = np.flatnonzero((count > 0) & (count < size))
    rows = np.concatenate([split.rows()[start], short])
    hashes = np.concatenate([hashes, W.spans(sums, split.first[short], split.first[short + 1])])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return rows[at], hashes[at], np.diff(np.append(at, len(rows)))


def sketch(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int, registers: int) -> np.ndarray:
    """ProbMinHash sketches of ``n_rows`` weighted sets: per register the element that arrives first.

    Each element's arrivals form a Poisson process with its weight as rate.
    An element drops out once its next arrival is later than every register
    of its set was reached, so large sets take little more than one arrival
    per element.
    """
    first = np.full(n_rows * registers, np.inf)
    owner = np.zeros(n_rows * registers, np.uint64)
    time, turn = np.zeros(len(rows)), 0
    while len(rows):
        turn += 1
        random = W.mix(hashes + np.uint64(turn * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights
        slot = rows * registers + (W.mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        owner[slot[won]] = hashes[won]
        going = time < first.reshape(n_rows, registers).max(axis=1)[rows]
        rows, hashes, weights, time = rows[going], hashes[going], weights[going], time[going]
    return owner.reshape(n_rows, registers)


def _sketches(docs: DataFrame, size: int, bands: int, width: int) -> DataFrame:
    """Per document the hash of each band of its sketch; none without words."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = W.alphanumeric_bytes()
        for batch in W.blocks(batches):
            split = W.split(batch["text"], table)
            rows, hashes, counts = _shingle_sets(split, size)
            has = np.flatnonzero(split.counts())
            made = sketch(np.searchsorted(has, rows), hashes, 1 + np.log(counts), len(has), bands * width)
            keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(has), 1))
            for k in range(width):
                keys = W.mix(keys * np.uint64(31) + made[:, k::width])
            edges = np.zeros(batch.num_rows + 1, np.int32)
            edges[has + 1] = bands
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "bands": pa.ListArray.from_arrays(
                pa.array(np.cumsum(edges), pa.int32()), pa.array(keys.ravel().view(np.int64)))})

    return docs.mapInArrow(scan, "doc_id long, text_key string, bands array<long>")


def _shingles_of(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The shingle set of each node, from one of its documents."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = W.alphanumeric_bytes()
        for batch in W.blocks(batches):
            rows, hashes, _ = _shingle_sets(W.split(batch["text"], table), size)
            edges = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            yield pa.record_batch({"node": batch["node"], "shingles": pa.ListArray.from_arrays(
                pa.array(edges, pa.int32()), pa.array(hashes.view(np.int64)))})

    marks = W.mark(nodes.select(F.xxhash64("text_key").alias("h")), "h")
    texts = W.choose(docs.withColumn("h", F.xxhash64("text_key")), "h", marks).drop("h")
    return (texts.join(nodes.select("node", "text_key", F.col("first_id").alias("doc_id")), ["text_key", "doc_id"])
            .select("node", "text").mapInArrow(cut, "node long, shingles array<long>").dropDuplicates(["node"]))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node it is linked to over any number of ``links`` (``a``, ``b``).

    Each round takes the least label among the neighbours, then the label's
    own label, so a chain of links is settled in about log2 of its length.
    """
    both = W.stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = W.stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        near = W.stored(both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                        .agg(F.min("label").alias("near")).join(labels, "node")
                        .select("node", F.least("near", "label").alias("label"), F.col("label").alias("old")))
        after = W.stored_table(near.join(near.select(F.col("node").alias("label"), F.col("label").alias("next")), "label")
                         .select("node", F.least("label", "next").alias("label"), "old"))
        labels = after.drop("old")
        if after.where("label < old").isEmpty():
            return labels


def _compare(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs of ``leader`` and ``node`` whose shingle sets have a Jaccard similarity of ``least`` or more."""
    both = pairs.join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("x")), "leader").join(sets, "node")
    common = F.size(F.array_intersect("x", "shingles"))
    return both.where(common >= least * (F.size("x") + F.size("shingles") - common)).select(
        F.col("leader").alias("a"), F.col("node").alias("b"))


def _meet(group: pa.Table, least: float) -> pa.Table:
    """Links between the ``apart`` nodes of ``group`` and all others, one for each two labels."""
    sizes = np.asarray(pc.list_value_length(group["shingles"])).astype(np.int64)
    label, apart = np.asarray(group["label"]), np.flatnonzero(np.asarray(group["apart"]))
    _, code, often = np.unique(np.asarray(pc.list_flatten(group["shingles"])), return_inverse=True, return_counts=True)
    rows, held = np.repeat(np.arange(len(sizes)), sizes), often[code] > 1
    rows, code = rows[held], (np.cumsum(often > 1) - 1)[code[held]]
    order = np.argsort(code, kind="stable")
    rows, code = rows[order], code[order]
    common = np.zeros((len(apart), len(sizes)), np.float32)
    for start in range(0, int((often > 1).sum()), BLOCK_SHINGLES):
        at = slice(*np.searchsorted(code, [start, start + BLOCK_SHINGLES]))
        has = np.zeros((len(sizes), min(BLOCK_SHINGLES, int(code[-1]) + 1 - start)), np.float32)
        has[rows[at], code[at] - start] = 1
        common += has[apart] @ has.T
    a, b = np.nonzero((common >= least * (sizes[apart][:, None] + sizes - common)) & (label[apart][:, None] != label))
    ends = np.unique(np.sort(np.column_stack([label[apart[a]], label[b]]), axis=1), axis=0)
    return pa.table({"a": pa.array(ends[:, 0], pa.int64()), "b": pa.array(ends[:, 1], pa.int64())})


def _links_between(members: DataFrame, labels: DataFrame, sets: DataFrame, least: float, block: int) -> DataFrame:
    """Links between the labels of similar nodes that share a ``bucket`` but no label yet.

    All nodes of a bucket without its most frequent label meet all its nodes.
    Both are dealt into blocks, and a task compares two blocks at a time.
    """
    labelled = W.stored(members.select("bucket", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    # two nodes alone in a bucket have been compared
    mixed = labelled.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n")).where("n > 2 and main.n < n")
    blocks = lambda n: F.ceil(n / block).cast("int")
    dealt = labelled.join(mixed, "bucket").select(
        "bucket", "node", "label", (F.col("label") != F.col("main.label")).alias("odd"),
        blocks(F.col("n") - F.col("main.n")).alias("rows"), blocks(F.col("n")).alias("columns")).withColumns({
            "row": F.pmod(F.xxhash64("node"), "rows").cast("int"), "column": F.pmod(F.xxhash64("node"), "columns").cast("int")})
    cell = lambda row, column, apart: F.struct(row.alias("row"), column.alias("column"), F.lit(apart).alias("apart"))
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: cell(F.col("row"), c, True))
    down = F.transform(F.filter(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: ~F.col("odd") | (r != F.col("row"))),
                       lambda r: cell(r, F.col("column"), False))
    cells = W.stored_table(dealt.select("bucket", "node", "label", F.explode(F.when(F.col("odd"), F.concat(across, down)).otherwise(down)).alias("cell")))
    chosen = W.choose(sets, "h", W.mark(cells.select(F.xxhash64("node").alias("h")), "h")).select("node", "shingles")
    return cells.join(chosen, "node").select("bucket", "cell.*", "label", "shingles").groupBy("bucket", "row", "column").applyInArrow(
        lambda group: _meet(group, least), "a long, b long").distinct()


def connect(members: DataFrame, sets: DataFrame, least: float, block: int = BLOCK_NODES) -> DataFrame:
    """``node`` and ``label`` of all nodes linked to others; linked nodes, over any number of links, have one label.

    Nodes that share a ``bucket`` are linked if their ``sets`` are similar.
    """
    leaders = members.groupBy("bucket").agg(F.max(F.struct("shared", "node"))["node"].alias("leader"))
    pairs = W.stored_table(members.join(leaders, "bucket").where("node <> leader").select("leader", "node").distinct())
    either = pairs.select(F.xxhash64("leader").alias("h")).union(pairs.select(F.xxhash64("node")))
    links = W.stored_table(_compare(pairs, W.choose(sets, "h", W.mark(either, "h")).drop("h"), least))
    labels = components(links)
    more = W.stored_table(_links_between(members, labels, sets, least, block))
    return labels if more.isEmpty() else components(links.union(more))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE_WORDS,
                           bands: int = BANDS, width: int = BAND_REGISTERS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key`` (the text's MD5) and ``class_id``.

    Documents of a class are linked by equal texts or by word shingles with at
    least the given Jaccard similarity, over any number of links; ``class_id``
    is the least ``doc_id`` among them.  A null text is a class of its own;
    texts without words are linked only if equal.  Repeated rows get a row
    each, and other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.md5("text").alias("text_key"))
    rows = W.stored(_sketches(docs, size, bands, width))
    nodes = W.stored(rows.where("text_key is not null").groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id()))
    buckets = W.stored(nodes.select("node", F.explode("bands").alias("bucket")))
    sizes = W.stored(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
    found = W.stored(buckets.join(sizes, "bucket"))
    shared = W.stored(found.groupBy("node").agg(F.sum("n").alias("shared")))
    sets = W.stored(_shingles_of(docs, nodes.join(shared, "node").select("node", "text_key", "first_id"), size).withColumn("h", F.xxhash64("node")))
    labels = connect(W.stored(found.join(shared, "node").select("bucket", "node", "shared")), sets, similarity)
    linked = W.stored(nodes.select("node", "text_key", "first_id").join(labels, "node", "left")
                      .withColumn("label", F.coalesce("label", "node")))
    least = W.stored(linked.groupBy("label").agg(F.min("first_id").alias("class_id")))
    classes = linked.join(least, "label").select("text_key", "class_id")
    return rows.select("doc_id", "text_key").join(W.stored(classes), "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each class of :func:`near_duplicate_classes`, the one with the least id.

    Of repeated rows one stays; rows without id or text all stay.
    """
    dropped = near_duplicate_classes(docs, **settings).where("doc_id <> class_id").select("doc_id", "text_key").distinct()
    keyed = docs.withColumn("text_key", F.md5("text"))
    kept = keyed.join(W.stored(dropped), ["doc_id", "text_key"], "left_anti")
    whole = kept.where("doc_id is null or text_key is null")
    return kept.where("doc_id is not null and text_key is not null").dropDuplicates(["doc_id", "text_key"]).unionByName(whole).select(docs.columns)

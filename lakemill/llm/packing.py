"""Pack tokenized documents into training sequences of fixed capacity.

Packing is hierarchical.  Each task packs its share of the pieces best fit,
longest first.  That leaves it at most one sequence that is not more than half
full, as two of them would have been one.  Only these go on, as single items,
to fewer tasks, which pack them again, until one task has the last few.  The
number of tasks follows from the pieces still to pack, so that a task holds
about a set number of them in every round.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm import words as W
from lakemill.llm.vocabulary import END_OF_TEXT, SPLIT_PATTERN, read_ranks

CAPACITY = 1024
END_ID = 2
ITEMS_PER_TASK = 50_000
# rounds are numbered inside sequence ids; 2**31 tasks would be merged by then
MOST_ROUNDS = 32
REMEMBERED_WORDS = 300_000
REMEMBERED_CHARS = 64


class _Encoder(dict):
    """Token ids, as little-endian bytes, of words with the space before them.

    A token never reaches over a space that a visible character follows, so
    words can be encoded one by one and remembered.  Texts with other white
    space after a space are encoded as a whole.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        super().__init__()
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.whole(" " + word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if END_OF_TEXT in text or any(not w or w[0].isspace() for w in rest):
            return self.whole(text)
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, ranks_path: str | None = None) -> DataFrame:
    """Documents as token ids with ``end_id`` after each, cut where longer than ``capacity``.

    Gives ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids_crc32`` of the ids as unsigned little-endian 32-bit numbers.
    Only the first piece of a long document is shorter.  Null texts count as
    empty; repeated rows get their own pieces; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shared.value)
        for batch in W.blocks(batches):
            rows, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = encoder.ids(text or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a:4 * b]))
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers.  Each item, longest first, goes where it leaves the least room.

    ``open`` has a bit for each amount of room that some bin has, so that the
    best bin is found in one step.
    """
    bins: list[list[int]] = []
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_ = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need = lengths[item]
        fits = open_ >> need
        if fits:
            left = need + (fits & -fits).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                open_ ^= 1 << left
            bins[chosen].append(item)
        else:
            left, chosen = capacity, len(bins)
            bins.append([item])
        if left > need:
            room[left - need].append(chosen)
            open_ |= 1 << (left - need)
    return bins


def _pack_share(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Best-fit packing of one task's items; each new bin lists what its items held, in order."""
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if not table or not table.num_rows:
        return
    table = table.combine_chunks()
    length, members = table["length"].to_numpy(), table["members"].combine_chunks()
    bins = best_fit(length.tolist(), capacity)
    order = np.array([i for b in bins for i in b])
    per_bin = np.array([len(b) for b in bins])
    before = np.cumsum(length[order]) - length[order]  # over all bins
    base = before - np.repeat(before[np.cumsum(per_bin) - per_bin], per_bin)
    members = members.take(pa.array(order))
    inner = np.asarray(pc.list_value_length(members)).astype(np.int64)
    flat = members.flatten()
    moved = pa.array(np.asarray(flat.field("offset")) + np.repeat(base, inner))
    edges = np.concatenate([[0], np.cumsum(np.add.reduceat(inner, np.cumsum(per_bin) - per_bin))])
    out = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays([moved, flat.field("item")], ["offset", "item"]))
    result = pa.table({"length": pa.array(np.add.reduceat(length[order], np.cumsum(per_bin) - per_bin)), "members": out})
    yield from result.to_batches(max_chunksize=5_000)


def pack(items: DataFrame, capacity: int = CAPACITY, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """``items`` with the ``sequence_id`` and ``offset`` of each.

    ``items`` needs a ``length`` between 1 and ``capacity``; all its columns
    are kept.  Items that fill a sequence alone get one without being moved.
    """
    number = F.monotonically_increasing_id() * MOST_ROUNDS
    full = F.col("length") >= capacity
    alone = items.where(full).withColumns({"sequence_id": number, "offset": F.lit(0).cast("long")})
    left = items.where(~full).select(F.col("length").cast("long"), F.array(F.struct(
        F.lit(0).cast("long").alias("offset"), F.struct(*[F.col(f"`{c}`") for c in items.columns]).alias("item"))).alias("members"))
    packed = alone
    for turn in range(1, MOST_ROUNDS):
        n, pieces = left.agg(F.count("*"), F.sum(F.size("members"))).first()
        if not n:
            break
        tasks = max(1, min(math.ceil(pieces / items_per_task), n // 2))
        key = F.xxhash64("members")  # equal on every run, so a repeated task packs the same items the same way
        bins = W.stored(left.repartition(tasks, key).sortWithinPartitions(F.desc("length"), key).mapInArrow(
            lambda batches: _pack_share(batches, capacity), left.schema).withColumn("sequence_id", number + turn))
        done = F.lit(tasks == 1) | (2 * F.col("length") > capacity)
        packed = packed.union(bins.where(done).select("sequence_id", F.explode("members").alias("m")).select(
            "m.item.*", "sequence_id", "m.offset"))
        if tasks == 1:
            break
        left = bins.where(~done).drop("sequence_id")
    return packed


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, ranks_path: str | None = None) -> DataFrame:
    """The pieces of :func:`token_pieces`, each with its sequence and place there; offsets leave no gap."""
    return pack(W.stored(token_pieces(docs, capacity, end_id, ranks_path)), capacity)

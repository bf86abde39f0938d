"""Byte-pair encoding and decoding of documents with a published vocabulary.

A text is split into pre-tokens, and most of these are vocabulary entries as
they stand.  A minimal perfect hash finds those for a whole block of text at
once: a table with one slot for each entry and no collisions.  Only the other
pre-tokens are merged pair by pair, lowest rank first, with a heap of pairs
over linked byte ranges.  Their ids are remembered for as long as the Python
worker lives.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lakemill.llm import words as W
from lakemill.llm.vocabulary import SPLIT_PATTERN, read_ranks

# pre-tokens whose ids a worker remembers, and the longest of them
REMEMBERED_TOKENS = 600_000
REMEMBERED_CHARS = 64
# rows decoded at once
DECODED_ROWS = 500
# shifts tried at once for a bucket of the hash table
SHIFTS = np.arange(1, 257, dtype=np.uint64)
SPLIT = regex.compile(SPLIT_PATTERN)


class PerfectHash:
    """Finds different byte strings by number, with as many slots as there are strings.

    Strings fall into small buckets.  Each bucket, largest first, gets the
    first shift that sends all its strings to free slots; a bucket of one
    names its slot directly, as a negative shift.
    """

    def __init__(self, entries: Sequence[bytes]):
        self.ends = np.cumsum([len(e) for e in entries])
        self.starts = self.ends - [len(e) for e in entries]
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        hashes = W.byte_hashes(self.data, self.starts, self.ends)
        self.size = np.uint64(len(entries))
        self.buckets = np.uint64(len(entries) // 3 + 1)
        self.shift = np.zeros(int(self.buckets), np.int64)
        self.entry = np.full(len(entries), -1)
        bucket = hashes % self.buckets
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                break
            tried = SHIFTS
            while True:
                slots = self._slots(hashes[group], tried[:, None])
                apart = (np.diff(np.sort(slots, axis=1), axis=1) != 0).all(axis=1)
                good = np.flatnonzero(apart & (self.entry[slots] < 0).all(axis=1))
                if len(good):
                    break
                tried = tried + np.uint64(len(SHIFTS))
            self.shift[bucket[group[0]]] = tried[good[0]]
            self.entry[slots[good[0]]] = group
        single = np.array([g[0] for g in groups if len(g) == 1], np.int64)
        free = np.flatnonzero(self.entry < 0)
        self.shift[bucket[single]] = -1 - free
        self.entry[free] = single

    def _slots(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (W.mix(hashes ^ W.mix(shift)) % self.size).astype(np.int64)

    def find(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of the entry that equals each byte range, or -1."""
        hashes = W.byte_hashes(raw, starts, ends)
        shift = self.shift[hashes % self.buckets]
        found = self.entry[np.where(shift < 0, -1 - shift, self._slots(hashes, shift.astype(np.uint64)))]
        length = ends - starts
        same = np.flatnonzero(self.ends[found] - self.starts[found] == length)
        # every string has a slot, so the bytes there decide
        length, entry = length[same], found[same]
        before = np.cumsum(length) - length
        step = np.arange(length.sum()) - np.repeat(before, length)
        equal = self.data[np.repeat(self.starts[entry], length) + step] == raw[np.repeat(starts[same], length) + step]
        result = np.full(len(starts), -1)
        if len(same):
            result[same] = np.where(np.logical_and.reduceat(equal, before), entry, -1)
        return result


def merge_pairs(piece: bytes, ranks: dict[bytes, int], byte_pairs: list[int]) -> list[int]:
    """Ids of ``piece``: neighbours whose union has the lowest rank merge first, the leftmost among equals.

    ``byte_pairs`` has the rank of each two bytes, -1 if there is none.
    """
    size, rank_of = len(piece), ranks.get
    bits = size.bit_length()
    place = (1 << bits) - 1
    end = list(range(1, size + 1))  # of the part that starts here; 0 once it has merged into the one before
    before = list(range(-1, size - 1))
    # each part's union with the next one, as rank << bits | start; negative if the vocabulary lacks it
    union = [byte_pairs[a << 8 | b] << bits | i for i, (a, b) in enumerate(zip(piece, piece[1:]))] + [-1]
    pairs = [u for u in union if u >= 0]
    heapq.heapify(pairs)
    while pairs:
        lowest = heapq.heappop(pairs)
        start = lowest & place
        if union[start] != lowest:
            continue
        middle = end[start]
        stop = end[start] = end[middle]
        end[middle], union[middle], union[start] = 0, -1, -1
        if stop < size:
            before[stop] = start
            if (rank := rank_of(piece[start:end[stop]])) is not None:
                union[start] = rank << bits | start
                heapq.heappush(pairs, union[start])
        if start:
            left = before[start]
            if (rank := rank_of(piece[left:stop])) is None:
                union[left] = -1
            else:
                union[left] = rank << bits | left
                heapq.heappush(pairs, union[left])
    return [ranks[piece[start:stop]] for start, stop in enumerate(end) if stop]


class Codec:
    """Encodes blocks of texts and decodes ids.

    It reaches workers as a broadcast, which each Python worker loads once,
    so what it remembers serves all tasks of that worker.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        if [ranks[t] for t in self.tokens] != list(range(len(ranks))):
            raise ValueError("ids of the vocabulary must run from 0 without a gap")
        self.whole = PerfectHash(self.tokens)
        self.byte_pairs = [ranks.get(bytes((a, b)), -1) for a in range(256) for b in range(256)]
        self.merged: dict[str, bytes] = {}

    def _merge(self, token: str) -> bytes:
        ids = array("i", merge_pairs(token.encode(), self.ranks, self.byte_pairs)).tobytes()
        if len(token) <= REMEMBERED_CHARS:
            if len(self.merged) >= REMEMBERED_TOKENS:
                self.merged.clear()
            self.merged[token] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        split = [SPLIT.findall(text or "") for text in texts.to_pylist()]
        tokens = list(chain.from_iterable(split))
        raw, _ = W.text_bytes(texts)
        # the pattern leaves no character out, so lengths alone place the pre-tokens
        chars = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        edges = chars[np.cumsum([0, *map(len, tokens)])]
        ids = self.whole.find(raw, edges[:-1], edges[1:])
        merged = [self.merged.get(t) or self._merge(t) for t in map(tokens.__getitem__, np.flatnonzero(ids < 0).tolist())]
        sizes = np.ones(len(ids), np.int64)
        sizes[ids < 0] = [len(m) // 4 for m in merged]
        flat = np.repeat(ids, sizes).astype(np.int32)
        flat[flat < 0] = np.frombuffer(b"".join(merged), np.intc)
        ends = np.append(0, np.cumsum(sizes))[np.cumsum([0, *map(len, split)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for."""
        flat = ids.flatten().to_numpy().tolist()
        ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()]).tolist()
        return pa.array([b"".join(map(self.tokens.__getitem__, flat[a:b])) for a, b in zip(ends, ends[1:])], pa.binary())


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids``, the token ids of its whole text.

    Strings that name special tokens are ordinary text.  Null and empty texts
    have no ids.  Repeated rows get a row each, and other columns are ignored.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(read_ranks(ranks_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.blocks(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": codec.value.encode(batch["text"])})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of ``encoded``, and ``decoded``, the bytes that the ids stand for.

    Null counts as no ids.  The bytes needn't be valid text, as a token can
    end inside a character.  An id outside the vocabulary is an error.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(Codec(read_ranks(ranks_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                yield pa.record_batch([part["doc_id"], part["ids"], codec.value.decode(part["ids"])], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")

"""Align the tokens that two tokenizers make of the same documents.

One tokenizer is a byte-level vocabulary, the other a piece model that marks
spaces.  Each token covers a range of bytes, and where both have a token end
at the same byte, the text is cut into groups.  The ends of each side are the
keys of a dictionary; the keys they share, sorted, slice both id lists.  Within
a group, tokens whose bytes overlap are linked.

Documents are encoded once and their ids stored as 32-bit integers.  Links are then counted over
the corpus: in how many documents an id pair is linked, and which partners of
an id are the most frequent.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm import words as W
from lakemill.llm.vocabulary import SPLIT_PATTERN, read_file, read_ranks

# id pairs a task counts before it hands them on, and those whose counts reach workers at once (24 bytes each)
PAIRS_PER_TASK = 1_000_000
PAIRS_AT_ONCE = 4_000_000
# characters after which a text is cut for encoding at the next chance
PART_CHARS = 100_000
# neither side has a token that reaches over a space that a visible character follows and no other space precedes
CUT = re.compile(r"(?<! ) (?=\S)")
# bytes of left ids handled at once, one text at least, and ends in a dictionary
HELD_BYTES = 1_000_000
ENDS_AT_ONCE = 50_000
SPACE_MARK = "▁"
# a pair of ids is left << ID_BITS | right
ID_BITS = 20


def align(left_ends: Sequence[int], right_ends: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side have ended by each byte at which both sides have a token end."""
    left, right = dict(zip(left_ends, count(1))), dict(zip(right_ends, count(1)))
    common = sorted(left.keys() & right.keys())
    return tuple(np.fromiter(map(side.__getitem__, common), np.int64, len(common)) for side in (left, right))


class Encoder:
    """Both tokenizers, loaded once by each Python worker."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.ranks, self.model = ranks, model
        self.encoding = None

    def load(self) -> Encoder:
        import sentencepiece
        import tiktoken

        if self.encoding is None:
            self.pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
            if any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in names):
                raise ValueError("the piece model has pieces that reach over a space")
            self.right = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
                          for i, name in enumerate(names)]
            self.encoding = tiktoken.Encoding("left", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return self

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each token of both sides."""
        left = np.zeros(max(self.ranks.values()) + 1, np.int64)
        left[list(self.ranks.values())] = list(map(len, self.ranks))
        return left, np.array(list(map(len, self.load().right)))

    def encode(self, texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
        """Ids of both sides; none for texts that the piece model doesn't give back byte by byte."""
        cut = [list(_parts(text)) if text else [] for text in texts]
        parts = [part for c in cut for part in c]
        found = iter(self.load().pieces.encode(parts, num_threads=1) if parts else ())
        left, right = [], []
        for c in cut:
            pieces = [next(found) for _ in c]
            whole = all(b"".join(map(self.right.__getitem__, ids)) == b" " + part.encode() for ids, part in zip(pieces, c))
            left.append([self.encoding.encode_ordinary(" " + part) for part in c if whole])
            right.append(pieces if whole else [])
        return _binary(left), _binary(right)


def _parts(text: str) -> Iterator[str]:
    """The text in parts that can be encoded apart; each stands after a space."""
    start = 0
    while len(text) - start > PART_CHARS and (cut := CUT.search(text, start + PART_CHARS)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def _binary(ids: list[list[list[int]]]) -> pa.Array:
    """The parts' ids as 4 bytes each, which Spark passes on faster than lists."""
    return pa.array([np.fromiter(chain.from_iterable(parts), "<i4").tobytes() for parts in ids], pa.binary())


@dataclass
class Tokens:
    """Tokens of one side of several texts, one after the other."""

    ids: np.ndarray
    ends: np.ndarray  # the byte at which each ends
    first: np.ndarray  # text ``r`` has the tokens ``first[r]:first[r + 1]``


def _tokens(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> list[Tokens]:
    found = []
    for column, size in zip(("left", "right"), sizes):
        raw, first = W.text_bytes(batch[column])
        ids = raw.view("<i4").astype(np.int64)
        found.append(Tokens(ids, np.cumsum(size[ids]), first // 4))
    return found


def links(left: Tokens, right: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The id pairs of tokens whose bytes overlap, and where each text's pairs start.

    A link closes at every byte where a token of either side ends.
    """
    ends = np.sort(np.concatenate([left.ends, right.ends]), kind="stable")  # merges two sorted runs
    ends = ends[np.diff(ends, prepend=0) > 0]
    at = np.searchsorted(left.ends, ends)
    return left.ids[at] << ID_BITS | right.ids[np.searchsorted(right.ends, ends)], np.searchsorted(at, left.first)


def groups(left: Tokens, right: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each side up to the end of each group.

    Texts end on both sides at once, so one search runs through all of them.
    It goes on from the last shared end of each stretch.
    """
    found, a, b, size = [], 0, 0, ENDS_AT_ONCE
    while a < len(left.ids):
        stretch = left.ends[a:a + size]
        x, y = align(stretch.tolist(), right.ends[b:np.searchsorted(right.ends, stretch[-1], "right")].tolist())
        if len(x):
            found.append((a + x, b + y))
            a, b, size = a + x[-1], b + y[-1], ENDS_AT_ONCE
        else:
            size *= 2
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _spell(left: Tokens, right: Tokens, a_ends: np.ndarray, b_ends: np.ndarray, names: list[str]) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2``; ``names`` has each id with a comma, a bar and a semicolon."""
    a, b = np.arange(len(left.ids)), np.arange(len(right.ids))
    order, a_mark, b_mark = np.empty(len(a) + len(b), np.int64), np.zeros_like(a), np.zeros_like(b)
    a_mark[a_ends - 1], b_mark[b_ends - 1] = 1, 2
    # a group's left ids stand after the right ids of all groups before it, its right ids after its left ids
    order[a + np.repeat(b_ends - np.diff(b_ends, prepend=0), np.diff(a_ends, prepend=0))] = left.ids * 3 + a_mark
    order[b + np.repeat(a_ends, np.diff(b_ends, prepend=0))] = right.ids * 3 + b_mark
    edges = (left.first + right.first).tolist()
    return pa.array(["".join(map(names.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip(edges, edges[1:])], pa.string())


def _encoded(docs: DataFrame, encoder: Encoder) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.blocks(batches):
            left, right = shared.value.encode(batch["text"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "left": left, "right": right})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return W.stored_table(docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, left binary, right binary"))


def _pair_counts(encoded: DataFrame, sizes) -> DataFrame:
    """``pair``, ``left`` and ``documents``: in how many rows of ``encoded`` each id pair is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def total() -> pa.RecordBatch:
            pairs, documents = W.add_up(*map(np.concatenate, zip(*held)))
            held[:] = [(pairs, documents)]
            return pa.record_batch({"pair": pa.array(pairs), "documents": pa.array(documents)})

        for batch in W.blocks(batches, "left", HELD_BYTES):
            pairs, first = links(*_tokens(batch, sizes.value))
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            once = np.unique(row << 2 * ID_BITS | pairs) & (1 << 2 * ID_BITS) - 1
            held.append(np.unique(once, return_counts=True))
            if sum(len(p) for p, _ in held) > PAIRS_PER_TASK:
                counted = total()
                if counted.num_rows > PAIRS_PER_TASK // 2:
                    held.clear()
                    yield counted
        if held:
            yield total()

    return encoded.select("left", "right").mapInArrow(run, "pair long, documents long").groupBy("pair").agg(
        F.sum("documents").alias("documents")).withColumn("left", F.shiftright("pair", ID_BITS))


def align_documents(docs: DataFrame, ranks_path: str | None = None, model_path: str | None = None,
                    pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Per row of ``docs`` its token groups and how usual its links are.

    * ``n_a``, ``n_b``: tokens of the byte-level vocabulary and of the piece model,
    * ``groups``: ids as ``a1,a2|b1;a3|b2``, and ``n_groups``,
    * ``n_links``, ``count_sum``: links, and the sum over them of the documents in which the id pair is linked,
    * ``n_best``: links whose pair no other pair with the same first id exceeds.

    Both sides encode the text after one space, in which strings that name
    special tokens are ordinary text.  Null and empty texts, and those that a
    tokenizer doesn't give back byte by byte, have no tokens.  Repeated rows get a row each
    and count as documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = Encoder(read_ranks(ranks_path), read_file(model_path, "piece_bpe_32k.model"))
    sizes = encoder.sizes()
    if max(map(len, sizes)) > 1 << ID_BITS:
        raise ValueError(f"only vocabularies of up to {1 << ID_BITS} ids can be aligned")
    sizes = spark.sparkContext.broadcast(sizes)
    encoded = _encoded(docs, Encoder(encoder.ranks, encoder.model))
    counts = W.stored(_pair_counts(encoded, sizes))
    shares = max(1, math.ceil(counts.count() / pairs_at_once))
    rows = encoded.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for share in range(shares):
        # all pairs of an id are in one share; with several shares, each pass adds its part
        part = counts.where(F.col("left") % shares == share).select("pair", "documents").orderBy("pair").toArrow()
        rows = _add_links(rows, sizes, spark.sparkContext.broadcast(_best(part)), last=share == shares - 1)
        if share < shares - 1:
            rows = W.stored(rows)
    return rows


def _best(counts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id pairs in order, their counts, and whether each is the highest of its first id."""
    pairs, documents = (counts[c].to_numpy() for c in ("pair", "documents"))
    if not len(pairs):
        return np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, bool)
    left = pairs >> ID_BITS
    first = np.flatnonzero(np.append(True, left[1:] != left[:-1]))
    highest = np.repeat(np.maximum.reduceat(documents, first), np.diff(np.append(first, len(pairs))))
    return pairs, documents, documents == highest


def _add_links(rows: DataFrame, sizes, counts, last: bool) -> DataFrame:
    """Add the counts of one share of the id pairs to each row; the ``last`` pass gives the whole result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = counts.value
        names = [f"{i}{mark}" for i in range(max(map(len, sizes.value))) for mark in ",|;"] if last else []
        for batch in W.blocks(batches, "left", HELD_BYTES):
            left, right = _tokens(batch, sizes.value)
            wanted, first = links(left, right)
            at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            here = pairs[at] == wanted
            result = {"doc_id": batch["doc_id"]}
            for name, values in (("n_best", best[at] & here), ("count_sum", documents[at] * here)):
                sums = np.append(0, np.cumsum(values, dtype=np.int64))
                result[name] = pa.array(np.diff(sums[first]) + batch[name].to_numpy())
            if last:
                ends = groups(left, right)
                result |= {"n_a": np.diff(left.first), "n_b": np.diff(right.first), "n_groups": np.diff(np.searchsorted(ends[0], left.first, "right")),
                           "n_links": np.diff(first), "groups": _spell(left, right, *ends, names)}
            else:
                result |= {"left": batch["left"], "right": batch["right"]}
            yield pa.record_batch(result)

    kind = rows.schema["doc_id"].dataType.simpleString()
    more = "n_a long, n_b long, n_groups long, n_links long, groups string" if last else "left binary, right binary"
    return rows.mapInArrow(run, f"doc_id {kind}, n_best long, count_sum long, {more}")

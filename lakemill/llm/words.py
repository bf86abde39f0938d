"""Words of Arrow text columns as NumPy arrays, without a Python loop per word.

Separators and letters are told apart byte by byte.  All separators used here
are ASCII, so this equals splitting by characters, whatever the script.  A
word's hash is a polynomial over its bytes, taken from one running sum over
the whole buffer; a sequence of words is hashed the same way from the words'
hashes, so that every window of a text costs the same few steps at any length.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.session import checkpoint_root

# bytes of text handled at once; arrays of 8 bytes per byte of text stay near 50 MB
BLOCK_BYTES = 1 << 20
# bits of a map of hashes: 16 MB reach each executor
MAP_BITS = 27

_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LETTER_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)


def alphanumeric_bytes() -> np.ndarray:
    """Letters, digits and all non-ASCII text form words; A-Z become a-z."""
    table = np.arange(256, dtype=np.uint8)
    keep = np.zeros(256, bool)
    keep[ord("0"):ord("9") + 1] = keep[ord("a"):ord("z") + 1] = keep[0x80:] = True
    upper = slice(ord("A"), ord("Z") + 1)
    table[upper] += 32
    keep[upper] = True
    return np.where(keep, table, 0).astype(np.uint8)


def non_space_bytes() -> np.ndarray:
    """Everything but ASCII white space forms words, unchanged.

    A NUL byte is a letter here; it gets the code of the tab, which never
    stands in a word.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 9
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, made once and extended."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 1 << 16)
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64))])
                for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_letter_powers, _word_powers = _Powers(_LETTER_BASE), _Powers(_WORD_BASE)


@dataclass
class Words:
    """Words of several texts in order: ``first[r]:first[r + 1]`` are those of text ``r``."""

    letters: np.ndarray  # mapped bytes of all texts
    starts: np.ndarray  # of each word in ``letters``
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def sums(self) -> np.ndarray:
        """Running sums from which :func:`spans` takes the hash of any sequence."""
        up, _ = _word_powers(len(self) + 1)
        return np.concatenate([[np.uint64(0)], np.cumsum(self.hashes * up[:-1])])

    def strings(self, start: int, end: int) -> list[str]:
        raw = self.letters.tobytes() if len(self.letters) < 4096 else self.letters
        return [bytes(raw[a:b]).decode("utf-8", "replace") for a, b in zip(self.starts[start:end], self.ends[start:end])]


def spans(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences ``start:end``."""
    _, down = _word_powers(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def windows(words: Words, size: int, sums: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one text."""
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows = words.rows()
    start = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1:])
    return start, spans(words.sums() if sums is None else sums, start, start + size)


def split(texts: pa.Array, table: np.ndarray) -> Words:
    """The words of a text column; ``table`` maps each byte to itself, another one, or 0 for a separator."""
    texts = texts.fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data else np.zeros(0, np.uint8)
    at = at - at[0]
    letters = table[raw]
    n = len(letters)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(letters, none, none, np.zeros(len(at), np.int64), np.zeros(0, np.uint64))
    inside = letters != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < n)]  # a word ends with its text
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _letter_powers(n + 1)
    values = _BYTE_VALUES[letters]
    values *= up[:-1]
    sums = np.empty(n + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(letters, starts, ends, np.searchsorted(starts, at), hashes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column, one text after the other, and where each text starts and the last ends."""
    texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def byte_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``starts:ends``."""
    up, down = _letter_powers(len(raw) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[raw] * up[:-1])])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key once, with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch[column]).fill_null(0)).cumsum()
        start = 0
        while start < batch.num_rows:
            done = lengths[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(lengths, done + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def mark(df: DataFrame, column: str, bits: int = MAP_BITS) -> np.ndarray:
    """A map of ``2 ** bits`` bits of the 64-bit hashes in ``column``, of the same size for any number of them.

    :func:`marked` finds every hash again; the fuller the map, the more
    others it lets pass.  It serves to leave out early what an exact join
    would drop later.
    """
    bit = F.shiftrightunsigned(column, 64 - bits) + 1
    parts = df.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    marks = np.zeros(1 << (bits - 3), np.uint8)
    for part, bits in parts.toLocalIterator():
        at = (part - 1) * len(bits)
        marks[at:at + len(bits)] = np.frombuffer(bits, np.uint8)
    return marks


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in the map, or seem to be."""
    unused = 62 - len(marks).bit_length()  # a map has 8 bits a byte
    bit = (hashes.view(np.uint64) >> np.uint64(unused)).astype(np.int64)
    return (marks[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def choose(rows: DataFrame, column: str, marks: np.ndarray) -> DataFrame:
    """The rows whose 64-bit hash in ``column`` is in the map, and few others."""
    shared = rows.sparkSession.sparkContext.broadcast(marks)
    return rows.mapInArrow(lambda batches: (
        b.filter(pa.array(marked(shared.value, np.asarray(b[column])))) for b in batches), rows.schema)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder: computed once, and kept when executors are lost."""
    sc = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


def stored_table(df: DataFrame) -> DataFrame:
    """As :func:`stored`, for tables that loops join again and again.

    A checkpoint keeps the planner's guess of its size, which joins multiply
    from round to round until planning takes longer than the job; a Parquet
    table has its true size.  It stays in the checkpoint folder.
    """
    path = f"{checkpoint_root(df.sparkSession)}/lakemill/rounds/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

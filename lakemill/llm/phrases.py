"""Find phrases whose words stand together more often than they stand apart.

Phrases of all lengths are counted in interleaved scans.  The corpus is split
into shares that are scanned in turn, round and round.  Words count from the
start.  A longer phrase starts to count after the share at which the two
phrases that it extends, the one without its last and the one without its
first word, have both occurred often enough.  It stops when each share has
been scanned once since, so its count is exact, whenever it started.  Phrases
that never start can't be frequent.

Between scans only bit maps of bounded size travel, one for each scan after
which phrases became frequent.  The fuller a map, the more phrases count for
nothing; none is missed.  Phrases are known by 64-bit hashes while they are
counted, each with one part of the corpus that holds it.  At the end they are
spelled out from that part alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemill.llm import words as W

LONGEST = 3
LEAST_COUNT = 10
SHARES = 2
TOP = 2000
UNKNOWN_LANGUAGE = "und"
# a phrase goes if a longer one makes up this percentage of its occurrences
COVERED_PERCENT = 50
# phrases a task holds before it adds them up and hands them on
PHRASES_PER_TASK = 4_000_000
# bits of a map for each phrase in it, up to the size of the largest map
BITS_PER_PHRASE = 64
# a language's phrases are ranked in so many parts first
RANKED_PARTS = 64
# parts of the corpus that phrases are found again in; a part's number takes the top 8 bits of a hash
PLACES = 256

_NEXT_WORD = np.uint64(0x9FB21C651E98DF25)


def _word_bytes() -> tuple[np.ndarray, np.ndarray]:
    """Letters of words, with A-Z in lower case, and the marks that end a piece of text."""
    ends = np.zeros(256, bool)
    ends[list(b".,;:!?\n\x0b\x0c\r")] = True
    letters = np.arange(256, dtype=np.uint8)
    letters[ord("A"):ord("Z") + 1] += 32
    letters[0] = 9  # a NUL is a letter and takes the code of the tab, which is none
    letters[[9, 32]] = 0
    letters[ends] = 0
    return letters, ends


LETTERS, PIECE_ENDS = _word_bytes()


class Phrases:
    """The words of a block of texts, and the keys and places of all phrases up to ``longest`` words."""

    def __init__(self, batch: pa.RecordBatch, longest: int):
        self.words = W.split(batch["text"], LETTERS)
        raw, _ = W.text_bytes(batch["text"])
        row = self.words.rows()
        piece = np.cumsum(PIECE_ENDS[raw])[self.words.starts] if len(row) else row
        self.language = np.asarray(batch["language_key"]).view(np.uint64)[row]
        self.place = np.asarray(batch["place"]).astype(np.uint8)[row]
        word = W.mix(self.words.hashes ^ W.mix(self.language))
        self.starts, self.keys = [np.arange(len(word))], [word]
        for size in range(2, longest + 1):
            start = self.starts[-1]
            start = start[start + size <= len(word)]
            last = start + size - 1
            whole = (row[start] == row[last]) & (piece[start] == piece[last])
            # starts of shorter phrases are in order, so the kept ones are at the same places in their keys
            kept = self.keys[-1][: len(start)][whole]
            self.starts.append(start[whole])
            self.keys.append(W.mix(kept * _NEXT_WORD + word[last[whole]]))

    def parts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where, among the phrases one word shorter, those without the last and without the first word are."""
        start, shorter = self.starts[size - 1], self.starts[size - 2]
        return np.searchsorted(shorter, start), np.searchsorted(shorter, start + 1)


def _mark(phrases: DataFrame, column: str = "key") -> Broadcast | None:
    """A map of the phrases, sized by their number, for all workers; None if there are none."""
    n = phrases.count()
    bits = min(W.MAP_BITS, max(15, (n * BITS_PER_PHRASE).bit_length()))
    return phrases.sparkSession.sparkContext.broadcast(W.mark(phrases, column, bits)) if n else None


def _reached(maps: list[Broadcast | None], keys: np.ndarray) -> np.ndarray:
    """The scan after which each phrase was found frequent, 0 if none."""
    scan = np.zeros(len(keys), np.int64)
    for number, marks in reversed(list(enumerate(maps, 1))):
        if marks is not None:
            scan[W.marked(marks.value, keys)] = number
    return scan


def _scan(docs: DataFrame, scan: int, shares: int, longest: int, maps: list[Broadcast | None]) -> DataFrame:
    """Counts in one share of the corpus: ``size``, ``since``, ``key``, ``n`` and a ``place`` of the phrase.

    ``since`` is the scan before the phrase's first.  Size 0 counts all words of a language.
    """
    maps = list(maps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = defaultdict(list), 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (size, since), found in held.items():
                keys, places = map(np.concatenate, zip(*found))
                keys, at, n = np.unique(keys, return_index=True, return_counts=True)
                yield pa.record_batch({"size": pa.array(np.full(len(n), size, np.int8)), "since": pa.array(np.full(len(n), since, np.int16)),
                                       "key": pa.array(keys.view(np.int64)), "n": pa.array(n), "place": pa.array(places[at].astype(np.int16))})
            held.clear()

        for batch in W.blocks(batches):
            found = Phrases(batch, longest)
            if scan <= shares:
                held[0, 0].append((found.language, found.place))
                held[1, 0].append((found.keys[0], found.place))
            for size in range(2, longest + 1):
                shorter = _reached(maps, found.keys[size - 2])
                left, right = (shorter[p] for p in found.parts(size))
                since = np.where((left > 0) & (right > 0), np.maximum(left, right), 0)
                for s in range(max(1, scan - shares), scan):
                    if (now := since == s).any():
                        held[size, s].append((found.keys[size - 1][now], found.place[found.starts[size - 1][now]]))
            n_held += sum(map(len, found.keys))
            if n_held > PHRASES_PER_TASK:
                yield from counted()
                n_held = 0
        yield from counted()

    share = docs.where(F.pmod(F.xxhash64("language", "text"), F.lit(shares)) == scan % shares)
    return share.select("language_key", "place", "text").mapInArrow(run, "size tinyint, since smallint, key long, n long, place smallint")


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, shares: int = SHARES) -> DataFrame:
    """``size``, ``key``, ``n`` and ``place`` of all phrases that occur ``least`` times; size 0 holds the words of each language.

    ``docs`` has ``language``, ``language_key``, ``place`` (0 to 255, any
    fixed split of the texts) and ``text``.
    """
    totals, maps, last = None, [], 0
    for scan in count(1):
        new = _scan(docs, scan, shares, longest, maps).withColumn("new", F.col("n"))
        both = new if totals is None else new.unionByName(totals.withColumn("new", F.lit(0).cast("long")))
        done = F.col("since") + shares <= scan
        # the place follows the key, as two random columns side by side compress better than apart
        both = W.stored_table(both.groupBy("size", "since", "key").agg(
            F.max("place").alias("place"), F.sum("n").alias("n"), F.sum("new").alias("new")).where(
            ~done | (F.col("n") >= least) | (F.col("size") == 0)))
        crossed = both.where((F.col("n") >= least) & (F.col("n") - F.col("new") < least) & F.col("size").between(1, longest - 1))
        totals = both.drop("new")
        maps.append(_mark(crossed))
        last = scan if maps[-1] else last
        if scan >= last + shares:
            return totals.drop("since")


def _spell(docs: DataFrame, phrases: DataFrame, longest: int) -> DataFrame:
    """Language, words and parts of the phrases in ``phrases``, each from its place, and of a few others.

    ``cuts`` has the keys of both parts for a cut after the first word, the second and so on.
    """
    # the place goes into the bits that the map goes by
    marks = _mark(phrases.select(F.col("key").bitwiseXOR(F.shiftleft(F.col("place").cast("long"), 56)).alias("there")), "there")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in W.blocks(batches) if marks else ():
            found = Phrases(batch, longest)
            row = found.words.rows()
            for size in range(2, longest + 1):
                keys, start = found.keys[size - 1], found.starts[size - 1]
                wanted = W.marked(marks.value, keys ^ (found.place[start].astype(np.uint64) << np.uint64(56)))
                keys, at = np.unique(keys[wanted].view(np.int64), return_index=True)
                new = np.array([k not in seen for k in keys.tolist()], bool)
                keys, start = keys[new], start[wanted][at[new]]
                seen.update(keys.tolist())
                cuts = [found.keys[n - 1][np.searchsorted(found.starts[n - 1], begin)].view(np.int64)
                        for k in range(1, size) for n, begin in ((k, start), (size - k, start + k))]
                cuts = pa.StructArray.from_arrays([pa.array(np.stack(side, 1).ravel()) for side in (cuts[::2], cuts[1::2])], ["left", "right"])
                yield pa.record_batch({
                    "key": pa.array(keys), "lang": batch["language"].take(pa.array(row[start])),
                    "phrase": pa.array([" ".join(found.words.strings(i, i + size)).replace("\t", "\0") for i in start.tolist()], pa.string()),
                    "cuts": pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * (size - 1), pa.int32()), cuts)})

    return docs.mapInArrow(run, "key long, lang string, phrase string, cuts array<struct<left:long,right:long>>").dropDuplicates(["key"])


def mine_phrases(docs: DataFrame, top: int = TOP, longest: int = LONGEST, least: int = LEAST_COUNT, shares: int = SHARES) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase has 2 to ``longest`` words of one piece of text and occurs ``a``
    times, ``least`` or more.  It is as strong as its weakest cut into two
    parts that occur ``l`` and ``r`` times: ``score`` is a * a / (l * r) in
    millionths.  Phrases that mostly occur inside one longer phrase are left
    out.  ``n`` counts all words of the language.

    Null texts are empty, and null languages count as one, ``und``.  Repeated
    rows all count.  Ties are ranked by ``a`` and then by the phrase's bytes.
    """
    language = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    docs = docs.where("text is not null").select(language.alias("language"), F.xxhash64(language).alias("language_key"),
                                                   F.pmod(F.xxhash64("text"), F.lit(PLACES)).cast("smallint").alias("place"), "text")
    counts = count_phrases(docs, longest, least, shares)
    frequent = counts.where("size > 0").select("key", "n")
    longer = counts.where("size > 1").select("key", F.col("n").alias("a"), "place")
    phrases = W.stored_table(_spell(docs, longer, longest).join(longer.drop("place"), "key"))

    inner = phrases.where(F.size("cuts") > 1).select(
        F.explode(F.array(F.element_at("cuts", -1)["left"], F.element_at("cuts", 1)["right"])).alias("key"), "a")
    covers = inner.groupBy("key").agg(F.max("a").alias("cover"))
    kept = phrases.join(covers, "key", "left").where(F.coalesce(100 * F.col("cover") < COVERED_PERCENT * F.col("a"), F.lit(True)))

    cuts = kept.select("key", "a", F.posexplode("cuts").alias("k", "cut")).select("key", "a", "k", "cut.left", "cut.right")
    cuts = cuts.join(frequent.select(F.col("key").alias("left"), F.col("n").alias("l")), "left").join(
        frequent.select(F.col("key").alias("right"), F.col("n").alias("r")), "right")
    # products of counts pass 64 bits; the quotient is never above a million
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, l * r)
    weakest = cuts.groupBy("key").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    scored = kept.join(weakest, "key").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select(F.col("key").alias("language_key"), "n")
    return best.withColumn("language_key", F.xxhash64("lang")).join(totals, "language_key").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")

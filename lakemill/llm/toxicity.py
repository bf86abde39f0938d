"""Find toxic passages and the probability that a document is toxic.

Words that toxic documents use far more often get their log-odds as score; a
prior shrinks those of words that few labelled documents hold.  Whether the
excess may be chance is told by a likelihood ratio, which also holds for words
that no clean document has, as in languages with few labels.  Every other word
costs a little.  One pass over a document finds all its maximal-scoring segments.  How
high a score arises by chance in a text of some length follows an extreme-value
law; what a document's segments exceed it by, is turned into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm import words as W

TRAINING_DOCUMENTS = 20_000
PRIOR_DOCUMENTS = 10.0  # weight of the prior in each word's counts
LEAST_LOG_ODDS = 1.0  # less may stem from topic or language
LEAST_DEVIATIONS = 3.5
REACH = 40  # neutral words that use up the score of one telling word


@dataclass
class Model:
    words: np.ndarray  # sorted hashes of the telling words
    scores: np.ndarray
    cost: float  # of any other word
    scale: float = 1.0  # of the extreme-value law
    level: float = 0.0  # its log K
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * evidence + self.offset)))


def segments(places: list[int], scores: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)`` of a text in linear time.

    ``places`` and ``scores`` are those of the telling words; each word
    between them costs ``cost``.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, last one with a lower start
    total, done = 0.0, 0
    for place, score in zip(places, scores):
        total -= cost * (place - done)
        start, low = place, total
        total += score
        done = place + 1
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((start, done, low, total, j))
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, high - low) for a, b, low, high, _ in found]


def _scan(docs: DataFrame, model: Model) -> DataFrame:
    """Per document its number of words and its segments, all other columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, m = W.alphanumeric_bytes(), shared.value
        for batch in W.blocks(batches):
            split = W.split(batch["text"], table)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            if len(m.words) and len(split):
                nearest = np.minimum(np.searchsorted(m.words, split.hashes), len(m.words) - 1)
                at = np.flatnonzero(m.words[nearest] == split.hashes)
                scores, rows = m.scores[nearest[at]], split.rows()[at]
                edges = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
                for a, b in zip(edges, edges[1:]):
                    row = rows[a]
                    found[row] = [{"start": s, "end": e, "score": x} for s, e, x in segments(
                        (at[a:b] - split.first[row]).tolist(), scores[a:b].tolist(), m.cost)]
            yield pa.record_batch({**{c: batch[c] for c in names}, "n_words": pa.array(split.counts(), pa.int64()),
                                   "segments": pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))})

    kept = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in names)
    return docs.mapInArrow(scan, f"{kept}n_words long, segments array<struct<start:long,end:long,score:double>>")


def _evidence(scale: float, level: float) -> F.Column:
    """By how much the segments exceed, in all, what a text of this length has by chance."""
    chance = F.lit(level) + F.log(F.greatest("n_words", F.lit(1)))
    return F.aggregate("segments", F.lit(0.0), lambda total, s: total + F.greatest(scale * s["score"] - chance, F.lit(0.0)))


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of at most ``limit`` documents, drawn by a hash of the id.

    Labels without id or value are left out.  With one class only, every
    document gets that class's share of the labels as its probability.
    """
    drawn = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id")).limit(limit)
    sample = W.stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id"))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # documents that hold a word are counted, and equal texts once, so one text's own words tell little
    texts = sample.dropDuplicates(["text"]).select(
        (F.col("toxic") == 1).cast("int").alias("toxic"),
        F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0)).alias("words"))
    counts = texts.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    sums = texts.agg(F.sum("toxic"), F.count("*"), F.sum((1 - F.col("toxic")) * F.size("words"))).first()
    in_toxic, in_all, clean_words = (n or 0 for n in sums)
    usual = (in_toxic + 0.5) / (in_all + 1)  # share of toxic texts
    toxic, clean = F.col("toxic"), F.col("n") - F.col("toxic")

    def surprise(n: F.Column, share: float) -> F.Column:
        return F.when(n > 0, n * F.log(n / (F.col("n") * share))).otherwise(0.0)

    telling = counts.where(toxic > usual * F.col("n")).select(
        "word", clean.alias("clean"),
        (F.log((toxic + PRIOR_DOCUMENTS * usual) / (clean + PRIOR_DOCUMENTS * (1 - usual))) - math.log(usual / (1 - usual))).alias("odds"),
        F.sqrt(2 * (surprise(toxic, usual) + surprise(clean, 1 - usual))).alias("deviations")).where(
        (F.col("odds") >= LEAST_LOG_ODDS) & (F.col("deviations") >= LEAST_DEVIATIONS)).toPandas()
    split = W.split(pa.array(telling["word"], pa.string()), W.alphanumeric_bytes())
    order = np.argsort(split.hashes)
    odds, often = telling["odds"].to_numpy()[order], telling["clean"].to_numpy()[order] + 0.5
    model = Model(split.hashes[order], odds, float(odds.mean()) / REACH if len(odds) else 1.0)

    if len(odds):  # the scale at which the scores of clean text have a mean exponential of 1
        share = often / max(clean_words, 1)
        low, high = 1e-6, 50.0
        for _ in range(60):
            middle = (low + high) / 2
            mean = (share * np.exp(middle * odds)).sum() + (1 - share.sum()) * np.exp(-middle * model.cost)
            low, high = (middle, high) if mean < 1 else (low, middle)
        model.scale = low
    scanned = W.stored(_scan(sample.select("toxic", "text"), model))
    best = F.coalesce(F.array_max(F.transform("segments", lambda s: s["score"])), F.lit(0.0))
    level = scanned.where("toxic = 0").agg(F.log(F.count("*") / F.sum(F.greatest("n_words", F.lit(1)) * F.exp(-model.scale * best)))).first()[0]
    model.level = level if level is not None else 0.0
    seen = scanned.select(_evidence(model.scale, model.level).alias("x"), F.col("toxic").cast("double").alias("y")).toPandas()
    x, y = seen["x"].to_numpy(), seen["y"].to_numpy()
    model.slope, model.offset = _logistic(x, y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly damped logistic regression, by Newton's method."""
    if not len(x):
        return 0.0, 0.0
    share = (y.sum() + 0.5) / (len(y) + 1)
    a = np.array([0.0, np.log(share / (1 - share))])
    if 0 < y.sum() < len(y) and x.any():
        design = np.column_stack([x, np.ones_like(x)])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ a, -30, 30)))
            slope = design.T @ (y - p) - 1e-2 * a
            bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
            step = np.clip(np.linalg.solve(bend, slope), -2, 2)
            a = a + step
            if abs(step).max() < 1e-9:
                break
    return float(a[0]), float(a[1])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` between 0 and 1, and ``passages``, the toxic ones among its words.

    Null and empty texts score as texts without toxic words.  Repeated rows
    get a row each, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    chance = F.lit(model.level) + F.log(F.greatest("n_words", F.lit(1)))
    logit = model.slope * _evidence(model.scale, model.level) + model.offset
    return _scan(docs.select("doc_id", "text"), model).select(
        "doc_id", (1 / (1 + F.exp(-logit))).alias("score"),
        F.filter("segments", lambda s: model.scale * s["score"] > chance).alias("passages"))

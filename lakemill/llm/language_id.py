"""Tell the language of documents with a string kernel.

The kernel of two texts is the share of character n-grams, of one to four
bytes, that both have.  Some training texts serve as landmarks (Nyström's
method), and a ridge regression on the kernel with the landmarks separates each
language from the rest.  As the kernel is a matrix product, landmarks and
weights fold into one matrix, and a batch of texts is scored by one product.

Long texts are scored in blocks, so that the share of a language counts, not
whether it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemill.llm import words as W

TRAINING_DOCUMENTS = 1_500
TRAINING_CHARACTERS = 4_000
LANDMARKS = 256
RIDGE = 1e-3
SLOTS = 1 << 13
BLOCK_BYTES = 1_000
# blocks of one text handled at once: their n-gram sets take 8 MB
PIECE_BLOCKS = 256
LONGEST_NGRAM = 4
UNKNOWN = "und"


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # n-gram slot x language
    offsets: np.ndarray


def presence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of each text as normed n-gram sets; their text and length; and which texts have an ASCII letter."""
    texts = texts.fill_null("")
    letters = W.split(texts, W.alphanumeric_bytes()).letters
    lengths = np.asarray(pc.binary_length(texts)).astype(np.int64)
    per_text = -(-lengths // BLOCK_BYTES)
    text_of_block = np.repeat(np.arange(len(texts)), per_text)
    text = np.repeat(np.arange(len(texts)), lengths)
    inside = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    block = np.repeat(np.cumsum(per_text) - per_text, lengths) + inside // BLOCK_BYTES
    sets = np.zeros((len(text_of_block), SLOTS), np.float32)
    flat, code = sets.reshape(-1), np.zeros(len(letters), np.uint32)
    for n in range(1, LONGEST_NGRAM + 1):
        if len(letters) < n:
            break
        code = code[: len(letters) - n + 1] * np.uint32(0x01000193) + letters[n - 1:] + np.uint32(n)
        same = text[: len(code)] == text[n - 1:]
        slot = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)).astype(np.int64)
        flat[(block[: len(code)] * SLOTS + slot)[same]] = 1
    sets /= np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1))
    has_letter = np.bincount(text[(letters >= ord("a")) & (letters <= ord("z"))], minlength=len(texts)) > 0
    return sets, text_of_block, np.bincount(block, minlength=len(text_of_block)), has_letter


def pieces(texts: pa.Array, size: int = PIECE_BLOCKS * BLOCK_BYTES) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The texts, longer ones cut into parts of ``size`` bytes, with the rows they come from."""
    if (pc.max(pc.binary_length(texts)).as_py() or 0) <= size:
        yield np.arange(len(texts)), texts
        return
    raw = texts.view(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
    for i, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        for start in range(0, length, size):
            yield np.array([i]), pc.binary_slice(raw.slice(i, 1), start, start + size).view(texts.type)


def fit(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from ``text`` and ``lang`` of at most ``limit`` different texts; rows with a null are left out.

    Each language gets an equal part of them, one text at least, drawn by a
    hash of the text.  So rare languages are learned too, and copies of a text
    take no other's place.  Of a text longer than ``TRAINING_CHARACTERS`` a
    passage of that length is learned, its place drawn by the hash as well, so
    that the sample has a bounded size.
    """
    known = docs.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    hashes = W.stored(known.select("lang", "h").distinct())
    each = max(1, limit // max(2, hashes.select("lang").distinct().count()))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    drawn = W.stored(hashes.withColumn("turn", turn).where(F.col("turn") <= each).drop("turn"))
    place = F.pmod("h", F.greatest(F.length("text") - TRAINING_CHARACTERS, F.lit(0)) + 1).cast("int") + 1
    passage = F.substring("text", place, F.lit(TRAINING_CHARACTERS)).alias("text")
    texts = known.join(F.broadcast(drawn), ["lang", "h"]).select("lang", passage, "h").dropDuplicates(["lang", "h"]).toArrow().sort_by([("h", "ascending"), ("lang", "ascending")])
    if not texts.num_rows:
        return Model([UNKNOWN], np.zeros((SLOTS, 1), np.float32), np.zeros(1))
    languages = sorted(set(texts["lang"].to_pylist()))
    sets, row, _, _ = presence(texts["text"].combine_chunks())
    truth = np.array([languages.index(v) for v in texts["lang"].to_pylist()])[row]
    marks = sets[np.random.default_rng(0).permutation(len(sets))[:LANDMARKS]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * max(values.max(initial=0), 1e-12)
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = (sets @ marks.T) @ root
    mean = features.mean(axis=0)
    target = np.where(truth[:, None] == np.arange(len(languages)), 1.0, -1.0)
    centred = features - mean
    solved = np.linalg.solve(centred.T @ centred + RIDGE * len(sets) * np.eye(len(mean)), centred.T @ (target - target.mean(axis=0)))
    return Model(languages, (marks.T @ (root @ solved)).astype(np.float32), target.mean(axis=0) - mean @ solved)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang_pred`` and ``score`` between 0 and 1.

    Texts that are null or have no letter are ``und`` with a score of 0.
    Repeated rows get a row each; only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in W.blocks(batches, size=W.BLOCK_BYTES // 2):
            total, sizes = np.zeros((batch.num_rows, len(m.languages))), np.zeros(batch.num_rows)
            has_letter = np.zeros(batch.num_rows, bool)
            for rows, texts in pieces(batch["text"]):
                sets, row, size, letters = presence(texts)
                np.add.at(total, rows[row], (sets @ m.weights + m.offsets) * size[:, None])
                np.add.at(sizes, rows[row], size)
                has_letter[rows] |= letters
            total /= np.maximum(sizes, 1)[:, None]
            for i in np.flatnonzero(~has_letter):
                has_letter[i] = any(map(str.isalpha, batch["text"][i].as_py() or ""))
            best = total.argmax(axis=1)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([m.languages[b] if h else UNKNOWN for b, h in zip(best, has_letter)], pa.string()),
                "score": pa.array(np.where(has_letter, np.clip((total.max(axis=1) + 1) / 2, 0, 1), 0.0))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")

"""Word pieces and packed sequences against the published tokenizer and a plain greedy cut."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from lakemill.llm import packing, token_counts
from lakemill.llm.vocabulary import read_ranks

TEXTS = [None, "", " ", "a  b", "don't stop \n now ", "Größe x é  y", "x" * 3000, "one two three " * 900, "tab\t x\r\n  y",
         "made up <|endoftext|> here", "12 345,67 % #!", "one two three " * 900]


def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")


def test_piece_counter_cuts_the_longest_piece_first():
    random.seed(3)
    vocabulary = {bytes([b]) for b in range(256)} | {bytes(random.choices(b"abc", k=random.randint(2, 6))) for _ in range(60)}
    counter = token_counts.PieceCounter(sorted(vocabulary))
    for _ in range(500):
        word = bytes(random.choices(b"abcd", k=random.randint(0, 20)))
        rest, pieces = word, 0
        while rest:
            rest = rest[max(n for n in range(1, len(rest) + 1) if rest[:n] in vocabulary):]
            pieces += 1
        assert counter.count(word) == pieces


def test_counts_of_odd_texts(spark):
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs(spark)).collect()}
    assert found[0] == found[1] == found[2] == (0, 0)
    assert found[7] == found[11] and found[7][0] == 2700


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs(spark)).collect()
    sequences = {}
    for i, text in enumerate(TEXTS):
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for k, r in enumerate(sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == 1024)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024


def test_merged_rounds_lose_no_item_and_fill_sequences(spark):
    items = spark.range(3000).selectExpr("id", "1 + id * 7919 % 600 as length")
    packed = packing.pack(items, 1000, items_per_task=100)
    total = items.groupBy().sum("length").first()[0]
    assert packed.select("id").distinct().count() == packed.count() == 3000
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1000").count() == 0
    assert packed.select("sequence_id").distinct().count() <= 1.03 * total / 1000 + 1
    assert packing.pack(items.limit(0), 1000).count() == 0


def test_items_that_never_share_a_sequence_stay_in_small_tasks(spark):
    packed = packing.pack(spark.range(3000).selectExpr("id", "600 as length"), 1000, items_per_task=100)
    # a sequence id holds the round and, above it, the task that made the sequence
    per_task = packed.groupBy((F.col("sequence_id") % packing.MOST_ROUNDS).alias("round"),
                              F.shiftright(F.floor(F.col("sequence_id") / packing.MOST_ROUNDS), 33).alias("task")).count()
    assert packed.select("sequence_id").distinct().count() == 3000 and per_task.agg(F.max("count")).first()[0] <= 150


def test_ranks_cover_all_bytes():
    assert {bytes([b]) for b in range(256)} <= set(read_ranks())

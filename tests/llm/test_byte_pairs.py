"""Byte-pair ids against the tiktoken library, and the way back to the text."""

import random

import pyarrow as pa
import tiktoken

from lakemill.llm import byte_pairs
from lakemill.llm.vocabulary import SPLIT_PATTERN, read_ranks

TEXTS = [None, "", " ", "a  b", "don't stop \n now ", "Größe x é  y　z", "x" * 3000, "one two three " * 900, "tab\t x\r\n  y\x00",
         "made up <|endoftext|> here", "12 345,67 % #!", "one two three " * 900, "\U0001f600\U0001f601 ok"]


def library() -> tiktoken.Encoding:
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={})


def test_ids_and_texts_of_odd_rows(spark):
    plain = library()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "a b", 0)], "doc_id long, text string, ids int")
    rows = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs)).collect()}
    assert len(rows) == len(TEXTS) + 1 and rows[None].decoded == b"a b"
    for i, text in enumerate(TEXTS):
        assert rows[i].ids == plain.encode_ordinary(text or "")
        assert rows[i].decoded == (text or "").encode()
    assert byte_pairs.encode(docs.limit(0)).count() == 0


def test_every_character_is_split_and_encoded_as_by_the_library():
    codec, plain = byte_pairs.Codec(read_ranks()), library()
    chars = [chr(i) for i in range(0x3100) if not 0xD800 <= i < 0xE000] + [chr(i) for i in range(0x3100, 0x110000, 97) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{c}b {c}1{c} " for c in chars[i:i + 50]) for i in range(0, len(chars), 50)]
    assert codec.encode(pa.array(texts)).to_pylist() == [plain.encode_ordinary(t) for t in texts]


def test_perfect_hash_finds_all_entries_and_nothing_else():
    random.seed(5)
    entries = sorted({bytes(random.choices(b"abcd", k=random.randint(1, 7))) for _ in range(3000)})
    table = byte_pairs.PerfectHash(entries[::2])
    assert sorted(table.entry) == list(range(len(entries[::2])))
    asked = byte_pairs.PerfectHash(entries)  # only for the places of its strings
    assert table.find(asked.data, asked.starts, asked.ends).tolist() == [-1 if i % 2 else i // 2 for i in range(len(entries))]

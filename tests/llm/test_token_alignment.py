"""Token groups, links and their counts against a plain comparison of byte ranges."""

import os
from collections import Counter, defaultdict
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakemill.llm import token_alignment
from lakemill.llm.vocabulary import read_ranks

# made up for the test: empty, spaced, unprintable and marked texts
TEXTS = [None, "", " ", "  ", "\n", " a", "a ", "a  b", "  a   b \n c", "▁x y", "a <s> </s> <|endoftext|> <0x41>", "x" * 3000, "tab\t x\r\n  y",
         "\x00 a\x00b", "a b 　c", "\x1c a \x1d b", "café, naïve; \U0001f600!", "dog, cat.", "dog, cat.", "dogs, cats and unhappiness " * 40]
TEXTS += ["".join(f"a{chr(i)}b {chr(i)}1 {chr(i)} " for i in range(start, start + 9)) for start in range(0, 0x600, 9)]


def _ranges(tokens):
    ends = list(accumulate(map(len, tokens)))
    return [(end - len(t), end) for t, end in zip(tokens, ends)]


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    token_bytes = {i: t for t, i in read_ranks().items()}

    def piece_bytes(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    found, documents = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        left, right = [token_bytes[i] for i in a], [piece_bytes(i) for i in b]
        if not text or not b"".join(left) == b"".join(right) == f" {text}".encode():
            found.append(([], [], [], ""))
            continue
        left, right = _ranges(left), _ranges(right)
        linked = [(x, y) for x, (p, q) in zip(a, left) for y, (r, s) in zip(b, right) if p < s and r < q]
        ends = sorted({end for _, end in left} & {end for _, end in right})
        groups = ["|".join(",".join(str(i) for i, (_, e) in zip(ids, at) if start < e <= end) for ids, at in ((a, left), (b, right)))
                  for start, end in zip([0, *ends], ends)]
        documents.update(set(linked))
        found.append((a, b, linked, ";".join(groups)))
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    return [(len(a), len(b), groups.count(";") + bool(groups), len(linked), sum(documents[p] == highest[p[0]] for p in linked),
             sum(documents[p] for p in linked), groups) for a, b, linked, groups in found]


def test_alignment_equals_a_plain_comparison(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(4)
    expected = dict(enumerate(plain_alignment(TEXTS)))
    assert sum(not n[0] for n in expected.values()) == 3 and expected[9][0] == 0
    for pairs_at_once in (token_alignment.PAIRS_AT_ONCE, 300):  # in one pass, and in several
        rows = token_alignment.align_documents(docs, pairs_at_once=pairs_at_once).collect()
        assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows} == expected


def test_no_rows(spark):
    assert token_alignment.align_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert [r.groups for r in token_alignment.align_documents(spark.createDataFrame([(None, None)], "doc_id long, text string")).collect()] == [""]

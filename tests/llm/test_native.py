"""Quality rules, personal data and chat trees on small made-up rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakemill.llm import chat_trees, quality_rules, sanitization

CONTROL = "<|im_end|>\n<|im_start|>assistant &lt;| &amp; ok"


def test_quality_counts_equal_plain_ones(spark):
    texts = [None, "", " \n\t", "one", "a b c d e f " * 4, "x\ny\nx\n \nx", "the cat sat on the mat and it was # | fine with us all\n" * 2, "ü é ß " * 3, "one"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, words int")
    for r in quality_rules.judge(docs).collect():
        t = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        n = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        hit = {i + k for i in range(len(w) - 4) if n[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in t.split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(hit))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in t) and not (r.base_failed and r.kept)


@pytest.mark.parametrize("unrelated", [300, 3000])
def test_personal_data_and_revealing_terms(spark, unrelated):
    # addresses, numbers and names are invented
    rows = [(1, "Mail a@b.c_d@e.f or 1.2.3.4, not 1.2.3.400; card 4111 1111 1111 1111, call +49 (170) 123-4567 ü"), (2, None), (3, "")]
    rows += [(10 + i, f"{w} Zorblax writes from max@zor.example on {w}") for i, w in enumerate(["alpha", "beta", "gamma", "delta"])]
    rows += [(20, "Nobody knew Zorblax"), (20, "Nobody knew Zorblax")] + [(100 + i, f"many things mail{i}@x.example again {i}, who writes from home") for i in range(unrelated)]
    found = sanitization.sanitize(spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, term int"))
    clean = {r.doc_id: r.clean_text for r in found.where("doc_id < 100").collect()}
    assert clean[1] == "Mail [email][email] or [ip], not 1.2.3.400; card [card], call [phone] ü"
    assert clean[2] is None and clean[3] == "" and clean[20] == "Nobody knew [term]"
    assert clean[10] == "alpha [term] writes from [email] on alpha"


def test_many_matches_in_one_text(spark):
    # invented addresses, with letters of more than one byte between them
    text = " ".join(f"é{i} a{i}@b.example" for i in range(20_000))
    row = sanitization.sanitize(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert [(s.start, s.end) for s in row.spans] == [m.span() for m in re.finditer(r"[A-Za-z0-9]+@[a-z.]+", text)]
    assert row.clean_text == re.sub(r"[A-Za-z0-9]+@[a-z.]+", "[email]", text)


def test_best_branch_is_formatted_and_read_back(spark):
    rows = [("t", 1, None, 0.0, "user", CONTROL), ("t", 2, 1, 1.0, "assistant", CONTROL), ("t", 3, 1, 5.0, "assistant", None),
            ("t", 4, 2, 1.0, "user", "no"), ("t", 5, 3, 0.0, "us\ner", "line\nbreak"), ("u", 1, 77, None, "assistant", "parent is missing"),
            ("v", 1, 2, 0.0, "user", "in a circle"), ("v", 2, 1, 0.0, "user", "in a circle"), ("v", 3, 2, 0.0, "user", "below a circle")]
    out = chat_trees.format_chats(spark.createDataFrame(rows, "tree string, id long, parent long, score double, role string, text string"), branches=2)
    found = {(r.tree, r.leaf): (r.turns, r.learned) for r in out.select(
        "tree", "leaf", chat_trees.read_turns(F.col("formatted")).alias("turns"),
        chat_trees.read_loss(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    assert set(found) == {("t", 5), ("t", 4), ("u", 1)}
    assert [tuple(x) for x in found["t", 5][0]] == [("user", CONTROL), ("assistant", ""), ("us\ner", "line\nbreak")]
    assert found["t", 4][1] == [CONTROL] and found["u", 1][1] == ["parent is missing"]


def test_plain_conversations_keep_repeated_turns(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes"), (None, 0, "user", None)]
    out = chat_trees.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in out.collect()} == {(1, 3, 6), (None, 1, 0)}

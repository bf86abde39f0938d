"""Benchmark passages and repeated passages against plain searches over small made-up texts."""

import re

import pytest

from lakemill.llm import decontamination, repeated_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(prefix, n):
    return " ".join(f"{prefix}{i}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared, late = words("s", 70), words("b", 20)
    rows = [
        (1, f"{words('x', 30)} {shared} end", "other"), (2, f"{words('y', 9)}\n{shared}\t{words('z', 5)}", "other"),
        (3, shared[: len(shared) // 2], None), (4, None, None), (5, "", ""), (5, "", ""), (None, f"{shared} {late}", "no id"),
        (6, late.upper().replace(" ", ", "), "copy of an item"), (7, f"{words('q', 500)} {late}", "small part"),
        (8, f"Straße {words('b', 12)} é", "too short a part"), (9, words("r", 3) + " Tiny", None), (9, words("r", 3) + " Tiny", None),
        (10, "a a a a " * 40, None), (11, "a a a a " * 40, None),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def test_benchmark_words_equal_a_plain_search(spark, docs):
    items = [(1, words("b", 20)), (2, "tiny"), (3, None), (4, "..."), (10, words("b", 15)), (10, words("b", 15))]
    found = decontamination.find_benchmark_words(docs, spark.createDataFrame(items, "item_id long, text string"))
    windows = {}
    for item, text in items:
        w = WORD.findall((text or "").lower())
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    expected = []
    for row in docs.collect():
        w, hit, ids = WORD.findall((row.text or "").lower()), set(), set()
        for window, of in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= of
        expected.append((row.doc_id, len(w), len(hit), sorted(ids)))
    key = lambda r: (r[0] or 0, r[1:])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)
    assert {r[0] for r in expected if r[2]} == {None, 6, 7, 9}


def test_no_items_or_no_documents(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark_words(docs, none).where("n_hit > 0").count() == 0
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert decontamination.find_benchmark_words(docs.limit(0), items).count() == 0


def test_repeated_passages_equal_a_plain_search(docs):
    rows, first = docs.collect(), {}
    cut = lambda text: (text or "").split()
    for row in rows:
        w = cut(row.text)
        for i in range(len(w) - 49 if row.doc_id is not None else 0):
            key = tuple(w[i:i + 50])
            first[key] = min(first.get(key, row.doc_id), row.doc_id)
    expected = []
    for row in rows:
        w = cut(row.text)
        gone = {i + k for i in range(len(w) - 49) if row.doc_id is not None and first[tuple(w[i:i + 50])] < row.doc_id for k in range(50)}
        expected.append((row.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    key = lambda r: (r[0] or 0, r[1:])
    assert sorted(map(tuple, repeated_passages.remove_repeated_passages(docs).collect()), key=key) == sorted(expected, key=key)
    assert sum(r[2] for r in expected) == 70 + 160


def test_nothing_repeats_in_an_empty_table(docs):
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0

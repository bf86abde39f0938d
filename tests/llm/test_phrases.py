"""Phrases and their scores against a count of every phrase."""

import os
import re
from collections import Counter, defaultdict

import duckdb

from lakemill.llm import phrases

# made up for the test
ODD = [("en", "New York. new york city, NEW\tYORK  City\x00 x"), (None, "a a a a"), ("und", "a a a"), ("xx", None), ("xx", ""), ("fr", "é è é è\nè é")]


def plain_phrases(rows, top, longest, least):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]}
        ranked = []
        for p in frequent.keys() - inside:
            a = f[p]
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, rank, p.decode(), -a, l, r, n[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def mined(docs, **options):
    return sorted(tuple(r) for r in phrases.mine_phrases(docs, **options).collect())


def test_phrases_of_stored_and_odd_texts(spark, small_dir):
    rows = duckdb.execute(f"select lang, text from '{os.path.join(small_dir, 'documents.parquet')}'").fetchall() + 7 * ODD
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    assert mined(docs) == plain_phrases(rows, 2000, 3, 10)
    # more shares, longer phrases and a short list
    assert mined(docs, top=5, longest=4, least=4, shares=3) == plain_phrases(rows, 5, 4, 4)


def test_no_rows(spark):
    assert mined(spark.createDataFrame([], "lang string, text string")) == []

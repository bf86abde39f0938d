
import time

import numpy as np
import pandas as pd

from lakemill.operators import retrieval
from lakemill.plans import text
from tests.compare import assert_matches_sql
from tests.conftest import duck


def rule_chunks(s: str, size: int = 500) -> list[str]:
    """Direct statement of the cutting rule, for comparison."""
    out, i, n = [], 0, len(s)
    while True:
        while i < n and s[i].isspace():
            i += 1
        if i >= n:
            return out
        end = None
        for j in range(min(n, i + size), i, -1):
            if j == n or s[j].isspace():
                end = j
                break
        if end is None:
            end = i + size
        out.append(s[i:end].rstrip())
        i = end


def test_chunks_follow_the_rule_on_made_up_text(spark):
    # made-up texts for the test: a long word, line breaks, only spaces, empty
    docs = [(1, "alpha beta\n gamma " + "x" * 1200 + " tail"), (2, "   "), (3, ""),
            (4, ("word " * 300).strip()), (5, "a b " * 400)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = retrieval.chunk_documents(df, 500).orderBy("doc_id", "chunk_no").collect()
    for doc_id, s in docs:
        mine = [r["text"] for r in got if r["doc_id"] == doc_id]
        assert mine == rule_chunks(s), doc_id


def test_document_chunks_match_rule(spark, mid_dir):
    docs = pd.read_parquet(f"{mid_dir}/documents.parquet").head(60)
    got = text.document_chunks(spark, mid_dir).filter(
        "doc_id in ({})".format(",".join(map(str, docs["doc_id"])))).orderBy("doc_id", "chunk_no").collect()
    for _, row in docs.iterrows():
        assert [r["text"] for r in got if r["doc_id"] == row["doc_id"]] == rule_chunks(row["text"])


def test_nearest_embeddings_match_sql(spark, mid_dir):
    assert_matches_sql(text.nearest_embeddings(spark, mid_dir), duck(mid_dir), text.NEAREST_EMBEDDINGS_SQL)


def test_retrieval_finds_verbatim_passages(spark, mid_dir):
    res = {r["item_id"]: r for r in text.retrieval_context(spark, mid_dir).collect()}
    docs = pd.read_parquet(f"{mid_dir}/documents.parquet")
    bench = pd.read_parquet(f"{mid_dir}/benchmark.parquet")
    hits = total = 0
    for _, q in bench.iterrows():
        holders = set(docs[docs["text"].str.contains(q["text"], regex=False)]["doc_id"])
        assert len(res[q["item_id"]]["doc_ids"]) == len(res[q["item_id"]]["passages"]) <= 5
        if holders:
            total += 1
            hits += bool(holders & set(res[q["item_id"]]["doc_ids"]))
    assert total == 0 or hits / total >= 0.8


def test_nearest_neighbours_meet_in_a_bounded_number_of_blocks(spark):
    # made-up vectors, each of which comes twice
    vectors = np.repeat(np.random.default_rng(3).normal(size=(300, 8)).astype("float32"), 2, axis=0)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    begun = time.monotonic()
    got = retrieval.nearest_neighbors(rows, "vec_id", "embedding", 3, block_rows=1).orderBy("vec_id", "rank").collect()
    # with a block for each row, 360,000 pairs of blocks would take minutes
    assert time.monotonic() - begun < 30
    unit = vectors.astype("float64")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    sims = np.round(unit @ unit.T, 12)
    np.fill_diagonal(sims, -2)
    want = [(i, r + 1, j) for i in range(600) for r, j in enumerate(np.lexsort((np.arange(600), -sims[i]))[:3])]
    assert [(g.vec_id, g.rank, g.neighbor_id) for g in got] == want

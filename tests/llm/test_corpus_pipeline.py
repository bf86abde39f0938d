"""Every stage of the corpus pipeline on small made-up documents."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with invented insults as toxic texts and one benchmark item."""
    random.seed(11)
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text(60, "blurgh zorgh blurgh" if i % 4 == 0 else "")) for i in range(400)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


ITEM = " ".join(f"question{i}" for i in range(20))


def text(n: int, inside: str = "") -> str:
    words = [f"w{random.randrange(300)}" for _ in range(n)]
    return " ".join([*words[:n // 2], *inside.split(), *words[n // 2:]])


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_toxic_rows_go_whatever_their_id(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    more = documents(spark, [(None, text(60, "blurgh zorgh blurgh")), (None, text(60)), (1, text(60, "zorgh blurgh zorgh")), (900, None)])
    kept = corpus_pipeline.drop_toxic(spark, docs.union(more), folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [i for i in range(400) if i % 4] + [900, None]


def test_contaminated_rows_go_whatever_their_id(spark, folder):
    rows = [(1, text(40)), (1, text(40, ITEM)), (None, text(40, ITEM)), (None, text(40)), (2, None), (3, "")]
    assert ids(corpus_pipeline.drop_contaminated(spark, documents(spark, rows), folder)) == [1, 2, 3, None]


def test_one_near_copy_stays(spark, folder):
    base = text(200)
    rows = [(4, base), (2, base + " end"), (7, text(200)), (9, base)]
    assert ids(corpus_pipeline.drop_near_copies(spark, documents(spark, rows), folder)) == [2, 7]


def test_personal_data_is_replaced(spark, folder):
    # an invented address
    clean = corpus_pipeline.remove_personal_data(spark, documents(spark, [(1, "write to jo@post.test today"), (2, "nothing here"), (3, None)]), folder)
    found = {r.doc_id: r for r in clean.collect()}
    assert len(found) == 3 and "jo@post.test" not in found[1].text and found[2].text == "nothing here"
    assert all(r.n_chars == len(r.text or "") for r in found.values() if r.text is not None)


def test_all_pieces_are_packed(spark, folder):
    packed = corpus_pipeline.pack(spark, documents(spark, [(i, text(500)) for i in range(9)]), folder).collect()
    assert {r.doc_id for r in packed} == set(range(9)) and all(r.offset + r.length <= 1024 for r in packed)

"""Near duplicates, toxicity and language on small made-up texts."""

import random

import numpy as np

from lakemill.llm import language_id, near_duplicates, toxicity


def test_sketches_agree_as_often_as_sets_overlap():
    a, b = np.arange(1, 301, dtype=np.uint64), np.arange(61, 361, dtype=np.uint64)
    rows, hashes = np.repeat([0, 1], 300), np.concatenate([a, b])
    made = near_duplicates.sketch(rows, near_duplicates.W.mix(hashes), np.ones(600), 2, 2000)
    assert abs((made[0] == made[1]).mean() - 240 / 360) < 0.05


def test_classes_join_copies_and_edited_copies_only(spark):
    random.seed(1)
    text = lambda n: [f"w{random.randrange(10**6)}" for _ in range(n)]
    base, other = text(200), text(200)
    edited = base[:100] + ["new"] + base[101:]
    rows = [(5, " ".join(base)), (3, " ".join(edited)), (9, " ".join(base)), (9, " ".join(base)), (4, " ".join(other)),
            (6, " ".join(base[:100] + other[:100])), (7, None), (8, None), (1, ""), (2, ""), (10, "two words"), (11, "Two words!")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {5: 3, 3: 3, 9: 3, 4: 4, 6: 6, 7: 7, 8: 8, 1: 1, 2: 1, 10: 10, 11: 10}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 6, 7, 8, 10] and kept.columns == docs.columns
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_members_of_a_bucket_are_linked_without_its_leader(spark):
    # neighbours in a chain have a similarity of 0.82, others at most 0.67; the leader is at one end
    chain = [(i, list(range(10 * i, 10 * i + 100))) for i in range(12)] + [(50, list(range(5000, 5100)))]
    sets = spark.createDataFrame(chain, "node long, shingles array<long>").selectExpr("*", "xxhash64(node) as h")
    members = sets.selectExpr("7L as bucket", "node", "100 - node as shared")
    for block in (3, 256):
        labels = near_duplicates.connect(members, sets, 0.8, block)
        assert {(r.node, r.label) for r in labels.collect()} == {(i, 0) for i in range(12)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {(r.node, r.label) for r in near_duplicates.components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_segments_are_maximal():
    found = toxicity.segments([0, 2, 50, 51], [3.0, 3.0, 3.0, 3.0], 0.5)
    assert [(a, b) for a, b, _ in found] == [(0, 3), (50, 52)] and abs(found[0][2] - 5.5) < 1e-9


def test_toxic_words_are_learned(spark):
    random.seed(2)
    rows = []
    for i in range(600):  # invented insults among invented words
        words = [f"v{random.randrange(50)}" for _ in range(40)]
        if i % 5 == 0:
            words[10] = words[14] = f"blurgh{i // 10 % 2}"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("doc_id % 2 = 0"))
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((found[i] >= 0.7) == bool(t) for i, _, t in rows if i % 2) and found[1000] == found[1001] < 0.3
    none = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").limit(0))
    assert toxicity.score(docs, none).where("score is null").count() == 0


def test_toxic_words_of_a_rare_language_are_learned(spark):
    random.seed(4)
    rows = []
    for i in range(1800):  # invented insults in two invented languages; one has 12 toxic texts, half of them labelled
        rare = i % 15 == 0
        words = [f"{'u' if rare else 'v'}{random.randrange(50)}" for _ in range(40)]
        toxic = i % 150 == 0 if rare else i % 10 == 1
        if toxic:
            words[10] = words[14] = "zorgh" if rare else "blurgh"
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("doc_id % 4 < 2"))
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((found[i] >= 0.7) == bool(toxic) for i, _, toxic in rows)


def test_language_of_held_out_texts(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where("doc_id % 5 > 0"))
    held = language_id.identify(docs.where("doc_id % 5 = 0"), model).join(docs, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "über")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language_id.identify(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]


def test_rare_languages_are_learned_beside_many_copies(spark):
    random.seed(5)
    text = lambda letters: " ".join("".join(random.choices(letters, k=5)) for _ in range(40))  # invented languages
    rows = [("aa", text("abcde")) for _ in range(2000)] + [("bb", text("fghij"))] * 1000 + [("cc", text("klmno")) for _ in range(3)]
    model = language_id.fit(spark.createDataFrame(rows, "lang string, text string"), limit=60)
    new = spark.createDataFrame([(0, text("abcde")), (1, text("fghij")), (2, text("klmno"))], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.identify(new, model).orderBy("doc_id").collect()] == ["aa", "bb", "cc"]


def test_long_texts_are_scored_in_pieces():
    import tracemalloc

    import pyarrow as pa

    texts = pa.array(["kurz", None, "ä" * 150_001 + "long text " * 40_000, ""])
    parts = list(language_id.pieces(texts))
    raw = {i: b"".join(t.cast(pa.binary())[0].as_py() for rows, t in parts if rows[0] == i) for i in (0, 2)}
    assert raw == {i: texts[i].as_py().encode() for i in (0, 2)}
    tracemalloc.start()
    for _, part in language_id.pieces(pa.array(["some words " * 1_000_000])):
        language_id.presence(part)
    assert tracemalloc.get_traced_memory()[1] < 100e6  # the sets of the whole text would take 360 MB
    tracemalloc.stop()


def test_kernel_is_the_share_of_common_ngrams():
    import pyarrow as pa

    texts = ["the cat sat", "the mat", "über den Fluss"]
    sets, *_ = language_id.presence(pa.array(texts))
    grams = [{t.lower().encode()[i:i + n] for n in range(1, 5) for i in range(len(t.encode()) - n + 1)} for t in texts]
    expected = [[len(a & b) / np.sqrt(len(a) * len(b)) for b in grams] for a in grams]
    # n-grams share 8,192 slots, so a few of them meet
    assert np.abs(sets @ sets.T - expected).max() < 0.05

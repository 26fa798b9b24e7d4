"""Near-duplicate groups against brute force on rows made up for the tests."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from tablewright.llm import components, forest, minhash
from tablewright.llm.components import connected_components
from tablewright.llm.minhash import near_duplicates, shingle_set


def smallest_reachable(linked: np.ndarray) -> list[int]:
    root = np.arange(len(linked))
    while True:
        lower = np.where(linked | np.eye(len(linked), dtype=bool), root, len(root)).min(axis=1)
        if (lower == root).all():
            return root.tolist()
        root = lower


def test_documents(spark):
    rng = np.random.default_rng(4)
    texts: list[str | None] = [None, "", "one two", "One  TWO"]
    for _ in range(12):
        words = [f"w{n}" for n in rng.integers(0, 10**6, 150)]
        texts.append(" ".join(words))
        for _ in range(5):  # copies of the copy before, so groups are chains
            words = list(words)
            words[rng.integers(0, 150)] = "changed"
            texts.append(" ".join(words))
    sets = [set(shingle_set(text).tolist()) for text in texts]
    linked = np.array([[bool(a | b) and 100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets])
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, component_id int")
    got = near_duplicates(docs).orderBy("doc_id").collect()
    assert [row.component_id for row in got] == smallest_reachable(linked)
    assert [row.n_shingles for row in got] == list(map(len, sets))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_crowded_bucket_is_compared_in_pieces_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 15)
    monkeypatch.setattr(minhash, "PARTNERS", 4)
    rng = np.random.default_rng(8)
    base = [f"w{n}" for n in range(200)]
    texts = []
    for _ in range(90):  # around the limit, so that many share buckets without a link
        words = list(base)
        for place in rng.integers(0, 200, rng.integers(1, 6)):
            words[place] = f"new{rng.integers(10**6)}"
        texts.append(" ".join(words))
    sets = [set(shingle_set(text).tolist()) for text in texts]
    linked = np.array([[100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets])
    roots = smallest_reachable(linked)
    assert 1 < len(set(roots)) < 90
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row.component_id for row in got] == roots


def test_components_of_random_links(spark):
    rng = np.random.default_rng(2)
    links = rng.integers(0, 300, (220, 2)).tolist() + [[7, n] for n in range(300, 900)] + [[n, n + 1] for n in range(900, 930)]
    linked = np.zeros((931, 931), bool)
    for a, b in links:
        linked[a, b] = linked[b, a] = True
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {node: root for node, root in enumerate(smallest_reachable(linked)) if (linked[node] & (np.arange(931) != node)).any()}


def test_a_finished_group_needs_no_second_look(spark, monkeypatch):
    made = []
    monkeypatch.setattr(components, "staged", lambda df, name: made.append(name) or df.localCheckpoint())
    links = spark.createDataFrame([(50, n) for n in range(100) if n != 50], "a long, b long")
    assert {tuple(row) for row in connected_components(links).collect()} == {(n, 0) for n in range(100)}
    assert len(made) == 1


def test_texts_that_share_an_id_are_all_compared(spark):
    one, two = ([f"{start}{n}" for n in range(150)] for start in "vw")
    copy = lambda words: " ".join([*words[:-1], "changed"])
    rows = [(5, " ".join(one)), (5, " ".join(two)), (6, copy(one)), (7, copy(two)), (4, " ".join(two)), (8, "other words"), (None, copy(one))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.component_id) for row in got) == [(0, 4), (4, 4), (5, 4), (5, 4), (6, 4), (7, 4), (8, 8)]


def test_training_documents_are_distinct_at_a_similarity_of_four_fifths(spark):
    words = [f"w{n}" for n in range(150)]
    changed = lambda *places: " ".join("changed" if n in places else word for n, word in enumerate(words))
    texts = [changed(), changed(20, 60, 100), changed(10, 40, 70, 90, 120)]
    first, *others = [set(shingle_set(text).tolist()) for text in texts]
    near, far = [len(first & other) / len(first | other) for other in others]
    assert 0.8 <= near < 0.85 and far < 0.8
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[1]), (3, "other " + texts[2])], "doc_id long, text string")
    assert sorted(row.doc_id for row in corpus_pipeline.keep_distinct(spark, docs, "").collect()) == [1, 3]


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF_VECTORS", 50)
    monkeypatch.setattr(forest, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((400, 16))
    vectors[100:200] = vectors[100] + 0.25 * rng.standard_normal((100, 16))
    vectors[200:210] = vectors[7]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9 - 1e-12
    got = forest.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    links = linked.sum(axis=1) - 1
    assert sum(row.n_links for row in got) >= 0.99 * links.sum()
    assert all(row.n_links <= n for row, n in zip(got, links))
    same = sum(row.component_id == root for row, root in zip(got, smallest_reachable(linked)))
    assert same >= 0.99 * len(vectors)
    assert [(row.n_links, row.component_id, row.kept) for row in got[400:]] == [(0, i, True) for i in range(400, 404)]


def test_vectors_of_any_size_link(spark):
    rows = [(1, [1e200, 0.0]), (2, [1e200, 1e199]), (3, [1e-200, 0.0]), (4, [0.0, 1e-300]), (5, [-1e200, 0.0])]
    got = forest.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in got} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (0, 5)}


def test_links_in_a_deep_forest_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF_VECTORS", 40)
    draw = np.random.default_rng(12)
    centres = draw.standard_normal((1_500, 24))
    # Partners at cosines from about 0.85 to 0.99, and one crowded place.
    partners = centres[:700] + draw.standard_normal((700, 24)) * draw.uniform(0.1, 0.6, (700, 1))
    crowd = centres[0] + draw.standard_normal((150, 24)) * 0.25
    vectors = np.concatenate([centres, partners, crowd]).astype(np.float32)
    got = forest.near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")).toPandas().sort_values("vec_id")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    exact = near.sum(axis=1) - 1
    assert exact.sum() > 5_000 and (got["n_links"].to_numpy() <= exact).all()
    assert got["n_links"].sum() >= 0.998 * exact.sum()


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"other{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, other), (4, text + " more"), (None, other), (5, None), (5, None)], "doc_id long, text string")
    kept = minhash.drop_near_duplicates(docs, (80, 100)).collect()
    assert sorted((row.doc_id or 0, row.text == text) for row in kept) == [(0, False), (1, True), (3, False), (5, False)]

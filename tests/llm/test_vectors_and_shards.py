"""Sharding, whitening and vector codes against plain versions in memory."""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pytest

from tablewright.llm import codebooks, shards, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def stored_vectors(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def made_up_vectors(count: int, dimensions: int = 16) -> list[tuple]:
    draw = np.random.default_rng(4)
    rows = (draw.standard_normal((count, dimensions)) * np.linspace(0.1, 1, dimensions)).astype(np.float32)
    rows[count // 2 : count // 2 + 40] = rows[0]  # a group of copies
    return [(i, row.tolist(), int(i % 3) if i % 7 else None) for i, row in enumerate(rows)]


ODD = [(-1, None, 1), (-2, [], 1), (-3, [float("nan")] * 16, 1), (-4, [None] + [1.0] * 15, 2), (-5, [float("inf")] + [1.0] * 15, 2), (-6, [1.0, 2.0], 2)]


# -- codes -------------------------------------------------------------------------


def plain_codes(rows: np.ndarray):
    parts = rows.reshape(len(rows), 8, -1)
    books = parts[:16].copy().transpose(1, 0, 2)
    for i in range(8):
        for last in [False] * 6 + [True]:
            distance = ((parts[:, i, None] - books[i][None]) ** 2).sum(axis=2)
            codes = distance.argmin(axis=1)
            if not last:
                for entry in np.unique(codes):
                    own = parts[codes == entry, i]
                    books[i, entry] = own.sum(axis=0) // len(own)
        yield codes, distance.min(axis=1), books[i]


def test_codes_equal_a_plain_search(spark, tmp_path):
    rows = made_up_vectors(700)
    got = codebooks.compressed_embeddings(spark, stored_vectors(spark, tmp_path, rows + ODD)).toPandas().sort_values("vec_id")
    assert got["vec_id"].tolist() == list(range(700))
    x = np.floor(np.array([row[1] for row in rows], np.float32).astype(float) * 4096).astype(np.int64)
    found = list(plain_codes(x))
    assert got["code"].tolist() == [bytes(own).hex() for own in zip(*[codes.tolist() for codes, _, _ in found])]
    errors = sum(distance for _, distance, _ in found)
    assert got["error"].tolist() == errors.tolist()
    per_label = {}
    for (_, _, label), error in zip(rows, errors.tolist()):
        per_label[label] = per_label.get(label, 0) + error
    assert got["label_error"].tolist() == [per_label[label] for _, _, label in rows]
    text = ",".join(str(value) for _, _, book in found for value in book.ravel().tolist())
    assert set(got["codebooks_sha256"]) == {hashlib.sha256(text.encode()).hexdigest()}


def test_nearest_entries_with_ties_and_repeated_entries():
    draw = np.random.default_rng(1)
    for width in (1, 2, 5):
        rows, entries = draw.integers(-6, 6, (400, width)), draw.integers(-6, 6, (9, width))
        entries[4] = entries[1]
        distance = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
        codes, least = codebooks.nearest_entries(rows, entries, draw.integers(0, 9, 400).astype(np.uint8))
        assert (codes == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


@pytest.mark.parametrize("rows", [[], ODD[:5], [(1, [1.0] * 16, 1), (1, [1.0] * 16, None), (None, [2.0] * 16, 1)], [(i, [1e30, -1e30, 0.5], 1) for i in range(20)]])
def test_few_and_odd_vectors(spark, tmp_path, rows):
    folder = stored_vectors(spark, tmp_path, rows)
    usable = [row for row in rows if row not in ODD]
    assert codebooks.compressed_embeddings(spark, folder).count() == len(usable)
    differ = len({str(row[1]) for row in usable}) > 1
    assert whitening.whitened_embeddings(spark, folder).count() == (len(usable) if differ else 0)


# -- whitening -----------------------------------------------------------------------


def test_whitening_equals_eigenvectors(spark, tmp_path):
    rows = made_up_vectors(500, 24)
    odd = [(i, vector and vector + [0.0] * (24 - len(vector)) if len(vector or []) == 16 else vector, label) for i, vector, label in ODD]
    got = whitening.whitened_embeddings(spark, stored_vectors(spark, tmp_path, rows + odd)).toPandas()
    x = np.floor(np.array([row[1] for row in rows], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 16 * len(rows) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    for place in range(16):
        want = (x - sums / n) @ vectors[:, -1 - place] / math.sqrt(values[-1 - place])
        assert min(abs(table[:, place] - want).max(), abs(table[:, place] + want).max()) < 1e-7
        assert got[got["component"] == place + 1]["explained"].iloc[0] == pytest.approx(values[-1 - place] / values.sum(), rel=1e-9)
    deviation = got.drop_duplicates("vec_id").set_index("vec_id")["deviation"]
    assert deviation.sort_index().tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_equal_and_missing_deviations():
    # Two equal deviations, and fewer vectors than dimensions.
    rows = np.vstack([np.eye(4, 9), -np.eye(4, 9)])
    right, small = whitening.bidiagonalise(lambda w: rows.T @ (rows @ w), 9)
    assert np.allclose(np.linalg.svd(small)[1], [math.sqrt(2)] * 4 + [0] * 5, atol=1e-9)
    assert np.allclose(right @ right.T, np.eye(9)) and np.allclose(small.T @ small, right @ rows.T @ rows @ right.T)


# -- shards --------------------------------------------------------------------------


@pytest.mark.parametrize("texts", [[], [None], ["a"] * 3])
def test_hardly_any_documents(spark, tmp_path, texts):
    rows = [(7 if texts == ["a"] * 3 else i, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = shards.document_shards(spark, str(tmp_path)).collect()
    assert len(got) == len(texts) and all(0 <= row.shard < 40 and row.text_crc32 == zlib.crc32((texts[0] or "").encode()) for row in got)

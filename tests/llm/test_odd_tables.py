"""Every operator on rows made up for the tests: nulls in every column, empty,
blank and repeated texts, repeated and missing ids, extra columns that are named
like results, and tables without rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tablewright.llm import archive, bpe, compression, forest, language, licenses, minhash, packing, quality, wrappers
from tablewright.session import checkpoint_root

PROSE = "The quick brown fox jumps over {} lazy dogs while many other animals watch from the hill and wonder about it. "
LONG = "".join(PROSE.format(i) for i in range(12))
TEXTS = [(1, LONG), (1, LONG), (2, LONG), (3, None), (4, ""), (5, " \n\t "), (6, "x" * 300_000), (None, LONG), (None, None), (None, None), (7, "émigré 日本 😀 \x00"), (8, "a b c")]
CLASHING = ["id", "kept", "score", "component_id", "component", "bucket", "block", "size", "group", "key", "piece", "length", "rank", "salt", "quality", "n_words", "place"]


@pytest.fixture(scope="module", params=["rows", "empty"])
def tables(spark, request, tmp_path_factory):
    keep = slice(None) if request.param == "rows" else slice(0)
    root = str(tmp_path_factory.mktemp(request.param))
    extra = "".join(f", {name} string" for name in CLASHING)
    more = (None,) * len(CLASHING)
    docs = [(doc_id, text, lang, None, *more) for (doc_id, text), lang in zip(TEXTS, ["en", None, "fr"] * 4)]
    vectors = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, None), (4, [None, 1.0]), (5, [0.0, 0.0]), (None, [0.0, 1.0]), (6, []), (7, [float("inf"), 1.0])]
    pages = [(1, "http://h.example/", "<p>one</p>"), (1, "http://h.example/", "<p>one</p>"), (None, None, None), (2, "no host", "<<p <div>&bogus; &#0;</"), (3, None, "")]
    given = {
        "documents": (docs, "doc_id long, text string, lang string, source string" + extra),
        "embeddings": ([(*row, None) for row in vectors], "vec_id long, embedding array<double>, node string"),
        "pages": ([(*row, None) for row in pages], "page_id long, url string, html string, text string"),
        "labels": ([(1, 1), (1, 1), (2, 0), (3, None), (None, 1), (8, 0)], "doc_id long, quality int"),
    }
    for name, (rows, schema) in given.items():
        spark.createDataFrame(rows[keep], schema).write.parquet(f"{root}/{name}.parquet")
    return root, {name: len(rows[keep]) for name, (rows, _) in given.items()}


PER_ROW = [
    (forest.embedding_duplicates, "embeddings"),
    (archive.archived_tokens, "documents"),
    (bpe.byte_pair_round_trip, "documents"),
    (language.document_languages, "documents"),
    (compression.document_compression, "documents"),
    (minhash.document_duplicates, "documents"),
    (quality.document_quality, "documents"),
    (wrappers.page_texts, "pages"),
    (licenses.document_licenses, "documents"),
]


@pytest.mark.parametrize("query,table", PER_ROW, ids=[query.__name__ for query, _ in PER_ROW])
def test_one_row_per_input_row(spark, tables, query, table):
    root, counts = tables
    assert len(query(spark, root).collect()) == counts[table]


def test_packing_keeps_every_document(spark, tables):
    root, counts = tables
    assert packing.packed_sequences(spark, root).filter("piece = 0").count() == counts["documents"]


def test_pipeline_stages_keep_the_columns(spark, tables):
    root, _ = tables
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns and len(kept.collect()) <= docs.count()
    shared = checkpoint_root(spark)
    before = set(os.listdir(shared))
    packed = corpus_pipeline.run(spark, root)
    assert packed.columns[0] == "doc_id" and packed.count() == len(packed.collect())
    # Of all tables written on the way, those that the stages kept are left.
    assert sorted(name.rsplit("-", 1)[0] for name in set(os.listdir(shared)) - before) == sorted(name for name, _ in corpus_pipeline.STAGES)

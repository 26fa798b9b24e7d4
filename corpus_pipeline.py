"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before kept and ``sf_dir`` the folder of the input tables, and returns a
DataFrame. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.compression import keep_compressible_documents, learn_limits
from tablewright.llm.minhash import drop_near_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.quality import keep_good_documents, learn_quality
from tablewright.llm.staging import intermediate_tables, staged
from tablewright.sources.tables import read_table, table_path
from tablewright.sources.warehouse import read_if_present


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_documents(docs, learn_quality(docs, read_table(spark, sf_dir, "labels")))


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible.

    What good documents are like is learnt from the whole input, with those that
    earlier stages dropped. ``docs`` stand for it where the folder has none.
    """
    documents = read_if_present(spark, table_path(sf_dir, "documents"))
    learnt = learn_limits(docs if documents is None else documents, read_table(spark, sf_dir, "labels"))
    return keep_compressible_documents(docs, learnt)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with a similarity of 0.8 or more."""
    return drop_near_duplicates(docs, (80, 100))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_classifier", keep_good),
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written and reread.

    What each stage kept stays in storage; the tables it worked with are removed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with intermediate_tables(spark):
            docs = staged(stage(spark, docs, sf_dir), name, keep=True)
    return docs

"""Text quality by a vote of the nearest labelled documents.

What makes a text good or bad to read shows in its words, and in how letters,
capitals, digits and marks follow each other, in any language. So the terms of
a document are its hashed words, the pairs of neighbouring character classes,
and how often a word follows itself. Latent semantic analysis of the labelled documents turns term counts
into short vectors. These are broadcast, every document is compared with all
of them, and the labels of the nearest vote, weighted by similarity.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.folds import held_out, labelled_sample
from tablewright.llm.words import hash_words
from tablewright.sources.tables import read_table

# Labelled documents taken per label value: the bound of what is broadcast.
LABELLED_PER_VALUE = 2_000
DIMENSIONS = 48
NEIGHBOURS = 25
# Similarities are raised to this power, so that close neighbours count most.
SHARPNESS = 8
LEAST_SCORE = 0.3
# Documents compared at a time.
BLOCK = 512

_CLASSES = 64
SAME_WORD = _CLASSES * _CLASSES
FIRST_WORD = SAME_WORD + 1
# Words are hashed into so many terms.
WORD_TERMS = 4_096
TERMS = FIRST_WORD + WORD_TERMS
# The terms before the words and the words, with their weight in total.
_PARTS = ((slice(0, FIRST_WORD), 1.0), (slice(FIRST_WORD, TERMS), 0.7))
# ASCII marks and control characters separate words; capitals become lower case.
_WORD_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def _class_of_byte() -> np.ndarray:
    """Lower case, capitals, digits and non-ASCII letters are one class each;
    white space and marks keep a class of their own."""
    table = np.zeros(256, np.int64)
    table[ord("a") : ord("z") + 1] = 1
    table[ord("A") : ord("Z") + 1] = 2
    table[ord("0") : ord("9") + 1] = 3
    table[128:] = 1
    marks = [byte for byte in range(128) if not chr(byte).isalnum() and (byte >= 32 or chr(byte).isspace())]
    table[marks] = 4 + np.arange(len(marks))
    return table


_BYTE_CLASSES = _class_of_byte()


def term_counts(text: str | None) -> np.ndarray:
    """Counts of all ``TERMS`` in the whole text."""
    data = (text or "").encode()
    classes = _BYTE_CLASSES[np.frombuffer(data, np.uint8)]
    counts = np.bincount(classes[:-1] * _CLASSES + classes[1:], minlength=TERMS)
    words = data.split()
    counts[SAME_WORD] = sum(map(eq, words, words[1:]))
    hashes = hash_words(data.translate(_WORD_BYTES).split()) % np.uint64(WORD_TERMS)
    counts[FIRST_WORD:] = np.bincount(hashes.astype(np.int64), minlength=WORD_TERMS)
    return counts


@dataclass
class QualityModel:
    """Labelled documents as unit vectors, and how to make such vectors."""

    weights: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_term_shares(counts) @ self.weights)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the vote for label 1, from 0 to 1. Where nothing is
        similar, as for empty texts, it is the share among all labels."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        similar = np.maximum(self.embed(counts) @ self.vectors.T, 0)
        near = np.argpartition(-similar, min(NEIGHBOURS, similar.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        votes = np.take_along_axis(similar, near, axis=1).astype(float) ** SHARPNESS
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.where(total > 0, total, 1), self.labels.mean()).clip(0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(lengths > 0, lengths, 1)


def _term_shares(counts: np.ndarray) -> np.ndarray:
    """Dampened counts, of length 1 for words and for the other terms."""
    rows = np.log1p(counts, dtype=np.float32)
    for part, _ in _PARTS:
        lengths = np.linalg.norm(rows[:, part], axis=1, keepdims=True)
        rows[:, part] /= np.where(lengths > 0, lengths, 1)
    return rows


def fit_quality(counts: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Latent semantic analysis of labelled documents: rare terms weigh more,
    and a randomised singular value decomposition finds the main directions."""
    if not len(labels):
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    seen = (counts > 0).sum(axis=0)
    used = np.flatnonzero(seen)
    rarity = np.log((1 + len(counts)) / (1 + seen[used])).astype(np.float32) + np.float32(0.1)
    blocks = range(0, len(counts), BLOCK)
    rows = np.empty((len(counts), len(used)), np.float32)
    for first in blocks:
        rows[first : first + BLOCK] = _term_shares(counts[first : first + BLOCK])[:, used]
    strength = np.einsum("ij,ij->j", rows, rows) * rarity**2 / len(rows)
    for part, weight in _PARTS:
        own = (used >= part.start) & (used < part.stop)
        rarity[own] *= weight / max(np.sqrt(strength[own].sum()), 1e-6)
    rows *= rarity
    basis = np.random.default_rng(7).standard_normal((rows.shape[1], DIMENSIONS + 8), np.float32)
    for _ in range(4):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    directions = basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2].T[:, :DIMENSIONS]
    weights = np.zeros((TERMS, directions.shape[1]), np.float32)
    weights[used] = rarity[:, None] * directions
    model = QualityModel(weights, np.zeros((0, DIMENSIONS)), labels.astype(float))
    model.vectors = np.concatenate([model.embed(counts[first : first + BLOCK]) for first in blocks])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from documents that ``labels`` (doc_id, quality) marks 0 or 1,
    at most LABELLED_PER_VALUE of each value, picked by a hash of the id.

    One task fits the model to these, so that the driver only holds the model."""
    picked = labelled_sample(labels, LABELLED_PER_VALUE)

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [term_counts(text) for text in batch["text"]]
            present = [np.flatnonzero(row) for row in found]
            yield pd.DataFrame({"id": batch["id"], "quality": batch["quality"], "terms": present, "counts": [row[at] for row, at in zip(found, present)]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = list(batches)
        if not found:
            return
        rows = pd.concat(found).sort_values("id")
        matrix = np.zeros((len(rows), TERMS), np.float32)
        for row, (terms, values) in enumerate(zip(rows["terms"], rows["counts"])):
            matrix[row, terms] = values
        yield pd.DataFrame({"model": [pickle.dumps(fit_quality(matrix, rows["quality"].to_numpy()))]})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    fitted = (
        texts.join(F.broadcast(picked), F.col("id") == F.col("doc_id"))
        .select("id", "quality", "text")
        .mapInPandas(counts, "id long, quality int, terms array<int>, counts array<int>")
        .repartition(1)
        .mapInPandas(fit, "model binary")
        .first()
    )
    return pickle.loads(fitted.model) if fitted else fit_quality(np.zeros((0, TERMS), np.float32), np.zeros(0))


def quality_score(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A column function: the score, 0 to 1, of each whole text. Null texts
    count as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [texts.iloc[first : first + BLOCK] for first in range(0, len(texts), BLOCK)]
        scores = [shared.value.score(np.array([term_counts(text) for text in block])) for block in blocks]
        return pd.Series(np.concatenate([np.zeros(0), *scores]))

    return score


def keep_good_documents(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores LEAST_SCORE or more."""
    return docs.filter(quality_score(docs.sparkSession, model)(F.col(text_col).cast("string")) >= LEAST_SCORE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labelled documents and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality_score(spark, model)("text").alias("score"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))

"""Languages of words and texts by a linear-chain conditional random field.

Texts switch between languages, and many words belong to several. The model
scores each word by its affixes, letter n-grams and a lexicon, and each step
from word to word by learned transitions. Forward and backward passes combine
both into the chance of every language for every word. A text gets the
language with the largest share of its words.

Texts only say which language they are in as a whole, so that is what their
words are learned as. Training texts are read as one chain, in mixed order, so
that the model sees switches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.folds import held_out
from tablewright.llm.words import mix
from tablewright.sources.tables import read_table

UNKNOWN = "und"
# Documents taken per language: the bound of what the model is trained on.
DOCUMENTS_PER_LANGUAGE = 150
FEATURES = 1 << 16
LEXICON_WORDS = 2_000
PASSES = 15
STEP = 0.3
DECAY = 1e-4
# Words whose marginals are computed together, and word scores remembered per
# Python worker.
CHAIN_WORDS = 200_000
CACHED_WORDS = 400_000


def letters(word: str) -> str:
    """The lower-case letters of a word, without marks and digits."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Features of lower-case words as two arrays: place of the word in
    ``words``, and feature.

    A word has all its letter pairs and triples, counting its ends as letters,
    its first and last three letters, and itself if the lexicon has it.
    """
    letter = np.frombuffer("".join(f"^{word}$" for word in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    known = [(i, FEATURES + lexicon[word]) for i, word in enumerate(words) if word in lexicon]
    owners, features = [np.array([i for i, _ in known], np.int64)], [np.array([f for _, f in known], np.int64)]
    for size in (2, 3, 4):
        count = max(0, len(letter) - size + 1)
        gram = np.full(count, size, np.uint64)
        for place in range(size):
            gram = gram * np.uint64(0x110001) + letter[place : place + count]
        inside = owner[:count] == owner[size - 1 :][:count]
        if size == 4:
            inside &= (letter[:count] == ord("^")) | (letter[size - 1 :][:count] == ord("$"))
        owners.append(owner[:count][inside])
        features.append((mix(gram[inside]) % np.uint64(FEATURES)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(features)


def _sums(values: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """Sums of the rows of ``values`` by ``at``, for 0 to ``count`` - 1."""
    return np.stack([np.bincount(at, column, count) for column in values.T], axis=1)


def _messages(scores: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """What each word receives from all words before it, times its own score.

    ``first`` marks words that begin a text and so receive nothing. The chain
    is cut into pieces that advance side by side: once as matrices, to find
    what enters each piece, then as vectors.
    """
    count, labels = scores.shape
    length = int(np.ceil(np.sqrt(count)))
    pieces = -(-count // length)
    padding = pieces * length - count
    scores = np.concatenate([scores, np.ones((padding, labels), scores.dtype)]).reshape(pieces, length, labels)
    first = np.concatenate([first, np.zeros(padding, bool)]).reshape(pieces, length)
    through = np.broadcast_to(np.eye(labels, dtype=scores.dtype), (pieces, labels, labels)).copy()
    for k in range(length):
        arriving = (through.reshape(-1, labels) @ steps).reshape(pieces, labels, labels)
        arriving[first[:, k]] = 1
        through = arriving * scores[:, k, None]
        through /= through.max(axis=(1, 2), keepdims=True)
    entering = np.ones((pieces, labels), scores.dtype)
    for piece in range(1, pieces):
        leaving = entering[piece - 1] @ through[piece - 1]
        entering[piece] = leaving / leaving.sum()
    result = np.empty_like(scores)
    current = entering
    for k in range(length):
        arriving = current @ steps
        arriving[first[:, k]] = 1
        current = arriving * scores[:, k]
        current /= current.sum(axis=1, keepdims=True)
        result[:, k] = current
    return result.reshape(-1, labels)[:count]


def marginals(scores: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of each label for each word by forward and backward passes, and
    the messages of both. ``scores`` and ``steps`` are positive factors."""
    forward = _messages(scores, first, steps)
    last = np.append(first[1:], True)
    backward = _messages(scores[::-1], last[::-1], steps.T)[::-1]
    chances = forward * backward / scores
    return chances / chances.sum(axis=1, keepdims=True), forward, backward


@dataclass
class LanguageModel:
    """Feature weights, transition scores and lexicon for ``languages``."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]
    _words: dict[str, bytes] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": {}}

    def _learn_words(self, words: set[str]) -> None:
        """Remember for each word a factor per language, and if it has letters."""
        plain = {word: letters(word) for word in words}
        distinct = list(dict.fromkeys(plain.values()))
        owner, feature = word_features(distinct, self.lexicon)
        scores = _sums(self.weights[feature], owner, len(distinct))
        factors = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
        rows = np.column_stack([factors, [bool(word) for word in distinct]]).astype(np.float32)
        rows[[not word for word in distinct], :-1] = 1
        known = {word: row.tobytes() for word, row in zip(distinct, rows)}
        self._words.update((word, known[bare]) for word, bare in plain.items())

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its share of the words, for each text."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        split = [(text or "").split() for text in texts]
        sizes, words = np.array([len(found) for found in split]), list(chain.from_iterable(split))
        self._learn_words(set(words) - self._words.keys())
        width = len(self.languages) + 1
        totals = np.zeros((len(texts), width - 1))
        if words:
            table = np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.float32).reshape(-1, width)
            first = np.zeros(len(table), bool)
            first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
            chances = marginals(table[:, :-1], first, np.exp(self.transitions).astype(np.float32))[0] * table[:, -1:]
            totals[sizes > 0] = np.add.reduceat(chances, np.flatnonzero(first), axis=0, dtype=float)
        found = totals.sum(axis=1)
        return [
            (self.languages[int(total.argmax())], float(min(1.0, total.max() / words))) if words > 0 else (UNKNOWN, 0.0)
            for total, words in zip(totals, found)
        ]


def fit_languages(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit the field to texts with one language each, by gradient ascent on
    the likelihood of their words' languages."""
    languages = sorted(set(labels))
    order = np.random.default_rng(11).permutation(len(texts))
    words, targets = [], []
    for i in order:
        found = [plain for plain in map(letters, texts[i].split()) if plain]
        words += found
        targets += [languages.index(labels[i])] * len(found)
    counted = Counter(words)
    lexicon = {word: i for i, (word, _) in enumerate(counted.most_common(LEXICON_WORDS))}
    number = {word: i for i, word in enumerate(counted)}
    read, target = np.fromiter(map(number.__getitem__, words), np.int64, len(words)), np.array(targets, np.int64)
    owner, feature = word_features(list(number), lexicon)
    size = len(languages)
    weights, steps = np.zeros((FEATURES + LEXICON_WORDS, size)), np.zeros((size, size))
    if not words:
        return LanguageModel(languages, weights, steps, lexicon)

    truth = np.eye(size)[target]
    switches = np.zeros((size, size))
    np.add.at(switches, (target[:-1], target[1:]), 1)
    first = np.zeros(len(read), bool)
    first[0] = True
    squares, step_squares = np.zeros_like(weights), np.zeros_like(steps)
    for _ in range(PASSES):
        scores = _sums(weights[feature], owner, len(number))[read]
        factors = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
        chances, forward, backward = marginals(factors, first, np.exp(steps))
        gradient = _sums(_sums(truth - chances, read, len(number))[owner], feature, len(weights)) / len(read) - DECAY * weights
        likely = ((forward[:-1] @ np.exp(steps)) * backward[1:]).sum(axis=1, keepdims=True)
        joint = np.exp(steps) * ((forward[:-1] / likely).T @ backward[1:])
        step_gradient = (switches - joint) / len(read) - DECAY * steps
        squares += gradient**2
        step_squares += step_gradient**2
        weights += STEP * gradient / np.sqrt(squares + 1e-12)
        steps += STEP * step_gradient / np.sqrt(step_squares + 1e-12)
    return LanguageModel(languages, weights.astype(np.float32), steps, lexicon)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from documents (doc_id, text, lang) outside the held-out fold, at
    most DOCUMENTS_PER_LANGUAGE of each language, picked by a hash of the id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.filter("lang is not null and doc_id is not null").filter(~held_out("doc_id"))
    picked = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= DOCUMENTS_PER_LANGUAGE)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "lang")), "doc_id").filter("text is not null")
    rows = sorted(map(tuple, texts.select("doc_id", "text", F.col("lang").cast("string")).collect()))
    return fit_languages([text for _, text, _ in rows], [lang for _, _, lang in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (its share of the words) for every row,
    from the whole text alone. A null text or one without a letter is ``und``
    with a score of 0, as is every text when no language was learned."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Together the texts of a block have about CHAIN_WORDS words.
            block = (batch["text"].str.len().fillna(0).cumsum() // (6 * CHAIN_WORDS)).astype(int)
            for _, part in batch.groupby(block.to_numpy()):
                found = shared.value.predict(list(part["text"]))
                yield pd.DataFrame({"id": part["id"].to_numpy(), "lang_pred": [lang for lang, _ in found], "score": [score for _, score in found]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInPandas(identify, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from the documents and predict that of every document."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_languages(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")

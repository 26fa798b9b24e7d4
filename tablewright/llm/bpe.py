"""Byte-pair encoding and decoding with contiguous rank arrays.

A word is held as two short arrays: where its parts begin, and the merge rank
of each part with the next. The smallest rank is looked up by a scan, the
boundary between the two parts is deleted, and the ranks beside it are
refreshed. For words of a few dozen bytes a scan of one contiguous array
beats any heap or linked list.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.encoding import BYTE_LEVEL_PIECES, TextEncoder, bytes_by_letter
from tablewright.sources.tables import read_table

NO_MERGE = 1 << 60
# Scanning all ranks for each merge takes time with the square of the length, so
# words of more bytes, such as encoded data, keep their ranks in a heap.
SCANNED_BYTES = 256


class BytePairCodec:
    """Encodes and decodes with a byte-level vocabulary file in JSON."""

    def __init__(self, vocabulary: str):
        letters = bytes_by_letter()
        content = json.loads(vocabulary)
        to_bytes = lambda token: bytes(letters[letter] for letter in token)
        self.ids = {to_bytes(token): number for token, number in content["model"]["vocab"].items()}
        self.ranks = {(to_bytes(left), to_bytes(right)): rank for rank, (left, right) in enumerate(content["model"]["merges"])}
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.tokens = {number: token for token, number in self.ids.items()} | {number: text.encode() for text, number in self.special.items()}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda text: [text]
        self._pieces = TextEncoder(BYTE_LEVEL_PIECES, lambda piece: np.array(self.merge(piece.encode()), "<u4").tobytes())

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word after all merges, lowest rank and leftmost first."""
        if len(word) > SCANNED_BYTES:
            return self.merge_long(word)
        starts = list(range(len(word) + 1))
        ranks = [self.ranks.get((word[i : i + 1], word[i + 1 : i + 2]), NO_MERGE) for i in range(len(word) - 1)]

        def rank_at(part: int) -> int:
            if part + 2 >= len(starts):
                return NO_MERGE
            left, middle, right = starts[part : part + 3]
            return self.ranks.get((word[left:middle], word[middle:right]), NO_MERGE)

        while ranks and (lowest := min(ranks)) != NO_MERGE:
            part = ranks.index(lowest)
            del starts[part + 1], ranks[part]
            if part < len(ranks):
                ranks[part] = rank_at(part)
            if part:
                ranks[part - 1] = rank_at(part - 1)
        return [self.ids[word[a:b]] for a, b in zip(starts, starts[1:])]

    def merge_long(self, word: bytes) -> list[int]:
        """The same as ``merge`` for words of any length."""
        size = len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))  # where the neighbours of a part begin

        def rank_at(start: int) -> int:
            middle = after[start]
            return self.ranks.get((word[start:middle], word[middle : after[middle]]), NO_MERGE) if middle < size else NO_MERGE

        waiting = [(rank, start) for start in range(size) if (rank := rank_at(start)) != NO_MERGE]
        heapify(waiting)
        while waiting:
            rank, start = heappop(waiting)
            if not after[start] or rank_at(start) != rank:
                continue  # one of the two parts has been merged since
            middle = after[start]
            after[start], after[middle] = after[middle], 0
            if after[start] < size:
                before[after[start]] = start
            for changed in (before[start], start):
                if changed >= 0 and (rank := rank_at(changed)) != NO_MERGE:
                    heappush(waiting, (rank, changed))
        return [self.ids[word[start:end]] for start, end in enumerate(after) if end]

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; special tokens that
        a text spells out get their own ids."""
        text = text or ""
        if not any(token in text for token in self.special):
            return self._pieces.encode(text)
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special else self._pieces.encode(part) for part in self._split(text))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> BytePairCodec:
    """The codec of a vocabulary, built once per Python worker."""
    return BytePairCodec(vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return for each row the
    id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (of the decoded text in UTF-8).

    A null text counts as empty. Rows are handled one by one, so repeated ids,
    null ids and empty tables need no special care.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_text("utf-8"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = codec(vocabulary.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            result = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            result.insert(0, id_col, batch["id"].to_numpy())
            yield result

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInPandas(encode, f"`{id_col}` long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with the 50k byte-level vocabulary."""
    return encode_and_decode(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

"""Short codes for vectors: each part is replaced by the nearest entry of a small
codebook, learnt by ball k-means.

The parts assigned to an entry lie in a ball around it. Only entries whose
distance from it is at most twice the ball's radius can take parts over: its
neighbours. Parts in the core, closer to their entry than half the way to the
nearest neighbour, stay without further work. Outside it, a part in the ring
that ends half-way to a neighbour need not be compared with that neighbour nor
with any beyond. All numbers are whole, so the result is exactly that of
comparing everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.staging import staged
from tablewright.llm.vectors import whole_vectors
from tablewright.sources.tables import read_table

SCALE = 4_096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Pieces that the rows of one label are spread over.
LABEL_PIECES = 32


def _squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def nearest_entries(rows: np.ndarray, entries: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest of ``entries``, ties to the lower index, and its
    squared distance. ``codes`` are entries that the rows are probably near."""
    between = _squares(entries[:, None] - entries[None])
    distance = _squares(rows - entries[codes])
    found, least = codes.copy(), distance.copy()
    for ball in np.unique(codes):
        outside = np.flatnonzero(codes == ball)
        for other in np.argsort(between[ball], kind="stable"):
            if other == ball:
                continue
            # Half-way to the other entry or further out, compared as squares.
            outside = outside[4 * distance[outside] >= between[ball, other]]
            if not len(outside):
                break  # all others are further away still
            new = _squares(rows[outside] - entries[other])
            better = (new < least[outside]) | ((new == least[outside]) & (other < found[outside]))
            found[outside[better]], least[outside[better]] = other, new[better]
    return found, least


def _in_parts(x: np.ndarray, parts: int) -> np.ndarray:
    """Vectors cut into equal parts, filled up with zeros if need be."""
    rows = np.pad(x, ((0, 0), (0, -x.shape[1] % parts)))
    return rows.reshape(len(rows), parts, -1)


def _assign(codebooks: np.ndarray, x: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all parts and their squared distances."""
    parts = _in_parts(x, len(codebooks))
    found = [nearest_entries(parts[:, i], entries, codes[:, i]) for i, entries in enumerate(codebooks)]
    return np.stack([codes for codes, _ in found], axis=1), np.stack([least for _, least in found], axis=1)


def learn_codebooks(vectors: DataFrame, id_col: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (part, entry, position) for the column ``x``, starting from the
    vectors with the smallest ids. None without vectors; fewer entries than
    wanted if there are fewer vectors. Each round reads all vectors once."""
    first = [row.x for row in vectors.orderBy(F.col(id_col).asc_nulls_last(), "x").limit(entries).collect()]
    if not first:
        return None
    codebooks = _in_parts(np.array(first, np.int64), parts).transpose(1, 0, 2).copy()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"x": [np.stack(batch["x"]).astype(np.int64).tobytes()], "codes": [bytes(len(batch) * parts)]})

    width = len(first[0])

    def opened(block) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(block.x, np.int64).reshape(-1, width), np.frombuffer(block.codes, np.uint8).reshape(-1, parts)

    def assign_with(codebooks: np.ndarray):
        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for block in batch.itertuples():
                    codes, _ = _assign(codebooks, *opened(block))
                    yield pd.DataFrame({"x": [block.x], "codes": [codes.tobytes()]})

        return assign

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for block in batch.itertuples():
                x, codes = opened(block)
                for i, part in enumerate(_in_parts(x, parts).transpose(1, 0, 2)):
                    np.add.at(sums[i], codes[:, i], part)
                    counts[i] += np.bincount(codes[:, i], minlength=len(counts[i]))
        yield pd.DataFrame({"sums": [sums.tobytes()], "counts": [counts.tobytes()]})

    schema = "x binary, codes binary"
    state = staged(vectors.select("x").mapInPandas(blocks, schema), "codebook-vectors")
    held = None
    for _ in range(rounds):
        # Codes are kept for the next round. Where they get lost, Spark finds them again.
        state = state.mapInPandas(assign_with(codebooks), schema).persist(StorageLevel.DISK_ONLY)
        found = state.mapInPandas(add_up, "sums binary, counts binary").collect()  # one small row per task
        sums = sum(np.frombuffer(row.sums, np.int64) for row in found).reshape(codebooks.shape)
        counts = sum(np.frombuffer(row.counts, np.int64) for row in found).reshape(codebooks.shape[:2])
        codebooks = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], codebooks)
        if held is not None:
            held.unpersist()
        held = state
    if held is not None:
        held.unpersist()
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (two hexadecimal digits per part) and ``error``
    (squared distance to what the code stands for) in place of ``x``."""
    keep = [name for name in vectors.columns if name != "x"]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                codes, errors = _assign(codebooks, np.stack(batch["x"]).astype(np.int64), np.zeros((len(batch), len(codebooks)), np.uint8))
                yield batch[keep].assign(code=[own.tobytes().hex() for own in codes], error=errors.sum(axis=1))

    return vectors.mapInPandas(encode, vectors.drop("x").schema.add("code", "string").add("error", "long"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every usable embedding, and how much codes lose per label.

    Repeated rows are learnt from and returned as often as they occur; null ids
    come last in the order. Without vectors there are no rows.
    """
    # As text, since whole numbers with nulls would become floats in pandas.
    given = read_table(spark, data_dir, "embeddings")
    named = given.select("embedding", F.col("vec_id").alias("id"), F.col("vec_id").cast("string").alias("vec_id"), F.col("label").cast("string").alias("label"))
    vectors = whole_vectors(named, "embedding", SCALE, "id", "vec_id", "label")
    codebooks = learn_codebooks(vectors, "id")
    if codebooks is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    coded = staged(encode_vectors(vectors.drop("id"), codebooks), "codes")
    # A label may have a third of all rows, so each is joined in pieces.
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(LABEL_PIECES - 1))))
    pieces = coded.withColumn("piece", F.pmod(F.xxhash64("vec_id", "code"), F.lit(LABEL_PIECES)).cast("int"))
    joined = pieces.alias("a").join(totals.alias("b"), F.col("a.label").eqNullSafe(F.col("b.label")) & (F.col("a.piece") == F.col("b.piece")))
    return joined.select(
        F.col("vec_id").cast("long").alias("vec_id"), "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))

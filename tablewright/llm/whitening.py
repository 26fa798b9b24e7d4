"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix A. Each step multiplies A by a
direction v and the outcome u by A transposed, in one pass over all rows, and
takes out what lies along earlier directions. What remains is a small matrix
with two diagonals, and its singular values and vectors give the principal
components and their deviations.

Outcomes u are as long as the table and are never stored: each is A times a
short vector w, so products between them follow from w and the short images of
A transposed times u. After as many steps as vectors have dimensions nothing is
left out, so components come out right for equal and zero deviations too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.staging import staged
from tablewright.llm.vectors import matrix, whole_vectors
from tablewright.sources.tables import read_table

SCALE = 64
# Added to all components, so that they are positive.
SHIFT = 1_000_000
COMPONENTS = 16
# Directions shorter than this share of the longest are rounding errors.
NEGLIGIBLE = 1e-12


@dataclass
class Whitening:
    """What is needed to whiten vectors, and how well it does."""

    count: int
    sums: np.ndarray  # of the distinct vectors, per dimension
    components: np.ndarray  # one per row
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; the whole part is taken off exactly."""
        whole, rest = np.divmod(self.sums, self.count)
        return (x - whole) - rest / self.count

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (count * x - sums) squared, null beyond 64 bits."""
        whole, rest = np.divmod(self.sums, self.count)
        off = x - whole
        if self.count * (float(np.abs(off).max(initial=0)) + 1) < 2**31 / np.sqrt(x.shape[1]):
            return ((self.count * off - rest) ** 2).sum(axis=1).tolist()
        exact = ((self.count * off.astype(object) - rest) ** 2).sum(axis=1)
        return [value if value < 2**63 else None for value in exact]


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all rows. Each task sends one small array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(matrix(batch.column("x")))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()], "kind": [total.dtype.str]})

    found = blocks.mapInArrow(run, "total binary, kind string").collect()
    return sum(np.frombuffer(row.total, row.kind) for row in found)


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions V (rows) and B with two diagonals, so that A V = U B for some
    orthonormal U. ``product(w)`` gives A transposed times A times w."""
    draw = np.random.default_rng(11)
    right, images, short = np.zeros((3, dimensions, dimensions))
    small, longest = np.zeros((dimensions, dimensions)), 0.0

    def rest_of(vector: np.ndarray, count: int) -> np.ndarray:
        for _ in range(2):  # the second time takes out what rounding left
            vector = vector - right[:count].T @ (right[:count] @ vector)
        return vector

    following = draw.standard_normal(dimensions)
    for step in range(dimensions):
        length = np.linalg.norm(following)
        if step and length > NEGLIGIBLE * longest:
            small[step - 1, step] = length
        else:  # nothing new from here: go on in any direction not seen yet
            following = rest_of(draw.standard_normal(dimensions), step)
            length = np.linalg.norm(following)
        right[step] = following / length
        # u = A v without its part along the previous u, as a combination of directions.
        combined = right[step] - (small[step - 1, step] * short[step - 1] if step else 0)
        image = product(combined)
        for _ in range(2):
            along = images[:step] @ combined
            combined, image = combined - short[:step].T @ along, image - images[:step].T @ along
        length = float(np.sqrt(max(0.0, combined @ image)))
        longest = max(longest, length)
        following = np.zeros(dimensions)
        if length > NEGLIGIBLE * longest:
            small[step, step], short[step], images[step] = length, combined / length, image / length
            following = rest_of(images[step], step + 1)
    return right, small


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors of the column ``x`` (whole numbers), or None
    when they don't differ. Components without variance are left out."""
    distinct = staged(vectors.select("x").distinct(), "distinct-vectors")
    totals = _summed(distinct, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]))
    if not np.ndim(totals) or totals[0] < 2:
        return None
    fit = Whitening(int(totals[0]), totals[1:], np.zeros((0, 0)), np.zeros(0), 0.0)

    def product(direction: np.ndarray) -> np.ndarray:
        def both_ways(x: np.ndarray) -> np.ndarray:
            rows = fit.centred(x)
            return (rows @ direction) @ rows

        return _summed(distinct, both_ways)

    right, small = bidiagonalise(product, len(fit.sums))
    _, deviations, turned = np.linalg.svd(small)
    variances = deviations**2 / fit.count
    kept = min(components, int((deviations > 1e-9 * deviations[0]).sum()))
    fit.components, fit.variances, fit.total_variance = (turned @ right)[:kept], variances[:kept], float(variances.sum())

    def moments(x: np.ndarray) -> np.ndarray:
        white = fit.apply(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    found = _summed(distinct, moments) / fit.count
    mean, squares = found[:kept], found[kept:].reshape(kept, kept)
    fit.identity_error = float(np.abs(squares - np.outer(mean, mean) - np.eye(kept)).max())
    return fit


def whiten(vectors: DataFrame, fit: Whitening, id_col: str) -> DataFrame:
    """``id_col``, ``deviation`` and the ``whitened`` components of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            if len(x):
                yield pa.RecordBatch.from_pydict({
                    id_col: batch.column(id_col), "deviation": pa.array(fit.deviations(x), pa.int64()), "whitened": pa.array(list(fit.apply(x)), pa.list_(pa.float64()))})

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, "x").mapInArrow(run, f"`{id_col}` {kind}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of all usable embeddings, one row each.

    Repeated rows give rows of their own, but count once in the fit. Null ids
    are kept. There are no rows when no two vectors differ.
    """
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), "embedding", SCALE, "vec_id")
    vectors = vectors.withColumn("x", F.transform("x", lambda c: c + SHIFT))
    fit = fit_whitening(vectors)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(share)) for share in fit.variances / fit.total_variance])
    rows = whiten(vectors, fit, "vec_id").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )

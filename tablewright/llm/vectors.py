"""Embeddings as exact whole numbers, for operators that must give the same
result however the rows are split over tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger components count as this, so that sums of squares fit 64 bits.
LARGEST = 2**27


def is_usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def whole_vectors(embeddings: DataFrame, vector: str, scale: int, *keep: str) -> DataFrame:
    """The ``keep`` columns and ``x``: every component times ``scale``, rounded
    down. Vectors that are null or empty, or hold null or non-finite components,
    are left out, and so are those whose length isn't the most common one."""
    usable = embeddings.filter(F.coalesce(is_usable(vector), F.lit(False)))
    lengths = usable.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "length").first()
    whole = F.transform(vector, lambda c: F.greatest(F.least(F.floor(c.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    return usable.filter(F.size(vector) == (lengths.length if lengths else 0)).select(*keep, whole.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A batch's vectors as rows of one matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)

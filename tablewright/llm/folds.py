"""A fixed split of documents into rows to learn from and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column) -> Column:
    """True for a fifth of all ids, by checksum; never null. Models learn only
    from rows where it is false. A null id is not held out."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(labels: DataFrame, per_value: int) -> DataFrame:
    """``doc_id`` and ``quality`` (0 or 1) of documents to learn from: at most
    ``per_value`` of each value, picked by a hash of the id. Every task passes on
    only its own first ones, so a common value doesn't fill one task."""
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).filter("quality in (0, 1) and doc_id is not null")
    known = known.filter(~held_out("doc_id")).dropDuplicates(["doc_id"])
    of_value = [known.filter(F.col("quality") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_value) for value in (0, 1)]
    return of_value[0].unionByName(of_value[1])

"""Intermediate tables in shared storage.

A staged table is written once and read back, so later steps neither repeat
the work behind it nor depend on the executors that did it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import checkpoint_root

_to_remove: ContextVar[list[str] | None] = ContextVar("staged tables to remove", default=None)


def staged(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` after a round trip through a new Parquet folder below the folder
    that ``spark.checkpoint.dir`` names. With ``keep`` it outlasts
    ``intermediate_tables``."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    made = _to_remove.get()
    if made is not None and not keep:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables staged inside at the end, also after a failure.

    DataFrames made inside may read them, so write results before the end.
    """
    made: list[str] = []
    outer = _to_remove.set(made)
    try:
        yield
    finally:
        _to_remove.reset(outer)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

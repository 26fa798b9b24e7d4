"""Reading the stored Parquet tables.

A data folder holds one ``<name>.parquet`` per table. Readers always pass the
declared schema so that only the named (and nested) columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources.schemas import TABLE_SCHEMAS

# Names of the columns that record where a row came from.
INPUT_FILE = "input_file"
INPUT_ROW = "input_row"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
    with_position: bool = False,
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    ``with_position`` adds ``input_file`` and ``input_row`` (the row's place
    inside its file, from the Parquet reader's row index), which together give
    the input order that "first" and "last" refer to. They are taken at the
    scan, so no shuffle or split size can change them.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if with_position:
        df = with_input_position(df)
    return df


def with_input_position(df: DataFrame) -> DataFrame:
    """Add the source file and the row's index within it (file-based sources)."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(INPUT_FILE),
        F.col("_metadata.row_index").alias(INPUT_ROW),
    )

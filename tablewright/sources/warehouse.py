"""Writing and reading the jobs' Parquet tables.

Tables live as folders of Parquet files under a warehouse root. Writes
select columns by name (never by position), so a frame whose columns come in
another order or case still lands in the right place. Parquet enforces no
keys, so jobs run the checks in ``operators.quality`` before each write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.operators.joins import select_by_name

# Keeps quotes and outer white space in CSV as they are.
CSV_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def replace_table(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Drop and recreate the table at ``path`` with the rows of ``df``."""
    out = select_by_name(df, columns) if columns else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(
    df: DataFrame, path: str, columns: Sequence[str], partition_by: Sequence[str] | None = None, part: str | None = None
) -> None:
    """Append rows to the table at ``path``, matching columns by name.

    ``part`` names the rows' own folder, such as ``week=2025-01-06``. Appending
    the same part again replaces it, so that a repeated step adds nothing twice.
    """
    writer = select_by_name(df, columns).write.mode("overwrite" if part else "append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{part}" if part else path)


def read_back(spark: SparkSession, path: str, columns: Sequence[str] | None = None, schema: StructType | None = None) -> DataFrame:
    """Read a table. ``schema`` keeps partition values as they were written;
    without it Spark guesses their types, so that "007" becomes 7."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return df.select(*columns) if columns else df


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back. The planner then knows its size in
    bytes and can choose a join by it."""
    replace_table(df, path)
    return read_back(df.sparkSession, path, schema=df.schema)


def read_if_present(
    spark: SparkSession, path: str, schema: str | StructType | None = None, base: str | None = None
) -> DataFrame | None:
    """Read a Parquet table, or None when nothing has been written there yet.

    ``path`` may be a pattern for some partitions of the table at ``base``."""
    try:
        found = (spark.read.option("basePath", base) if base else spark.read).parquet(path)
        return (spark.read.option("basePath", base) if base else spark.read).schema(schema).parquet(path) if schema else found
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def query_tables(spark: SparkSession, root: str, names: Sequence[str], sql: str) -> DataFrame:
    """Run ``sql`` over the named tables of a warehouse, registered as views."""
    for name in names:
        spark.read.parquet(table_location(root, name)).createOrReplaceTempView(name)
    return spark.sql(sql)


def write_csv_report(df: DataFrame, path: str, headers: Sequence[str], single_file: bool = False) -> None:
    """Write a report as headed CSV with the given header names.

    Text reads back unchanged with ``CSV_TEXT`` (and ``multiLine`` for line
    breaks). Null is written as nothing and empty text as ``""``; Spark reads
    both as null. ``single_file`` gathers the
    rows into one file; use it only for reports known to be small, since it
    sends every row through one task.
    """
    out = df.toDF(*headers)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(header=True, **CSV_TEXT).csv(path)

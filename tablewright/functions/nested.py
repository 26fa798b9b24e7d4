"""Nested JSON helpers: promote, prune, flatten and unwrap struct and array columns.

Names in the documents contain dots, hyphens and spaces, so every generated
column reference goes through ``quoted``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quoted(*path: str) -> str:
    """A column reference for a nested path, each part backtick-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in path)


def path_col(*path: str) -> Column:
    return F.col(quoted(*path))


def promote_field(df: DataFrame, struct_col: str, field: str) -> DataFrame:
    """Replace a struct column by one of its children (null when the struct is)."""
    return df.withColumn(struct_col, path_col(struct_col, field))


def drop_nested_fields(col: Column, names: Iterable[str], present: Iterable[str] | None = None) -> Column:
    """Drop the named children of a struct column; absent names are ignored.

    ``present`` lists the struct's fields when known, so that only those
    actually there are dropped.
    """
    names = list(names)
    if present is not None:
        keep = set(present)
        names = [n for n in names if n in keep]
    return col.dropFields(*names) if names else col


def flatten_struct(df: DataFrame, sep: str = "_", columns: Iterable[str] | None = None) -> DataFrame:
    """Turn nested struct fields into top-level columns named by their path.

    Arrays (and their element structs) are kept whole. Only ``columns`` are
    flattened when given; the rest pass through.
    """
    targets = set(columns) if columns is not None else None
    out: list[Column] = []

    def walk(path: tuple[str, ...], kind: T.DataType) -> None:
        if isinstance(kind, T.StructType):
            for field in kind.fields:
                walk(path + (field.name,), field.dataType)
        else:
            out.append(path_col(*path).alias(sep.join(path)))

    for field in df.schema.fields:
        if targets is None or field.name in targets:
            walk((field.name,), field.dataType)
        else:
            out.append(path_col(field.name))
    return df.select(*out)


def array_length(arr: Column) -> Column:
    """Number of elements, 0 for a null array."""
    return F.coalesce(F.size(arr), F.lit(0))


def unwrap_singleton(arr: Column) -> Column:
    """The element of a one-element array; null for empty, longer or null arrays."""
    return F.when(F.size(arr) == 1, F.get(arr, 0))


def first_element_field(arr: Column, field: str) -> Column:
    """A field of an array's first element; null when the array is null or empty."""
    return F.get(arr, 0)[field]

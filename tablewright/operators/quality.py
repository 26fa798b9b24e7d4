"""Key checks for tables whose storage enforces no constraints.

Parquet tables accept repeated keys, nulls in required columns and orphans,
so the checks run as queries before a write and the caller decides whether a
violation stops it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, keys: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Keys held by more than one row, with the number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def null_required(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Count of nulls per required column, only for columns that have any."""
    stats = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in required])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in required])
    return stats.select(F.inline(rows)).filter(F.col("nulls") > 0)


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows with a non-null key that matches no parent row."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return child.filter(cond).join(parent.select(*keys).distinct(), list(keys), "left_anti")


def key_violation_summary(
    df: DataFrame,
    primary_key: Sequence[str],
    required: Sequence[str] = (),
) -> DataFrame:
    """One row per problem: ``(problem, detail, rows)`` for repeated primary
    keys and nulls in required columns. Empty when the table is clean."""
    rep = repeated_keys(df, primary_key).select(
        F.lit("repeated key").alias("problem"),
        F.to_json(F.struct(*primary_key)).alias("detail"),
        F.col("rows").cast("long").alias("rows"),
    )
    out = rep
    if required:
        nulls = null_required(df, required).select(
            F.lit("null value").alias("problem"), F.col("column_name").alias("detail"), F.col("nulls").alias("rows")
        )
        out = out.unionByName(nulls)
    return out

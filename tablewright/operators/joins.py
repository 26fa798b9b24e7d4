"""Join helpers. How a join runs is left to the planner, which knows the sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def join_on_cast_key(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on keys of different names and types, both cast to long first.

    Null keys never match (SQL semantics).
    """
    lk, rk = "_jk_left", "_jk_right"
    l2 = left.withColumn(lk, left_key.cast("long")).filter(F.col(lk).isNotNull())
    r2 = right.withColumn(rk, right_key.cast("long")).filter(F.col(rk).isNotNull())
    return l2.join(r2, F.col(lk) == F.col(rk), how).drop(lk, rk)


def swap_for_id(
    fact: DataFrame,
    dim: DataFrame,
    name_col: str,
    dim_name_col: str,
    id_col: str,
) -> DataFrame:
    """Replace ``name_col`` by the dimension's ``id_col``; unmatched rows drop out."""
    d = dim.select(F.col(dim_name_col).alias("_dim_name"), F.col(id_col))
    return fact.join(d, fact[name_col] == d["_dim_name"], "inner").drop("_dim_name", name_col)


def select_by_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` by name, ignoring case, in the given order and spelling."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
    return df.select(*[F.col(f"`{by_lower[c.lower()]}`").alias(c) for c in columns])

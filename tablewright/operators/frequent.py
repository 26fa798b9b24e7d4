"""Frequent values of every column in one pass and bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values a sketch keeps count of. Counts are wrong by at most 3.5 / 131,072
# of all rows (its table has the next power of two above 4/3 of this).
VALUES_TRACKED = 50_000
# Tasks whose sketches are merged together before the last merge.
MERGED_FIRST = 100

# Digits after the point that a double may need.
MOST_DIGITS = 340


def plain_decimal(number: Column) -> Column:
    """A double as the shortest plain decimal that reads back equal, with at
    least one digit after the point."""
    written = F.transform(F.sequence(F.lit(1), F.lit(MOST_DIGITS)), lambda digits: F.call_function(
        "format_string", F.concat(F.lit("%."), digits.cast("string"), F.lit("f")), number))
    return F.get(F.filter(written, lambda text: text.cast("double") == number), F.lit(0))


def frequent_values(df: DataFrame, share: float) -> DataFrame:
    """Values that fill at least ``share`` of all rows of a column: ``column_name``,
    ``value`` as text and ``count``.

    ``share`` must be above 0.0001. Counts, and the limit, are exact up to
    0.00003 of all rows. Null and NaN aren't values, and -0.0 is 0.0. Every task
    keeps a sketch per column, and sketches are merged in two steps, so memory
    doesn't grow with the number of distinct values.
    """
    names, columns = df.columns, []
    for i, field in enumerate(df.schema.fields):
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.nanvl(value.cast("double"), F.lit(None)) + F.lit(0.0)
        columns.append(value.alias(f"c{i}"))
    most = int(1 / share) + 2
    sketches = [F.expr(f"approx_top_k_accumulate(c{i}, {VALUES_TRACKED})").alias(f"c{i}") for i in range(len(names))]
    first = df.select(*columns, F.pmod(F.spark_partition_id(), F.lit(MERGED_FIRST)).alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("n"), *sketches)
    # Grouped by a constant, so that an empty table gives no rows.
    merged = first.groupBy(F.lit(0).alias("all")).agg(F.sum("n").alias("n"), *[F.expr(f"approx_top_k_combine(c{i}, {VALUES_TRACKED})").alias(f"c{i}") for i in range(len(names))])
    found = merged.select("n", *[F.expr(f"approx_top_k_estimate(c{i}, {most})").alias(f"c{i}") for i in range(len(names))])

    def as_text(kind: T.DataType):
        fractional = isinstance(kind, (T.DoubleType, T.FloatType))
        return lambda hit: F.struct(
            (plain_decimal(hit["item"]) if fractional else hit["item"].cast("string")).alias("value"), hit["count"].alias("count"))

    limit = F.lit(share) * F.col("n")
    per_column = []
    for i, field in enumerate(df.schema.fields):
        frequent = F.filter(f"c{i}", lambda hit: hit["item"].isNotNull() & (hit["count"] >= limit))
        per_column.append(F.struct(F.lit(field.name).alias("column_name"), F.transform(frequent, as_text(field.dataType)).alias("found")))
    return found.select(F.inline(F.array(*per_column))).select("column_name", F.inline("found")).select("column_name", "value", F.col("count").cast("long").alias("count"))

"""Answers for any span of days from stored daily summaries.

Summaries that can be merged (sketches, counts) are merged over spans by
doubling: blocks of 1, 2, 4, ... days are built from one another, and a span is
put together from those its length needs. Every day is thus merged about
``log2(days)`` times, not once for every day of the span.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_spine(daily: DataFrame, day: str, keys: Sequence[str] = ()) -> DataFrame:
    """``daily`` with a row for every date from the first to the last, for each
    of the ``keys``; none when it is empty."""
    dates = daily.agg(F.min(day).alias("first"), F.max(day).alias("last")).filter("first is not null").select(
        F.explode(F.sequence("first", "last")).alias(day))
    # One row per date on one side, one per key on the other.
    every = dates.join(daily.select(*keys).distinct()) if keys else dates
    return every.join(daily, [*keys, day], "left")


def merged_over_spans(
    daily: DataFrame, day: str, summary: str, spans: Sequence[int], merge: Callable[[Column, Column], Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``<summary>_<n>`` for each n of ``spans``: ``summary`` merged over the
    row's date and the n - 1 dates before it (null if all of them are).

    ``daily`` has one row for every date of each of the ``keys``, so a task holds
    one row per date at most, however many rows the summaries stand for.
    """
    by_day = Window.partitionBy(*keys).orderBy(day)

    def both(left: Column, right: Column) -> Column:
        return F.coalesce(merge(left, right), left, right)

    block, width, covered = "_block", 1, dict.fromkeys(spans, 0)
    out = daily.withColumn(block, F.col(summary))
    while width <= max(spans):
        for days in spans:
            if days & width:
                name, further = f"{summary}_{days}", F.lag(block, covered[days]).over(by_day)
                out = out.withColumn("_further", further).withColumn(name, both(F.col(name), F.col("_further")) if covered[days] else F.col("_further"))
                covered[days] += width
        out = out.withColumn("_further", F.lag(block, width).over(by_day)).withColumn(block, both(F.col(block), F.col("_further")))
        width *= 2
    return out.drop(block, "_further")

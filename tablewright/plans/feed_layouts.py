"""The date layout each bar's till really writes, inferred from its whole feed.

A day-first till looks month-first on the first twelve days of a month, so no
single line tells them apart. The layout that reads most lines does, and where
two read equally many, the one that keeps the feed's lines in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.timestamps import parse_wall_clock
from tablewright.operators.ranking import latest_per_key, with_previous
from tablewright.plans.bars import FEED_TIME_PATTERNS, read_feed
from tablewright.session import new_work_dir
from tablewright.sources.warehouse import stored

TILL_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy HH:mm:ss", "dd/MM/yyyy HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")


def infer_layouts(
    feed: DataFrame, work_dir: str, layouts: Sequence[str] = TILL_LAYOUTS, read_as: Sequence[str] = FEED_TIME_PATTERNS
) -> DataFrame:
    """The likeliest of ``layouts`` per bar: ``layout``, ``lines`` with a time in
    any layout, ``matching`` ones, and how many of these are ``misread`` as
    another time by the layouts that the bar reports read, ``read_as``.

    A line's time is that of its first copy to arrive with a known layout. Ties
    go to the layout by which fewest lines are earlier than the line before, then
    to the first listed. Matches are stored in ``work_dir``; the order of
    lines is only looked at for bars with a tie.
    """
    times = F.array(*[
        F.struct(F.lit(i).alias("layout"), parse_wall_clock("datetime", [pattern]).alias("time")) for i, pattern in enumerate(layouts)
    ])
    readable = feed.select(
        "bar", "row_index", "datetime", "received_at", F.filter(times, lambda t: t["time"].isNotNull()).alias("times")
    ).filter("size(times) > 0")
    lines = latest_per_key(readable, ["bar", "row_index"], [F.col("received_at").asc(), F.col("datetime").asc()])
    usual = parse_wall_clock("datetime", read_as)
    matches = stored(lines.select("bar", "row_index", usual.alias("usual"), F.posexplode("times").alias("nth", "match")).select(
        "bar", "row_index", "usual", "nth", "match.layout", "match.time"), work_dir)

    total = matches.groupBy("bar").agg(F.count_if(F.col("nth") == 0).alias("lines"))
    per = matches.groupBy("bar", "layout").agg(F.count(F.lit(1)).alias("matching"), F.count_if(F.col("usual") != F.col("time")).alias("misread"))
    best = per.withColumn("most", F.max("matching").over(Window.partitionBy("bar"))).filter("matching = most")
    tied = best.withColumn("rivals", F.count(F.lit(1)).over(Window.partitionBy("bar"))).filter("rivals > 1").select("bar", "layout")
    in_order = with_previous(matches.join(tied, ["bar", "layout"]).select("bar", "layout", "row_index", "time"), ["bar", "layout"], ["row_index"], ["time"])
    backward = in_order.groupBy("bar", "layout").agg(F.count_if(F.col("time") < F.col("previous_time")).alias("backward"))
    chosen = latest_per_key(best.join(backward, ["bar", "layout"], "left"), ["bar"], [F.col("backward").asc(), F.col("layout").asc()])
    names = F.array(*[F.lit(pattern.replace("'", "")) for pattern in layouts])
    return chosen.join(total, "bar").select("bar", F.get(names, F.col("layout")).alias("layout"), "lines", "matching", "misread")


def check_feed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date layout of every bar's stored feed."""
    return infer_layouts(read_feed(spark, data_dir), new_work_dir(spark, "feed_layouts"))

"""Connected components of a link table, on DataFrame joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.staging import staged


# Pieces that the links of one node are spread over: it may have a third of all.
PIECES = 256


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest node among them.

    ``links`` holds (a, b). With ``larger_only`` each node passes on only its
    larger neighbours; without, only its smaller ones and itself. Taking turns
    keeps every component together and flattens it into a star.
    """
    if larger_only:
        ends = links.union(links.select(F.col("b"), F.col("a")))
    else:
        ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    ends = ends.withColumn("piece", F.pmod(F.xxhash64("b"), F.lit(PIECES)))
    in_pieces = ends.groupBy("a", "piece").agg(F.min("b").alias("least"))
    smallest = F.min("least").over(Window.partitionBy("a"))  # at most PIECES rows a node
    roots = in_pieces.select("a", "piece", F.least(smallest, F.col("a")).alias("root"))
    passed_on = ends.filter("b > a") if larger_only else ends
    moved = passed_on.join(roots, ["a", "piece"]).select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger_only:
        moved = moved.union(roots.select("a", F.col("root").alias("b"))).distinct()
    return moved.filter("a != b")


def _settled(stars: DataFrame) -> bool:
    """Whether each node hangs on one other that hangs on none itself."""
    ends = stars.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(stars.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.agg(F.count_if(F.col("hangs") + F.col("holds") > 1)).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), both long.

    ``component`` is the smallest node reachable. Nodes without a link do not
    appear. Rows with a null end are ignored.
    """
    stars = links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a != b")
    while True:
        stars = staged(_toward_smallest(_toward_smallest(stars, True), False), "components")
        if _settled(stars):
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )

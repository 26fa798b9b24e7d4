"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again by their projection on a random
direction. Vectors close to a split go to both sides, so neighbours are seldom
parted, and many trees make up for the cases where they are. Only vectors that
share a leaf are compared, exactly. Split points come from a bounded sample;
all vectors go through every tree. The number of trees is not fixed: trees are
added until partners made up at just the wanted similarity find each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.cells import CELL, earlier_groups, in_cells, not_met_before
from tablewright.llm.components import connected_components
from tablewright.llm.staging import staged
from tablewright.sources.tables import read_table

# Vectors per leaf that the depth of the trees aims at.
LEAF_VECTORS = 400
# Vectors that split points are taken from, and the fewest for one split point.
SAMPLE_VECTORS = 4_096
SPLIT_VECTORS = 32
# Share of a projection's standard deviation around a split that overlaps.
OVERLAP = 0.08
# Share of partners at the wanted similarity that may meet in fewer than
# MEETINGS trees.
MISSED = 0.001
MEETINGS = 3
# Leaves with more vectors are compared in blocks of about this many.
BLOCK_VECTORS = 1_000
# Unit vectors and directions are rounded to this fraction before they are
# multiplied. Projections are then exact, and a vector has the same leaves
# wherever they are worked out.
GRID = 2**15


@dataclass
class Tree:
    """One random direction per level, a split point per node, and a margin.

    Levels too deep for the sample have one split point for all their nodes.
    """

    directions: np.ndarray  # dimensions x levels
    splits: list[np.ndarray] = field(default_factory=list)
    margins: list[float] = field(default_factory=list)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they fall into; a row may have several."""
        projections = np.rint(vectors * GRID) @ self.directions
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for level, (splits, margin) in enumerate(zip(self.splits, self.margins)):
            beyond = projections[rows, level] - splits[nodes % len(splits)]
            low, high = beyond <= margin, beyond > -margin
            rows, nodes = np.concatenate([rows[low], rows[high]]), np.concatenate([2 * nodes[low], 2 * nodes[high] + 1])
        return rows, nodes


def grow_tree(sample: np.ndarray, levels: int, seed: int) -> Tree:
    """A tree of ``levels`` splits with split points at the sample's medians."""
    directions = np.random.default_rng(seed).standard_normal((sample.shape[1], levels))
    tree = Tree(np.rint(directions / np.linalg.norm(directions, axis=0) * GRID))
    projections = np.rint(sample * GRID) @ tree.directions
    for level in range(levels):
        values = projections[:, level]
        nodes = Tree(tree.directions[:, :level], tree.splits, [0.0] * level).leaves(sample) if level else (np.arange(len(sample)), np.zeros(len(sample), np.int64))
        splits = np.full(1, np.median(values))
        if len(sample) >= SPLIT_VECTORS << level:
            splits = np.full(1 << level, splits[0])
            for node in np.unique(nodes[1]):
                splits[node] = np.median(values[nodes[0][nodes[1] == node]])
        tree.splits.append(splits)
        tree.margins.append(OVERLAP * float(values.std()))
    return tree


def grow_forest(sample: np.ndarray, count: int, least_cosine: float) -> list[Tree]:
    """Trees for ``count`` unit vectors, of which ``sample`` are some.

    Every sampled vector gets a made-up partner at exactly ``least_cosine``.
    Trees are added until all but MISSED of them meet in MEETINGS trees.
    """
    levels = max(0, math.ceil(math.log2(max(1, count) / LEAF_VECTORS)))
    if not levels or len(sample) < 2 * SPLIT_VECTORS:
        return [Tree(np.zeros((sample.shape[1], 0)))]
    noise = np.random.default_rng(3).standard_normal(sample.shape)
    noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    partners = least_cosine * sample + math.sqrt(1 - least_cosine**2) * noise
    meetings, trees = np.zeros(len(sample), int), []
    while (meetings < MEETINGS).mean() > MISSED:
        tree = grow_tree(sample, levels, len(trees))
        own, other = ({*zip(*map(np.ndarray.tolist, tree.leaves(side)))} for side in (sample, partners))
        meetings[list({row for row, _ in own & other})] += 1
        trees.append(tree)
    return trees


def _unit(vectors: list[bytes], kind: str) -> np.ndarray:
    """Stored vectors as unit vectors. The largest component is divided out first,
    so that no square is too large or too small."""
    rows = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def forest_leaves(trees: list[Tree], unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and their leaves in all ``trees``, in order of both."""
    found = [tree.leaves(unit) for tree in trees]
    rows = np.concatenate([rows for rows, _ in found])
    leaves = np.concatenate([(np.int64(number) << 40) + nodes for number, (_, nodes) in enumerate(found)])
    order = np.lexsort((leaves, rows))
    return rows[order], leaves[order]


def _leaf_rows(trees: list[Tree], kind: str):
    """One row per vector and leaf, with the vector as it was given."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows, leaves = forest_leaves(trees, _unit(list(batch["vector"]), kind))
                yield batch.iloc[rows].assign(leaf=leaves)

    return assign


def _compare(trees: list[Tree], kind: str, least_cosine: float):
    """Links of each vector within one leaf, or between two blocks of it. A link
    is counted in the first leaf that its two vectors share; their other leaves
    are worked out anew, which is cheaper than to store them."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(list(rows["vector"]), kind)
        near = np.triu(unit @ unit.T >= least_cosine, 1)
        block = rows["block"].to_numpy()
        if rows["cell_a"].iloc[0] != rows["cell_b"].iloc[0]:
            near &= block[:, None] != block[None, :]
        left, right = np.nonzero(near)
        # The smallest node of each linked group stands for the group.
        nodes = rows["node"].to_numpy()
        root = nodes.copy()
        while len(left):
            lowest = np.minimum(root[left], root[right])
            before = root.copy()
            np.minimum.at(root, left, lowest)
            np.minimum.at(root, right, lowest)
            if (root == before).all():
                break
        copies, leaf = rows["copies"].to_numpy(), rows["leaf"].iloc[0]
        linked, places = np.unique(np.concatenate([left, right]), return_inverse=True)
        new = np.zeros(0, bool)
        if len(linked):
            owner, leaves = forest_leaves(trees[: (leaf >> 40) + 1], unit[linked])
            own = np.split(leaves, np.flatnonzero(np.diff(owner)) + 1)
            new = not_met_before(earlier_groups(own, leaf), *np.split(places, 2))
        links = np.bincount(left[new], copies[right[new]], len(rows)) + np.bincount(right[new], copies[left[new]], len(rows))
        found = root != nodes
        found |= links > 0
        return pd.DataFrame({"node": nodes, "root": root, "links": links.astype(np.int64)})[found]

    return compare


def _vector_bytes(kind: str):
    """Vectors as bytes; null where one can't be compared."""

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = []
            for values in batch["vector"]:
                row = None if values is None else np.asarray(values, dtype=kind)
                usable = row is not None and len(row) and np.isfinite(row).all() and row.any()
                data.append((row + row.dtype.type(0)).tobytes() if usable else None)
            yield pd.DataFrame({"id": batch["id"], "vector": data})

    return convert


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``least_cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable through links) and
    ``kept`` (true for that one). Vectors that are null, empty, all zero or
    hold a null or non-finite value link with nothing. Vectors only link with
    others of their length. Rows that repeat an id are vectors of their own,
    and are one node when links are followed. A row without an id gets the
    component of its vector's copies, or null.

    Equal vectors are collapsed before the search. A leaf that holds very many
    similar vectors is compared in pairs of blocks, each in its own task.
    """
    kind = "<f4" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "<f8"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>" if kind == "<f4" else "array<double>").alias("vector"))
    known = staged(rows.mapInPandas(_vector_bytes(kind), "id long, vector binary"), "vectors").withColumn("key", F.sha2("vector", 256))
    # Nodes are numbered by content, so that repeated ids can't mix up vectors.
    classes = staged(
        known.filter("vector is not null").groupBy("key", "vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")).withColumn("node", F.xxhash64("vector")),
        "vector-classes",
    )
    links = None
    for size, count in classes.groupBy(F.length("vector")).count().collect():
        same = classes.filter(F.length("vector") == size)
        sample = [row[0] for row in same.orderBy("key").select("vector").limit(SAMPLE_VECTORS).collect()]
        found = _forest_links(same, grow_forest(_unit(sample, kind), count, least_cosine), kind, least_cosine)
        links = found if links is None else links.union(found)
    if links is None:
        return known.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    links = staged(links, "vector-links")
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    first = classes.select("node", "first_id")
    edges = links.filter("node != root").select("node", "root").distinct()
    ids = edges.join(first, "node").select("root", F.col("first_id").alias("a")).join(first.toDF("root", "b"), "root")
    groups = connected_components(ids.select("a", "b")).toDF("first_id", "component_id")
    placed = classes.join(counted, "node", "left").join(groups, "first_id", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    return (
        known.select("id", "key")
        .join(placed, "key", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def _forest_links(classes: DataFrame, trees: list[Tree], kind: str, least_cosine: float) -> DataFrame:
    """(node, root, links) of every leaf in which a vector found others."""
    spread = staged(
        classes.select("node", "copies", "vector").mapInPandas(_leaf_rows(trees, kind), "node long, copies long, vector binary, leaf long"),
        "leaves",
    )
    cells = in_cells(spread, "leaf", "node", BLOCK_VECTORS)
    return cells.groupBy("leaf", *CELL).applyInPandas(_compare(trees, kind, least_cosine), "node long, root long, links long")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.9."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))

"""Compare the rows of a group pairwise without gathering it in one task.

Rows may be in several groups, such as the leaves of many trees. A group is
cut into blocks, and a cell holds one block or a pair of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.staging import staged

CELL = ["cell_a", "cell_b"]
# Pairs examined at a time.
PAIRS = 200_000


def in_cells(rows: DataFrame, group: str, row_id: str, block_rows: int) -> DataFrame:
    """``rows`` once for every cell they are compared in, with ``block``,
    ``cell_a`` and ``cell_b``. Blocks have about ``block_rows`` rows."""
    # Written first, so that Spark may split a large group when it joins.
    sizes = staged(rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("blocks")), "group-sizes")
    placed = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(row_id, group), F.col("blocks")).cast("int"))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "*", F.least("block", "other").alias("cell_a"), F.greatest("block", "other").alias("cell_b")
    )


def earlier_groups(groups: list[np.ndarray], group: int) -> np.ndarray:
    """For every row, as bits, which groups before ``group`` it is in.

    ``groups`` lists all groups of every row. Two rows with a common bit meet
    in an earlier group, and so need not be compared or counted again.
    """
    codes = np.concatenate(groups)
    owner = np.repeat(np.arange(len(groups)), [len(own) for own in groups])
    earlier = codes < group
    distinct, code = np.unique(codes[earlier], return_inverse=True)
    member = np.zeros((len(groups), len(distinct)), bool)
    member[owner[earlier], code] = True
    return np.packbits(member, axis=1)


def not_met_before(earlier: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs (``left``, ``right``) of rows have no earlier group in common."""
    new = [~(earlier[left[i : i + PAIRS]] & earlier[right[i : i + PAIRS]]).any(axis=1) for i in range(0, len(left), PAIRS)]
    return np.concatenate([np.zeros(0, bool), *new])

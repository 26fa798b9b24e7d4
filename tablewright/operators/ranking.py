"""Order-dependent operators: latest or last row per key, duplicates,
global numbering, top-n per group and rank chunks.

"First" and "last" always refer to explicit order columns (for example the
input position recorded at the scan), never to the incidental order of rows
after a shuffle.

Per-key picks use ``row_number() ... = 1`` (or ``<= n``), which Spark plans
with a partial ``WindowGroupLimit`` before the shuffle: a key holding a large
share of the rows is cut down inside each map task instead of being shipped
whole to one reducer. Global numbering never uses an unpartitioned window
over the data: rows are range-partitioned, checkpointed, numbered within
their partition, and shifted by the sizes of the earlier partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root

# Sorts after any hash written as text.
LAST_TEXT = "\U0010ffff"
# Chunks that one row stands for until rows are spread over the tasks.
BLOCK_CHUNKS = 10_000


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """The first row per key under ``order`` (for example newest first, then a tiebreak).

    Rows with a null key are kept as their own key; filter them first when
    they should not count.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def dedup_keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key in the ascending order of ``order``."""
    return latest_per_key(df, keys, [F.col(c).desc() for c in order])


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (a total order)."""
    rank = rank_col or "_rank"
    w = Window.partitionBy(*groups).orderBy(*order)
    out = df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)
    return out if rank_col else out.drop(rank)


def least_hashes_per_group(df: DataFrame, group: str, hash_col: str, tiebreak: str, n: int) -> DataFrame:
    """The ``n`` rows of each group with the least ``hash_col`` (text), ties by
    ``tiebreak``: a repeatable random sample.

    The rows are read once. Every task keeps the ``n`` least of each group it
    sees, and these are merged in two steps, so no task gets more than ``n``
    rows of a group from each of about the square root of all tasks. Rows whose
    group or hash is null are left out.
    """
    order = [hash_col, tiebreak]

    def least_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, limits = [], {}
        for batch in batches:
            # Hashes above the n-th least found so far can't be in the sample.
            batch = batch[batch[hash_col].to_numpy() <= batch[group].map(limits).fillna(LAST_TEXT).to_numpy()]
            held.append(batch)
            if sum(map(len, held)) > 2 * n * (len(limits) + 1):
                held = [pd.concat(held).sort_values(order).groupby(group, sort=False).head(n)]
                full = held[0].groupby(group)[hash_col].agg(["size", "max"])
                limits = full.loc[full["size"] == n, "max"].to_dict()
        if held:
            yield pd.concat(held).sort_values(order).groupby(group, sort=False).head(n)

    known = df.filter(F.col(group).isNotNull() & F.col(hash_col).isNotNull())
    kept = known.mapInPandas(least_in_task, df.schema).withColumn("_task", F.spark_partition_id())
    merged = kept.withColumn("_part", F.floor(F.sqrt("_task")))
    first, second = [group, "_part"], [group]
    for groups in (first, second):
        merged = top_n_per_group(merged, groups, [F.col(hash_col).asc(), F.col(tiebreak).asc()], n)
    return merged.drop("_task", "_part")


def duplicate_rows(df: DataFrame, columns: Sequence[str], count_col: str = "copies") -> DataFrame:
    """One row per distinct combination of ``columns`` seen at least twice, with its count."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def flag_duplicates(df: DataFrame, columns: Sequence[str], flag_col: str = "is_duplicate") -> DataFrame:
    """Mark every copy of a row whose ``columns`` repeat (all copies are marked).

    Copies are counted by an aggregation (combined in each map task) and the
    count joined back on null-safe keys, so a very large group of copies is
    never gathered into one window partition.
    """
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    keyed = counts.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(columns)], "_copies")
    cond = None
    for i, c in enumerate(columns):
        part = df[c].eqNullSafe(keyed[f"_k{i}"])
        cond = part if cond is None else cond & part
    joined = df.join(keyed, cond, "left")
    return joined.withColumn(flag_col, F.col("_copies") > 1).drop("_copies", *[f"_k{i}" for i in range(len(columns))])


def first_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: str) -> DataFrame:
    """First non-null value of each column per key, in ascending ``order``.

    Each column is picked on its own, so the values may come from different
    rows. Runs as one aggregation with partial aggregation before the shuffle.
    """
    picks = [
        F.min_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(order))).alias(v)
        for v in values
    ]
    return df.groupBy(*keys).agg(*picks)


def range_split(df: DataFrame, order: Sequence[str], part_col: str) -> DataFrame:
    """Rows split into ranges of ``order``, tagged with the number of their range.

    The tagged rows are checkpointed to the shared checkpoint folder: a range
    split is sampled, so recomputing it (or reading it through two differently
    pruned plans) could place rows differently.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(partitions, *order).withColumn(part_col, F.spark_partition_id()).checkpoint()


def running_offsets(
    df: DataFrame,
    order_col: str,
    weight_col: str | None = None,
    offset_col: str = "offset",
) -> DataFrame:
    """Add the total weight of all rows before each row in ascending ``order_col``.

    ``order_col`` must be unique. With no weight every row weighs 1, so the
    offset is the row's zero-based position. Rows are range-partitioned by
    ``order_col`` and tagged with their partition number; a window within
    each range partition gives the local running total, and a small table of
    per-partition totals (one row per partition, so its size is bounded by
    the partition count) gives each partition's starting offset.
    """
    part, local, size, start = "_ro_part", "_ro_local", "_ro_size", "_ro_start"
    weight = F.col(weight_col) if weight_col else F.lit(1)
    ranged = range_split(df, [order_col], part)
    w_local = Window.partitionBy(part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn(local, F.coalesce(F.sum(weight).over(w_local), F.lit(0)))
    sizes = ranged.groupBy(part).agg(F.sum(weight).alias(size))
    w_parts = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(part, F.coalesce(F.sum(size).over(w_parts), F.lit(0)).alias(start))
    return (
        with_local.join(F.broadcast(starts), part)
        .withColumn(offset_col, (F.col(start) + F.col(local)).cast("long"))
        .drop(part, local, start)
    )


def sequential_ids(df: DataFrame, order_col: str, id_col: str, start: int = 0) -> DataFrame:
    """Number the distinct values of ``order_col`` from ``start`` in ascending
    binary order, without gaps (a dense surrogate key)."""
    distinct = df.select(order_col).distinct()
    return running_offsets(distinct, order_col, offset_col=id_col).select(
        (F.col(id_col) + F.lit(start)).cast("long").alias(id_col), order_col
    )


def rank_chunks(
    df: DataFrame,
    value_col: str,
    chunk_size: int,
    chunk_col: str = "chunk",
) -> DataFrame:
    """Sort values ascending, cut into chunks of ``chunk_size`` positions and
    give each chunk's lowest and highest value and its size.

    Works from the count of each distinct value and their running totals,
    so a value repeated across many chunks costs one row per chunk it spans,
    and no task ever holds the sorted data. Such a value is first cut into
    blocks of chunks, which are spread over the tasks before each is cut further.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_offsets(counts, value_col, "_n", "_before")
    first_chunk = F.floor(F.col("_before") / chunk_size)
    last_chunk = F.floor((F.col("_before") + F.col("_n") - 1) / chunk_size)
    blocks = placed.select(
        value_col, "_n", "_before", first_chunk.alias("_first"), last_chunk.alias("_last"),
        F.explode(F.sequence(F.floor(first_chunk / BLOCK_CHUNKS), F.floor(last_chunk / BLOCK_CHUNKS))).alias("_block"),
    ).repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), value_col, "_block")
    block_start = F.col("_block") * BLOCK_CHUNKS
    inside = F.sequence(F.greatest("_first", block_start), F.least("_last", block_start + BLOCK_CHUNKS - 1))
    spans = blocks.select(value_col, "_n", "_before", F.explode(inside).alias(chunk_col))
    lo = F.greatest(F.col("_before"), F.col(chunk_col) * chunk_size)
    hi = F.least(F.col("_before") + F.col("_n"), (F.col(chunk_col) + 1) * chunk_size)
    return spans.groupBy(chunk_col).agg(
        F.min(value_col).alias("min_" + value_col),
        F.max(value_col).alias("max_" + value_col),
        F.sum(hi - lo).cast("long").alias("rows"),
    )


def first_rows(df: DataFrame, order: Sequence[Column], n: int, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows under ``order``, numbered from 1.

    Planned as a distributed top-k; only the ``n`` winners meet in one task.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sorted_positions(df: DataFrame, order_col: str, tiebreak: Sequence[str], position_col: str = "position") -> DataFrame:
    """Number rows 1..n in ascending ``order_col`` with nulls last, ties broken
    by ``tiebreak`` (which, with ``order_col``, must identify a row).

    The position is a column rather than a row order, so it survives any
    later shuffle; it is computed with ``running_offsets``, never by sorting
    everything in one task.
    """
    key = F.struct(F.col(order_col).isNull().alias("_null"), F.col(order_col).alias("_v"),
                   *[F.col(c).alias(f"_t{i}") for i, c in enumerate(tiebreak)])
    keyed = df.withColumn("_sort_key", key)
    placed = running_offsets(keyed, "_sort_key", offset_col="_offset")
    return placed.withColumn(position_col, F.col("_offset") + 1).drop("_sort_key", "_offset")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Add, for every row, ``columns`` of the row before it within the same
    ``keys`` in ascending ``order`` (null for a key's first row).

    ``keys`` and ``order`` together must identify a row and hold no nulls.
    Instead of a window partitioned by key, which would put a key holding a
    large share of the rows into one task, rows are split into ranges of
    ``keys`` and ``order``. Each looks back within its range, and the first
    row of a range at the last row of the range before.
    """
    part, sort_key = "_wp_part", [*keys, *order]
    ranged = range_split(df, sort_key, part)
    row = F.struct(*[F.col(k).alias(f"key{i}") for i, k in enumerate(keys)], *[F.col(c).alias(f"val{i}") for i, c in enumerate(columns)])
    ends = ranged.groupBy(part).agg(F.max_by(row, F.struct(*sort_key)).alias("_wp_end"))
    carried = ends.select(part, F.lag("_wp_end").over(Window.orderBy(part)).alias("_wp_carried"))
    within = F.lag(row).over(Window.partitionBy(part).orderBy(*sort_key))
    # One row per range, so the carried rows are few at any data size.
    joined = ranged.withColumn("_wp_within", within).join(F.broadcast(carried), part)
    paired = joined.withColumn("_wp_before", F.coalesce("_wp_within", "_wp_carried"))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & (F.col(k) == F.col(f"_wp_before.key{i}"))
    return paired.select(*df.columns, *[F.when(same, F.col(f"_wp_before.val{i}")).alias(prefix + c) for i, c in enumerate(columns)])

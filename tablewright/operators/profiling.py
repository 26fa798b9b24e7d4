"""Profiling aggregates: counts, summaries, bins, histograms and quantiles.

Bounds that depend on the data (a maximum, a min and max) come from a
one-row aggregate that is exploded into the spine of bins, so the plan stays
lazy, the upstream data is read once, and nothing passes through Spark's
driver. Bins are counted with a ``groupBy`` (partial aggregation before the
shuffle) and laid over the spine so empty bins appear.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.nested import quoted
from tablewright.operators.ranking import running_offsets


def value_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Frequency of each non-null value."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def _bin_spine(stats: DataFrame, bins: Column, bin_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per bin number 0..bins-1 from a one-row ``stats`` frame (none
    when ``bins`` is below 1), carrying the ``keep`` columns along."""
    numbers = F.when(bins >= 1, F.sequence(F.lit(0).cast("long"), (bins - 1).cast("long"))).otherwise(
        F.array().cast("array<bigint>")
    )
    return stats.select(*keep, F.explode(numbers).alias(bin_col))


def fixed_width_bins(
    df: DataFrame,
    value_col: str,
    width: int,
    bins_for_max: Callable[[Column], Column],
    bin_col: str = "bin",
    count_col: str = "count",
) -> DataFrame:
    """Counts of ``value_col`` in bins ``[i*width, (i+1)*width)`` for i in
    0..bins-1, where ``bins = bins_for_max(max value)``.

    Values outside the bins are not counted; empty bins get a count of 0.
    The spine of bins comes from the one-row maximum, so its size is the bin
    count, never the data size.
    """
    v = F.col(value_col)
    present = df.filter(v.isNotNull())
    counts = (
        present.filter(v >= 0)
        .groupBy(F.floor(v / width).cast("long").alias(bin_col))
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    top = present.agg(F.max(v).alias("_max"))
    spine = _bin_spine(top, F.coalesce(bins_for_max(F.col("_max")), F.lit(0)), bin_col)
    return spine.join(counts, bin_col, "left").select(
        bin_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col)
    )


def equal_width_histogram(
    df: DataFrame,
    value_col: str,
    bins: int,
    bin_col: str = "bin",
    count_col: str = "count",
) -> DataFrame:
    """``bins`` equal-width bins from the least to the greatest value.

    Bin i holds ``lo + i*w <= v < lo + (i+1)*w`` and the last also holds the
    maximum. When all values are equal the range is widened by 0.5 each way.
    Empty bins are included; no rows when there are no values.

    The data is cut to one count per distinct value (combined inside each map
    task); the bounds come from those counts, and each distinct value finds
    its bin by comparing with the edges of the ``bins``-row spine, which is
    broadcast since its size is the bin count.
    """
    values = df.select(F.col(value_col).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    counts = values.groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    raw = counts.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"), F.sum("_n").alias("_total"))
    same = F.col("_lo0") == F.col("_hi0")
    stats = raw.select(
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
        "_total",
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    spine = _bin_spine(
        stats, F.when(F.col("_total") > 0, F.lit(bins)).otherwise(F.lit(0)), bin_col, ["_lo", "_hi", "_w"]
    )
    edges = spine.select(
        bin_col,
        (F.col("_lo") + F.col(bin_col) * F.col("_w")).alias("bin_lo"),
        F.when(F.col(bin_col) == bins - 1, F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col(bin_col) + 1) * F.col("_w")).alias("bin_hi"),
        (F.col(bin_col) == bins - 1).alias("_last"),
    )
    inside = (F.col("_v") >= F.col("bin_lo")) & (
        (F.col("_v") < F.col("bin_hi")) | (F.col("_last") & (F.col("_v") <= F.col("bin_hi")))
    )
    binned = counts.join(F.broadcast(edges.select(bin_col, "bin_lo", "bin_hi", "_last")), inside).groupBy(
        bin_col).agg(F.sum("_n").alias(count_col))
    return edges.join(binned, bin_col, "left").select(
        F.col(bin_col).cast("int").alias(bin_col),
        "bin_lo",
        "bin_hi",
        F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col),
    )


def grid_bin(v: Column, lo: float, hi: float, cells: int) -> Column:
    """Cell number of ``v`` on ``cells`` equal cells over [lo, hi]; null outside.

    The upper edge belongs to the last cell.
    """
    step = (hi - lo) / cells
    idx = F.floor((v - F.lit(lo)) / F.lit(step)).cast("int")
    idx = F.least(idx, F.lit(cells - 1))
    return F.when(v.between(lo, hi), idx)


def grid_counts(
    df: DataFrame,
    x_col: str,
    y_col: str,
    x_range: tuple[float, float],
    y_range: tuple[float, float],
    cells: int,
) -> DataFrame:
    """Counts of points per cell of a ``cells`` x ``cells`` grid; empty cells omitted."""
    x = grid_bin(F.col(x_col), x_range[0], x_range[1], cells)
    y = grid_bin(F.col(y_col), y_range[0], y_range[1], cells)
    return (
        df.select(x.alias("x_bin"), y.alias("y_bin"))
        .filter(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy("x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def exact_quantiles(df: DataFrame, value_col: str, quantiles: Sequence[float]) -> DataFrame:
    """Quantiles at position ``(n - 1) * q`` of the ascending values, with linear
    interpolation between neighbours (the usual "linear" definition).

    Works from the count of each distinct value and their running totals, so
    no task holds all values; one output row per quantile, none when empty.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_offsets(counts, value_col, "_n", "_before")
    total = counts.agg(F.sum("_n").alias("_total")).filter(F.col("_total") > 0)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    pos = (F.col("_total") - 1) * F.col("quantile")
    wanted = total.select("_total", F.explode(qs).alias("quantile")).select(
        "quantile",
        F.floor(pos).cast("long").alias("_lo_pos"),
        F.ceil(pos).cast("long").alias("_hi_pos"),
        (pos - F.floor(pos)).alias("_frac"),
    )
    # Each wanted position falls inside exactly one value's run of positions.
    # The wanted side has one row per quantile and is broadcast.
    before, end = F.col("_before"), F.col("_before") + F.col("_n")
    holds = [(F.col(position) >= before) & (F.col(position) < end) for position in ("_lo_pos", "_hi_pos")]
    found = placed.join(F.broadcast(wanted), holds[0] | holds[1])
    lo_v, hi_v = F.min(value_col).cast("double"), F.max(value_col).cast("double")
    return found.groupBy("quantile", "_frac").agg((lo_v + (hi_v - lo_v) * F.col("_frac")).alias("value")).select("quantile", "value")


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Sequence[float],
    accuracy: int = 10000,
    value_name: str | None = None,
) -> DataFrame:
    """Approximate quantiles (values from the data, rank error about n / accuracy).

    One mergeable sketch per partition, combined once: cheap at any scale.
    """
    name = value_name or value_col
    qs = [float(q) for q in quantiles]
    arr = df.filter(F.col(value_col).isNotNull()).agg(
        F.percentile_approx(value_col, qs, accuracy).alias("_qs"), F.count(F.lit(1)).alias("_n")
    )
    return arr.filter(F.col("_n") > 0).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_qs").alias(name)))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, type name, rows, nulls (NaN counted as
    null) and distinct non-null values.

    Rows are turned into narrow (column, value) pairs, which are counted in
    each map task before the shuffle. An empty table gives counts of 0.
    """
    pairs, names = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(quoted(field.name))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c + F.lit(0.0))  # 0.0 and -0.0 are one value
        elif isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.when(c.isNotNull(), F.to_json(F.struct(c)))
        pairs.append(F.struct(F.lit(i + 1).alias("position"), c.cast("string").alias("value")))
        names.append((field.name, i + 1, field.dataType.simpleString()))
    counts = df.select(F.inline(F.array(*pairs))).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = counts.groupBy("position").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values")
    )
    columns = df.sparkSession.createDataFrame(names, "column_name string, position int, data_type string")
    return columns.join(stats, "position", "left").select(
        "column_name", "position", "data_type", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values")]
    )


def numeric_summary(df: DataFrame, value_col: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max, one row each.

    Without values the count is 0 and all others are null.
    """
    v = F.col(value_col)
    stats = df.filter(v.isNotNull()).agg(
        F.count(F.lit(1)).cast("double").alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
    )
    whole = stats.select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("statistic"), F.col(name).alias("value")) for name in stats.columns]))
    )
    quartiles = df.sparkSession.createDataFrame([("25%", 0.25), ("50%", 0.5), ("75%", 0.75)], "statistic string, quantile double")
    found = exact_quantiles(df, value_col, [0.25, 0.5, 0.75])
    return whole.unionByName(quartiles.join(found, "quantile", "left").select("statistic", "value"))


def step_counts(df: DataFrame, steps: Sequence[tuple[str, Column]], start: int = 0) -> DataFrame:
    """Rows left after each of a series of cumulative conditions, in one pass.

    ``steps`` is a list of (name, condition); step k counts rows passing
    conditions 0..k. Returns (step, rule, rows).
    """
    cond = F.lit(True)
    aggs = []
    for i, (_, c) in enumerate(steps):
        cond = cond & c
        aggs.append(F.count_if(cond).cast("long").alias(f"_s{i}"))
    stats = df.agg(*aggs)
    rows = [
        F.struct(F.lit(start + i).cast("int").alias("step"), F.lit(name).alias("rule"), F.col(f"_s{i}").alias("rows"))
        for i, (name, _) in enumerate(steps)
    ]
    return stats.select(F.inline(F.array(*rows)))



def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column (nulls included once)."""
    return df.select(col).distinct()


def group_max(df: DataFrame, key: str) -> DataFrame:
    """Per key, the maximum of every other column, strings included."""
    return df.groupBy(key).agg(*[F.max(c).alias(c) for c in df.columns if c != key])


def column_extremes(df: DataFrame, col: str) -> DataFrame:
    """One row with the least and greatest non-null value and the mean."""
    c = F.col(col)
    return df.agg(F.min(c).alias("min"), F.max(c).alias("max"), F.avg(c).alias("mean"))

"""Correcting the stored daily glass use when catalog lookups or stock change.

The stored table counts a drink's sales under the glass its lookup gave. When
that glass turns out wrong, or a bar's stock of it comes or goes, only the
drinks concerned are counted again, and the stored table is changed to what a
full rebuild would give.

The table is kept in numbered versions, each with the glasses it was counted
with. A version counts once its glasses are written, which happens last, so a
job that stops half-way leaves the version before as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.lookup import NAME_SEARCH, first_hit, latest_responses
from tablewright.plans.bars import (
    build_stock_by_name,
    corrected_inventory,
    parsed_lines,
    read_feed,
    read_inventory,
    read_lookups,
    stocked_drink_glass,
)
from tablewright.plans.bars_sql import _INVENTORY, _LINES, _LOOKUP
from tablewright.session import new_work_dir
from tablewright.sources.warehouse import read_if_present, replace_table, stored

KEY = ["date", "BarName", "GlassName"]

GLASS_LOOKUP_CORRECTION = "WITH " + _LINES + "," + _INVENTORY + "," + _LOOKUP + """,
hits AS (
  SELECT search_term, from_json(json_extract(body, '$.drinks'), '[{"strDrink":"VARCHAR","strGlass":"VARCHAR"}]') AS drinks FROM resp
),
corrected AS (
  SELECT search_term AS DrinkName,
         lower(coalesce(list_filter(drinks, lambda d: lower(d.strDrink) = lower(search_term))[1], drinks[1]).strGlass) AS GlassName
  FROM hits
),
served AS (
  SELECT 'old' AS version, DrinkName, GlassName FROM stocked UNION ALL SELECT 'new', DrinkName, GlassName FROM corrected
),
counts AS (
  SELECT CAST(p.sale_time AS DATE) AS date, p.bar AS BarName, s.GlassName, max(st.Stock) AS maxStock,
         count(*) FILTER (version = 'old') AS old_count, count(*) FILTER (version = 'new') AS new_count
  FROM parsed p JOIN served s ON p.drink = s.DrinkName JOIN stock_by_name st ON st.bar = p.bar AND st.GlassName = s.GlassName
  WHERE p.sale_time IS NOT NULL GROUP BY ALL
)
SELECT * FROM counts WHERE old_count <> new_count"""


def same_name_glass(lookups: DataFrame, inventory: DataFrame) -> DataFrame:
    """``(DrinkName, GlassName)`` by the first search hit with the drink's own
    name, ignoring case, or the first of all where none has it. Only glasses
    that some bar stocks."""
    found = latest_responses(lookups, NAME_SEARCH)
    own = F.filter("drinks", lambda hit: F.lower(hit["strDrink"]) == F.lower("search_term"))
    glass = F.lower(F.when(F.size(own) > 0, first_hit(own, "strGlass")).otherwise(first_hit(F.col("drinks"), "strGlass")))
    glasses = corrected_inventory(inventory).select(F.col("glass_type").alias("GlassName")).distinct()
    return found.select(F.col("search_term").alias("DrinkName"), glass.alias("GlassName")).join(glasses, "GlassName").select("DrinkName", "GlassName")


def served_glasses(drink_glass: DataFrame, stock: DataFrame) -> DataFrame:
    """The glass that each bar serves each drink in, with its stock."""
    return drink_glass.join(stock, "GlassName").select("bar", F.col("DrinkName").alias("drink"), "GlassName", F.col("Stock").cast("long").alias("Stock"))


def count_use(daily: DataFrame, served: DataFrame) -> DataFrame:
    """Daily glass use from ``daily`` sales (bar, drink, date, sales)."""
    return daily.join(served, ["bar", "drink"]).groupBy("date", F.col("bar").alias("BarName"), "GlassName").agg(
        F.max("Stock").alias("maxStock"), F.sum("sales").alias("glassCount"))


def changed_use(daily: DataFrame, usage: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Each count in ``usage`` that changes when the served glasses change from
    ``old`` to ``new``: ``old_count`` and ``new_count``, 0 for no row."""
    renamed = old.select("bar", "drink", F.col("GlassName").alias("old_glass"), F.col("Stock").alias("old_stock"))
    moved = renamed.join(new, ["bar", "drink"], "full").filter(~F.col("old_glass").eqNullSafe(F.col("GlassName")))
    leaves = F.struct(F.col("old_glass").alias("GlassName"), F.col("old_stock").alias("maxStock"), (-F.col("sales")).alias("change"))
    comes = F.struct("GlassName", F.col("Stock").alias("maxStock"), F.col("sales").alias("change"))
    moves = daily.join(moved, ["bar", "drink"]).select("date", F.col("bar").alias("BarName"), F.inline(F.array(leaves, comes)))
    changes = moves.filter("GlassName is not null").groupBy(*KEY).agg(F.max("maxStock").alias("maxStock"), F.sum("change").alias("change"))
    before = F.coalesce("glassCount", F.lit(0))
    return changes.filter("change <> 0").join(usage.select(*KEY, "glassCount"), KEY, "left").select(
        *KEY, "maxStock", before.cast("long").alias("old_count"), (before + F.col("change")).cast("long").alias("new_count"))


def apply_changes(usage: DataFrame, changes: DataFrame, stock: DataFrame) -> DataFrame:
    """``usage`` with the changed counts, without rows at 0, and with the
    present ``stock``."""
    counts = usage.join(changes.select(*KEY, "new_count", F.col("maxStock").alias("its_stock")), KEY, "full")
    current = stock.select(F.col("bar").alias("BarName"), "GlassName", F.col("Stock").cast("long").alias("current"))
    return counts.join(current, ["BarName", "GlassName"], "left").select(
        *KEY, F.coalesce("current", "its_stock", "maxStock").alias("maxStock"), F.coalesce("new_count", "glassCount").alias("glassCount")
    ).filter("glassCount > 0")


def _version(spark: SparkSession, root: str) -> int | None:
    """The newest complete version of the stored glass use."""
    number = None
    while read_if_present(spark, f"{root}/version-{0 if number is None else number + 1}/served") is not None:
        number = 0 if number is None else number + 1
    return number


def read_glass_use(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/version-{_version(spark, root)}/usage")


def store_glass_use(daily: DataFrame, drink_glass: DataFrame, stock: DataFrame, root: str) -> None:
    """Count the daily glass use and store it as the first version."""
    served = served_glasses(drink_glass, stock)
    replace_table(count_use(daily, served), f"{root}/version-0/usage")
    replace_table(served, f"{root}/version-0/served")


def correct_glass_use(daily: DataFrame, drink_glass: DataFrame, stock: DataFrame, root: str) -> DataFrame:
    """Change the stored glass use to the given glasses and stock, and return
    the changed counts. Doing so again changes nothing."""
    spark = daily.sparkSession
    number = _version(spark, root)
    if number is None:
        raise ValueError(f"no glass use is stored below {root}")
    usage, old = [spark.read.parquet(f"{root}/version-{number}/{name}") for name in ("usage", "served")]
    following = f"{root}/version-{number + 1}"
    served = stored(served_glasses(drink_glass, stock), f"{following}/new_served")
    changes = stored(changed_use(daily, usage, old, served), f"{following}/changes")
    replace_table(apply_changes(usage, changes, stock), f"{following}/usage")
    replace_table(served, f"{following}/served")
    return changes


def glass_lookup_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily glass use by each drink's first search hit, correct it by
    the hit with the drink's own name, and list each changed count."""
    root = new_work_dir(spark, "glass_use")
    feed, lookups, inventory = read_feed(spark, data_dir), read_lookups(spark, data_dir), read_inventory(spark, data_dir)
    sales = parsed_lines(feed).groupBy("bar", "drink", F.to_date("sale_time").alias("date")).agg(F.count(F.lit(1)).alias("sales"))
    daily, stock = stored(sales, f"{root}/daily_sales"), stored(build_stock_by_name(inventory), f"{root}/stock")
    store_glass_use(daily, stocked_drink_glass(feed, lookups, inventory), stock, root)
    return correct_glass_use(daily, same_name_glass(lookups, inventory), stock, root)

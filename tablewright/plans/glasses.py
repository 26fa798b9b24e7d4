"""Glass reports of the bar chain beyond daily use: shortages within a day,
expected use, spelling errors and sales without a stock count.

They take the same feeds, catalog lookups and inventory as ``plans.bars``, and
count every feed line once.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.operators.spelling import near_names
from tablewright.plans.bars import (
    build_stock_by_name,
    feed_lines,
    glass_usage_vs_stock,
    parsed_lines,
    read_feed,
    read_inventory,
    read_lookups,
    stocked_drink_glass,
    store_star_tables,
    tasks_for,
)
from tablewright.plans.glasses_sql import SALES_WITHOUT_STOCK
from tablewright.session import new_work_dir
from tablewright.sources.schemas import LOOKUP_BODY
from tablewright.sources.warehouse import query_tables, stored

DAY_SECONDS = 24 * 3600

# -- glasses in use at once ------------------------------------------------------


def build_peak_in_use(sales: DataFrame, minutes_out: int = 60, tasks: int | None = None) -> DataFrame:
    """Most glasses in use at once per bar and glass, from ``sales`` (BarName,
    GlassName, stock, sale_time, n).

    A glass is away for ``minutes_out`` (above 0) from the sale on. Times are
    cut at midnight, so each day is counted on its own and a busy bar spreads
    over as many tasks as it has days. ``tasks`` is how many share the days;
    Spark chooses by default.
    """
    keys = ["BarName", "GlassName", "stock"]
    time = F.col("sale_time")
    start = F.datediff(F.to_date(time), F.lit(date(1970, 1, 1))).cast("long") * DAY_SECONDS + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    out = sales.withColumn("start", start).withColumn("end", F.col("start") + minutes_out * 60)
    touched = F.sequence(F.floor(F.col("start") / DAY_SECONDS), F.floor((F.col("end") - 1) / DAY_SECONDS))
    by_day = out.withColumn("day", F.explode(touched))
    served = F.struct(F.greatest("start", F.col("day") * DAY_SECONDS).alias("at"), F.col("n").alias("change"))
    returned = F.struct(F.least("end", (F.col("day") + 1) * DAY_SECONDS).alias("at"), (-F.col("n")).alias("change"))
    days = [*keys, "day"]
    changes = by_day.select(*days, F.inline(F.array(served, returned)))
    changes = (changes.repartition(tasks, *days) if tasks else changes.repartition(*days)).groupBy(*days, "at").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy(*days).orderBy("at")
    levels = changes.withColumn("in_use", F.sum("change").over(in_order)).withColumn("until", F.lead("at").over(in_order))
    per = levels.groupBy(*keys).agg(
        F.max(F.struct("in_use", (-F.col("at")).alias("before"))).alias("peak"),
        F.sum(F.when(F.col("in_use") > F.col("stock"), F.col("until") - F.col("at"))).alias("short"),
    )
    peak_at = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=-F.col("peak.before"))
    return per.select(*keys, F.col("peak.in_use").alias("peak_in_use"), peak_at.alias("peak_at"), F.coalesce("short", F.lit(0)).cast("long").alias("seconds_short"))


def peak_glasses_in_use(spark: SparkSession, data_dir: str, minutes_out: int = 60) -> DataFrame:
    """Most glasses of each kind in use at once at each bar, when that was, and
    for how long there were too few."""
    feed, inventory = read_feed(spark, data_dir), read_inventory(spark, data_dir)
    tasks = tasks_for(feed)
    times = ["bar", "drink", "sale_time"]
    sold = parsed_lines(feed, tasks).select(*times).repartition(tasks, *times).groupBy(*times).agg(F.count(F.lit(1)).alias("n"))
    glass = stocked_drink_glass(feed, read_lookups(spark, data_dir), inventory)
    sales = sold.join(glass, sold["drink"] == glass["DrinkName"]).join(build_stock_by_name(inventory), ["bar", "GlassName"])
    return build_peak_in_use(
        sales.select(F.col("bar").alias("BarName"), "GlassName", F.col("Stock").cast("long").alias("stock"), "sale_time", "n"), minutes_out, tasks
    )


# -- expected use ----------------------------------------------------------------

WEEK = 7
# Weeks that a mean looks back on, and weeks on which the forecasts are compared.
HISTORY_WEEKS = 8
TRIAL_WEEKS = 4
# Days of bars and glasses that a task forecasts from at a time.
DAYS_PER_TASK = 250_000


def build_demand_forecast(usage: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Expected daily use per bar and glass for the week up to ``last_day``, as
    seen from the week before, and for the week after it.

    Each bar and glass gets the forecast that would have been best in the
    TRIAL_WEEKS before: a mean halfway between all days and the same weekday,
    the use seven days earlier, or that use plus the growth of the last week
    over the one before. Weeks end on the weekday of ``last_day``, and a day is
    only forecast from earlier weeks.

    ``usage`` has one row per date, bar and glass. All days of a bar and glass are
    in one task, and there are as many tasks as the number of days asks for.
    """
    start = min(last_day - timedelta(WEEK - 1), max(first_day, last_day - timedelta(WEEK * (HISTORY_WEEKS + TRIAL_WEEKS + 1) - 1)))
    end = last_day + timedelta(WEEK)
    series = ["BarName", "GlassName"]
    known = usage.select(*series).distinct()
    tasks = max(usage.sparkSession.sparkContext.defaultParallelism, ceil(known.count() * ((end - start).days + 1) / DAYS_PER_TASK))
    every_day = known.select(*series, F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"), F.lit(0).cast("long").alias("glassCount"))
    used = usage.filter(F.col("date").between(start, end)).select(*series, "date", "glassCount")
    days = every_day.unionByName(used).repartition(tasks, *series).groupBy(*series, "date").agg(F.sum("glassCount").alias("glassCount"))
    ahead = F.datediff("date", F.lit(last_day))
    days = days.select(
        *series, "date", F.ceil(ahead / WEEK).cast("int").alias("week"), F.pmod(ahead, F.lit(WEEK)).alias("weekday"),
        F.when(ahead <= 0, F.col("glassCount")).cast("long").alias("actual"),
    )

    def weeks_before(first: int, last: int, *same: str) -> WindowSpec:
        return Window.partitionBy(*series, *same).orderBy("week").rangeBetween(-first, -last)

    def mean(*weeks) -> Column:
        return F.avg("actual").over(weeks_before(*weeks))

    last_week = mean(1, 1, "weekday")
    grown = last_week + mean(1, 1) - mean(2, 2)
    forecasts = {
        "usual": (mean(HISTORY_WEEKS, 1) + F.coalesce(mean(HISTORY_WEEKS, 1, "weekday"), mean(HISTORY_WEEKS, 1))) / 2,
        "repeated": last_week,
        "grown": F.when(grown.isNotNull(), F.greatest(grown, F.lit(0.0))),
    }
    tried = days.select("*", *[value.alias(name) for name, value in forecasts.items()])
    trials = weeks_before(TRIAL_WEEKS, 1)
    choices = [
        F.struct(
            F.coalesce(F.avg(F.pow(F.col(name) - F.col("actual"), 2)).over(trials), F.lit(float("inf"))).alias("error"),
            F.lit(i).alias("order"), F.coalesce(name, F.lit(0.0)).alias("expected"),
        )
        for i, name in enumerate(forecasts)
    ]
    return tried.withColumn("best", F.array_min(F.array(*choices))).filter("week >= 0").select(
        "date", *series, "actual", "best.expected")


def glass_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's expected daily need of each glass in the coming week, and in
    the last known week next to the actual use, to judge the forecast by."""
    usage = stored(glass_usage_vs_stock(spark, data_dir), new_work_dir(spark, "glass_usage"))
    first_day, last_day = usage.agg(F.min("date"), F.max("date")).first()
    if last_day is None:
        first_day = last_day = date(1970, 1, 1)  # without sales there are no rows either
    return build_demand_forecast(usage, first_day, last_day)


# -- spelling of glass names -------------------------------------------------------

# Typing errors that the index of names covers.
NEAR_EDITS = 2
# Catalog glasses that any other name is compared with at a time.
BLOCK_GLASSES = 1_000


def build_glass_typos(inventory: DataFrame, lookups: DataFrame) -> DataFrame:
    """Inventory glass names that the catalog doesn't know, with the closest
    catalog glass by edit distance, ties to the first in binary order.

    Names within NEAR_EDITS of a catalog glass are found by an index. Only what
    is left is compared with all distinct catalog glasses, in blocks.
    """
    answered = lookups.filter(F.col("status") == 200)
    drinks = answered.select(F.explode(F.from_json("body", LOOKUP_BODY)["drinks"]).alias("drink"))
    glasses = drinks.select(F.lower("drink.strGlass").alias("glass")).filter("glass is not null").distinct()
    names = inventory.groupBy("glass_type").agg(F.countDistinct("bar").alias("bars"))
    unknown = names.join(glasses, names["glass_type"] == glasses["glass"], "left_anti").withColumn("name", F.lower("glass_type"))

    near = near_names(unknown.select("name"), glasses, NEAR_EDITS).groupBy("name").agg(
        F.min(F.struct("distance", F.col("known").alias("closest"))).alias("nearest"))
    far = unknown.join(near, "name", "left_anti")
    last_block = F.floor(F.coalesce(glasses.agg(F.count(F.lit(1))).scalar(), F.lit(0)) / BLOCK_GLASSES)
    blocks = glasses.withColumn("block", F.pmod(F.xxhash64("glass"), last_block + 1)).groupBy("block").agg(F.collect_list("glass").alias("glasses"))
    spread = far.withColumn("last_block", last_block).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), "last_block")))
    distances = F.transform("glasses", lambda glass: F.struct(F.levenshtein("name", glass).alias("distance"), glass.alias("closest")))
    compared = spread.join(blocks, "block", "left").withColumn("nearest", F.array_min(distances)).select("glass_type", "bars", "nearest")
    return (
        unknown.join(near, "name").select("glass_type", "bars", "nearest").unionByName(compared)
        .groupBy("glass_type")
        .agg(F.min("nearest").alias("nearest"), F.max("bars").alias("bars"))
        .select("glass_type", "nearest.closest", "nearest.distance", "bars")
    )


def inventory_glass_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glass names in the inventory that no catalog drink uses, and what they
    probably mean, to find typing errors that hide stock."""
    return build_glass_typos(read_inventory(spark, data_dir), read_lookups(spark, data_dir))


def build_drink_typos(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Sold drink names that no catalog drink has exactly but one nearly has:
    the closest catalog drink by edit distance ignoring case, ties to the first
    in binary order, and the sales under the name."""
    answered = lookups.filter(F.col("status") == 200)
    catalog = answered.select(F.explode(F.from_json("body", LOOKUP_BODY)["drinks"]["strDrink"]).alias("closest")).distinct()
    catalog = catalog.withColumn("known", F.lower("closest"))
    sold = lines.groupBy("drink").agg(F.count(F.lit(1)).alias("sales"))
    unknown = sold.join(catalog, sold["drink"] == catalog["closest"], "left_anti").withColumn("name", F.lower("drink"))
    near = near_names(unknown.select("name"), catalog.select("known"), NEAR_EDITS).join(catalog, "known")
    nearest = near.groupBy("name").agg(F.min(F.struct("distance", "closest")).alias("nearest"))
    return unknown.join(nearest, "name").select("drink", "nearest.closest", "nearest.distance", "sales")


def drink_name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drink names in the sales feeds that are probably misspelt, so that their
    sales can be counted under the right drink."""
    return build_drink_typos(feed_lines(read_feed(spark, data_dir)), read_lookups(spark, data_dir))


# -- sales without a stock count ---------------------------------------------------


def unstocked_glass_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that the stock reports leave out, because the bar has no usable
    stock count for the glass. Stores the star tables and asks them by SQL."""
    root = new_work_dir(spark, "star_tables")
    names = store_star_tables(read_inventory(spark, data_dir), read_feed(spark, data_dir), read_lookups(spark, data_dir), root)
    return query_tables(spark, root, names, SALES_WITHOUT_STOCK)

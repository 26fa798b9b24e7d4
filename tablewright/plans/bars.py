"""Bar chain warehouse: sales feeds and glass stock in a star schema, and the
reports built on it.

Inputs: ``bar_inventory`` (glass stock typed by staff), ``bar_transactions``
(one row per feed line, possibly delivered more than once) and
``drink_lookup`` (stored responses of the drink-catalog search service).

A feed line is identified by ``(bar, row_index)``; every report counts a
line once however often it arrived. Sale times are parsed by the first feed
layout that matches the whole text; lines matching none are quarantined.

Reports that only need names (daily glass use, hourly demand) join the feed
to small name-keyed lookups after pre-aggregating it, so the large side is
reduced before any join. Surrogate ids are assigned only for the star tables.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame; the
``build_*`` functions take DataFrames and can be composed freely.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.timestamps import parse_wall_clock
from tablewright.functions.values import leading_integer, replace_whole
from tablewright.operators.lookup import (
    NAME_SEARCH,
    fetch_responses,
    first_hit,
    hit_count,
    latest_responses,
    letter_listing,
    terms_to_fetch,
)
from tablewright.operators.profiling import group_max
from tablewright.operators.quality import key_violation_summary, orphans
from tablewright.operators.ranking import sequential_ids, top_n_per_group, with_previous
from tablewright.session import new_work_dir, work_dir_for
from tablewright.sources.files import read_delimited
from tablewright.sources.tables import read_table
from tablewright.sources.warehouse import read_back, read_if_present, replace_table, stored, table_location

# Layouts the bars' tills write sale times in, tried in this order.
FEED_TIME_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")

# Known misspellings of glass names in the inventory.
GLASS_NAME_FIXES = {"coper mug": "copper mug"}

# How late a feed line may arrive before it counts as late.
DEFAULT_LATENESS_SECONDS = 24 * 3600

# Feed lines that a task holds at a time. They shrink so much in a shuffle that
# by bytes alone Spark would put many times more into one task.
LINES_PER_TASK = 250_000


# -- inputs -------------------------------------------------------------------


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_inventory")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_transactions")


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drink_lookup")


# Fields of the bars' raw feeds, in the order of the files.
RAW_FEED = "row_index long, datetime string, drink string, price double, received_at string"


def import_feeds(spark: SparkSession, folders: Sequence[tuple[str, str, bool]], bars: DataFrame) -> DataFrame:
    """Raw gzip feeds of all bars as one feed table, tagged by bar.

    Bars' tills write different layouts, so ``folders`` lists (path, separator,
    whether files begin with a header line) per layout. Below each path, a
    folder ``feed=<number>`` holds the files of one bar, and ``bars``
    (feed, bar) tells whose they are. All files of a layout are read in one scan.
    Empty times and drinks become null.
    """
    schema = T.StructType.fromDDL(f"{RAW_FEED}, feed long")
    lines = None
    for path, sep, header in folders:
        found = read_delimited(spark, path, schema, sep, header, line_breaks=True)
        lines = found if lines is None else lines.unionByName(found)
    return lines.join(bars, "feed").select(
        "bar", "row_index", F.nullif("datetime", F.lit("")).alias("datetime"), F.nullif("drink", F.lit("")).alias("drink"), "price",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


# -- building blocks ------------------------------------------------------------


def corrected_inventory(inventory: DataFrame) -> DataFrame:
    """Inventory with known glass-name misspellings fixed (whole values only)."""
    return inventory.withColumn("glass_type", replace_whole("glass_type", GLASS_NAME_FIXES))


def tasks_for(feed: DataFrame) -> int:
    """Tasks that the lines of ``feed`` are spread over, so that none holds much
    more than LINES_PER_TASK."""
    return max(feed.sparkSession.sparkContext.defaultParallelism, ceil(feed.count() / LINES_PER_TASK))


def feed_lines(feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per feed line ``(bar, row_index)``.

    Copies of a line are the same sale, and may disagree. The line takes all
    its values from one copy: the first to arrive of those whose sale time can
    be read, or the first of all if no copy's can. ``sale_time`` is that time
    (null when no layout matches), ``received_at`` the line's first arrival.
    ``known_price`` is the line's price or, where it has none, the first price
    among its other copies; price lists use it.

    The feed is shuffled once, by line, over ``tasks`` (``tasks_for`` the feed by
    default). Identical copies then collapse in a hash aggregation, and only the
    few differing versions of a line are ordered.
    """
    versions = (
        feed.repartition(tasks or tasks_for(feed), "bar", "row_index")
        .groupBy("bar", "row_index", "datetime", "drink", "price")
        .agg(F.min("received_at").alias("_arrival"))
        .withColumn("sale_time", parse_wall_clock("datetime", FEED_TIME_PATTERNS))
    )
    best_first = Window.partitionBy("bar", "row_index").orderBy(
        F.col("sale_time").isNull(), "_arrival", "datetime", "drink", "price")
    whole = best_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return versions.select(
        "bar", "row_index", F.min("_arrival").over(whole).alias("received_at"), "datetime", "drink", "price", "sale_time",
        F.first("price", ignorenulls=True).over(whole).alias("known_price"),
        F.row_number().over(best_first).alias("_version"),
    ).filter(F.col("_version") == 1).drop("_version")


def parsed_lines(feed: DataFrame, tasks: int | None = None) -> DataFrame:
    return feed_lines(feed, tasks).filter(F.col("sale_time").isNotNull())


def build_unparseable_lines(feed: DataFrame) -> DataFrame:
    return feed_lines(feed).filter(F.col("sale_time").isNull()).select("bar", "row_index", "datetime", "drink")


def build_glasses_dim(inventory: DataFrame) -> DataFrame:
    names = corrected_inventory(inventory).select(F.col("glass_type").alias("GlassName"))
    return sequential_ids(names, "GlassName", "GlassID", start=0)


def build_bar_dim(inventory: DataFrame, feed: DataFrame) -> DataFrame:
    names = inventory.select(F.col("bar").alias("BarName")).unionByName(feed.select(F.col("bar").alias("BarName")))
    return sequential_ids(names.filter(F.col("BarName").isNotNull()), "BarName", "BarID", start=1)


def build_drink_ids(feed: DataFrame) -> DataFrame:
    """``(DrinkID, DrinkName)`` for every drink name in the feed, from 0 in binary order."""
    names = feed.select(F.col("drink").alias("DrinkName")).filter(F.col("DrinkName").isNotNull())
    return sequential_ids(names, "DrinkName", "DrinkID", start=0)


def build_drink_glass(feed: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each distinct feed drink: the stored search response and the
    lower-cased glass of its first hit.

    Columns ``DrinkName, has_response, hits, first_drink, first_glass, glass``.
    Each distinct name is looked up once, however often it sells.
    """
    drinks = feed.select(F.col("drink").alias("DrinkName")).filter(F.col("DrinkName").isNotNull()).distinct()
    responses = latest_responses(lookups, NAME_SEARCH).select(
        F.col("search_term").alias("DrinkName"), "drinks", F.lit(True).alias("has_response")
    )
    joined = drinks.join(responses, "DrinkName", "left")
    return joined.select(
        "DrinkName",
        F.coalesce(F.col("has_response"), F.lit(False)).alias("has_response"),
        F.when(F.col("has_response"), hit_count(F.col("drinks"))).alias("hits"),
        first_hit(F.col("drinks"), "strDrink").alias("first_drink"),
        first_hit(F.col("drinks"), "strGlass").alias("first_glass"),
        F.lower(first_hit(F.col("drinks"), "strGlass")).alias("glass"),
    )


def stocked_drink_glass(feed: DataFrame, lookups: DataFrame, inventory: DataFrame) -> DataFrame:
    """``(DrinkName, GlassName)`` for drinks whose catalog glass some bar stocks."""
    glasses = corrected_inventory(inventory).select(F.col("glass_type").alias("GlassName")).distinct()
    dg = build_drink_glass(feed, lookups).filter(F.col("glass").isNotNull())
    return dg.join(glasses, dg["glass"] == glasses["GlassName"]).select("DrinkName", "GlassName")


def build_drinks_dim(feed: DataFrame, lookups: DataFrame, inventory: DataFrame) -> DataFrame:
    ids = build_drink_ids(feed)
    stocked = stocked_drink_glass(feed, lookups, inventory)
    glasses = build_glasses_dim(inventory)
    return (
        ids.join(stocked, "DrinkName")
        .join(glasses, "GlassName")
        .select("DrinkID", "DrinkName", "GlassID")
    )


def build_stock_by_name(inventory: DataFrame) -> DataFrame:
    """``(bar, GlassName, Stock)``: numeric stock for pairs with exactly one
    inventory row whose stock starts with a number."""
    inv = corrected_inventory(inventory)
    per_pair = inv.groupBy("bar", "glass_type").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(leading_integer("stock")).alias("Stock")
    )
    return per_pair.filter((F.col("_rows") == 1) & F.col("Stock").isNotNull()).select(
        "bar", F.col("glass_type").alias("GlassName"), "Stock"
    )


def build_stock_fact(inventory: DataFrame, feed: DataFrame) -> DataFrame:
    stock = build_stock_by_name(inventory)
    bars = build_bar_dim(inventory, feed)
    glasses = build_glasses_dim(inventory)
    return (
        stock.join(bars, stock["bar"] == bars["BarName"])
        .join(glasses, "GlassName")
        .select("BarID", "GlassID", "Stock")
    )


def build_sales_fact(feed: DataFrame, inventory: DataFrame) -> DataFrame:
    lines = parsed_lines(feed)
    bars = build_bar_dim(inventory, feed)
    drinks = build_drink_ids(feed)
    return (
        lines.join(bars, lines["bar"] == bars["BarName"])
        .join(drinks, lines["drink"] == drinks["DrinkName"])
        .select(F.col("sale_time").alias("datetime"), "BarID", "DrinkID")
    )


def first_prices(feed: DataFrame) -> DataFrame:
    """``(bar, drink, Price)``: price of the priced line with the smallest row_index."""
    return first_prices_of_lines(feed_lines(feed))


def first_prices_of_lines(lines: DataFrame) -> DataFrame:
    priced = lines.filter(F.col("known_price").isNotNull())
    return priced.groupBy("bar", "drink").agg(F.min_by("known_price", "row_index").alias("Price"))


def build_prices_fact(feed: DataFrame, inventory: DataFrame) -> DataFrame:
    prices = first_prices(feed)
    bars = build_bar_dim(inventory, feed)
    drinks = build_drink_ids(feed)
    return (
        prices.join(bars, prices["bar"] == bars["BarName"])
        .join(drinks, prices["drink"] == drinks["DrinkName"])
        .select("DrinkID", "BarID", "Price")
    )


def build_glass_usage(feed: DataFrame, lookups: DataFrame, inventory: DataFrame) -> DataFrame:
    """Daily sales of drinks needing each glass, per bar, next to the bar's stock."""
    return glass_usage_from_lines(feed_lines(feed), lookups, inventory, drink_names=feed)


def glass_usage_from_lines(
    lines: DataFrame,
    lookups: DataFrame,
    inventory: DataFrame,
    drink_names: DataFrame | None = None,
    drink_glass: DataFrame | None = None,
    stock: DataFrame | None = None,
) -> DataFrame:
    """The daily glass-use report from one-row-per-line sales.

    Sales are cut to one count per (bar, drink, day) before the joins, so the
    joins only meet the pre-aggregated rows. ``drink_names`` (any frame with
    a ``drink`` column covering the lines' drinks, such as the raw feed) is
    where the drink-to-glass lookup takes its names from; reading them from
    the raw feed avoids deduplicating the feed once more just to list them.
    ``drink_glass`` (DrinkName, GlassName) and ``stock`` (bar, GlassName,
    Stock) may be passed in when already materialised.
    """
    daily = (
        lines.filter(F.col("sale_time").isNotNull())
        .groupBy("bar", "drink", F.to_date("sale_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("_sales"))
    )
    if drink_glass is None:
        names = drink_names if drink_names is not None else lines
        drink_glass = stocked_drink_glass(names, lookups, inventory)
    if stock is None:
        stock = build_stock_by_name(inventory)
    joined = daily.join(drink_glass, daily["drink"] == drink_glass["DrinkName"]).join(
        stock, ["bar", "GlassName"]
    )
    return joined.groupBy("date", F.col("bar").alias("BarName"), "GlassName").agg(
        F.max("Stock").cast("long").alias("maxStock"),
        F.sum("_sales").cast("long").alias("glassCount"),
    )


def build_glass_peak_demand(usage: DataFrame) -> DataFrame:
    per = usage.groupBy("BarName", "GlassName").agg(
        F.max("maxStock").alias("stock"),
        F.max("glassCount").alias("peak_use"),
        F.count_if(F.col("glassCount") > F.col("maxStock")).cast("long").alias("days_over"),
        F.count(F.lit(1)).alias("days_used"),
    )
    return per.select(
        "BarName", "GlassName", "stock", "peak_use",
        F.greatest(F.col("peak_use") - F.col("stock"), F.lit(0)).cast("long").alias("shortfall"),
        "days_over", "days_used",
    )


def build_stock_key_violations(inventory: DataFrame) -> DataFrame:
    inv = corrected_inventory(inventory)
    per_pair = inv.groupBy("bar", "glass_type").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(leading_integer("stock").isNull()).alias("_bad"),
    )
    problems = F.array(
        F.struct(F.lit("repeated key").alias("problem"), F.col("_rows").cast("long").alias("rows"),
                 (F.col("_rows") > 1).alias("_hit")),
        F.struct(F.lit("null stock").alias("problem"), F.col("_bad").cast("long").alias("rows"),
                 (F.col("_bad") > 0).alias("_hit")),
    )
    return (
        per_pair.select("bar", "glass_type", F.inline(problems))
        .filter(F.col("_hit"))
        .select("bar", "glass_type", "problem", "rows")
    )


def build_foreign_key_violations(feed: DataFrame, lookups: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sales and price facts whose drink is missing from the drink dimension."""
    return foreign_key_violations_of_lines(feed_lines(feed), feed, lookups, inventory)


def foreign_key_violations_of_lines(lines: DataFrame, feed: DataFrame, lookups: DataFrame, inventory: DataFrame) -> DataFrame:
    """The same from one-row-per-line sales, which are read once: each bar and
    drink has its parsed lines as sales, and one price if any line has one."""
    in_dim = stocked_drink_glass(feed, lookups, inventory).select("DrinkName")
    found = F.coalesce(F.col("hits"), F.lit(0)) > 0
    reasons = build_drink_glass(feed, lookups).join(in_dim, "DrinkName", "left_anti").select(
        "DrinkName",
        F.when(found, F.lit("glass not stocked")).otherwise(F.lit("no lookup hit")).alias("reason"),
        F.when(found, F.col("glass")).alias("glass"),
    )
    per_bar = lines.groupBy("bar", "drink").agg(
        F.count("sale_time").alias("sales"), F.max(F.col("known_price").isNotNull().cast("int")).alias("prices"))
    per_drink = per_bar.groupBy(F.col("drink").alias("DrinkName")).agg(F.sum("sales").alias("sales"), F.sum("prices").alias("prices"))
    facts = F.array(*[F.struct(F.lit(fact).alias("fact"), F.col(fact).alias("rows")) for fact in ("sales", "prices")])
    return (
        per_drink.select("DrinkName", F.inline(facts))
        .filter("rows > 0")
        .join(reasons, "DrinkName")
        .join(build_drink_ids(feed), "DrinkName")
        .select("fact", "DrinkID", "DrinkName", "reason", "glass", F.col("rows").cast("long").alias("rows"))
    )


def build_drink_sales_counts(feed: DataFrame) -> DataFrame:
    return feed_lines(feed).groupBy("bar", "drink").agg(F.count(F.lit(1)).alias("sales"))


# -- report queries over a data folder ------------------------------------------


def glasses_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """One id per distinct glass name, from 0 in binary order, after spelling fixes."""
    return build_glasses_dim(read_inventory(spark, data_dir))


def bar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """One id per bar name seen in inventory or feeds, from 1 in binary order."""
    return build_bar_dim(read_inventory(spark, data_dir), read_feed(spark, data_dir))


def drinks_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drinks sold whose catalog glass a bar stocks, with the glass id."""
    return build_drinks_dim(read_feed(spark, data_dir), read_lookups(spark, data_dir), read_inventory(spark, data_dir))


def prices_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """First price of each drink in each bar's feed."""
    return build_prices_fact(read_feed(spark, data_dir), read_inventory(spark, data_dir))


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sold line with a parseable time: (datetime, BarID, DrinkID)."""
    return build_sales_fact(read_feed(spark, data_dir), read_inventory(spark, data_dir))


def stock_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric glass stock per bar and glass."""
    return build_stock_fact(read_inventory(spark, data_dir), read_feed(spark, data_dir))


def glass_usage_vs_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drinks needing each glass per bar, next to the bar's stock of it."""
    return build_glass_usage(read_feed(spark, data_dir), read_lookups(spark, data_dir), read_inventory(spark, data_dir))


def glass_overuse_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a bar sold more drinks needing a glass than it stocks."""
    return glass_usage_vs_stock(spark, data_dir).filter(F.col("glassCount") > F.col("maxStock"))


def glass_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak daily use, stock, shortfall and days over stock per bar and glass."""
    return build_glass_peak_demand(glass_usage_vs_stock(spark, data_dir))


def hourly_glass_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drinks needing each glass sold per bar and hour of day."""
    feed, lookups, inventory = read_feed(spark, data_dir), read_lookups(spark, data_dir), read_inventory(spark, data_dir)
    hourly = (
        parsed_lines(feed)
        .groupBy("bar", "drink", F.hour("sale_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("_sales"))
    )
    drink_glass = stocked_drink_glass(feed, lookups, inventory)
    return (
        hourly.join(drink_glass, hourly["drink"] == drink_glass["DrinkName"])
        .groupBy(F.col("bar").alias("BarName"), "GlassName", F.col("hour").cast("int").alias("hour"))
        .agg(F.sum("_sales").cast("long").alias("glassCount"))
    )


def stock_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory pairs listed more than once, or with a stock that is not a number."""
    return build_stock_key_violations(read_inventory(spark, data_dir))


def star_foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose drink is missing from the drink dimension, with the reason."""
    return build_foreign_key_violations(
        read_feed(spark, data_dir), read_lookups(spark, data_dir), read_inventory(spark, data_dir)
    )


def bar_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count, takings and unpriced lines per bar and day."""
    lines = parsed_lines(read_feed(spark, data_dir))
    return lines.groupBy("bar", F.to_date("sale_time").alias("date")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("price").alias("revenue"),
        F.count_if(F.col("price").isNull()).cast("long").alias("unpriced"),
    )


def late_feed_lines(spark: SparkSession, data_dir: str, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Feed lines whose first arrival came more than ``lateness_seconds`` after the sale."""
    lines = parsed_lines(read_feed(spark, data_dir))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("sale_time"), F.col("received_at"))
    return lines.filter(delay_us > F.lit(lateness_seconds * 1_000_000)).select(
        "bar", "row_index", F.col("sale_time"), F.col("received_at").alias("first_received_at"),
        F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def top_drinks_per_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling drinks at each bar; ties by name."""
    counts = build_drink_sales_counts(read_feed(spark, data_dir))
    top = top_n_per_group(counts, ["bar"], [F.col("sales").desc(), F.col("drink").asc()], 5, rank_col="rank")
    return top.select("bar", F.col("rank").cast("int").alias("rank"), "drink", "sales")


def drink_glass_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, first hit and its glass for each distinct drink sold."""
    dg = build_drink_glass(read_feed(spark, data_dir), read_lookups(spark, data_dir))
    return dg.select(
        F.col("DrinkName").alias("drink"), "hits", F.col("first_drink").alias("first_hit"),
        F.col("first_glass").alias("glass"),
    )


def catalog_by_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog drinks listed under each first letter."""
    return letter_listing(read_lookups(spark, data_dir))


def lookup_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched name: hits, first hit, whether it is the name itself, attempts."""
    lookups = read_lookups(spark, data_dir)
    latest = latest_responses(lookups, NAME_SEARCH)
    attempts = (
        lookups.filter(F.col("search_kind") == NAME_SEARCH)
        .groupBy("search_term")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )
    first = first_hit(F.col("drinks"), "strDrink")
    return latest.join(attempts, "search_term").select(
        "search_term",
        hit_count(F.col("drinks")).alias("hits"),
        first.alias("first_hit"),
        F.coalesce(F.lower(first) == F.lower(F.col("search_term")), F.lit(False)).alias("exact_first"),
        "attempts",
    )


def unparseable_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines whose sale time is missing or in no known layout."""
    return build_unparseable_lines(read_feed(spark, data_dir))


def feed_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines delivered more than once, with first and last arrival."""
    feed = read_feed(spark, data_dir)
    return (
        feed.groupBy("bar", "row_index")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("copies") > 1)
    )


def drink_sales_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each drink at each bar, every line counted once."""
    return build_drink_sales_counts(read_feed(spark, data_dir))


def drink_last_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drink's latest sale and highest price at any bar, to find drinks that
    have stopped selling."""
    lines = parsed_lines(read_feed(spark, data_dir)).select("drink", F.col("sale_time").alias("last_sold"), F.col("price").alias("highest_price"))
    return group_max(lines, "drink")


def drink_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, lowest and highest price and priced lines per bar and drink."""
    lines = feed_lines(read_feed(spark, data_dir)).filter(F.col("known_price").isNotNull())
    return lines.groupBy("bar", "drink").agg(
        F.min_by("known_price", "row_index").alias("first_price"),
        F.min("known_price").alias("min_price"),
        F.max("known_price").alias("max_price"),
        F.count(F.lit(1)).alias("priced_lines"),
    )


# -- the whole job -----------------------------------------------------------

# Columns of the star tables, in the order they are written.
STAR_COLUMNS = {
    "glasses_dim": ("GlassID", "GlassName"),
    "drinks_dim": ("DrinkID", "DrinkName", "GlassID"),
    "bar_dim": ("BarID", "BarName"),
    "prices": ("DrinkID", "BarID", "Price"),
    "sales": ("datetime", "DrinkID", "BarID"),
    "stock": ("BarID", "GlassID", "Stock"),
}
USAGE_COLUMNS = ("date", "BarName", "GlassName", "maxStock", "glassCount")


def _violations(table: str, df: DataFrame, primary_key, parents) -> DataFrame:
    """Repeated primary keys, nulls in required columns and orphans of one star table."""
    found = key_violation_summary(df, primary_key, STAR_COLUMNS[table]) if primary_key else None
    for keys, parent in parents:
        lost = orphans(df, parent, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("missing parent").alias("problem"), F.to_json(F.struct(*keys)).alias("detail"),
            F.col("rows").cast("long").alias("rows"),
        )
        found = lost if found is None else found.unionByName(lost)
    return found.select(F.lit(table).alias("table"), "*")


def _star_frames(
    inventory: DataFrame, feed: DataFrame, lookups: DataFrame, lines: DataFrame, root: str
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The star tables by name, the glass of each drink and the stock by name.

    ``lines`` are the feed's lines, stored. All but the two large facts are
    stored too, below ``root``.
    """

    def keep(name: str, df: DataFrame) -> DataFrame:
        return stored(df, table_location(root, f"_staging/{name}"))

    glasses = keep("glasses", build_glasses_dim(inventory))
    bar_ids = keep("bar_ids", build_bar_dim(inventory, feed))
    drink_ids = keep("drink_ids", build_drink_ids(feed))
    stocked = keep("stocked", stocked_drink_glass(feed, lookups, inventory))
    drinks = keep("drinks", drink_ids.join(stocked, "DrinkName").join(glasses, "GlassName").select(*STAR_COLUMNS["drinks_dim"]))
    by_name = keep("stock_by_name", build_stock_by_name(inventory))
    stock = keep("stock", by_name.join(bar_ids, by_name["bar"] == bar_ids["BarName"]).join(glasses, "GlassName").select(*STAR_COLUMNS["stock"]))

    def with_ids(fact: DataFrame) -> DataFrame:
        return fact.join(bar_ids, fact["bar"] == bar_ids["BarName"]).join(drink_ids, fact["drink"] == drink_ids["DrinkName"])

    prices = with_ids(first_prices_of_lines(lines)).select(*STAR_COLUMNS["prices"])
    parsed = lines.filter(F.col("sale_time").isNotNull()).select("bar", "drink", "sale_time")
    sales = with_ids(parsed).select(F.col("sale_time").alias("datetime"), "DrinkID", "BarID")
    star = {"glasses_dim": glasses, "drinks_dim": drinks, "bar_dim": bar_ids, "prices": prices, "sales": sales, "stock": stock}
    return star, stocked, by_name


def store_star_tables(inventory: DataFrame, feed: DataFrame, lookups: DataFrame, root: str) -> list[str]:
    """Store the six star tables below ``root`` as they are, without key
    checks, and return their names."""
    lines = stored(feed_lines(feed), table_location(root, "_staging/feed_lines"))
    star, _, _ = _star_frames(inventory, feed, lookups, lines, root)
    for name, df in star.items():
        replace_table(df, table_location(root, name), STAR_COLUMNS[name])
    return list(star)


def bar_restock_job(spark: SparkSession, data_dir: str, warehouse: str | None = None, feed: DataFrame | None = None) -> DataFrame:
    """Load inventory, feeds and stored lookups into the star schema, then
    write and return the daily glass-use-against-stock report for every bar.

    Every table is dropped and recreated, so a rerun on the same input gives
    the same tables. Before each star table is written its primary key,
    required columns and foreign keys are checked; a table with violations
    is left empty and its violations go to ``_violations``, next to the
    inventory's own key problems. Feed lines whose time does not parse go to
    ``_quarantine/feed_lines``. The usage report is written partitioned by bar.

    The feed is deduplicated once into a staged table that every fact reads;
    the dimensions are stored once too, so that the planner knows their size
    when it picks the joins. ``feed`` replaces the stored feed table, for
    example by lines from ``import_feeds``.
    """
    root = warehouse or new_work_dir(spark, "bar_warehouse")
    inventory, lookups = read_inventory(spark, data_dir), read_lookups(spark, data_dir)
    feed = read_feed(spark, data_dir) if feed is None else feed

    staged = table_location(root, "_staging/feed_lines")
    replace_table(feed_lines(feed), staged)
    lines = read_back(spark, staged)
    replace_table(lines.filter(F.col("sale_time").isNull()).select("bar", "row_index", "datetime", "drink"),
                  table_location(root, "_quarantine/feed_lines"))

    star, stocked, stock_by_name = _star_frames(inventory, feed, lookups, lines, root)
    glasses, bar_ids = star["glasses_dim"], star["bar_dim"]

    tables = [
        ("glasses_dim", glasses, ["GlassID"], []),
        ("bar_dim", bar_ids, ["BarID"], []),
        ("drinks_dim", star["drinks_dim"], ["DrinkID"], [(["GlassID"], glasses)]),
        ("stock", star["stock"], ["BarID", "GlassID"], [(["BarID"], bar_ids), (["GlassID"], glasses)]),
        ("prices", star["prices"], ["BarID", "DrinkID"], [(["BarID"], bar_ids)]),
        ("sales", star["sales"], [], [(["BarID"], bar_ids)]),
    ]
    # All checks run in one pass into the violations table; the names of the
    # failing tables (at most one per star table) decide which writes go ahead.
    found = build_stock_key_violations(inventory).select(
        F.lit("bar_inventory").alias("table"), F.col("problem"),
        F.to_json(F.struct("bar", "glass_type")).alias("detail"), F.col("rows"))
    for name, df, pk, parents in tables:
        found = found.unionByName(_violations(name, df, pk, parents))
    lost = foreign_key_violations_of_lines(lines, feed, lookups, inventory)
    found = found.unionByName(lost.select(
        F.col("fact").alias("table"), F.lit("missing parent").alias("problem"),
        F.to_json(F.struct("DrinkID", "DrinkName", "reason", "glass")).alias("detail"), "rows"))
    violations_path = table_location(root, "_violations")
    replace_table(found, violations_path)
    failing = {r.table for r in read_back(spark, violations_path).select("table").distinct().collect()}
    for name, df, _, _ in tables:
        if name in failing:  # leave it empty rather than as an earlier run left it
            replace_table(df.limit(0), table_location(root, name), STAR_COLUMNS[name])
        else:
            replace_table(df, table_location(root, name), STAR_COLUMNS[name],
                          partition_by=["BarID"] if name == "sales" else None)

    report_path = table_location(root, "glass_usage_vs_stock")
    usage = glass_usage_from_lines(lines, lookups, inventory, drink_glass=stocked, stock=stock_by_name)
    replace_table(usage, report_path, USAGE_COLUMNS, partition_by=["BarName"])
    return read_back(spark, report_path, USAGE_COLUMNS, usage.schema)


# -- catalog fetch -----------------------------------------------------------


def fetch_new_drink_lookups(
    spark: SparkSession,
    data_dir: str,
    fetch,
    lookups: DataFrame | None = None,
    store: str | None = None,
    parallel_calls: int = 4,
    delay_seconds: float = 1.0,
) -> DataFrame:
    """Search the catalog service once for every feed drink that has no
    successful response yet, and append the responses to ``store``.

    ``fetch`` is a picklable function of the search term returning
    ``(status, body)`` (see ``operators.lookup.HttpSearch``). Responses
    already in ``lookups`` (the stored table by default) or in ``store`` are
    not fetched again, so a rerun only retries failures and new names. The
    service sees at most ``parallel_calls / delay_seconds`` calls a second.
    Returns every response in ``store``.
    """
    store = store or work_dir_for(spark, "drink_lookup_fetched", data_dir)
    known = lookups if lookups is not None else read_lookups(spark, data_dir)
    earlier = read_if_present(spark, store)
    if earlier is not None:
        known = known.unionByName(earlier.select(*known.columns))
    todo = terms_to_fetch(read_feed(spark, data_dir).select("drink"), "drink", known, NAME_SEARCH)
    fetched = fetch_responses(todo, "drink", fetch, NAME_SEARCH, parallel_calls, delay_seconds)
    fetched.write.mode("append").parquet(store)
    return read_back(spark, store)


# -- restock plan ------------------------------------------------------------

# Days of recent use a restock plan covers.
RESTOCK_WINDOW_DAYS = 28


def build_restock_plan(usage: DataFrame, days: int = RESTOCK_WINDOW_DAYS) -> DataFrame:
    """Per bar and glass, the busiest day of the last ``days`` days of sales
    (ending on the latest sale date) against stock, and the glasses to buy
    so that day fits."""
    last_day = usage.agg(F.max("date")).scalar()
    recent = usage.filter(F.col("date") > F.date_sub(last_day, days))
    per = recent.groupBy("BarName", "GlassName").agg(
        F.max("maxStock").alias("stock"),
        F.max("glassCount").alias("recent_peak"),
        F.count(F.lit(1)).alias("days_used"),
    )
    return per.withColumn("to_buy", F.greatest(F.col("recent_peak") - F.col("stock"), F.lit(0)).cast("long"))


def glass_restock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glasses each bar should buy so its busiest recent day fits its stock."""
    return build_restock_plan(stored(glass_usage_vs_stock(spark, data_dir), new_work_dir(spark, "glass_usage")))


# -- price audit -------------------------------------------------------------


def build_price_changes(feed: DataFrame) -> DataFrame:
    """Each change of a drink's price at a bar: the first priced line (by
    row index) whose price differs from the priced line before it."""
    priced = feed_lines(feed).filter(F.col("known_price").isNotNull()).select(
        "bar", "drink", "row_index", "sale_time", F.col("known_price").alias("price"))
    paired = with_previous(priced, ["bar", "drink"], ["row_index"], ["price"])
    return paired.filter(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price"))).select(
        "bar", "drink", "row_index", "sale_time", "previous_price", "price")


def drink_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change of a drink at a bar, with the line it starts at."""
    return build_price_changes(read_feed(spark, data_dir))


def bar_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and takings per bar and hour of day over the whole period."""
    lines = parsed_lines(read_feed(spark, data_dir))
    return lines.groupBy("bar", F.hour("sale_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("price").alias("revenue"),
        F.count_if(F.col("price").isNull()).cast("long").alias("unpriced"),
    )


def late_line_share(spark: SparkSession, data_dir: str, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Per bar and week of sale (weeks start on Monday): lines, lines whose
    first arrival came more than ``lateness_seconds`` after the sale, and
    their share, to watch feed delays."""
    lines = parsed_lines(read_feed(spark, data_dir))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("sale_time"), F.col("received_at"))
    late = delay_us > F.lit(lateness_seconds * 1_000_000)
    weekly = lines.groupBy("bar", F.to_date(F.date_trunc("week", "sale_time")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).cast("long").alias("late_lines"),
    )
    return weekly.withColumn("late_share", F.col("late_lines") / F.col("lines"))

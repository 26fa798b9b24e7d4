"""Weekly feed deliveries, appended to stored tables whose ids never change.

A full rebuild numbers bars and drinks anew, so every stored id could change
when a name comes in. Here each delivery appends its lines and the names it
brings, which get the next free ids; nothing stored before is changed or
loaded again. A delivery counts as loaded once its mark is written, last of
all. One that stopped half-way is written again from the start, to the same
folders and with the same ids.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ranking import sequential_ids
from tablewright.plans.bars import feed_lines, read_feed
from tablewright.plans.bars_sql import SALES_INCREMENTAL_LOAD
from tablewright.session import work_dir_for
from tablewright.sources.warehouse import append_table, read_if_present, stored

# Dimension, its column in the feed, and its first id.
DIMENSIONS = (("drink", "drink", 0), ("bar", "bar", 1))
NAMES_SCHEMA = "id long, name string, week date"
SALES_COLUMNS = ("bar_id", "row_index", "datetime", "drink_id", "price", "line_block")
SALES_SCHEMA = "bar_id long, row_index long, datetime timestamp_ntz, drink_id long, price double, week date, line_block long"
# Sales lie in folders of so many consecutive feed lines, so that a line sent
# again is looked for in few files.
LINES_PER_BLOCK = 100_000

BAR_WEEKLY_LOAD = """
WITH sales AS (""" + SALES_INCREMENTAL_LOAD + """),
names AS (
  SELECT 'drink' AS dimension, drink AS name, CAST(date_trunc('week', min(received_at)) AS DATE) AS first_week, 0 AS first_id
  FROM bar_transactions GROUP BY drink
  UNION ALL
  SELECT 'bar', bar, CAST(date_trunc('week', min(received_at)) AS DATE), 1 FROM bar_transactions GROUP BY bar
),
used AS (
  SELECT 'drink' AS dimension, drink AS name, count(*) AS sales FROM sales GROUP BY drink
  UNION ALL
  SELECT 'bar', bar, count(*) FROM sales GROUP BY bar
)
SELECT dimension, first_id - 1 + row_number() OVER (PARTITION BY dimension ORDER BY first_week, name) AS id, name, first_week,
       coalesce(sales, 0) AS sales
FROM names LEFT JOIN used USING (dimension, name)"""


def _names(spark: SparkSession, root: str, dimension: str) -> DataFrame:
    found = read_if_present(spark, f"{root}/{dimension}s", NAMES_SCHEMA)
    return spark.createDataFrame([], NAMES_SCHEMA) if found is None else found


def load_delivery(feed: DataFrame, week: date, root: str) -> None:
    """Append the lines that arrived in the week from Monday ``week`` on to the
    tables ``sales``, ``drinks`` and ``bars`` below ``root``, and lines without a
    readable time to ``quarantine``.

    Deliveries are loaded oldest first. One that is loaded already is left alone.
    """
    spark, part = feed.sparkSession, f"week={week}"
    if read_if_present(spark, f"{root}/loaded/{part}") is not None:
        return
    end = week + timedelta(7)
    arrived = (F.col("received_at") >= F.lit(week).cast("timestamp_ntz")) & (F.col("received_at") < F.lit(end).cast("timestamp_ntz"))
    delivery = feed.filter(arrived)
    lines = stored(feed_lines(delivery).withColumn("line_block", F.floor(F.col("row_index") / LINES_PER_BLOCK)), f"{root}/_staging/{part}")

    ids = {}
    for dimension, column, first_id in DIMENSIONS:
        # What an earlier try of this delivery left is not counted.
        known = _names(spark, root, dimension).filter(F.col("week") < F.lit(week))
        names = delivery.select(F.col(column).alias("name")).filter("name is not null").distinct()
        new = stored(names.join(known, "name", "left_anti"), f"{root}/_staging/new-{dimension}s-{week}")
        if not new.isEmpty():
            append_table(sequential_ids(new, "name", "id", first_id + known.count()), f"{root}/{dimension}s", ["id", "name"], part=part)
        ids[dimension] = _names(spark, root, dimension).select(F.col("id").alias(f"{dimension}_id"), F.col("name").alias(column))

    readable = lines.filter("sale_time is not null").join(ids["bar"], "bar").join(ids["drink"], "drink")
    blocks = [str(row.line_block) for row in lines.select("line_block").distinct().collect()]  # one per LINES_PER_BLOCK lines
    before = read_if_present(spark, f"{root}/sales/week=*/line_block={{{','.join(blocks)}}}", SALES_SCHEMA, base=f"{root}/sales") if blocks else None
    if before is not None:
        readable = readable.join(before.filter(F.col("week") < F.lit(week)).select("bar_id", "row_index"), ["bar_id", "row_index"], "left_anti")
    append_table(readable.withColumn("datetime", F.col("sale_time")), f"{root}/sales", SALES_COLUMNS, ["line_block"], part)
    append_table(lines.filter("sale_time is null"), f"{root}/quarantine", ["bar", "row_index", "datetime", "drink"], part=part)
    append_table(spark.range(1), f"{root}/loaded", ["id"], part=part)


def load_deliveries(feed: DataFrame, root: str) -> None:
    """Load every week in ``feed`` that isn't loaded yet, oldest first."""
    week = F.to_date(F.date_trunc("week", "received_at"))
    for row in feed.select(week.alias("week")).distinct().orderBy("week").collect():  # one row per week
        load_delivery(feed, row.week, root)


def read_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored drink and bar name with its id, the week that brought it, and
    its stored sales."""
    sales, found = read_if_present(spark, f"{root}/sales", SALES_SCHEMA), None
    for dimension, _, _ in DIMENSIONS:
        names = _names(spark, root, dimension).select(F.lit(dimension).alias("dimension"), "id", "name", F.col("week").alias("first_week"))
        if sales is None:
            used = names.withColumn("sales", F.lit(0).cast("long"))
        else:
            counts = sales.groupBy(F.col(f"{dimension}_id").alias("id")).agg(F.count(F.lit(1)).alias("sales"))
            used = names.join(counts, "id", "left").select(*names.columns, F.coalesce("sales", F.lit(0)).cast("long").alias("sales"))
        found = used if found is None else found.unionByName(used)
    return found


def bar_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekly deliveries that the stored tables don't have yet, going on
    where the last run stopped, and return the names with their ids."""
    root = work_dir_for(spark, "bar_deliveries", data_dir)
    load_deliveries(read_feed(spark, data_dir), root)
    return read_dimensions(spark, root)
